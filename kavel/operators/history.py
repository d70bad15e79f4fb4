"""Version history of register objects: summaries, snapshots, transitions,
monthly change counts and the register as of a date.

Every record of an extract is a version of an object: its id, its version
number (``Historie:voorkomenidentificatie``), the begin and optional end of
its validity and the moment it was registered. Copies of one record share a
``record_id``. Where several differing records claim one version, the one
registered last wins, then the highest ``record_id``. That choice is a
maximum over a total order, so resolving is associative, commutative and
idempotent: snapshots can be merged batch by batch in any order, and merging
a batch twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kavel.operators import ingest
from kavel.operators.ingest import Fields

TYPE_FIELDS = {
    "Pand": ("build_year", "doc_date"),
    "Verblijfsobject": ("purpose", "floor_area", "building_id", "address_id"),
    "Woonplaats": ("name",),
}
TAGS = {"Pand": ingest.PAND, "Verblijfsobject": ingest.UNIT, "Woonplaats": ingest.LOCALITY}


def versions(records: DataFrame, object_type: str) -> DataFrame:
    """One row per record of ``object_type``: its version fields and typed attributes."""
    f = Fields()
    cols = {
        "record_id": "record_id",
        "object_type": f"'{object_type}'",
        "id": f.id,
        "version": f.version,
        "begin": f.begin,
        "end_text": f.end_text,
        "end_date": f.end_date,
        "active": f.is_open,
        "registered_at": f.registered_at,
        "status": f.status,
    }
    for name in TYPE_FIELDS[object_type]:
        cols[name] = getattr(f, name)
    recs = ingest.records_of(records, TAGS[object_type], current_only=False)
    return recs.select(*[F.expr(sql).alias(name) for name, sql in cols.items()])


def _precedence() -> F.Column:
    """Order among records of one object: higher version, later registration, higher record id."""
    return F.struct(F.col("version"), F.col("registered_at"), F.col("record_id"))


def resolve(vers: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Per ``keys``, the columns of the record that wins by version, registration and record id.

    A partial-plus-final aggregation, so a heavily versioned key is reduced on
    the map side before the shuffle.
    """
    payload = F.struct(*[F.col(c) for c in columns])
    won = vers.groupBy(*keys).agg(F.max_by(payload, _precedence()).alias("_w"))
    return won.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in columns if c not in keys])


ATTRIBUTES = {
    "Pand": ["status", "build_year", "doc_date"],
    "Verblijfsobject": ["status", "purpose", "floor_area", "building_id", "address_id"],
    "Woonplaats": ["name", "status"],
}


def snapshot_columns(object_type: str) -> list[str]:
    return ["id", "version", *ATTRIBUTES[object_type], "end_date", "active"]


def snapshot(vers: DataFrame, object_type: str, current: DataFrame | None = None) -> DataFrame:
    """The latest version of every object id, with ``end_date`` and ``active``.

    Versions are merged into the snapshot ``current`` if there is one. The
    registration time and record id stay with each row, so that the result can
    be merged into again.
    """
    return merge_snapshot(current, vers.select(*snapshot_columns(object_type), "registered_at", "record_id"))


def merge_snapshot(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of version records into a snapshot keyed by id.

    Both inputs carry the version columns (``version``, ``registered_at``,
    ``record_id`` and attributes). New ids are inserted, an id is replaced when
    the incoming record takes precedence, and kept otherwise.
    """
    both = batch if current is None else current.unionByName(batch, allowMissingColumns=True)
    cols = [c for c in both.columns if c != "id"]
    return resolve(both.where(F.col("id").isNotNull()), ["id"], cols).select(*both.columns)


def object_version_summary(vers: DataFrame) -> DataFrame:
    """Per object: distinct versions, first and last begin, open versions, latest status.

    Two plain aggregations instead of distinct aggregates: first one row per
    (object, version), then one per object, each combined map-side.
    """
    v = vers.where(F.col("id").isNotNull())
    per_version = v.groupBy("object_type", "id", "version").agg(
        F.min("begin").alias("first_begin"),
        F.max("begin").alias("last_begin"),
        F.bool_or("active").alias("open"),
        F.max_by(F.struct("status"), F.struct("registered_at", "record_id")).alias("_s"),
    )
    return per_version.groupBy("object_type", "id").agg(
        F.count("version").alias("versions"),
        F.min("first_begin").alias("first_begin"),
        F.max("last_begin").alias("last_begin"),
        F.count(F.when(F.col("open") & F.col("version").isNotNull(), 1)).alias("open_versions"),
        F.max_by(F.col("_s.status"), F.struct(F.col("version"), F.col("_s").isNotNull())).alias("latest_status"),
    )


def status_transitions(vers: DataFrame) -> DataFrame:
    """Counts of (from_status, to_status) between consecutive versions of each object."""
    per_version = resolve(
        vers.where(F.col("id").isNotNull() & F.col("version").isNotNull()),
        ["id", "version"],
        ["version", "status", "registered_at", "record_id"],
    )
    w = Window.partitionBy("id").orderBy("version")
    steps = per_version.select(F.lag("status").over(w).alias("from_status"), F.col("status").alias("to_status"), F.lag("version").over(w).alias("_prev"))
    return (
        steps.where(F.col("_prev").isNotNull())
        .groupBy("from_status", "to_status")
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def changes_per_month(vers: DataFrame) -> DataFrame:
    """Monthly new, changed and ended object versions per object type."""
    v = vers.where(F.col("id").isNotNull() & F.col("version").isNotNull())
    begins = v.where(F.col("begin").isNotNull()).select(
        "object_type", "id", "version", F.trunc("begin", "month").alias("month"), F.lit("begin").alias("kind")
    )
    ends = v.where(F.col("end_date").isNotNull()).select(
        "object_type", "id", "version", F.trunc("end_date", "month").alias("month"), F.lit("end").alias("kind")
    )
    events = begins.unionByName(ends).distinct()
    return (
        events.groupBy("object_type", "month")
        .agg(
            F.count(F.when((F.col("kind") == "begin") & (F.col("version") == 1), 1)).alias("new_objects"),
            F.count(F.when((F.col("kind") == "begin") & (F.col("version") > 1), 1)).alias("changed"),
            F.count(F.when(F.col("kind") == "end", 1)).alias("ended"),
        )
        .where("new_objects > 0 OR changed > 0 OR ended > 0")
    )


def buildings_as_of(vers: DataFrame, date: str) -> DataFrame:
    """Building versions valid on ``date``: begun on or before it and not ended by it."""
    d = F.to_date(F.lit(date))
    valid = vers.where(
        F.col("id").isNotNull()
        & F.col("version").isNotNull()
        & F.col("begin").isNotNull()
        & (F.col("begin") <= d)
        & (F.col("active") | (F.col("end_date") > d))
    )
    res = resolve(valid, ["id", "version"], ["version", "status", "build_year", "doc_date", "registered_at", "record_id"])
    return res.select("id", "version", "status", "build_year", "doc_date")


# Reference SQL (DuckDB) over the landing tables. ``arg_max`` skips NULL
# arguments, so the winning record's fields are taken together as one struct.


def _versions_sql(table: str, tag: str, object_type: str, extra: dict[str, str] | None = None) -> str:
    from kavel.operators.ingest import _duck_field, _duck_int

    def date(qname: str) -> str:
        return f"TRY_CAST(regexp_extract({_duck_field(qname)}, '^\\s*([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})\\s*$', 1) AS DATE)"

    end = _duck_field("Historie:eindGeldigheid")
    stamp = _duck_field("Historie:tijdstipRegistratie")
    cols = {
        "record_id": "record_id",
        "object_type": f"'{object_type}'",
        "id": _duck_field("Objecten:identificatie"),
        "version": _duck_int(_duck_field("Historie:voorkomenidentificatie")),
        "begin": date("Historie:beginGeldigheid"),
        "end_date": date("Historie:eindGeldigheid"),
        "active": f"coalesce(regexp_replace({end}, '\\s', '', 'g') = '', true)",
        "registered_at": (
            f"TRY_CAST(replace(regexp_extract({stamp}, '^\\s*([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?)\\s*$', 1), 'T', ' ') AS TIMESTAMP)"
        ),
        "status": _duck_field("Objecten:status"),
        **(extra or {}),
    }
    body = ",\n  ".join(f"{sql} AS {name}" for name, sql in cols.items())
    return f"SELECT\n  {body}\nFROM {table} WHERE regexp_matches(xml, '<{tag}[\\s/>]')"


def _precedence_sql() -> str:
    return (
        "(version IS NOT NULL, coalesce(version, 0), registered_at IS NOT NULL,"
        " coalesce(registered_at, TIMESTAMP '0001-01-01'), record_id)"
    )


def _summary_sql() -> str:
    parts = " UNION ALL ".join(
        _versions_sql(t, tag, name)
        for t, tag, name in (
            ("pand_xml", "Objecten:Pand", "Pand"),
            ("vbo_xml", "Objecten:Verblijfsobject", "Verblijfsobject"),
            ("woonplaats_xml", "Objecten:Woonplaats", "Woonplaats"),
        )
    )
    return f"""
WITH v AS ({parts})
SELECT object_type, id, count(DISTINCT version) AS versions, min(begin) AS first_begin, max(begin) AS last_begin,
       count(DISTINCT version) FILTER (WHERE active) AS open_versions,
       arg_max(struct_pack(status), {_precedence_sql()}).status AS latest_status
FROM v WHERE id IS NOT NULL GROUP BY object_type, id
"""


def _transitions_sql() -> str:
    return f"""
WITH v AS ({_versions_sql('pand_xml', 'Objecten:Pand', 'Pand')}),
w AS (
  SELECT id, version, arg_max(struct_pack(status), {_precedence_sql()}).status AS status
  FROM v WHERE id IS NOT NULL AND version IS NOT NULL GROUP BY id, version
),
s AS (SELECT lag(status) OVER (PARTITION BY id ORDER BY version) AS from_status, status AS to_status,
             lag(version) OVER (PARTITION BY id ORDER BY version) AS prev FROM w)
SELECT from_status, to_status, count(*) AS transitions FROM s WHERE prev IS NOT NULL GROUP BY ALL
"""


def _locality_snapshot_sql() -> str:
    from kavel.operators.ingest import _duck_field

    v = _versions_sql("woonplaats_xml", "Objecten:Woonplaats", "Woonplaats", {"name": _duck_field("Objecten:naam")})
    return f"""
WITH v AS ({v})
SELECT id, w.version, w.name, w.status, w.end_date, w.active
FROM (
  SELECT id, arg_max(struct_pack(version, name, status, end_date, active), {_precedence_sql()}) AS w
  FROM v WHERE id IS NOT NULL GROUP BY id
)
"""


OBJECT_VERSION_SUMMARY_SQL = _summary_sql()
BUILDING_STATUS_TRANSITIONS_SQL = _transitions_sql()
MERGE_LOCALITY_VERSIONS_SQL = _locality_snapshot_sql()


def _typed_versions_sql(object_type: str) -> str:
    from kavel.operators.ingest import _duck_date, _duck_field, _duck_int

    if object_type == "Pand":
        extra = {
            "build_year": _duck_int(_duck_field("Objecten:oorspronkelijkBouwjaar")),
            "doc_date": _duck_date(_duck_field("Objecten:documentdatum")),
        }
        return _versions_sql("pand_xml", "Objecten:Pand", "Pand", extra)
    main = "regexp_extract(xml, '(?s)<Objecten:heeftAlsHoofdadres(?:\\s[^>]*?)?>(.*?)</Objecten:heeftAlsHoofdadres\\s*>', 1)"
    extra = {
        "purpose": _duck_field("Objecten:gebruiksdoel"),
        "floor_area": _duck_int(_duck_field("Objecten:oppervlakte")),
        "building_id": _duck_field("Objecten-ref:PandRef"),
        "address_id": (
            "CASE WHEN regexp_matches(xml, '<Objecten:heeftAlsHoofdadres[\\s>]') "
            f"THEN {_duck_field('Objecten-ref:NummeraanduidingRef', main)} END"
        ),
    }
    return _versions_sql("vbo_xml", "Objecten:Verblijfsobject", "Verblijfsobject", extra)


def _snapshot_sql(object_type: str, attrs: list[str]) -> str:
    cols = ", ".join(["version", *attrs, "end_date", "active"])
    return f"""
WITH v AS ({_typed_versions_sql(object_type)})
SELECT id, {", ".join("w." + c for c in cols.split(", "))}
FROM (SELECT id, arg_max(struct_pack({cols}), {_precedence_sql()}) AS w FROM v WHERE id IS NOT NULL GROUP BY id)
"""


def _changes_sql() -> str:
    parts = " UNION ALL ".join(
        _versions_sql(t, tag, name)
        for t, tag, name in (
            ("pand_xml", "Objecten:Pand", "Pand"),
            ("vbo_xml", "Objecten:Verblijfsobject", "Verblijfsobject"),
            ("woonplaats_xml", "Objecten:Woonplaats", "Woonplaats"),
        )
    )
    return f"""
WITH v AS (SELECT * FROM ({parts}) WHERE id IS NOT NULL AND version IS NOT NULL),
e AS (
  SELECT DISTINCT object_type, id, version, CAST(date_trunc('month', begin) AS DATE) AS month, 'begin' AS kind FROM v WHERE begin IS NOT NULL
  UNION
  SELECT DISTINCT object_type, id, version, CAST(date_trunc('month', end_date) AS DATE), 'end' FROM v WHERE end_date IS NOT NULL
),
c AS (
  SELECT object_type, month,
         count(*) FILTER (WHERE kind = 'begin' AND version = 1) AS new_objects,
         count(*) FILTER (WHERE kind = 'begin' AND version > 1) AS changed,
         count(*) FILTER (WHERE kind = 'end') AS ended
  FROM e GROUP BY object_type, month
)
SELECT * FROM c WHERE new_objects > 0 OR changed > 0 OR ended > 0
"""


def _as_of_sql(date: str) -> str:
    return f"""
WITH v AS ({_typed_versions_sql('Pand')}),
f AS (
  SELECT * FROM v WHERE id IS NOT NULL AND version IS NOT NULL AND begin IS NOT NULL
    AND begin <= DATE '{date}' AND (active OR end_date > DATE '{date}')
)
SELECT id, version, w.status, w.build_year, w.doc_date
FROM (SELECT id, version, arg_max(struct_pack(status, build_year, doc_date), {_precedence_sql()}) AS w FROM f GROUP BY id, version)
"""


MERGE_BUILDING_VERSIONS_SQL = _snapshot_sql("Pand", ["status", "build_year", "doc_date"])
MERGE_UNIT_VERSIONS_SQL = _snapshot_sql("Verblijfsobject", ["status", "purpose", "floor_area", "building_id", "address_id"])
CHANGES_PER_MONTH_SQL = _changes_sql()
# The register on 2020-01-01, the date the as-of job uses when none is given.
BUILDINGS_AS_OF_SQL = _as_of_sql("2020-01-01")
