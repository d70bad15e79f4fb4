"""Quality audits of the extracts and the ingested tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kavel.functions import geometry as G
from kavel.functions import xml as X
from kavel.operators import ingest
from kavel.operators.ingest import Fields


def extract_file_inventory(tables: dict[str, DataFrame]) -> DataFrame:
    """Per extract file: records, distinct and repeated records, unparsable XML
    and current versions. ``tables`` maps an object type to its landing table."""
    parts = []
    for object_type, records in tables.items():
        parts.append(
            records.select(
                "source_file",
                F.lit(object_type).alias("object_type"),
                "record_id",
                (~X.well_formed(F.col("xml"))).alias("_bad"),
                X.is_open("xml").alias("_open"),
            )
        )
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    agg = rows.groupBy("source_file", "object_type").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("record_id").alias("distinct_records"),
        F.count(F.when(F.col("_bad"), 1)).alias("unparsable"),
        F.count(F.when(F.col("_open"), 1)).alias("current_versions"),
    )
    return agg.select(
        "source_file",
        "object_type",
        "records",
        "distinct_records",
        (F.col("records") - F.col("distinct_records")).alias("repeated_rows"),
        "unparsable",
        "current_versions",
    )


def quarantine_bad_records(records: DataFrame, object_type: str) -> DataFrame:
    """One row per (current record row, field) whose element is present but
    whose value ingest turns into NULL; ``raw_value`` is the element text."""
    f = Fields()
    checks: list[tuple[str, str, str]] = [("doc_date", f.text("Objecten:documentdatum"), f.doc_date)]
    if object_type == "Pand":
        checks.append(("build_year", f.text("Objecten:oorspronkelijkBouwjaar"), f.build_year))
        checks.append(("geom", f.pos_list, G.ring_from_text_sql(f.pos_list, 3)))
    elif object_type == "Verblijfsobject":
        checks.append(("floor_area", f.text("Objecten:oppervlakte"), f.floor_area))
        checks.append(("geom", f.pos, G.point_from_text_sql(f.pos)))
    else:
        checks.append(("geom", f.pos_list, G.ring_from_text_sql(f.pos_list, 2)))
    tag = {"Pand": ingest.PAND, "Verblijfsobject": ingest.UNIT, "Woonplaats": ingest.LOCALITY}[object_type]
    items = ", ".join(
        f"named_struct('field', '{name}', 'raw', {raw}, 'failed', ({typed}) IS NULL)" for name, raw, typed in checks
    )
    cur = ingest.records_of(records, tag).select(
        "record_id", F.expr(f.id).alias("object_id"), F.explode(F.expr(f"array({items})")).alias("c")
    )
    return cur.where(F.col("c.raw").isNotNull() & F.col("c.failed")).select(
        "record_id",
        F.lit(object_type).alias("object_type"),
        "object_id",
        F.col("c.field").alias("field"),
        F.col("c.raw").alias("raw_value"),
    )


def units_without_building(units: DataFrame, buildings: DataFrame) -> DataFrame:
    """Distinct (unit, building reference) whose building is missing or not current."""
    refs = units.select(F.col("id").alias("unit_id"), "building_id").distinct()
    known = buildings.where(F.col("id").isNotNull()).select(F.col("id").alias("building_id")).distinct()
    missing = refs.join(known, "building_id", "left_anti")
    return missing.select(
        "unit_id",
        "building_id",
        F.when(F.col("building_id").isNull(), "no_reference").otherwise("unknown_building").alias("reason"),
    )


def buildings_without_units(buildings: DataFrame, units: DataFrame) -> DataFrame:
    """Distinct (building id, status) of buildings that no unit refers to."""
    used = units.where(F.col("building_id").isNotNull()).select(F.col("building_id").alias("id")).distinct()
    ids = buildings.where(F.col("id").isNotNull()).select("id", "status").distinct()
    return ids.join(used, "id", "left_anti").select(F.col("id").alias("building_id"), "status")


def duplicate_current_ids(tables: dict[str, DataFrame]) -> DataFrame:
    """Ids with more than one current row, with the number of distinct rows among them."""
    out = None
    for object_type, df in tables.items():
        everything = F.struct(*[F.col(c) for c in df.columns])
        part = (
            df.where(F.col("id").isNotNull())
            .groupBy("id")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(everything).alias("distinct_rows"))
            .where("rows > 1")
            .select(F.lit(object_type).alias("object_type"), "id", "rows", "distinct_rows")
        )
        out = part if out is None else out.unionByName(part)
    return out


def shared_main_addresses(units: DataFrame) -> DataFrame:
    """Main addresses claimed by at least two distinct units, with those units."""
    pairs = units.where(F.col("address_id").isNotNull() & F.col("id").isNotNull()).select("address_id", "id").distinct()
    return (
        pairs.groupBy("address_id")
        .agg(F.count(F.lit(1)).alias("units"), F.sort_array(F.collect_list("id")).alias("unit_ids"))
        .where("units >= 2")
    )


# Reference SQL (DuckDB) over the landing tables.

UNITS_WITHOUT_BUILDING_SQL = f"""
WITH u AS ({ingest.CURRENT_UNITS_SQL}), b AS ({ingest.CURRENT_BUILDINGS_SQL})
SELECT DISTINCT u.id AS unit_id, u.building_id,
       CASE WHEN u.building_id IS NULL THEN 'no_reference' ELSE 'unknown_building' END AS reason
FROM u WHERE u.building_id IS NULL OR u.building_id NOT IN (SELECT id FROM b WHERE id IS NOT NULL)
"""

BUILDINGS_WITHOUT_UNITS_SQL = f"""
WITH u AS ({ingest.CURRENT_UNITS_SQL}), b AS ({ingest.CURRENT_BUILDINGS_SQL})
SELECT DISTINCT id AS building_id, status FROM b
WHERE id IS NOT NULL AND id NOT IN (SELECT building_id FROM u WHERE building_id IS NOT NULL)
"""

SHARED_MAIN_ADDRESSES_SQL = f"""
WITH u AS (SELECT DISTINCT address_id, id FROM ({ingest.CURRENT_UNITS_SQL}) WHERE address_id IS NOT NULL AND id IS NOT NULL)
SELECT address_id, count(*) AS units, list_sort(list(id)) AS unit_ids FROM u GROUP BY address_id HAVING count(*) >= 2
"""


def _duplicates_sql() -> str:
    parts = []
    for name, sql in (
        ("Pand", ingest.INGEST_BUILDINGS_SQL),
        ("Verblijfsobject", ingest.INGEST_UNITS_SQL),
        ("Woonplaats", ingest.INGEST_LOCALITIES_SQL),
    ):
        parts.append(
            f"SELECT '{name}' AS object_type, id, count(*) AS rows, count(DISTINCT t) AS distinct_rows "
            f"FROM (SELECT id, t FROM ({sql}) t) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"
        )
    return " UNION ALL ".join(parts)


# Reference SQL (DuckDB): ids with more than one current row, and how many differ.
DUPLICATE_CURRENT_IDS_SQL = _duplicates_sql()


def _quarantine_sql() -> str:
    f, d, i, r = ingest._duck_field, ingest._duck_date, ingest._duck_int, ingest._duck_ring
    num = ingest._DUCK_NUMBER
    tok = ingest._DUCK_TOKENS

    def checks(object_type: str, table: str, tag: str, fields: list[tuple[str, str, str]]) -> str:
        cols = ", ".join(f"{raw} AS raw_{n}, ({typed}) IS NULL AS bad_{n}" for n, raw, typed in fields)
        base = f"SELECT record_id, {f('Objecten:identificatie')} AS object_id, {cols} FROM {table} WHERE {ingest._duck_current(tag)}"
        return " UNION ALL ".join(
            f"SELECT record_id, '{object_type}' AS object_type, object_id, '{n}' AS field, raw_{n} AS raw_value "
            f"FROM ({base}) WHERE raw_{n} IS NOT NULL AND bad_{n}"
            for n, _, _ in fields
        )

    doc = ("doc_date", f("Objecten:documentdatum"), d(f("Objecten:documentdatum")))
    point_ok = f"(SELECT len(tk) >= 2 AND regexp_full_match(tk[1], '{num}') AND regexp_full_match(tk[2], '{num}') FROM (SELECT {tok} AS tk))"
    return " UNION ALL ".join(
        [
            checks("Pand", "pand_xml", "Objecten:Pand", [
                doc,
                ("build_year", f("Objecten:oorspronkelijkBouwjaar"), i(f("Objecten:oorspronkelijkBouwjaar"))),
                ("geom", f("gml:posList"), r(f("gml:posList"), 3)),
            ]),
            checks("Verblijfsobject", "vbo_xml", "Objecten:Verblijfsobject", [
                doc,
                ("floor_area", f("Objecten:oppervlakte"), i(f("Objecten:oppervlakte"))),
                ("geom", f("gml:pos"), f"CASE WHEN {point_ok} THEN 1 END"),
            ]),
            checks("Woonplaats", "woonplaats_xml", "Objecten:Woonplaats", [
                doc,
                ("geom", f("gml:posList"), r(f("gml:posList"), 2)),
            ]),
        ]
    )


# Reference SQL (DuckDB): present field values that the ingest turns into NULL.
QUARANTINE_BAD_RECORDS_SQL = _quarantine_sql()
