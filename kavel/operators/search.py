"""Search operators of the map service: lookups, box filters, zone selection,
the combined building search, counts and pages.

Every search returns a lazy DataFrame of all matches; counting and paging
compose on it, so one plan serves the count, a page and a bulk export.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kavel.functions import geometry as G
from kavel.operators import spatial
from kavel.session import materialize

MAX_LIMIT = 1000
DEFAULT_LIMIT = 50


@dataclass(frozen=True)
class Box:
    """A query window in grid metres. All four numbers are required; 0 is valid."""

    minx: float
    miny: float
    maxx: float
    maxy: float

    @classmethod
    def of(cls, box) -> "Box | None":
        if box is None:
            return None
        if isinstance(box, Box):
            return box
        values = tuple(box)
        if len(values) != 4 or any(v is None for v in values):
            raise ValueError("a box needs all four of minx, miny, maxx, maxy")
        return cls(*(float(v) for v in values))

    def sql(self) -> str:
        return G.box_literal_sql(self.minx, self.miny, self.maxx, self.maxy)


def strip(text: Column) -> Column:
    """Remove white space at both ends."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def features_by_id(df: DataFrame, feature_id: str) -> DataFrame:
    """Rows whose id equals ``feature_id`` exactly (no trimming, leading zeros matter)."""
    return df.where(F.col("id") == F.lit(feature_id))


def features_in_ids(df: DataFrame, ids: DataFrame, id_col: str = "id") -> DataFrame:
    """Rows whose ``id_col`` is one of the ids in the one-column frame ``ids``.

    A semi join: each row appears once however often its id is listed.
    """
    key = ids.columns[0]
    return df.join(ids.where(F.col(key).isNotNull()), df[id_col] == ids[key], "left_semi")


def buildings_in_box(buildings: DataFrame, box) -> DataFrame:
    """Buildings whose envelope lies wholly inside the box, edges included."""
    b = Box.of(box)
    return buildings.where(G.box_within("bbox", b.sql()))


def units_strictly_within(units: DataFrame, box) -> DataFrame:
    """Units whose point lies strictly inside the window (edges and NULL points excluded)."""
    b = Box.of(box)
    p = F.col("geom")
    return units.where(
        (p["x"] > F.lit(b.minx)) & (p["x"] < F.lit(b.maxx)) & (p["y"] > F.lit(b.miny)) & (p["y"] < F.lit(b.maxy))
    )


def select_localities(localities: DataFrame, text: str) -> DataFrame:
    """Localities whose trimmed name equals the trimmed text ignoring case, or whose id equals it.

    Accents are not folded. Several localities may share a name; all are kept.
    """
    wanted = text.strip()
    return localities.where(
        (F.lower(strip(F.col("name"))) == F.lit(wanted.lower())) | (F.col("id") == F.lit(wanted))
    )


def select_postcodes(postcodes: DataFrame, postcode: int) -> DataFrame:
    return postcodes.where(F.col("postcode") == F.lit(int(postcode)))


def _zone_probe(zones: DataFrame) -> tuple[str | None, bool]:
    """One bounded pass over the selected zones: their joint envelope (to prune
    buildings before the join) and whether they fit a broadcast."""
    limits = spatial.LIMITS
    cell = spatial.ZONE_CELL
    b = F.col("r_bbox")
    cells = (F.floor(b["xmax"] / cell) - F.floor(b["xmin"] / cell) + 1) * (
        F.floor(b["ymax"] / cell) - F.floor(b["ymin"] / cell) + 1
    )
    row = (
        zones.limit(limits.rows + 1)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum(F.size(F.flatten(F.flatten("r_geom")))), F.lit(0)).alias("vertices"),
            F.coalesce(F.sum(cells), F.lit(0)).alias("cells"),
            F.min("r_bbox.xmin").alias("xmin"),
            F.min("r_bbox.ymin").alias("ymin"),
            F.max("r_bbox.xmax").alias("xmax"),
            F.max("r_bbox.ymax").alias("ymax"),
        )
        .first()
    )
    fits = row["rows"] <= limits.rows and row["vertices"] <= limits.vertices and row["cells"] <= limits.cells
    if row["xmin"] is None or not fits:
        return None, fits
    return G.box_literal_sql(row["xmin"], row["ymin"], row["xmax"], row["ymax"]), fits


def _join_zones(buildings: DataFrame, zones: DataFrame, key: str, out: str) -> DataFrame:
    zones = zones.where(F.col("geom").isNotNull()).select(
        F.col(key).alias(out), F.col("geom").alias("r_geom"), F.col("bbox").alias("r_bbox")
    )
    env, fits = _zone_probe(zones)
    if env is None and fits:
        return buildings.where(F.lit(False)).withColumn(out, F.lit(None).cast(zones.schema[out].dataType))
    near = buildings if env is None else buildings.where(G.boxes_overlap("bbox", env))
    pairs = spatial.spatial_join(
        near, zones, lambda: G.areas_intersect("geom", "bbox", "r_geom", "r_bbox"), broadcast_right=fits
    )
    return pairs.drop("r_geom", "r_bbox")


def building_search(
    buildings: DataFrame,
    localities: DataFrame,
    postcodes: DataFrame,
    box=None,
    locality: str | None = None,
    postcode: int | None = None,
    extra: tuple[str, ...] = (),
    how: str = "pairs",
) -> DataFrame:
    """The service's main search: any combination of box, locality and postcode.

    One row per combination of matching building row, selected locality row
    and selected postcode row (a building in two selected zones appears
    twice). ``locality_id`` and ``postcode`` are NULL when not filtered. With
    no filter at all every building row is returned. ``extra`` names further
    building columns to carry along (such as ``geom`` for an export).

    With ``how="semi"`` each matching building row is returned once, however
    many selected zones it meets, with NULL ``locality_id`` and ``postcode``.
    """
    if how not in ("pairs", "semi"):
        raise ValueError("how must be 'pairs' or 'semi'")
    b = Box.of(box)
    if how == "semi" and (locality is not None or postcode is not None):
        # Written once, so that both sides of the semi join see the same row numbers.
        keyed = materialize(buildings.withColumn("_row", F.monotonically_increasing_id()), "search-buildings")
        pairs = building_search(keyed, localities, postcodes, box, locality, postcode, extra=("_row",))
        once = keyed.join(pairs.select("_row"), "_row", "left_semi")
        if b is not None:
            once = once.where(G.box_within("bbox", b.sql()))
        return once.select(
            "id", "status", "build_year", "doc_date", *extra,
            F.lit(None).cast("string").alias("locality_id"), F.lit(None).cast("int").alias("postcode"),
        )
    res = buildings
    if b is not None:
        res = res.where(G.box_within("bbox", b.sql()))
    if postcode is not None:
        res = _join_zones(res, select_postcodes(postcodes, postcode), "postcode", "postcode")
    else:
        res = res.withColumn("postcode", F.lit(None).cast("int"))
    if locality is not None and locality.strip() != "":
        res = _join_zones(res, select_localities(localities, locality), "id", "locality_id")
    else:
        res = res.withColumn("locality_id", F.lit(None).cast("string"))
    return res.select("id", "status", "build_year", "doc_date", *extra, "locality_id", "postcode")


def matched_count(matches: DataFrame, column: str | None = "id", name: str = "total_feature_count") -> DataFrame:
    """One row: the number of matches (rows with a non-NULL ``column``, or all rows)."""
    counted = F.count(F.col(column)) if column else F.count(F.lit(1))
    return matches.agg(counted.cast("long").alias(name))


def validate_paging(limit: int | None, offset: int | None) -> tuple[int, int]:
    limit = DEFAULT_LIMIT if limit is None else int(limit)
    offset = 0 if offset is None else int(offset)
    if not 1 <= limit <= MAX_LIMIT:
        raise ValueError(f"limit must be between 1 and {MAX_LIMIT}, got {limit}")
    if offset < 0:
        raise ValueError(f"offset must be 0 or more, got {offset}")
    return limit, offset


# Beyond this many rows before the page, a top-k would keep too many rows per
# task; deeper pages are cut from a range-partitioned, sorted copy instead.
DEEP_OFFSET = 100_000


def page(
    matches: DataFrame,
    order: list[str],
    limit: int | None = None,
    offset: int | None = None,
    count_column: str | None = "id",
    id_column: str = "id",
) -> DataFrame:
    """One page of ``matches`` in ``order`` (NULLs first) with its totals and neighbour offsets.

    The page is a top-k: each task keeps at most ``offset + limit`` rows, so
    no full sort happens. The total is a scalar subquery over all matches.
    Pages past :data:`DEEP_OFFSET` are cut by :func:`deep_page_ids` instead.
    """
    limit, offset = validate_paging(limit, offset)
    keys = [F.col(c).asc_nulls_first() for c in order]
    total = matched_count(matches, count_column).scalar()
    nxt = F.when(F.lit(offset + limit) < total, F.lit(offset + limit))
    prev = F.when(F.lit(offset) > 0, F.lit(max(0, offset - limit)))
    if offset + limit > DEEP_OFFSET:
        ids = F.lit(deep_page_ids(matches, order, limit, offset, id_column)).cast("array<string>")
        base = matches.sparkSession.range(1).select(ids.alias("feature_ids"))
    else:
        rows = matches.orderBy(*keys).offset(offset).limit(limit)
        rows = rows.select(F.struct(*[F.col(c) for c in order], F.col(id_column).alias("_id")).alias("_r"))
        base = rows.agg(F.transform(F.array_sort(F.collect_list("_r")), lambda r: r["_id"]).alias("feature_ids"))
    return base.select(
        total.alias("total_feature_count"),
        F.lit(limit).alias("current_limit"),
        F.lit(offset).alias("current_offset"),
        F.size("feature_ids").alias("nr_of_returned_features"),
        "feature_ids",
        nxt.cast("int").alias("next_offset"),
        prev.cast("int").alias("previous_offset"),
    )


def deep_page_ids(matches: DataFrame, order: list[str], limit: int, offset: int, id_column: str = "id") -> list:
    """Ids at positions ``offset + 1 .. offset + limit`` of ``matches`` in ``order``.

    The matches are range-partitioned and sorted on the order keys and written
    once (equal keys share a partition, so the order is total across
    partitions). Per-partition row counts, a list as long as the number of
    partitions, locate the partitions that hold the page; only those are read
    again and numbered. No task holds more than its own partition.
    """
    from pyspark.sql import Window

    from kavel.session import materialize

    keys = [F.col(c).asc_nulls_first() for c in order]
    n = matches.sparkSession.sparkContext.defaultParallelism * 4
    ranked = materialize(
        matches.select(*order, F.col(id_column).alias("_id"))
        .repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_p", F.spark_partition_id()),
        "deep-page",
    )
    counts = sorted((r["_p"], r["n"]) for r in ranked.groupBy("_p").agg(F.count(F.lit(1)).alias("n")).collect())
    wanted, start, before = [], {}, 0
    for part, n_rows in counts:
        if before + n_rows > offset and before < offset + limit:
            wanted.append(part)
            start[part] = before
        before += n_rows
    if not wanted:
        return []
    first = F.create_map(*[x for p in wanted for x in (F.lit(p), F.lit(start[p]))])
    w = Window.partitionBy("_p").orderBy(*keys)
    picked = (
        ranked.where(F.col("_p").isin(wanted))
        .withColumn("_pos", first[F.col("_p")] + F.row_number().over(w))
        .where((F.col("_pos") > offset) & (F.col("_pos") <= offset + limit))
        .orderBy("_pos")
        .select("_id")
        .collect()
    )
    return [r["_id"] for r in picked]


def result_pages(total: DataFrame, limit: int) -> DataFrame:
    """Every page of a result for a page size: offsets, returned counts and links.

    ``total`` is a one-row frame with ``total_feature_count``. A result with
    no matches still has one (empty) page.
    """
    limit, _ = validate_paging(limit, 0)
    t = F.col("total_feature_count")
    n_pages = F.greatest(F.ceil(t / limit), F.lit(1)).cast("long")
    # Pages are generated in blocks spread over tasks, so a result of billions
    # of rows does not have one task emit every page.
    block = 1_000_000
    n_blocks = F.ceil(n_pages / block).cast("int")
    blocks = total.select(t, n_pages.alias("_n"), F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("_b"))
    blocks = blocks.repartition(F.col("_b"))
    first = F.col("_b") * block
    last = F.least(first + block, F.col("_n")) - 1
    pages = blocks.select(t, F.explode(F.sequence(first.cast("long"), last.cast("long"))).alias("page"))
    off = F.col("page") * limit
    return pages.select(
        F.col("page").cast("int").alias("page"),
        off.cast("int").alias("offset"),
        F.least(F.lit(limit), t - off).cast("int").alias("returned"),
        F.when(off + limit < t, off + limit).cast("int").alias("next_offset"),
        F.when(off > 0, F.greatest(off - limit, F.lit(0))).cast("int").alias("previous_offset"),
    )


def _window_count_sql() -> str:
    from kavel.operators.ingest import CURRENT_UNITS_SQL

    return f"""
SELECT count(*) AS unit_count FROM ({CURRENT_UNITS_SQL})
WHERE x > 250000 AND x < 260000 AND y > 590000 AND y < 600000
"""


# Reference SQL (DuckDB): units strictly inside the layout benchmark's window.
COUNT_UNITS_IN_WINDOW_SQL = _window_count_sql()


def _units_of_requested_buildings_sql() -> str:
    from kavel.operators.ingest import CURRENT_UNITS_SQL

    return f"""
SELECT building_id, id, status, purpose, floor_area FROM ({CURRENT_UNITS_SQL})
WHERE building_id IN (SELECT pandRef FROM api_requests WHERE pandRef IS NOT NULL)
"""


def _select_top_locality_sql() -> str:
    from kavel.operators.ingest import CURRENT_LOCALITIES_SQL

    return f"""
WITH r AS (SELECT DISTINCT request_id, woonplaats FROM api_requests WHERE path = '/collections/panden/items'),
t AS (
  SELECT lower(regexp_replace(woonplaats, '^\\s+|\\s+$', '', 'g')) AS term, count(*) AS n FROM r
  WHERE woonplaats IS NOT NULL GROUP BY term HAVING term <> '' ORDER BY n DESC, term LIMIT 1
)
SELECT id, name, status, doc_date FROM ({CURRENT_LOCALITIES_SQL})
WHERE lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) = (SELECT term FROM t) OR id = (SELECT term FROM t)
"""


# Reference SQL (DuckDB): units of every building filtered on in the request log.
UNITS_OF_BUILDING_SQL = _units_of_requested_buildings_sql()
# Reference SQL (DuckDB): localities named by the most searched term of the log.
SELECT_LOCALITIES_SQL = _select_top_locality_sql()


def _search_sqls() -> dict[str, str]:
    from kavel.operators.ingest import CURRENT_BUILDINGS_SQL, CURRENT_UNITS_SQL

    b = f"({CURRENT_BUILDINGS_SQL})"
    u = f"({CURRENT_UNITS_SQL})"
    return {
        "search": f"SELECT id, status, build_year, doc_date, CAST(NULL AS VARCHAR) AS locality_id, CAST(NULL AS INTEGER) AS postcode FROM {b}",
        "count": f"SELECT count(id) AS total_feature_count FROM {b}",
        "page": f"""
WITH t AS (SELECT count(id) AS total FROM {b}),
p AS (SELECT id FROM {b} ORDER BY id NULLS FIRST LIMIT 50)
SELECT total AS total_feature_count, 50 AS current_limit, 0 AS current_offset,
       (SELECT count(*) FROM p) AS nr_of_returned_features,
       (SELECT list(id ORDER BY id NULLS FIRST) FROM p) AS feature_ids,
       CASE WHEN 50 < total THEN 50 END AS next_offset, CAST(NULL AS INTEGER) AS previous_offset
FROM t
""",
        "unit_page": f"""
WITH t AS (SELECT count(*) AS total FROM {u}),
p AS (SELECT id FROM {u} ORDER BY id NULLS FIRST LIMIT 50)
SELECT total AS total_feature_count, 50 AS current_limit, 0 AS current_offset,
       (SELECT count(*) FROM p) AS nr_of_returned_features,
       (SELECT list(id ORDER BY id NULLS FIRST) FROM p) AS feature_ids,
       CASE WHEN 50 < total THEN 50 END AS next_offset, CAST(NULL AS INTEGER) AS previous_offset
FROM t
""",
        "pages": f"""
WITH t AS (SELECT count(id) AS total FROM {b}),
p AS (SELECT unnest(range(0, greatest(CAST(ceil(total / 50) AS BIGINT), 1))) AS page, total FROM t)
SELECT page, page * 50 AS "offset", least(50, total - page * 50) AS returned,
       CASE WHEN page * 50 + 50 < total THEN page * 50 + 50 END AS next_offset,
       CASE WHEN page > 0 THEN greatest(page * 50 - 50, 0) END AS previous_offset
FROM p
""",
        "within": f"""
SELECT id, building_id, purpose, floor_area, x, y FROM {u}
WHERE x > 250000 AND x < 260000 AND y > 590000 AND y < 600000
""",
    }


_SEARCH_SQL = _search_sqls()
# Reference SQL (DuckDB) of the search jobs with no filter (every current building)
# and default paging (limit 50, offset 0), and of the layout window listing.
BUILDING_SEARCH_SQL = _SEARCH_SQL["search"]
BUILDING_SEARCH_COUNT_SQL = _SEARCH_SQL["count"]
BUILDING_SEARCH_PAGE_SQL = _SEARCH_SQL["page"]
UNIT_LISTING_PAGE_SQL = _SEARCH_SQL["unit_page"]
SEARCH_RESULT_PAGES_SQL = _SEARCH_SQL["pages"]
UNITS_STRICTLY_WITHIN_SQL = _SEARCH_SQL["within"]


def _box_sql() -> str:
    from kavel.operators.ingest import CURRENT_BUILDING_RINGS_SQL

    return f"""
SELECT id, status, build_year, doc_date, struct_pack(xmin, ymin, xmax, ymax) AS bbox
FROM ({CURRENT_BUILDING_RINGS_SQL})
WHERE xmin >= 140000 AND xmax <= 200000 AND ymin >= 430000 AND ymax <= 490000
"""


# Reference SQL (DuckDB): buildings wholly inside the default box (140000, 430000, 200000, 490000).
BUILDINGS_IN_BOX_SQL = _box_sql()


def _flagship_sql() -> str:
    from kavel.operators.ingest import CURRENT_BUILDING_RINGS_SQL, INGEST_LOCALITIES_SQL
    from kavel.operators.zones import _overlap, _ring_meets

    return f"""
WITH r AS (SELECT DISTINCT request_id, woonplaats FROM api_requests WHERE path = '/collections/panden/items'),
t AS (
  SELECT lower(regexp_replace(woonplaats, '^\\s+|\\s+$', '', 'g')) AS term, count(*) AS n FROM r
  WHERE woonplaats IS NOT NULL GROUP BY term HAVING term <> '' ORDER BY n DESC, term LIMIT 1
),
l AS (
  SELECT id, geom[1][1] AS ring, bbox.xmin, bbox.ymin, bbox.xmax, bbox.ymax FROM ({INGEST_LOCALITIES_SQL})
  WHERE geom IS NOT NULL AND (lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) = (SELECT term FROM t) OR id = (SELECT term FROM t))
),
b AS (SELECT * FROM ({CURRENT_BUILDING_RINGS_SQL}) WHERE ring IS NOT NULL),
m AS (SELECT b.id, l.id AS locality_id FROM b JOIN l ON {_overlap('b', 'l')} AND {_ring_meets('b.ring', 'l.ring')}),
p AS (SELECT id, locality_id FROM m ORDER BY id NULLS FIRST, locality_id NULLS FIRST LIMIT 50)
SELECT (SELECT count(id) FROM m) AS total_feature_count, 50 AS current_limit, 0 AS current_offset,
       (SELECT count(*) FROM p) AS nr_of_returned_features,
       (SELECT list(id ORDER BY id NULLS FIRST, locality_id NULLS FIRST) FROM p) AS feature_ids,
       CASE WHEN 50 < (SELECT count(id) FROM m) THEN 50 END AS next_offset, CAST(NULL AS INTEGER) AS previous_offset
"""


# Reference SQL (DuckDB): first page of buildings meeting the most searched locality.
FLAGSHIP_SEARCH_SQL = _flagship_sql()
