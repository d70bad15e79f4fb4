"""Zone relations: buildings and units against localities and postcode areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kavel.functions import geometry as G
from kavel.operators import spatial


def _zones(df: DataFrame, key: str, out_key: str, extra: dict[str, str] | None = None) -> DataFrame:
    cols = [F.col(key).alias(out_key)] + [F.col(c).alias(a) for c, a in (extra or {}).items()]
    return df.where(F.col("geom").isNotNull()).select(*cols, F.col("geom").alias("r_geom"), F.col("bbox").alias("r_bbox"))


def _intersects():
    return G.areas_intersect("geom", "bbox", "r_geom", "r_bbox")


def _contains_point():
    return G.area_contains_point("r_geom", "geom")


def building_locality_pairs(buildings: DataFrame, localities: DataFrame) -> DataFrame:
    """Every (building row, locality row) whose closed shapes intersect.

    Touching counts; envelope overlap alone does not. Repeated rows on either
    side repeat the pair.
    """
    zones = _zones(localities, "id", "locality_id", {"name": "locality_name"})
    left = buildings.where(F.col("geom").isNotNull()).select(F.col("id").alias("building_id"), "geom", "bbox")
    pairs = spatial.spatial_join(left, zones, _intersects)
    return pairs.select("building_id", "locality_id", "locality_name")


def building_postcode_pairs(buildings: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Every (building row, postcode area row) whose closed shapes intersect (holes are outside)."""
    zones = _zones(postcodes, "postcode", "postcode")
    left = buildings.where(F.col("geom").isNotNull()).select(F.col("id").alias("building_id"), "geom", "bbox")
    return spatial.spatial_join(left, zones, _intersects).select("building_id", "postcode")


def units_in_zones(units: DataFrame, zones: DataFrame, key: str, out_key: str) -> DataFrame:
    """Unit rows paired with every zone row whose area holds the point, boundary included."""
    z = _zones(zones, key, out_key)
    left = units.where(F.col("geom").isNotNull())
    return spatial.spatial_join(left, z, _contains_point).drop("r_geom")


def units_in_localities(units: DataFrame, localities: DataFrame) -> DataFrame:
    """Unit rows with every distinct locality id whose area holds the point, boundary included."""
    tagged = units.withColumn("_u", F.monotonically_increasing_id())
    once = units_in_zones(tagged, localities, "id", "locality_id").dropDuplicates(["_u", "locality_id"])
    return once.select(F.col("id").alias("unit_id"), "locality_id", "purpose", "floor_area")


def buildings_per_locality(pairs: DataFrame, localities: DataFrame) -> DataFrame:
    """Pairs and distinct buildings per locality id, zero for localities without buildings."""
    counts = pairs.groupBy("locality_id").agg(
        F.count(F.lit(1)).alias("pairs"), F.countDistinct("building_id").alias("distinct_buildings")
    )
    names = (
        localities.where(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("locality_id"))
        .agg(F.min("name").alias("name"))
    )
    out = names.join(counts, "locality_id", "left")
    return out.select(
        "locality_id",
        "name",
        F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"),
        F.coalesce("distinct_buildings", F.lit(0)).cast("long").alias("distinct_buildings"),
    )


def units_per_postcode(units: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Units and their total floor area inside each postcode area (boundary included).

    A unit row counts once per postcode even when the postcode has two rows.
    """
    areas = postcodes.where(F.col("geom").isNotNull())
    tagged = units.where(F.col("geom").isNotNull()).withColumn("_u", F.monotonically_increasing_id())
    inside = units_in_zones(tagged, areas, "postcode", "pc").select("_u", "pc", "floor_area").dropDuplicates(["_u", "pc"])
    agg = inside.groupBy("pc").agg(F.count(F.lit(1)).alias("units"), F.sum("floor_area").alias("floor_area_total"))
    keys = areas.select(F.col("postcode").alias("pc")).distinct()
    out = keys.join(agg, "pc", "left")
    return out.select(
        F.col("pc").alias("postcode"),
        F.coalesce("units", F.lit(0)).cast("long").alias("units"),
        F.col("floor_area_total").cast("long").alias("floor_area_total"),
    )


def building_locality_assignment(buildings: DataFrame, localities: DataFrame) -> DataFrame:
    """Each distinct building id to one locality: the smallest id of the localities
    whose area holds the centre of the building's envelope (boundary included).

    The building row used is the one with the latest doc_date (NULLs last),
    then the smallest envelope xmin.
    """
    pick = F.struct(
        F.col("doc_date").isNotNull(), F.col("doc_date"), -F.col("bbox.xmin")
    )
    chosen = (
        buildings.where(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("building_id"))
        .agg(F.max_by("bbox", pick).alias("bbox"))
    )
    centres = chosen.select("building_id", G.bbox_centre("bbox").alias("geom")).withColumn(
        "bbox", G.point_bbox("geom")
    )
    z = _zones(localities, "id", "locality_id")
    hits = spatial.spatial_join(centres.where(F.col("geom.x").isNotNull()), z, _contains_point)
    best = hits.groupBy("building_id").agg(F.min("locality_id").alias("locality_id"))
    return chosen.select("building_id").join(best, "building_id", "left")


def buildings_straddling_localities(pairs: DataFrame) -> DataFrame:
    """Buildings that intersect at least two distinct localities, with those locality ids."""
    distinct = pairs.where(F.col("building_id").isNotNull() & F.col("locality_id").isNotNull()).select(
        "building_id", "locality_id"
    ).distinct()
    return (
        distinct.groupBy("building_id")
        .agg(F.sort_array(F.collect_list("locality_id")).alias("localities"))
        .where(F.size("localities") >= 2)
    )


LOCALITY_CELL = 5000.0


def locality_adjacency(localities: DataFrame, cell: float = LOCALITY_CELL) -> DataFrame:
    """Unordered pairs of locality ids whose areas touch or overlap; ``overlaps``
    tells whether they share interior points."""
    locs = localities.where(F.col("geom").isNotNull() & F.col("id").isNotNull()).select("id", "geom", "bbox")
    pairs = spatial.self_pairs(
        locs,
        "id",
        lambda: G.areas_intersect("a_geom", "a_bbox", "b_geom", "b_bbox"),
        cell=cell,
    )
    flagged = pairs.select(
        F.col("a_id").alias("locality_a"),
        F.col("b_id").alias("locality_b"),
        G.areas_share_interior("a_geom", "a_bbox", "b_geom", "b_bbox").alias("_o"),
    )
    return flagged.groupBy("locality_a", "locality_b").agg(F.bool_or("_o").alias("overlaps"))


def postcode_locality_overlap(postcodes: DataFrame, localities: DataFrame) -> DataFrame:
    """Distinct (postcode, locality id) whose areas intersect (touching counts)."""
    left = postcodes.where(F.col("geom").isNotNull()).select("postcode", "geom", "bbox")
    z = _zones(localities, "id", "locality_id")
    return spatial.spatial_join(left, z, _intersects).select("postcode", "locality_id").distinct()


def overlapping_buildings(buildings: DataFrame, cell: float = spatial.FOOTPRINT_CELL, apart: str | None = None) -> DataFrame:
    """Unordered pairs of distinct building ids whose footprints intersect, touching included.

    With ``apart``, only pairs of buildings that differ in this column are looked at.
    """
    extra = [apart] if apart else []
    b = buildings.where(F.col("geom").isNotNull() & F.col("id").isNotNull()).select("id", "geom", "bbox", *extra)

    def meet():
        exact = G.areas_intersect("a_geom", "a_bbox", "b_geom", "b_bbox")
        return (F.col(f"a_{apart}") != F.col(f"b_{apart}")) & exact if apart else exact

    pairs = spatial.self_pairs(b, "id", meet, cell=cell)
    return pairs.select(F.col("a_id").alias("building_a"), F.col("b_id").alias("building_b")).distinct()


#: Metres between the points at which buildings are compared, and the longest side that is searched for them.
SHARED_POINT_STEP = 10.0
SHARED_POINT_SIDE = 500.0


def buildings_sharing_points(buildings: DataFrame) -> DataFrame:
    """Some of the pairs of :func:`overlapping_buildings`: those that share a vertex or a point of a fine grid.

    Of all buildings at a point, each is paired with the smallest id only. So the pairs
    grow with the buildings, however densely these overlap, and still connect them.
    """
    b = buildings.where(F.col("geom").isNotNull() & F.col("id").isNotNull()).select("id", "geom", "bbox")
    corners = b.select("id", F.explode(F.array_distinct(F.flatten(F.flatten("geom")))).alias("p")).select("id", "p.x", "p.y")
    steps = lambda c: F.explode(F.expr(f"sequence(CAST(ceil(bbox.{c}min / {SHARED_POINT_STEP}) AS LONG), CAST(ceil(bbox.{c}max / {SHARED_POINT_STEP}) AS LONG))"))
    small = F.expr(f"bbox.xmax - bbox.xmin BETWEEN 0 AND {SHARED_POINT_SIDE} AND bbox.ymax - bbox.ymin BETWEEN 0 AND {SHARED_POINT_SIDE}")
    grid = b.where(small).withColumn("x", steps("x")).withColumn("y", steps("y"))
    grid = grid.withColumns({c: F.col(c) * SHARED_POINT_STEP for c in ("x", "y")}).where(F.expr(G.odd_crossings_sql("geom", G.point_sql("x", "y"))))
    first = F.min("id").over(Window.partitionBy("x", "y"))
    met = corners.unionByName(grid.select("id", "x", "y")).withColumn("building_a", first)
    return met.where(F.col("building_a") != F.col("id")).select("building_a", F.col("id").alias("building_b")).distinct()


def units_outside_footprint(units: DataFrame, buildings: DataFrame) -> DataFrame:
    """Units whose point lies outside every footprint of the building they reference.

    Units whose building has no footprint at all are not reported here.
    """
    u = units.where(F.col("geom").isNotNull() & F.col("building_id").isNotNull()).select(
        F.col("id").alias("unit_id"), "building_id", F.col("geom").alias("p")
    )
    fp = buildings.where(F.col("geom").isNotNull()).select(F.col("id").alias("building_id"), F.col("geom").alias("fp"))
    tested = u.join(fp, "building_id").select("unit_id", "building_id", G.area_contains_point("fp", "p").alias("_in"))
    return tested.groupBy("unit_id", "building_id").agg(F.bool_or("_in").alias("_any")).where(~F.col("_any")).drop("_any")


# Reference SQL (DuckDB) over the landing tables: the same closed-shape rules
# (edges meet, or a vertex lies inside by the even-odd rule) written as list
# lambdas over rings, joined on envelope overlap by DuckDB.


def _o(a: str, b: str, c: str) -> str:
    return f"(({b}.x - {a}.x) * ({c}.y - {a}.y) - ({b}.y - {a}.y) * ({c}.x - {a}.x))"


def _span(a: str, b: str, c: str) -> str:
    return f"(least({a}.x, {b}.x) <= {c}.x AND {c}.x <= greatest({a}.x, {b}.x) AND least({a}.y, {b}.y) <= {c}.y AND {c}.y <= greatest({a}.y, {b}.y))"


def _seg(a: str, b: str, c: str, d: str) -> str:
    d1, d2, d3, d4 = (f"sign({_o(*t)})" for t in ((c, d, a), (c, d, b), (a, b, c), (a, b, d)))
    return (
        f"(({d1} * {d2} < 0 AND {d3} * {d4} < 0) OR ({d1} = 0 AND {_span(c, d, a)}) OR ({d2} = 0 AND {_span(c, d, b)})"
        f" OR ({d3} = 0 AND {_span(a, b, c)}) OR ({d4} = 0 AND {_span(a, b, d)}))"
    )


def _odd(r: str, p: str) -> str:
    a, b = f"{r}[i]", f"{r}[i + 1]"
    return f"(len(list_filter(range(1, len({r})), lambda i: (({a}.y > {p}.y) != ({b}.y > {p}.y)) AND (({_o(a, b, p)} > 0) = ({b}.y > {a}.y)))) % 2 = 1)"


def _on_edge(r: str, p: str) -> str:
    a, b = f"{r}[i]", f"{r}[i + 1]"
    return f"(len(list_filter(range(1, len({r})), lambda i: {_o(a, b, p)} = 0 AND {_span(a, b, p)})) > 0)"


def _ring_meets(r1: str, r2: str) -> str:
    edges = (
        f"len(list_filter(range(1, len({r1})), lambda i: len(list_filter(range(1, len({r2})), "
        f"lambda j: {_seg(f'{r1}[i]', f'{r1}[i + 1]', f'{r2}[j]', f'{r2}[j + 1]')})) > 0)) > 0"
    )
    return f"({edges} OR {_odd(r2, f'{r1}[1]')} OR {_odd(r1, f'{r2}[1]')})"


def _overlap(a: str, b: str) -> str:
    """Closed envelope overlap of two rows (or struct columns) with xmin, ymin, xmax, ymax."""
    return f"({a}.xmin <= {b}.xmax AND {b}.xmin <= {a}.xmax AND {a}.ymin <= {b}.ymax AND {b}.ymin <= {a}.ymax)"


def _zone_sqls() -> dict[str, str]:
    from kavel.operators.ingest import (
        CURRENT_BUILDING_RINGS_SQL,
        CURRENT_UNITS_SQL,
        _duck_current,
        _duck_date,
        _duck_field,
        _duck_ring,
    )

    locs = f"""
SELECT id, name, ring, list_min(list_transform(ring, lambda p: p.x)) AS xmin, list_min(list_transform(ring, lambda p: p.y)) AS ymin,
       list_max(list_transform(ring, lambda p: p.x)) AS xmax, list_max(list_transform(ring, lambda p: p.y)) AS ymax
FROM (SELECT {_duck_field('Objecten:identificatie')} AS id, {_duck_field('Objecten:naam')} AS name,
             {_duck_date(_duck_field('Objecten:documentdatum'))} AS doc_date,
             {_duck_ring(_duck_field('gml:posList'), 2)} AS ring
      FROM woonplaats_xml WHERE {_duck_current('Objecten:Woonplaats')}) WHERE ring IS NOT NULL
"""
    pairs = f"""
WITH b AS (SELECT * FROM ({CURRENT_BUILDING_RINGS_SQL}) WHERE ring IS NOT NULL), l AS ({locs})
SELECT b.id AS building_id, l.id AS locality_id, l.name AS locality_name, b.build_year
FROM b JOIN l ON {_overlap('b', 'l')} AND {_ring_meets('b.ring', 'l.ring')}
"""
    units = f"SELECT *, struct_pack(x, y) AS p FROM ({CURRENT_UNITS_SQL}) WHERE x IS NOT NULL"
    return {
        "pairs": f"SELECT building_id, locality_id, locality_name FROM ({pairs})",
        "per_locality": f"""
WITH p AS ({pairs}), l AS (SELECT id, min(name) AS name FROM ({locs.replace('WHERE ring IS NOT NULL', '')}) WHERE id IS NOT NULL GROUP BY id)
SELECT l.id AS locality_id, l.name, count(p.building_id) + count(*) FILTER (WHERE p.building_id IS NULL AND p.locality_id IS NOT NULL) AS pairs,
       count(DISTINCT p.building_id) AS distinct_buildings
FROM l LEFT JOIN p ON p.locality_id = l.id GROUP BY l.id, l.name
""",
        "straddling": f"""
SELECT building_id, list_sort(list(DISTINCT locality_id)) AS localities FROM ({pairs})
WHERE building_id IS NOT NULL GROUP BY building_id HAVING count(DISTINCT locality_id) >= 2
""",
        "age": f"""
SELECT locality_id, CAST(floor(build_year / 10) * 10 AS INTEGER) AS decade, count(DISTINCT building_id) AS buildings
FROM ({pairs}) GROUP BY ALL
""",
        "overlapping": f"""
WITH b AS (SELECT * FROM ({CURRENT_BUILDING_RINGS_SQL}) WHERE ring IS NOT NULL AND id IS NOT NULL)
SELECT DISTINCT a.id AS building_a, c.id AS building_b FROM b a JOIN b c
  ON a.id < c.id AND {_overlap('a', 'c')} AND {_ring_meets('a.ring', 'c.ring')}
""",
        "outside": f"""
WITH u AS ({units} AND building_id IS NOT NULL), b AS (SELECT * FROM ({CURRENT_BUILDING_RINGS_SQL}) WHERE ring IS NOT NULL)
SELECT u.id AS unit_id, u.building_id FROM u JOIN b ON b.id = u.building_id
GROUP BY u.id, u.building_id HAVING NOT bool_or({_odd('b.ring', 'u.p')} OR {_on_edge('b.ring', 'u.p')})
""",
        "mix": f"""
WITH u AS (SELECT row_number() OVER () AS k, * FROM ({units})), l AS ({locs}),
hit AS (
  SELECT DISTINCT u.k, l.id AS locality_id, u.purpose, u.floor_area FROM u JOIN l
    ON l.xmin <= u.x AND u.x <= l.xmax AND l.ymin <= u.y AND u.y <= l.ymax AND ({_odd('l.ring', 'u.p')} OR {_on_edge('l.ring', 'u.p')})
)
SELECT locality_id, purpose, count(*) AS units, sum(floor_area) AS floor_area_total FROM hit GROUP BY ALL
""",
    }


_ZONE_SQL = _zone_sqls()
BUILDING_LOCALITY_PAIRS_SQL = _ZONE_SQL["pairs"]
BUILDINGS_PER_LOCALITY_SQL = _ZONE_SQL["per_locality"]
BUILDINGS_STRADDLING_LOCALITIES_SQL = _ZONE_SQL["straddling"]
LOCALITY_BUILDING_AGE_SQL = _ZONE_SQL["age"]
OVERLAPPING_BUILDINGS_SQL = _ZONE_SQL["overlapping"]
UNITS_OUTSIDE_FOOTPRINT_SQL = _ZONE_SQL["outside"]
LOCALITY_PURPOSE_MIX_SQL = _ZONE_SQL["mix"]


def _assignment_sql() -> str:
    from kavel.operators.ingest import CURRENT_BUILDING_RINGS_SQL, INGEST_LOCALITIES_SQL

    return f"""
WITH b AS (
  SELECT id AS building_id,
         arg_max(struct_pack(xmin, ymin, xmax, ymax, has := ring IS NOT NULL),
                 (doc_date IS NOT NULL, coalesce(doc_date, DATE '0001-01-01'), -coalesce(xmin, 1e300))) AS box
  FROM ({CURRENT_BUILDING_RINGS_SQL}) WHERE id IS NOT NULL GROUP BY id
), c AS (
  SELECT building_id, CASE WHEN box.has THEN struct_pack(x := (box.xmin + box.xmax) / 2, y := (box.ymin + box.ymax) / 2) END AS p FROM b
), l AS (SELECT id, geom[1][1] AS ring, bbox FROM ({INGEST_LOCALITIES_SQL}) WHERE geom IS NOT NULL)
SELECT c.building_id, min(l.id) AS locality_id
FROM c LEFT JOIN l ON c.p IS NOT NULL AND l.bbox.xmin <= c.p.x AND c.p.x <= l.bbox.xmax AND l.bbox.ymin <= c.p.y AND c.p.y <= l.bbox.ymax
  AND ({_odd('l.ring', 'c.p')} OR {_on_edge('l.ring', 'c.p')})
GROUP BY c.building_id
"""


# Reference SQL (DuckDB): each building to the smallest locality id holding its envelope centre.
BUILDING_LOCALITY_ASSIGNMENT_SQL = _assignment_sql()


def _cross(a: str, b: str, c: str, d: str) -> str:
    d1, d2, d3, d4 = (f"sign({_o(*t)})" for t in ((c, d, a), (c, d, b), (a, b, c), (a, b, d)))
    return f"({d1} * {d2} < 0 AND {d3} * {d4} < 0)"


def _strictly_inside(r: str, p: str) -> str:
    return f"(NOT {_on_edge(r, p)} AND {_odd(r, p)})"


def _adjacency_sql() -> str:
    from kavel.operators.ingest import INGEST_LOCALITIES_SQL

    def probes(r: str) -> str:
        mids = f"list_transform(range(1, len({r})), lambda i: struct_pack(x := ({r}[i].x + {r}[i + 1].x) / 2, y := ({r}[i].y + {r}[i + 1].y) / 2))"
        return f"list_concat({r}, {mids})"

    crossing = (
        "len(list_filter(range(1, len(a.ring)), lambda i: len(list_filter(range(1, len(b.ring)), "
        f"lambda j: {_cross('a.ring[i]', 'a.ring[i + 1]', 'b.ring[j]', 'b.ring[j + 1]')})) > 0)) > 0"
    )
    a_in_b = f"len(list_filter({probes('a.ring')}, lambda q: {_strictly_inside('b.ring', 'q')})) > 0"
    b_in_a = f"len(list_filter({probes('b.ring')}, lambda q: {_strictly_inside('a.ring', 'q')})) > 0"
    return f"""
WITH l AS (SELECT id, geom[1][1] AS ring, bbox FROM ({INGEST_LOCALITIES_SQL}) WHERE geom IS NOT NULL AND id IS NOT NULL)
SELECT a.id AS locality_a, b.id AS locality_b, bool_or({crossing} OR {a_in_b} OR {b_in_a}) AS overlaps
FROM l a JOIN l b ON a.id < b.id AND {_overlap('a.bbox', 'b.bbox')} AND {_ring_meets('a.ring', 'b.ring')}
GROUP BY a.id, b.id
"""


def _blocks_sql() -> str:
    from kavel.operators.ingest import CURRENT_BUILDING_RINGS_SQL

    return f"""
WITH RECURSIVE e AS ({OVERLAPPING_BUILDINGS_SQL}),
n AS (SELECT DISTINCT id FROM ({CURRENT_BUILDING_RINGS_SQL}) WHERE id IS NOT NULL AND ring IS NOT NULL),
u AS (SELECT building_a AS s, building_b AS t FROM e UNION SELECT building_b, building_a FROM e),
reach(node, other) AS (
  SELECT id, id FROM n
  UNION
  SELECT reach.node, u.t FROM reach JOIN u ON u.s = reach.other
),
comp AS (SELECT node, min(other) AS block_id FROM reach GROUP BY node)
SELECT node AS building_id, block_id, count(*) OVER (PARTITION BY block_id) AS block_size FROM comp
"""


# Reference SQL (DuckDB): touching or overlapping localities, and whether they share interior.
LOCALITY_ADJACENCY_SQL = _adjacency_sql()
# Reference SQL (DuckDB): blocks of touching footprints by recursive reachability.
BUILDING_BLOCKS_SQL = _blocks_sql()
