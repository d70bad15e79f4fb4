"""Spatial joins as grid equi-joins.

Spark has no spatial join strategy; a theta join on envelopes would be a
nested loop over every pair. Instead both sides are keyed by the grid cells
their envelopes cover and joined on the cell, which Spark runs as an ordinary
hash or sort-merge equi-join. A pair is kept only in the one cell that holds
the lower-left corner of the two envelopes' overlap (the reference-point rule),
so no pair is produced twice and no ``distinct`` is needed. Surviving
candidates then face the exact predicate.

The right side of a join is usually the small one (zones, selected
localities). It is broadcast only after a bounded probe has shown that its rows,
vertices and grid cells fit; otherwise the join shuffles and adaptive query
execution splits skewed cells or keys.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kavel.functions import geometry as G
from kavel.session import materialize

# Grid cell edge in metres for zone joins (localities, postcode areas).
ZONE_CELL = 2000.0
# Grid cell edge in metres for footprint-to-footprint joins.
FOOTPRINT_CELL = 64.0

# Rows of one key that a task of a spread join gets.
HOT = 20_000

# Counting in boxes: a grid's cell covers 8 x 8 cells of the next finer one, and
# cells with this many different envelopes are not split further.
GRID_BITS = 3
FINER_GRIDS = 2
FEW = 64


@dataclass(frozen=True)
class BroadcastLimits:
    """Upper bounds under which a side of a spatial join is broadcast."""

    rows: int = 100_000
    vertices: int = 4_000_000
    cells: int = 4_000_000


LIMITS = BroadcastLimits()


def _cell_range(lo: Column, hi: Column, size: float) -> Column:
    return F.sequence(F.floor(lo / size).cast("long"), F.floor(hi / size).cast("long"))


def with_cells(df: DataFrame, box: str, size: float) -> DataFrame:
    """One row per grid cell covered by the envelope in column ``box``.

    An empty envelope (minimum above maximum) covers no cell.
    """
    b = F.col(box)
    df = df.where((b["xmin"] <= b["xmax"]) & (b["ymin"] <= b["ymax"]))
    return df.withColumn("_cx", F.explode(_cell_range(b["xmin"], b["xmax"], size))).withColumn(
        "_cy", F.explode(_cell_range(b["ymin"], b["ymax"], size))
    )


def _vertex_count(geom: Column) -> Column:
    return F.coalesce(F.size(F.flatten(F.flatten(geom))), F.lit(1))


def _point_or_area_vertices(df: DataFrame, geom: str | None) -> Column:
    if geom is None or geom not in df.columns:
        return F.lit(1)
    dtype = df.schema[geom].dataType.simpleString()
    if dtype.startswith("array"):
        return _vertex_count(F.col(geom))
    return F.lit(1)


def fits_broadcast(df: DataFrame, geom: str, box: str, cell: float, limits: BroadcastLimits = LIMITS) -> bool:
    """Bounded probe: does this side stay under the broadcast limits?

    Reads at most ``limits.rows + 1`` rows, so a large side is recognised
    without scanning it.
    """
    b = F.col(box)
    cells = (F.floor(b["xmax"] / cell) - F.floor(b["xmin"] / cell) + 1) * (
        F.floor(b["ymax"] / cell) - F.floor(b["ymin"] / cell) + 1
    )
    probe = df.limit(limits.rows + 1).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(_point_or_area_vertices(df, geom)), F.lit(0)).alias("vertices"),
        F.coalesce(F.sum(cells), F.lit(0)).alias("cells"),
    ).first()
    return probe["rows"] <= limits.rows and probe["vertices"] <= limits.vertices and probe["cells"] <= limits.cells


def _owned_by_cell(a: str, b: str, cell: float) -> Column:
    """Envelopes overlap and this cell holds the lower-left corner of their overlap."""
    return F.expr(
        f"{G.boxes_overlap_sql(a, b)}"
        f" AND floor(greatest({a}.xmin, {b}.xmin) / {cell}) = _cx"
        f" AND floor(greatest({a}.ymin, {b}.ymin) / {cell}) = _cy"
    )


def spatial_join(
    left: DataFrame,
    right: DataFrame,
    predicate: Callable[[], Column],
    left_box: str = "bbox",
    right_box: str = "r_bbox",
    right_geom: str = "r_geom",
    cell: float = ZONE_CELL,
    broadcast_right: bool | None = None,
) -> DataFrame:
    """Inner join of every left row with every right row for which ``predicate`` holds.

    Column names of the two sides must differ. Rows whose envelope is NULL
    join nothing. Repeated rows on either side repeat the pair.
    ``predicate`` is evaluated only on candidates whose envelopes overlap.
    """
    rk = "_rk"
    # The right side is read by two branches that meet again on the row number, so
    # it is written once: numbers given during a shuffle differ from run to run.
    right = materialize(right.withColumn(rk, F.monotonically_increasing_id()), "join-side")
    if broadcast_right is None:
        broadcast_right = fits_broadcast(right, right_geom, right_box, cell)

    right_cells = with_cells(right.where(F.col(right_box).isNotNull()).select(rk, right_box), right_box, cell)
    right_rest = right.drop(right_box)
    if broadcast_right:
        right_cells = F.broadcast(right_cells)
        right_rest = F.broadcast(right_rest)

    left_cells = with_cells(left.where(F.col(left_box).isNotNull()), left_box, cell)
    candidates = left_cells.join(right_cells, ["_cx", "_cy"]).where(_owned_by_cell(left_box, right_box, cell)).drop("_cx", "_cy")
    return candidates.join(right_rest, rk).where(predicate()).drop(rk)


def join_spread(left: DataFrame, right: DataFrame, keys: list[str], share: int = HOT) -> DataFrame:
    """Inner join on ``keys`` in which no task gets much over ``share`` rows of one key of ``left``.

    The rows of a frequent key are dealt over several parts, and its rows of ``right``
    are repeated for each. ``left`` is read twice.
    """
    parts = F.ceil(F.col("_rows") / share).cast("long").alias("_parts")
    hot = F.broadcast(left.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > share).select(*keys, parts))
    number = F.coalesce("_parts", F.lit(1).cast("long"))
    dealt = left.join(hot, keys, "left").withColumn("_part", F.pmod(F.xxhash64(*left.columns), number)).drop("_parts")
    repeated = right.join(hot, keys, "left").withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), number - 1))).drop("_parts")
    return dealt.join(repeated, [*keys, "_part"]).drop("_part")


def count_inside(boxes: DataFrame, rows: DataFrame, by: tuple[str, ...] = (), cell: float = 5000.0) -> DataFrame:
    """``key, n``: how many ``rows(bbox, *by)`` lie wholly inside each of ``boxes(key, box, *by)``.

    A row counts for a box if both agree in the columns ``by``; a key with several
    boxes gets their sum. Rows are summed per cell of three grids, each 8 times finer
    than the last. A cell wholly inside a box contributes its sum. One on the box's edge
    is looked up in the next finer grid, or row by row once it holds few rows, so a box
    meets neither the rows in its interior nor all those of a full cell on its edge.
    Boxes are clamped to the cells that hold rows, however large they are.
    """
    at = [*by, "_cx", "_cy"]
    up = lambda steps: [F.shiftright(c, GRID_BITS * steps).alias(c) for c in ("_cx", "_cy")]
    low = lambda axis: F.floor(F.col(f"bbox.{axis}min") / (cell / (1 << GRID_BITS * FINER_GRIDS))).cast("long")
    # equal envelopes are one row with their number
    placed = rows.where(F.col("bbox").isNotNull()).groupBy(*by, "bbox").agg(F.count(F.lit(1)).alias("_n"))
    placed = materialize(placed.select(*by, "bbox", "_n", low("x").alias("_cx"), low("y").alias("_cy")), "count-rows")
    ends_of = lambda box: F.struct(*[f(f"{box}.{c}").alias(c) for f, c in ((F.min, "xmin"), (F.min, "ymin"), (F.max, "xmax"), (F.max, "ymax"))])
    sums = placed.groupBy(*at).agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_rows"), ends_of("bbox").alias("_extent"))
    grids = [materialize(sums, "count-cells")]
    for _ in range(FINER_GRIDS):
        coarser = grids[0].select(*by, *up(1), "_n", "_rows", "_extent").groupBy(*at)
        grids.insert(0, materialize(coarser.agg(F.sum("_n").alias("_n"), F.sum("_rows").alias("_rows"), ends_of("_extent").alias("_extent")), "count-cells"))
    ends = grids[0].agg(*[f(c).alias(f"{f.__name__}{c}") for c in ("_cx", "_cy") for f in (F.min, F.max)]).first()
    if ends["min_cx"] is None:
        return boxes.select("key", F.lit(0).cast("long").alias("n")).limit(0)

    def span(axis: str) -> Column:
        first = F.greatest(F.floor(F.col(f"box.{axis}min") / cell), F.lit(ends[f"min_c{axis}"])).cast("long")
        last = F.least(F.floor(F.col(f"box.{axis}max") / cell), F.lit(ends[f"max_c{axis}"])).cast("long")
        return F.when(first <= last, F.sequence(first, last))

    boxes = materialize(boxes.where(F.col("box").isNotNull()).withColumn("_box", F.monotonically_increasing_id()), "count-boxes")
    met = boxes.select("_box", "box", *by).withColumn("_cx", F.explode(span("x"))).withColumn("_cy", F.explode(span("y"))).join(grids[0], at)
    counted = []
    for finer in range(FINER_GRIDS, -1, -1):
        met = met.where(F.expr(G.boxes_overlap_sql("_extent", "box"))).withColumn("_whole", F.expr(G.box_within_sql("_extent", "box")))
        met = materialize(met.drop("_extent"), "count-met")
        counted.append(met.where("_whole").select("_box", "_n"))
        edge = met.where("NOT _whole")
        full = F.col("_rows") > (FEW if finer else math.inf)
        single = join_spread(edge.where(~full).select("_box", "box", *at), placed.select(*by, *up(finer), "bbox", "_n"), at)
        counted.append(single.where(F.expr(G.box_within_sql("bbox", "box"))).select("_box", "_n"))
        if finer:
            below = grids[-finer].select(*by, *up(1), F.col("_cx").alias("_fx"), F.col("_cy").alias("_fy"), "_n", "_rows", "_extent")
            met = join_spread(edge.where(full).select("_box", "box", *at), below, at).drop("_cx", "_cy").withColumnsRenamed({"_fx": "_cx", "_fy": "_cy"})
    total = reduce(DataFrame.unionByName, counted).groupBy("_box").agg(F.sum("_n").alias("_n"))
    return boxes.select("key", "_box").join(total, "_box").groupBy("key").agg(F.sum("_n").alias("n"))


def self_pairs(
    df: DataFrame,
    key: str,
    predicate: Callable[[], Column],
    geom: str = "geom",
    box: str = "bbox",
    cell: float = FOOTPRINT_CELL,
) -> DataFrame:
    """Pairs of rows of one table with ``a_key < b_key`` for which ``predicate`` holds.

    Columns of the first row are prefixed ``a_`` and of the second ``b_``.
    """
    a = df.select(*[F.col(c).alias(f"a_{c}") for c in df.columns])
    b = df.select(*[F.col(c).alias(f"b_{c}") for c in df.columns])
    a_cells = with_cells(a.where(F.col(f"a_{box}").isNotNull() & F.col(f"a_{key}").isNotNull()), f"a_{box}", cell)
    b_cells = with_cells(b.where(F.col(f"b_{box}").isNotNull() & F.col(f"b_{key}").isNotNull()), f"b_{box}", cell)
    return (
        a_cells.join(b_cells, ["_cx", "_cy"])
        .where((F.col(f"a_{key}") < F.col(f"b_{key}")) & _owned_by_cell(f"a_{box}", f"b_{box}", cell))
        .drop("_cx", "_cy")
        .where(predicate())
    )


def prefixed(df: DataFrame, prefix: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rename every column to ``prefix + name`` (except those in ``keep``)."""
    return df.select(*[F.col(c) if c in keep else F.col(c).alias(prefix + c) for c in df.columns])
