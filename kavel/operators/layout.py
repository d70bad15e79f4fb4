"""Spatial layout of feature tables: Hilbert clustering and quadtree tiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kavel.functions import geometry as G
from kavel.schemas import NATIONAL_EXTENT
from kavel.session import materialize

# Rows per Parquet row group target; small groups keep each group's x and y
# range narrow along the curve, so window queries skip most of them.
ROW_GROUP_BYTES = 4 * 1024 * 1024


def hilbert_order(df: DataFrame, x: str = "geom.x", y: str = "geom.y", partitions: int | None = None) -> DataFrame:
    """Rows range-partitioned and sorted along a Hilbert curve over the national extent.

    Range partitioning samples the key and cuts it into balanced ranges, so a
    dense city is spread over several tasks.
    """
    curve = G.hilbert_key(x, y, NATIONAL_EXTENT)
    # Rows without a position get spread negative keys, so even a large share
    # of them is cut into several ranges instead of filling one task.
    spread_key = -1 - F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(1 << 30))
    # sampling and the shuffle both read the keys, which are computed once
    keyed = materialize(df.withColumn("_h", F.coalesce(curve, spread_key)), "hilbert-keys")
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    return keyed.repartitionByRange(n, F.col("_h")).sortWithinPartitions("_h").drop("_h")


def write_clustered(df: DataFrame, path: str, x: str = "geom.x", y: str = "geom.y", partitions: int | None = None) -> None:
    """Write ``df`` as zstd Parquet in Hilbert order with small row groups."""
    (
        hilbert_order(df, x, y, partitions)
        .write.mode("overwrite")
        .option("compression", "zstd")
        .option("parquet.block.size", ROW_GROUP_BYTES)
        .parquet(path)
    )


def _tile_counts(cells: DataFrame, first: int, last: int, max_level: int) -> DataFrame:
    """Points per tile for levels ``first..last``, from finest-level cell indices."""
    keyed = cells.select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("level"), "fx", "fy")
    ix = F.expr(f"shiftright(fx, {max_level} - level)")
    iy = F.expr(f"shiftright(fy, {max_level} - level)")
    return keyed.groupBy("level", ix.alias("ix"), iy.alias("iy")).agg(F.count(F.lit(1)).alias("units"))


# Levels counted in the first pass; deeper levels are counted only under tiles
# that are still too full at this level.
FIRST_PASS_LEVELS = 10


def quadtree_tiles(points: DataFrame, capacity: int = 10000, max_level: int = 20, extent=NATIONAL_EXTENT) -> DataFrame:
    """Final tiles of a point quadtree over ``extent`` holding at most ``capacity`` points.

    A tile with more than ``capacity`` points below ``max_level`` splits at its
    centre; points on a split line go to the larger-x, larger-y side, and
    points on the extent's maximum edges stay in the last tile. Every point is
    keyed once to its finest cell; coarser tiles are prefixes of that index,
    so all levels nest exactly. Levels up to :data:`FIRST_PASS_LEVELS` are
    counted in one aggregation (partial counts before the shuffle); deeper
    levels only for the points of tiles still too full there. A tile is final
    when it is small enough (or at the last level) and its parent, whose count
    is the sum of its children's, had to split.
    """
    from kavel.session import materialize

    xmin, ymin, xmax, ymax = extent
    w, h = xmax - xmin, ymax - ymin
    pts = points.where(
        (F.col("x") >= xmin) & (F.col("x") <= xmax) & (F.col("y") >= ymin) & (F.col("y") <= ymax)
    ).select("x", "y")
    finest = 1 << max_level
    cells = materialize(
        pts.select(
            F.least(F.floor((F.col("x") - xmin) / (w / finest)), F.lit(finest - 1)).cast("long").alias("fx"),
            F.least(F.floor((F.col("y") - ymin) / (h / finest)), F.lit(finest - 1)).cast("long").alias("fy"),
        ),
        "quadtree-cells",
    )
    split_level = min(FIRST_PASS_LEVELS, max_level)
    counts = _tile_counts(cells, 0, split_level, max_level)
    if split_level < max_level:
        full = counts.where((F.col("level") == split_level) & (F.col("units") > capacity)).select("ix", "iy")
        if full.limit(1).count() > 0:
            # At most 4**split_level tiles (about a million), so the list of
            # full tiles has a fixed bound and is broadcast.
            shift = max_level - split_level
            deep = cells.join(
                F.broadcast(full),
                (F.expr(f"shiftright(fx, {shift})") == F.col("ix")) & (F.expr(f"shiftright(fy, {shift})") == F.col("iy")),
                "left_semi",
            )
            counts = counts.unionByName(_tile_counts(deep, split_level + 1, max_level, max_level))
    # A parent's count is the sum of its (up to four) children's counts, so the
    # parent test needs no second pass over the points.
    siblings = Window.partitionBy("level", "pix", "piy")
    joined = (
        counts.withColumn("pix", F.expr("shiftright(ix, 1)"))
        .withColumn("piy", F.expr("shiftright(iy, 1)"))
        .withColumn("parent_units", F.sum("units").over(siblings))
    )
    final = joined.where(
        ((F.col("units") <= capacity) | (F.col("level") == max_level))
        & ((F.col("level") == 0) | (F.col("parent_units") > capacity))
    )
    tw = F.lit(w) / F.expr("shiftleft(1L, level)")
    th = F.lit(h) / F.expr("shiftleft(1L, level)")
    return final.select(
        F.col("level").cast("int").alias("level"),
        (F.lit(xmin) + F.col("ix") * tw).alias("xmin"),
        (F.lit(ymin) + F.col("iy") * th).alias("ymin"),
        (F.lit(xmin) + (F.col("ix") + 1) * tw).alias("xmax"),
        (F.lit(ymin) + (F.col("iy") + 1) * th).alias("ymax"),
        "units",
    )


def _quadtree_sql(capacity: int = 10000, max_level: int = 20) -> str:
    from kavel.operators.ingest import INGEST_UNITS_SQL

    xmin, ymin, xmax, ymax = NATIONAL_EXTENT
    w, h = xmax - xmin, ymax - ymin
    return f"""
WITH p AS (SELECT geom.x AS x, geom.y AS y FROM ({INGEST_UNITS_SQL})
           WHERE geom IS NOT NULL AND geom.x BETWEEN {xmin} AND {xmax} AND geom.y BETWEEN {ymin} AND {ymax}),
lv AS (SELECT unnest(range(0, {max_level + 1})) AS level),
k AS (
  SELECT level,
         CAST(least(floor((x - {xmin}) / ({w} / pow(2, level))), pow(2, level) - 1) AS BIGINT) AS ix,
         CAST(least(floor((y - {ymin}) / ({h} / pow(2, level))), pow(2, level) - 1) AS BIGINT) AS iy
  FROM p, lv
),
c AS (SELECT level, ix, iy, count(*) AS units FROM k GROUP BY ALL),
j AS (SELECT c.*, par.units AS parent_units FROM c LEFT JOIN c par ON par.level = c.level - 1 AND par.ix = c.ix // 2 AND par.iy = c.iy // 2)
SELECT CAST(level AS INTEGER) AS level, {xmin} + ix * ({w} / pow(2, level)) AS xmin, {ymin} + iy * ({h} / pow(2, level)) AS ymin,
       {xmin} + (ix + 1) * ({w} / pow(2, level)) AS xmax, {ymin} + (iy + 1) * ({h} / pow(2, level)) AS ymax, units
FROM j WHERE (units <= {capacity} OR level = {max_level}) AND (level = 0 OR parent_units > {capacity})
"""


# Reference SQL (DuckDB): quadtree tiles of at most 10000 units, by direct division
# at every level and a parent join.
QUADTREE_TILES_SQL = _quadtree_sql()
