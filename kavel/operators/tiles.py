"""Map tiles: every building in the tiles of the web map that its envelope covers.

Tiles count from the upper left corner of the map's own grid, and halve in size at
every further zoom level. Buildings are rendered once, then sent to their tiles. A
tile's document is put together from parts of at most ``PART`` buildings on average,
so that a crowded tile is not the work of a single task until its last step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kavel.operators.geojson import building_features
from kavel.session import materialize

#: Upper left corner of the tile grid, and the edge of a tile at zoom level 12, in metres.
ORIGIN = (-285401.92, 903401.92)
EDGE_12 = 215.04

PART = 1000


def building_tiles(buildings: DataFrame, zoom: int = 12) -> DataFrame:
    """``tile_x, tile_y, buildings, document`` of every tile that holds a building.

    The document is a GeoJSON FeatureCollection of whole buildings on the national grid.
    Buildings without a geometry are in no tile; repeated rows are repeated there.
    """
    edge = EDGE_12 * 2.0 ** (12 - zoom)
    column = lambda x: f"cast(floor(({x} - {ORIGIN[0]}D) / {edge!r}D) AS bigint)"
    row = lambda y: f"cast(floor(({ORIGIN[1]}D - {y}) / {edge!r}D) AS bigint)"
    placed = (
        building_features(buildings.where("geom IS NOT NULL"), "bbox")
        .withColumn("tile_x", F.explode(F.expr(f"sequence({column('bbox.xmin')}, {column('bbox.xmax')})")))
        .withColumn("tile_y", F.explode(F.expr(f"sequence({row('bbox.ymax')}, {row('bbox.ymin')})")))
        .select("tile_x", "tile_y", "feature")
    )
    placed = materialize(placed, "tile-features")
    crowded = placed.groupBy("tile_x", "tile_y").count().where(F.col("count") > PART)
    parts = crowded.select("tile_x", "tile_y", F.ceil(F.col("count") / PART).alias("parts"))
    dealt = placed.join(parts, ["tile_x", "tile_y"], "left")
    part = F.coalesce(F.floor(F.rand(3) * F.col("parts")), F.lit(0))
    joined = lambda texts: F.array_join(F.collect_list(texts), ",")
    return (
        dealt.withColumn("part", part)
        .groupBy("tile_x", "tile_y", "part")
        .agg(F.count(F.lit(1)).alias("n"), joined("feature").alias("features"))
        .groupBy("tile_x", "tile_y")
        .agg(F.sum("n").alias("buildings"), joined("features").alias("features"))
        .select("tile_x", "tile_y", "buildings", F.concat(F.lit('{"type":"FeatureCollection","features":['), "features", F.lit("]}")).alias("document"))
    )
