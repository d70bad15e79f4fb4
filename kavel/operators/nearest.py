"""The area nearest to each point, however far away it is.

Most points lie in an area or have one close by. They meet the areas around them in
small grid cells, first within a step and then within a street's width. A distance within
that reach is proven to be the smallest, because every area that close shares the
point's cell. The other points go down a ladder of grids:
each cell knows the envelope of the areas that begin in it, which bounds the distance
to the nearest of them from below and from above. Cells that another one beats for
certain are dropped at every step, so a point ends at the few cells around its nearest
area, in a number of steps that depends on the extent only. Distances to outlines are
computed last, and only where the envelopes leave the choice open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kavel.functions import geometry as G
from kavel.operators.spatial import join_spread, with_cells
from kavel.session import materialize

#: Metres within which areas are looked up directly, and the edge of a grid cell for each.
REACHES = ((2.0, 16.0), (32.0, 64.0))

#: Areas with a longer side than this are looked up in cells of this size.
WIDE = 1024.0

#: The edge of the finest cells of the ladder.
CELL = 64.0

#: Distances that differ by less count as equal.
TIE = 0.0001

#: A cell of one grid covers 8 x 8 cells of the next finer one.
STEP_BITS = 3

_POINT = ["px", "py"]
_ENVELOPE = "named_struct('xmin', min(bbox.xmin), 'ymin', min(bbox.ymin), 'xmax', max(bbox.xmax), 'ymax', max(bbox.ymax))"


def _undecided(pairs: DataFrame) -> DataFrame:
    """``pairs(px, py, bbox, ...)`` without those whose envelope is farther than another's content.

    An envelope's content touches all four of its sides, so it is never farther from
    the point than the far end of the nearest side.
    """
    x = ("bbox.xmin", "bbox.xmax", "px")
    y = ("bbox.ymin", "bbox.ymax", "py")

    def gap(low: str, high: str, p: str) -> str:
        return f"greatest({low} - {p}, 0D, {p} - {high})"

    def side(across: tuple, along: tuple) -> str:
        (a, b, p), (c, d, q) = across, along
        return f"hypot(least(abs({p} - {a}), abs({p} - {b})), greatest(abs({q} - {c}), abs({q} - {d})))"

    bounds = pairs.withColumn("low", F.expr(f"hypot({gap(*x)}, {gap(*y)})")).withColumn("high", F.expr(f"least({side(x, y)}, {side(y, x)})"))
    best = F.min("high").over(Window.partitionBy(*_POINT))
    return bounds.withColumn("best", best).where(F.col("low") <= F.col("best") + 2 * TIE).drop("low", "high", "best")


def _measured(pairs: DataFrame, areas: DataFrame) -> DataFrame:
    """``px, py, distance, id``: the smallest distance among ``pairs(px, py, area, bbox)``, and the smallest id there."""
    outlines = areas.select("area", "id", "geom")
    distance = F.expr(G.area_distance_sql("geom", G.point_sql("px", "py")))
    open_pairs = materialize(_undecided(pairs).select(*_POINT, "area"), "nearest-pairs")
    found = join_spread(open_pairs, outlines, ["area"]).select(*_POINT, "id", distance.alias("distance"))
    least = F.min("distance").over(Window.partitionBy(*_POINT))
    return found.withColumn("least", least).where(F.col("distance") <= F.col("least") + TIE).groupBy(*_POINT).agg(F.min("least").alias("distance"), F.min("id").alias("id"))


def _far(points: DataFrame, areas: DataFrame) -> DataFrame:
    """``px, py, area, bbox`` of the areas that may be nearest, found down the ladder of grids."""
    start = {"cx": F.floor(F.col("bbox.xmin") / CELL).cast("long"), "cy": F.floor(F.col("bbox.ymin") / CELL).cast("long")}
    west, south, east, north = areas.agg(*[f(c) for f in (F.min, F.max) for c in start.values()]).first()
    placed = areas.select("area", "bbox", (start["cx"] - west).alias("cx"), (start["cy"] - south).alias("cy"))
    ladder = [materialize(placed.groupBy("cx", "cy").agg(F.expr(_ENVELOPE).alias("bbox")), "nearest-cells")]
    while max(east - west, north - south) >> (STEP_BITS * (len(ladder) - 1)):
        above = [F.shiftright(c, STEP_BITS).alias(c) for c in ("cx", "cy")]
        ladder.append(materialize(ladder[-1].groupBy(*above).agg(F.expr(_ENVELOPE).alias("bbox")), "nearest-cells"))
    found = points.select(*_POINT, F.lit(0).cast("long").alias("cx"), F.lit(0).cast("long").alias("cy"))
    for cells in ladder[-2::-1]:
        below = cells.select(
            F.shiftright("cx", STEP_BITS).alias("ux"), F.shiftright("cy", STEP_BITS).alias("uy"), F.col("cx").alias("nx"), F.col("cy").alias("ny"), "bbox"
        )
        found = _undecided(found.join(below, (F.col("cx") == F.col("ux")) & (F.col("cy") == F.col("uy"))).select(*_POINT, "nx", "ny", "bbox"))
        found = found.select(*_POINT, F.col("nx").alias("cx"), F.col("ny").alias("cy"))
    return found.join(placed, ["cx", "cy"]).select(*_POINT, "area", "bbox")


def _around(points: DataFrame, areas: DataFrame, reach: float, cell: float) -> DataFrame:
    """``px, py, area, bbox`` of all areas within ``reach`` of a point, and of some beyond it."""
    around = F.expr(f"named_struct('xmin', bbox.xmin - {reach}, 'ymin', bbox.ymin - {reach}, 'xmax', bbox.xmax + {reach}, 'ymax', bbox.ymax + {reach})")
    wide = F.greatest(F.col("bbox.xmax") - F.col("bbox.xmin"), F.col("bbox.ymax") - F.col("bbox.ymin")) > WIDE

    def met(some: DataFrame, size: float) -> DataFrame:
        near = with_cells(some.select("area", "bbox", around.alias("around")), "around", size)
        at = points.select(*_POINT, *[F.floor(F.col(p) / size).cast("long").alias(c) for p, c in (("px", "_cx"), ("py", "_cy"))])
        within = "px BETWEEN around.xmin AND around.xmax AND py BETWEEN around.ymin AND around.ymax"
        return join_spread(at, near, ["_cx", "_cy"]).where(within).select(*_POINT, "area", "bbox")

    return met(areas.where(~wide), cell).unionByName(met(areas.where(wide), WIDE))


def nearest_area(points: DataFrame, areas: DataFrame) -> DataFrame:
    """``px, py, distance, id`` of every one of the different ``points(px, py)``.

    ``areas(id, geom, bbox)`` may repeat an id; the id is the smallest one among areas
    at the smallest distance. Without any area there are no rows. Equal outlines are
    measured once.
    """
    areas = areas.where("id IS NOT NULL AND geom IS NOT NULL").groupBy("geom").agg(F.min("id").alias("id"), F.first("bbox").alias("bbox"))
    areas = materialize(areas.withColumn("area", F.monotonically_increasing_id()), "nearest-areas")
    close = []
    for reach, cell in REACHES:
        measured = _measured(_around(points, areas, reach, cell), areas)
        close.append(materialize(measured.where(F.col("distance") + TIE <= reach), "nearest-close"))
        points = materialize(points.join(close[-1], _POINT, "left_anti"), "nearest-others")
    found = close[0].unionByName(close[1])
    if points.isEmpty() or areas.isEmpty():
        return found
    return found.unionByName(_measured(_far(points, areas), areas))


def nearest_building(units: DataFrame, buildings: DataFrame) -> DataFrame:
    """Every unit that has a point with the building nearest to it.

    ``unit_id, registered_building_id, nearest_building_id, distance_m, agrees``; a unit
    agrees if no building is nearer than the one it is registered in.
    """
    units = units.where("geom IS NOT NULL").select(
        F.col("id").alias("unit_id"), F.col("building_id").alias("registered_building_id"), F.col("geom.x").alias("px"), F.col("geom.y").alias("py")
    )
    units = materialize(units, "nearest-units")
    buildings = materialize(buildings.select("id", "geom", "bbox"), "nearest-buildings")
    found = nearest_area(materialize(units.select(*_POINT).distinct(), "nearest-points"), buildings)

    registered: Column = F.expr(G.area_distance_sql("geom", G.point_sql("px", "py")))
    pairs = materialize(units.select("registered_building_id", *_POINT).distinct(), "nearest-registered")
    own = join_spread(pairs, buildings.withColumnRenamed("id", "registered_building_id"), ["registered_building_id"])
    own = own.groupBy("registered_building_id", *_POINT).agg(F.min(registered).alias("own"))
    return (
        units.join(found, _POINT, "left")
        .join(own, ["registered_building_id", *_POINT], "left")
        .select(
            "unit_id",
            "registered_building_id",
            F.col("id").alias("nearest_building_id"),
            F.when(F.col("distance") < TIE, 0.0).otherwise(F.col("distance")).alias("distance_m"),
            F.coalesce(F.col("own") <= F.col("distance") + TIE, F.lit(False)).alias("agrees"),
        )
    )
