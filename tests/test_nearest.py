"""Nearest buildings against measuring every pair in plain Python."""

import math
import random

from pyspark.sql import functions as F

from kavel.functions import geometry as G
from kavel.operators.nearest import nearest_building
from kavel.plans.register import Register
from kavel.schemas import AREA, POINT

TIE = 0.0001


def distance(ring, x, y):
    """0 inside the ring, else the distance to its nearest edge."""
    inside, best = False, math.inf
    for (ax, ay), (bx, by) in zip(ring, ring[1:]):
        if (ay > y) != (by > y) and x < ax + (y - ay) / (by - ay) * (bx - ax):
            inside = not inside
        length = (bx - ax) ** 2 + (by - ay) ** 2
        t = 0 if length == 0 else min(1, max(0, ((x - ax) * (bx - ax) + (y - ay) * (by - ay)) / length))
        best = min(best, math.hypot(ax + t * (bx - ax) - x, ay + t * (by - ay) - y))
    return 0.0 if inside else best


def expected(units, buildings):
    for unit, own, (x, y) in units:
        near = [(distance(ring, x, y), i) for i, ring in buildings]
        if not near:
            yield unit, own, None, None, False
            continue
        least = min(near)[0]
        tied = {i for d, i in near if d <= least + TIE}
        yield unit, own, min(tied), 0.0 if least < TIE else round(least, 6), own in tied


def found(spark, units, buildings):
    u = spark.createDataFrame([(i, b, p) for i, b, p in units], f"id string, building_id string, geom {POINT.simpleString()}")
    b = spark.createDataFrame([(i, None if r is None else [[r]]) for i, r in buildings], f"id string, geom {AREA.simpleString()}")
    rows = nearest_building(u, b.withColumn("bbox", G.area_bbox("geom")))
    return sorted(((r[0], r[1], r[2], None if r[3] is None else round(r[3], 6), r[4]) for r in rows.collect()), key=str)


def square(x, y, size):
    x, y = float(x), float(y)
    return [(x, y), (x + size, y), (x + size, y + size), (x, y + size), (x, y)]


def test_same_as_measuring_every_pair_near_and_far(spark):
    r = random.Random(4)
    buildings = [(f"b{i:03}", square(r.uniform(0, 900), r.uniform(0, 900), r.uniform(2, 80))) for i in range(150)]
    buildings += [("a-far", square(250_000, -300_000, 10)), ("b000", square(-40_000, 2_000, 500)), ("a-copy", buildings[7][1])]
    buildings += [(f"z{i}", buildings[9][1]) for i in range(40)]
    places = [(r.uniform(-50, 950), r.uniform(-50, 950)) for _ in range(150)]
    places += [(r.uniform(-400_000, 400_000), r.uniform(-400_000, 400_000)) for _ in range(60)]
    places += [buildings[3][1][0], buildings[7][1][2], (0.0, 0.0)] * 2
    units = [(f"u{i}", r.choice(buildings)[0] if i % 9 else None, p) for i, p in enumerate(places)]
    units += [(None, "unknown", places[0]), (None, "unknown", places[0])]
    assert found(spark, units, buildings) == sorted(expected(units, buildings), key=str)


def test_many_units_of_one_building_are_measured_in_parts(spark, monkeypatch):
    monkeypatch.setattr("kavel.operators.spatial.join_spread.__defaults__", (10,))
    r = random.Random(8)
    # a wide building holds most units; small ones stand in and around it
    buildings = [("wide", square(-700, -700, 1500))] + [(f"s{i:02}", square(r.uniform(-900, 900), r.uniform(-900, 900), 20)) for i in range(60)]
    units = [(f"u{i}", "wide", (r.uniform(-900, 900), r.uniform(-900, 900))) for i in range(200)]
    assert found(spark, units, buildings) == sorted(expected(units, buildings), key=str)


def test_units_and_buildings_without_geometry(spark):
    units = [("u1", "b1", (5.0, 5.0)), ("u2", "b1", None)]
    assert found(spark, units, []) == found(spark, units, [("b1", None), (None, square(0, 0, 9))]) == [("u1", "b1", None, None, False)]
    assert found(spark, [], [("b1", square(0, 0, 9))]) == []


def test_register_units_against_every_building(spark, smoke_dir):
    reg = Register(spark, smoke_dir)
    buildings = [(r.id, [(p.x, p.y) for p in r.geom[0][0]]) for r in reg.buildings.where("id IS NOT NULL AND geom IS NOT NULL").collect()]
    units = reg.units.where("geom IS NOT NULL").where(F.crc32("id") % 4 == 0)
    rows = [(r.id, r.building_id, (r.geom.x, r.geom.y)) for r in units.collect()]
    got = sorted(((r[0], r[1], r[2], round(r[3], 6), r[4]) for r in nearest_building(units, reg.buildings).collect()), key=str)
    assert got == sorted(expected(rows, buildings), key=str)
