"""Zone jobs on the smallest tables against all-pairs Python checks."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from test_geometry import _inside, _seg_inter

from kavel.functions import geometry as G
from kavel.operators import zones
from kavel.plans.register import Register
from kavel.schemas import AREA


def rings_of(geom):
    return [[(p.x, p.y) for p in ring] for part in geom for ring in part]


def parts_of(geom):
    return [[[(p.x, p.y) for p in ring] for ring in part] for part in geom]


def odd(p, rings):
    return sum(_inside(p, r) for r in rings) % 2 == 1


def on_edge(p, rings):
    for r in rings:
        for i in range(len(r) - 1):
            a, b = r[i], r[i + 1]
            cross = (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])
            if cross == 0 and min(a[0], b[0]) <= p[0] <= max(a[0], b[0]) and min(a[1], b[1]) <= p[1] <= max(a[1], b[1]):
                return True
    return False


def envelope_overlap(g1, g2):
    p1 = [p for r in rings_of(g1) for p in r]
    p2 = [p for r in rings_of(g2) for p in r]
    return (
        min(x for x, _ in p1) <= max(x for x, _ in p2) and min(x for x, _ in p2) <= max(x for x, _ in p1)
        and min(y for _, y in p1) <= max(y for _, y in p2) and min(y for _, y in p2) <= max(y for _, y in p1)
    )


def intersects(g1, g2):
    if not envelope_overlap(g1, g2):
        return False
    r1, r2 = rings_of(g1), rings_of(g2)
    for a in r1:
        for b in r2:
            for i in range(len(a) - 1):
                for j in range(len(b) - 1):
                    if _seg_inter(a[i], a[i + 1], b[j], b[j + 1]):
                        return True
    return any(odd(part[0][0], r2) for part in parts_of(g1)) or any(odd(part[0][0], r1) for part in parts_of(g2))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(spark, data_dir, request):
    import os

    reg = Register(spark, os.path.join(data_dir, request.param))
    return reg, reg.buildings.collect(), reg.localities.collect(), reg.postcodes.collect(), reg.units.collect()


def test_building_locality_pairs(tables):
    reg, b, loc, _, _ = tables
    got = Counter(tuple(r) for r in zones.building_locality_pairs(reg.buildings, reg.localities).collect())
    want = Counter(
        (x.id, z.id, z.name) for x in b for z in loc if x.geom is not None and z.geom is not None and intersects(x.geom, z.geom)
    )
    assert got == want and sum(want.values()) > 0


def test_building_postcode_pairs(tables):
    reg, b, _, pcs, _ = tables
    got = Counter(tuple(r) for r in zones.building_postcode_pairs(reg.buildings, reg.postcodes).collect())
    want = Counter(
        (x.id, z.postcode) for x in b for z in pcs if x.geom is not None and z.geom is not None and intersects(x.geom, z.geom)
    )
    assert got == want and sum(want.values()) > 0


def test_units_per_postcode(tables):
    reg, _, _, pcs, units = tables
    got = {r.postcode: (r.units, r.floor_area_total) for r in zones.units_per_postcode(reg.units, reg.postcodes).collect()}
    want = {}
    for code in {z.postcode for z in pcs if z.geom is not None}:
        areas = [z for z in pcs if z.postcode == code and z.geom is not None]
        def holds(z, p):
            b = z.bbox
            if not (b.xmin <= p[0] <= b.xmax and b.ymin <= p[1] <= b.ymax):
                return False
            return odd(p, rings_of(z.geom)) or on_edge(p, rings_of(z.geom))

        inside = [u for u in units if u.geom is not None and any(holds(z, (u.geom.x, u.geom.y)) for z in areas)]
        areas_known = [u.floor_area for u in inside if u.floor_area is not None]
        want[code] = (len(inside), sum(areas_known) if areas_known else None)
    assert got == want


def test_postcode_locality_overlap(tables):
    reg, _, loc, pcs, _ = tables
    got = {tuple(r) for r in zones.postcode_locality_overlap(reg.postcodes, reg.localities).collect()}
    want = {
        (p.postcode, z.id) for p in pcs for z in loc if p.geom is not None and z.geom is not None and intersects(p.geom, z.geom)
    }
    assert got == want


def test_overlapping_buildings(tables):
    reg, b, _, _, _ = tables
    got = {tuple(r) for r in zones.overlapping_buildings(reg.buildings).collect()}
    rows = sorted((x for x in b if x.id is not None and x.geom is not None), key=lambda r: r.bbox.xmin)
    want = set()
    for i, x in enumerate(rows):
        # Sweep along x: only rows starting before this one ends can touch it.
        for y in rows[i + 1:]:
            if y.bbox.xmin > x.bbox.xmax:
                break
            if x.id != y.id and intersects(x.geom, y.geom):
                want.add((min(x.id, y.id), max(x.id, y.id)))
    assert got == want


def test_units_outside_footprint(tables):
    reg, b, _, _, units = tables
    got = {tuple(r) for r in zones.units_outside_footprint(reg.units, reg.buildings).collect()}
    by_id = {}
    for x in b:
        if x.geom is not None:
            by_id.setdefault(x.id, []).append(x)
    want = set()
    for u in units:
        if u.geom is None or u.building_id is None:
            continue
        fps = by_id.get(u.building_id, [])
        p = (u.geom.x, u.geom.y)
        if fps and not any(odd(p, rings_of(x.geom)) or on_edge(p, rings_of(x.geom)) for x in fps):
            want.add((u.id, u.building_id))
    assert got == want


def test_stacked_buildings_are_connected_without_all_their_pairs(spark):
    square = lambda x, y, size: [[[(x, y), (x + size, y), (x + size, y + size), (x, y + size), (x, y)]]]
    # made-up footprints: 60 copies and 60 shifted ones in one place, two that only cross, one alone
    rows = [(f"a{i:02}", square(3.0, 3.0, 4.0)) for i in range(60)] + [(f"b{i:02}", square(15.0 + i / 100, 15.0, 30.0)) for i in range(60)]
    rows += [("c1", square(101.0, 101.0, 4.0)), ("c2", square(103.0, 103.0, 4.0)), ("d", square(201.0, 201.0, 4.0))]
    b = spark.createDataFrame(rows, f"id string, geom {AREA.simpleString()}").withColumn("bbox", G.area_bbox("geom"))
    sure = {tuple(r) for r in zones.buildings_sharing_points(b).collect()}
    assert sure == {("a00", f"a{i:02}") for i in range(1, 60)} | {("b00", f"b{i:02}") for i in range(1, 60)}
    assert sure < {tuple(r) for r in zones.overlapping_buildings(b).collect()}
    placed = b.withColumn("block", F.when(F.col("id") < "c", F.substring("id", 1, 1)).otherwise(F.col("id")))
    assert [tuple(r) for r in zones.overlapping_buildings(placed, apart="block").collect()] == [("c1", "c2")]
