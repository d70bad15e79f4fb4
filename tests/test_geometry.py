import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kavel.functions import geometry as G
from kavel.schemas import AREA, BBOX, POINT

def fl(ring):
    return [(float(x), float(y)) for x, y in ring]


L_SHAPE = fl([(0, 0), (10, 0), (10, 4), (4, 4), (4, 10), (0, 10), (0, 0)])
HOLED = [fl([(0, 0), (10, 0), (10, 10), (0, 10), (0, 0)]), fl([(3, 3), (7, 3), (7, 7), (3, 7), (3, 3)])]


def box_ring(x0, y0, x1, y1):
    return fl([(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)])


def envelope(rings):
    xs = [p[0] for r in rings for p in r]
    ys = [p[1] for r in rings for p in r]
    return (float(min(xs)), float(min(ys)), float(max(xs)), float(max(ys)))


# (shape rings, zone rings, intersects, shape wholly within zone)
CASES = [
    ([box_ring(1, 1, 2, 2)], [L_SHAPE], True, True),
    ([box_ring(0, 0, 2, 2)], [L_SHAPE], True, True),
    ([box_ring(6, 6, 8, 8)], [L_SHAPE], False, False),
    ([box_ring(10, 1, 12, 2)], [L_SHAPE], True, False),
    ([box_ring(10, 4, 12, 6)], [L_SHAPE], True, False),
    ([box_ring(7, -1, 8, 5)], [L_SHAPE], True, False),
    ([box_ring(-1, -1, 11, 11)], [L_SHAPE], True, False),
    ([box_ring(4, 4, 6, 6)], HOLED, False, False),
    ([box_ring(2, 2, 8, 8)], HOLED, True, False),
]

SCHEMA = T.StructType(
    [
        T.StructField("a", AREA),
        T.StructField("ab", BBOX),
        T.StructField("b", AREA),
        T.StructField("bb", BBOX),
        T.StructField("want", T.BooleanType()),
    ]
)


def test_intersection_truth_table(spark):
    rows = [([a], envelope(a), [b], envelope(b), want) for a, b, want, _ in CASES]
    df = spark.createDataFrame(rows, SCHEMA)
    got = df.select(G.areas_intersect("a", "ab", "b", "bb").alias("got"), "want").collect()
    assert [r.got for r in got] == [r.want for r in got]
    swapped = df.select(G.areas_intersect("b", "bb", "a", "ab").alias("got"), "want").collect()
    assert [r.got for r in swapped] == [r.want for r in swapped]


@pytest.mark.parametrize(
    "point,rings,inside,strict",
    [
        ((0, 5), [L_SHAPE], True, False),
        ((2, 4), [L_SHAPE], True, True),
        ((6, 6), [L_SHAPE], False, False),
        ((5, 5), HOLED, False, False),
        ((3, 5), HOLED, True, False),
        ((1, 1), HOLED, True, True),
    ],
)
def test_point_in_area(spark, point, rings, inside, strict):
    df = spark.createDataFrame([([rings], tuple(float(v) for v in point))], T.StructType([T.StructField("g", AREA), T.StructField("p", POINT)]))
    row = df.select(
        G.area_contains_point("g", "p").alias("c"),
        F.expr(G.area_strictly_contains_point_sql("g", "p")).alias("s"),
    ).first()
    assert (row.c, row.s) == (inside, strict)


def test_share_interior(spark):
    rows = [
        ([[box_ring(0, 0, 10, 10)]], envelope([box_ring(0, 0, 10, 10)]), [[box_ring(5, 0, 15, 10)]], envelope([box_ring(5, 0, 15, 10)]), True),
        ([[box_ring(0, 0, 10, 10)]], envelope([box_ring(0, 0, 10, 10)]), [[box_ring(10, 0, 15, 10)]], envelope([box_ring(10, 0, 15, 10)]), False),
        ([[box_ring(0, 0, 10, 10)]], envelope([box_ring(0, 0, 10, 10)]), [[box_ring(2, 2, 3, 3)]], envelope([box_ring(2, 2, 3, 3)]), True),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = df.select(G.areas_share_interior("a", "ab", "b", "bb").alias("got"), "want").collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_ring_measures(spark):
    df = spark.createDataFrame([([[L_SHAPE]],)], T.StructType([T.StructField("g", AREA)]))
    row = df.select(G.ring_area("g[0][0]").alias("a"), G.ring_perimeter("g[0][0]").alias("p")).first()
    assert row.a == pytest.approx(64.0) and row.p == pytest.approx(40.0)


def _python_hilbert(n, x, y):
    d = 0
    s = n // 2
    while s > 0:
        rx = 1 if x & s else 0
        ry = 1 if y & s else 0
        d += s * s * ((3 * rx) ^ ry)
        if ry == 0:
            if rx == 1:
                x, y = s - 1 - (x % s), s - 1 - (y % s)
            else:
                x, y = x % s, y % s
            x, y = y, x
        else:
            x, y = x % s, y % s
        s //= 2
    return d


def test_hilbert_is_a_curve(spark):
    bits = 3
    n = 1 << bits
    cells = [(i, j) for i in range(n) for j in range(n)]
    df = spark.createDataFrame([(float(i) + 0.5, float(j) + 0.5) for i, j in cells], "x double, y double")
    keys = df.select("x", "y", G.hilbert_key("x", "y", (0, 0, n, n), bits).alias("k")).collect()
    by_key = {r.k: (int(r.x), int(r.y)) for r in keys}
    assert sorted(by_key) == list(range(n * n))
    for k in range(n * n - 1):
        (x0, y0), (x1, y1) = by_key[k], by_key[k + 1]
        assert abs(x0 - x1) + abs(y0 - y1) == 1
    for r in keys:
        assert r.k == _python_hilbert(n, int(r.x), int(r.y))


def test_parse_rejects_bad_numbers(spark):
    df = spark.createDataFrame([("1 2 0 3 4 0 5 6 0 1 2 0",), ("1 2 0 NaN 4 0 5 6 0 1 2 0",), ("  ",), (None,)], "t string")
    got = [r.g for r in df.select(G.ring_from_text("t", 3).alias("g")).collect()]
    assert got[0] is not None and got[1] is None and got[2] is None and got[3] is None


def random_polygon(rng, cx, cy, r, n):
    import math

    angles = sorted(rng.uniform(0, 2 * math.pi) for _ in range(n))
    pts = [(round(cx + r * rng.uniform(0.3, 1) * math.cos(a)), round(cy + r * rng.uniform(0.3, 1) * math.sin(a))) for a in angles]
    return fl(pts + [pts[0]])


def _seg_inter(a, b, c, d):
    def orient(p, q, r):
        v = (q[0] - p[0]) * (r[1] - p[1]) - (q[1] - p[1]) * (r[0] - p[0])
        return (v > 0) - (v < 0)

    def on(p, q, r):
        return min(p[0], q[0]) <= r[0] <= max(p[0], q[0]) and min(p[1], q[1]) <= r[1] <= max(p[1], q[1])

    d1, d2, d3, d4 = orient(c, d, a), orient(c, d, b), orient(a, b, c), orient(a, b, d)
    if d1 * d2 < 0 and d3 * d4 < 0:
        return True
    return (d1 == 0 and on(c, d, a)) or (d2 == 0 and on(c, d, b)) or (d3 == 0 and on(a, b, c)) or (d4 == 0 and on(a, b, d))


def _inside(p, ring):
    c = False
    for i in range(len(ring) - 1):
        a, b = ring[i], ring[i + 1]
        if (a[1] > p[1]) != (b[1] > p[1]) and p[0] < (b[0] - a[0]) * (p[1] - a[1]) / (b[1] - a[1]) + a[0]:
            c = not c
    return c


def brute_intersects(r1, r2):
    for i in range(len(r1) - 1):
        for j in range(len(r2) - 1):
            if _seg_inter(r1[i], r1[i + 1], r2[j], r2[j + 1]):
                return True
    return _inside(r1[0], r2) or _inside(r2[0], r1)


def test_random_polygons_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(300):
        a = random_polygon(rng, rng.randint(0, 40), rng.randint(0, 40), rng.randint(2, 15), rng.randint(3, 9))
        b = random_polygon(rng, rng.randint(0, 40), rng.randint(0, 40), rng.randint(2, 15), rng.randint(3, 9))
        rows.append(([[a]], envelope([a]), [[b]], envelope([b]), brute_intersects(a, b)))
    df = spark.createDataFrame(rows, SCHEMA)
    got = df.select(G.areas_intersect("a", "ab", "b", "bb").alias("got"), "want").collect()
    assert [r.got for r in got] == [r.want for r in got]
