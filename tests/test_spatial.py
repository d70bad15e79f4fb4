import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from test_geometry import brute_intersects, envelope, random_polygon

from kavel.functions import geometry as G
from kavel.operators import spatial
from kavel.schemas import AREA, BBOX

ROWS = T.StructType(
    [T.StructField("k", T.StringType()), T.StructField("geom", AREA), T.StructField("bbox", BBOX)]
)


def _table(spark, shapes, prefix):
    return spark.createDataFrame([(f"{prefix}{i % 40}", [[s]], envelope([s])) for i, s in enumerate(shapes)], ROWS)


@pytest.fixture(scope="module")
def shapes():
    rng = random.Random(3)
    left = [random_polygon(rng, rng.randint(0, 200), rng.randint(0, 200), rng.randint(2, 12), rng.randint(3, 8)) for _ in range(120)]
    right = [random_polygon(rng, rng.randint(0, 200), rng.randint(0, 200), rng.randint(10, 60), rng.randint(3, 12)) for _ in range(25)]
    # A repeated zone row and a zone touching a building exactly on an edge.
    right.append(right[0])
    return left, right


@pytest.mark.parametrize("cell,broadcast", [(7.0, True), (50.0, False), (1000.0, None)])
def test_grid_join_equals_all_pairs(spark, shapes, cell, broadcast):
    left, right = shapes
    lt = _table(spark, left, "b")
    rt = _table(spark, right, "z").select(F.col("k").alias("zk"), F.col("geom").alias("r_geom"), F.col("bbox").alias("r_bbox"))
    pairs = spatial.spatial_join(
        lt, rt, lambda: G.areas_intersect("geom", "bbox", "r_geom", "r_bbox"), cell=cell, broadcast_right=broadcast
    )
    got = Counter((r.k, r.zk) for r in pairs.select("k", "zk").collect())
    want = Counter()
    for i, a in enumerate(left):
        for j, b in enumerate(right):
            if brute_intersects(a, b):
                want[(f"b{i % 40}", f"z{j % 40}")] += 1
    assert got == want


def test_self_pairs_each_pair_once(spark, shapes):
    left, _ = shapes
    t = _table(spark, left, "b").withColumn("k", F.concat(F.col("k"), F.monotonically_increasing_id().cast("string")))
    rows = t.collect()
    pairs = spatial.self_pairs(t, "k", lambda: G.areas_intersect("a_geom", "a_bbox", "b_geom", "b_bbox"), cell=9.0)
    got = Counter((r.a_k, r.b_k) for r in pairs.collect())
    want = Counter()
    for a in rows:
        for b in rows:
            if a.k < b.k and brute_intersects([(p.x, p.y) for p in a.geom[0][0]], [(p.x, p.y) for p in b.geom[0][0]]):
                want[(a.k, b.k)] += 1
    assert got == want


def test_empty_and_inverted_boxes_join_nothing(spark):
    df = spark.createDataFrame([("a", (5.0, 5.0, 1.0, 1.0))], "k string, bbox struct<xmin:double,ymin:double,xmax:double,ymax:double>")
    assert spatial.with_cells(df, "bbox", 1.0).count() == 0


@pytest.fixture
def shuffling(spark):
    """Joins without broadcasts and over many small partitions, as large tables run."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "13",
    }
    before = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_grid_join_with_a_shuffled_right_side(spark, shapes, shuffling):
    left, right = shapes
    rt = _table(spark, right, "z").repartition(7, F.rand()).select(F.col("k").alias("zk"), F.col("geom").alias("r_geom"), F.col("bbox").alias("r_bbox"))
    pairs = spatial.spatial_join(
        _table(spark, left, "b").repartition(5), rt, lambda: G.areas_intersect("geom", "bbox", "r_geom", "r_bbox"), cell=30.0, broadcast_right=False
    )
    want = Counter((f"b{i % 40}", f"z{j % 40}") for i, a in enumerate(left) for j, b in enumerate(right) if brute_intersects(a, b))
    assert Counter((r.k, r.zk) for r in pairs.select("k", "zk").collect()) == want


def test_counts_inside_boxes_of_any_size(spark):
    rng = random.Random(5)
    box = lambda x, y, w, h: (float(x), float(y), float(x + w), float(y + h))
    kind = "struct<xmin:double,ymin:double,xmax:double,ymax:double>"
    rows = [(box(rng.randint(0, 300), rng.randint(0, 300), rng.randint(0, 9), rng.randint(0, 9)), rng.randint(0, 2)) for _ in range(600)]
    boxes = [(i, box(rng.randint(-50, 300), rng.randint(-50, 300), rng.randint(0, 250), rng.randint(0, 250)), rng.randint(0, 2)) for i in range(60)]
    boxes += [(60, box(-1e12, -1e12, 3e12, 3e12), 1), (61, (9.0, 9.0, 1.0, 1.0), 1), (62, None, 1), (0, box(0, 0, 300, 300), 1)]
    inside = lambda a, b: b and a[0] >= b[0] and a[1] >= b[1] and a[2] <= b[2] and a[3] <= b[3]
    for by in ((), ("zone",)):
        got = spatial.count_inside(
            spark.createDataFrame(boxes, f"key int, box {kind}, zone int"), spark.createDataFrame(rows, f"bbox {kind}, zone int"), by, cell=20.0
        )
        want = Counter()
        for key, b, zone in boxes:
            want[key] += sum(bool(inside(r, b)) and (not by or z == zone) for r, z in rows)
        assert {r.key: r.n for r in got.collect()} == {k: n for k, n in want.items() if n}


def test_counts_inside_boxes_that_cross_full_cells(spark):
    rng = random.Random(6)
    box = lambda x, y, size: (x, y, x + size, y + size)
    kind = "struct<xmin:double,ymin:double,xmax:double,ymax:double>"
    rows = [box(rng.uniform(-30, 30), rng.uniform(-30, 30), rng.uniform(0, 1)) for _ in range(3000)]
    rows += [box(3.0, 3.0, 1.0)] * 500 + [box(rng.uniform(5, 5.1), 5.0, 0.1) for _ in range(300)]
    boxes = [(i, box(rng.uniform(-40, 20), rng.uniform(-40, 20), rng.uniform(1, 50))) for i in range(40)] + [(40, (3.0, 3.0, 4.0, 4.0))]
    inside = lambda a, b: a[0] >= b[0] and a[1] >= b[1] and a[2] <= b[2] and a[3] <= b[3]
    got = spatial.count_inside(spark.createDataFrame(boxes, f"key int, box {kind}"), spark.createDataFrame([(r,) for r in rows], f"bbox {kind}"), cell=32.0)
    want = {key: sum(inside(r, b) for r in rows) for key, b in boxes}
    assert {r.key: r.n for r in got.collect()} == {k: n for k, n in want.items() if n}


def test_a_frequent_key_is_dealt_over_parts(spark):
    left = spark.range(1000).selectExpr("id AS n", "IF(id < 900, 0, id) AS k")
    right = spark.createDataFrame([(0, "a"), (0, "b"), (950, "c"), (5000, "d")], "k long, v string")
    joined = spatial.join_spread(left, right, ["k"], share=100)
    assert Counter(joined.select("n", "k", "v").collect()) == Counter(left.join(right, "k").select("n", "k", "v").collect())
    assert "_part" in joined._jdf.queryExecution().optimizedPlan().toString()


def test_coinciding_areas_share_their_interior(spark):
    square = [(0.0, 0.0), (10.0, 0.0), (10.0, 10.0), (0.0, 10.0), (0.0, 0.0)]
    finer = [(0.0, 0.0), (4.0, 0.0), (10.0, 0.0), (10.0, 10.0), (0.0, 10.0), (0.0, 0.0)]
    beside = [(x + 10.0, y) for x, y in square]
    t = spark.createDataFrame([(n, [[s]], envelope([s])) for n, s in [("a", square), ("b", square), ("c", finer), ("d", beside)]], ROWS)
    pairs = spatial.self_pairs(t, "k", lambda: G.areas_intersect("a_geom", "a_bbox", "b_geom", "b_bbox"))
    shared = F.expr(G.areas_share_interior_sql("a_geom", "a_bbox", "b_geom", "b_bbox"))
    got = {r.a_k + r.b_k: r.o for r in pairs.select("a_k", "b_k", shared.alias("o")).collect()}
    assert got == {"ab": True, "ac": True, "bc": True, "ad": False, "bd": False, "cd": False}
