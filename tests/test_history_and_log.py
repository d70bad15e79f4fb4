import datetime as dt
import os
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from records import building, history, landing

from kavel.operators import graph, history as H, layout, requests as R


def _versions(spark):
    xmls = [
        building("B1", status="planned", hist=history(1, "2001-01-01", end="2002-01-01", registered="2001-01-01T00:00:00")),
        building("B1", status="built", hist=history(2, "2002-01-01", registered="2002-01-01T00:00:00")),
        building("B1", status="built again", hist=history(2, "2002-01-01", registered="2002-06-01T00:00:00")),
        building("B2", status="in use", hist=history(1, "2005-05-05", empty_end=True)),
        building("B3", status="gone", hist=history(3, "2010-01-01", end="2011-02-03")),
        building("B3", status="older", hist=history(1, "bad-date")),
    ]
    return H.versions(landing(spark, xmls), "Pand")


def test_snapshot_picks_latest_version_and_registration(spark):
    snap = {r.id: r for r in H.snapshot(_versions(spark), "Pand").collect()}
    assert (snap["B1"].version, snap["B1"].status, snap["B1"].active) == (2, "built again", True)
    assert snap["B2"].active and snap["B2"].end_date is None
    assert (snap["B3"].version, snap["B3"].active, snap["B3"].end_date) == (3, False, dt.date(2011, 2, 3))


def test_merge_laws(spark):
    v = _versions(spark).cache()
    full = sorted(H.merge_snapshot(None, v).collect())
    rows = v.collect()
    rng = random.Random(5)
    for _ in range(3):
        rng.shuffle(rows)
        cut = rng.randint(1, len(rows) - 1)
        first = spark.createDataFrame(rows[:cut], v.schema)
        second = spark.createDataFrame(rows[cut:], v.schema)
        merged = H.merge_snapshot(H.merge_snapshot(None, second), first)
        assert sorted(merged.collect()) == full
        again = H.merge_snapshot(merged, first)
        assert sorted(again.collect()) == full


def test_transitions_and_as_of(spark):
    v = _versions(spark)
    trans = {(r.from_status, r.to_status): r.transitions for r in H.status_transitions(v).collect()}
    assert trans == {("planned", "built again"): 1, ("older", "gone"): 1}
    as_of = sorted((r.id, r.version) for r in H.buildings_as_of(v, "2001-06-01").collect())
    assert as_of == [("B1", 1)]
    later = sorted((r.id, r.version) for r in H.buildings_as_of(v, "2010-06-01").collect())
    assert later == [("B1", 2), ("B2", 1), ("B3", 3)]


def test_session_activity_matches_a_sorted_scan(spark, smoke_dir):
    log = spark.read.parquet(os.path.join(smoke_dir, "api_requests.parquet"))
    got = Counter(
        (r.session_id, r.session_start, r.session_end, r.requests, r.searches) for r in R.session_activity(log, 30).collect()
    )
    seen = {}
    for r in pq.read_table(os.path.join(smoke_dir, "api_requests.parquet")).to_pylist():
        seen[r["request_id"]] = r
    per = defaultdict(list)
    for r in seen.values():
        per[r["session_id"]].append(r)
    want = Counter()
    for sid, rs in per.items():
        rs.sort(key=lambda r: r["requested_at"])
        start = prev = rs[0]["requested_at"]
        n = s = 0
        for r in rs:
            if (r["requested_at"] - prev).total_seconds() > 1800:
                want[(sid, start.replace(tzinfo=None), prev.replace(tzinfo=None), n, s)] += 1
                start, n, s = r["requested_at"], 0, 0
            n += 1
            s += r["path"] == "/collections/panden/items"
            prev = r["requested_at"]
        want[(sid, start.replace(tzinfo=None), prev.replace(tzinfo=None), n, s)] += 1
    assert got == want


def test_quadtree_matches_recursive_split(spark):
    rng = random.Random(11)
    pts = [(rng.choice([0.0, 5.0, 10.0, rng.uniform(0, 10)]), rng.uniform(0, 10)) for _ in range(400)]
    pts += [(2.5, 2.5)] * 30
    df = spark.createDataFrame(pts, "x double, y double")
    got = sorted((r.level, r.xmin, r.ymin, r.xmax, r.ymax, r.units) for r in layout.quadtree_tiles(df, 25, 6, (0, 0, 10, 10)).collect())

    want = []

    def split(level, x0, y0, x1, y1, inside):
        if not inside:
            return
        if len(inside) <= 25 or level == 6:
            want.append((level, x0, y0, x1, y1, len(inside)))
            return
        cx, cy = (x0 + x1) / 2, (y0 + y1) / 2
        quads = {(0, 0): [], (1, 0): [], (0, 1): [], (1, 1): []}
        for x, y in inside:
            quads[(int(x >= cx), int(y >= cy))].append((x, y))
        for (qx, qy), sub in quads.items():
            split(level + 1, cx if qx else x0, cy if qy else y0, x1 if qx else cx, y1 if qy else cy, sub)

    split(0, 0.0, 0.0, 10.0, 10.0, pts)
    assert got == sorted(want)


def test_connected_components_match_union_find(spark):
    rng = random.Random(2)
    nodes = [f"n{i:03d}" for i in range(200)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(150)]
    edges += [(nodes[i], nodes[i + 1]) for i in range(100, 160)]
    parent = {n: n for n in nodes}

    def find(a):
        while parent[a] != a:
            a = parent[a]
        return a

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    want = {n: min(g) for g in groups.values() for n in g}
    got = graph.connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"), spark.createDataFrame(edges, "src string, dst string")
    )
    assert {r.node: r.component for r in got.collect()} == want


def test_families(spark):
    df = spark.createDataFrame(
        [("/",), ("/collections",), ("/collections/panden/items",), ("/collections/panden/items/0001",),
         ("/collections/verblijfsobjecten/items/x",), ("/collections/verblijfsobjecten/items",), ("/other",)],
        "path string",
    )
    assert [r.f for r in df.select(R.family(F.col("path")).alias("f")).collect()] == [
        "landing", "collections", "building_search", "building_item", "unit_item", "unit_listing", "other"
    ]


def test_version_summary_matches_python(spark, data_dir):
    from kavel.sources.landing import read_table

    base = os.path.join(data_dir, "odd")
    v = H.versions(read_table(spark, base, "pand_xml"), "Pand")
    rows = [r for r in v.collect() if r.id is not None]
    per = defaultdict(list)
    for r in rows:
        per[r.id].append(r)
    want = {}
    for oid, rs in per.items():
        versions = {r.version for r in rs if r.version is not None}
        begins = [r.begin for r in rs if r.begin is not None]
        open_v = {r.version for r in rs if r.active and r.version is not None}

        def key(r):
            return (r.version is not None, r.version or 0, r.registered_at is not None, r.registered_at or dt.datetime.min, r.record_id)

        want[oid] = (len(versions), min(begins, default=None), max(begins, default=None), len(open_v), max(rs, key=key).status)
    got = {
        r.id: (r.versions, r.first_begin, r.last_begin, r.open_versions, r.latest_status)
        for r in H.object_version_summary(v).collect()
    }
    assert got == want


def test_log_reports_do_not_depend_on_the_session_time_zone(spark, smoke_dir):
    log = spark.read.parquet(os.path.join(smoke_dir, "api_requests.parquet"))
    results = []
    for tz in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", tz)
        try:
            results.append(
                [sorted(map(tuple, f(log).collect())) for f in (R.request_mix_daily, R.hot_localities_hourly, R.session_activity)]
            )
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results[0] == results[1]


def test_quadtree_second_pass_matches_one_pass(spark, monkeypatch):
    rng = random.Random(5)
    pts = [(rng.uniform(0, 1), rng.uniform(0, 1)) for _ in range(300)] + [(9.5, 9.5)] * 40
    df = spark.createDataFrame(pts, "x double, y double")
    one = sorted(map(tuple, layout.quadtree_tiles(df, 20, 8, (0, 0, 10, 10)).collect()))
    monkeypatch.setattr(layout, "FIRST_PASS_LEVELS", 2)
    two = sorted(map(tuple, layout.quadtree_tiles(df, 20, 8, (0, 0, 10, 10)).collect()))
    assert one == two and sum(t[-1] for t in one) == len(pts)
