import os
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from kavel import schemas
from kavel.operators import requests as R
from kavel.operators import search
from kavel.plans import jobs
from kavel.plans.register import Register
from kavel.streaming import jobs as S


def test_replay_matches_one_search_at_a_time(spark, smoke_dir):
    reg = Register(spark, smoke_dir)
    b, L, P = reg.buildings.cache(), reg.localities.cache(), reg.postcodes.cache()
    got = {r.request_id: r for r in R.replay_building_searches(reg.requests, b, L, P).collect()}
    seen = {}
    for r in pq.read_table(os.path.join(smoke_dir, "api_requests.parquet")).to_pylist():
        if r["path"] == "/collections/panden/items":
            seen[r["request_id"]] = r
    assert set(got) == set(seen)
    cache = {}
    for rid, r in seen.items():
        limit = 50 if r["limit"] is None else r["limit"]
        offset = 0 if r["offset"] is None else r["offset"]
        coords = [r[k] for k in ("minx", "miny", "maxx", "maxy")]
        pc = (r["postcode_4"] or "").strip()
        reason = None
        if not 1 <= limit <= 1000:
            reason = "limit"
        elif offset < 0:
            reason = "offset"
        elif 0 < sum(c is not None for c in coords) < 4:
            reason = "partial_box"
        elif r["crs"] is not None and r["crs"] not in ("EPSG:28992", "EPSG:4326", "CRS84", "EPSG:3857"):
            reason = "crs"
        elif pc and not pc.isdigit():
            reason = "postcode"
        assert got[rid].reason == reason, rid
        assert got[rid].valid == (reason is None)
        if reason is not None:
            assert got[rid].total_feature_count is None
            continue
        box = tuple(coords) if coords[0] is not None else None
        loc = (r["woonplaats"] or "").strip() or None
        key = (box, loc and loc.lower(), loc, int(pc) if pc else None)
        if key not in cache:
            found = search.building_search(b, L, P, box, loc, int(pc) if pc else None)
            cache[key] = search.matched_count(found).first()[0]
        total = cache[key]
        assert got[rid].total_feature_count == total, rid
        assert got[rid].returned == min(limit, max(0, total - offset))


def _multiset(df, cols):
    return Counter(tuple(str(v) for v in r) for r in df.select(*cols).collect())


def test_stream_ingest_equals_batch_and_survives_restart(spark, smoke_dir, tmp_path):
    from kavel.operators import ingest

    root = str(tmp_path)
    for _ in range(2):
        stream = S.read_landing_stream(spark, smoke_dir, "pand_xml.parquet")
        S.start_ingest(stream, ingest.ingest_buildings, "Pand", f"{root}/t", f"{root}/q", f"{root}/cp")
    got = S.read_epochs(spark, f"{root}/t", schemas.BUILDINGS)
    want = Register(spark, smoke_dir).buildings
    cols = ["id", "status", "build_year", "doc_date", "geom", "bbox"]
    assert _multiset(got, cols) == _multiset(want, cols)


def test_dedupe_stream_keeps_each_request_once(spark, smoke_dir, tmp_path):
    root = str(tmp_path)
    stream = S.read_landing_stream(spark, smoke_dir, "api_requests.parquet", schemas.API_REQUESTS)
    S.start_dedupe(stream, f"{root}/t", f"{root}/cp")
    got = [r.request_id for r in S.read_epochs(spark, f"{root}/t", schemas.API_REQUESTS.__class__(
        [f for f in schemas.API_REQUESTS.fields if f.name in ("request_id",)])).collect()]
    ids = pq.read_table(os.path.join(smoke_dir, "api_requests.parquet")).column("request_id").to_pylist()
    assert sorted(got) == sorted(set(ids))


def test_stream_counts_per_minute_equal_the_batch_report(spark, smoke_dir, tmp_path):
    from kavel.plans.register import Register

    root = str(tmp_path)
    stream = S.read_landing_stream(spark, smoke_dir, "api_requests.parquet", schemas.API_REQUESTS)
    S.start_requests_per_minute(stream, f"{root}/t", f"{root}/cp")
    got = _multiset(spark.read.parquet(f"{root}/t/current"), ["minute", "family", "requests", "late"])
    want = _multiset(R.requests_per_minute(Register(spark, smoke_dir).requests), ["minute", "family", "requests", "late"])
    assert got == want


def test_live_sessions_are_closed_batch_sessions(spark, smoke_dir, tmp_path):
    import datetime as dt

    from kavel.plans.register import Register

    root = str(tmp_path)
    stream = S.read_landing_stream(spark, smoke_dir, "api_requests.parquet", schemas.API_REQUESTS)
    S.start_session_activity(stream, f"{root}/t", f"{root}/cp")
    cols = ["session_id", "session_start", "session_end", "requests", "searches"]
    exact = R.session_activity(Register(spark, smoke_dir).requests)
    live = Counter(tuple(r) for r in S.read_epochs(spark, f"{root}/t", exact.schema).select(*cols).collect())
    batch = Counter(tuple(r) for r in exact.select(*cols).collect())
    assert live and not (live - batch)
    newest = max(k[2] for k in batch)
    for k in batch - live:
        assert k[2] + dt.timedelta(minutes=30) > newest - dt.timedelta(days=3)


def test_streamed_replay_equals_the_batch_replay(spark, smoke_dir, tmp_path):
    from kavel.plans.register import Register

    reg = Register(spark, smoke_dir)
    root = str(tmp_path)
    stream = S.read_landing_stream(spark, smoke_dir, "api_requests.parquet", schemas.API_REQUESTS)
    S.start_replay(stream, reg.buildings, reg.localities, reg.postcodes, f"{root}/t", f"{root}/cp")
    batch = R.replay_building_searches(reg.requests, reg.buildings, reg.localities, reg.postcodes)
    cols = ["request_id", "valid", "reason", "total_feature_count", "returned"]
    assert _multiset(S.read_epochs(spark, f"{root}/t", batch.schema), cols) == _multiset(batch, cols)


def test_streamed_unit_listings_equal_the_batch_replay(spark, smoke_dir):
    from kavel.plans import jobs

    streamed = jobs.replay_unit_listings_stream(spark, smoke_dir).collect()
    assert sorted(map(str, streamed)) == sorted(map(str, jobs.replay_unit_listings(spark, smoke_dir).collect()))


def test_a_log_delivered_as_a_folder_of_files_is_streamed_whole(spark, tmp_path):
    # made-up requests: 40 in as many minutes, every fourth delivered twice
    logged = spark.range(40).selectExpr("id AS request_id", "timestamp_seconds(1.7e9 + 60 * id) AS requested_at", "'/collections' AS path")
    log = logged.unionByName(logged.where("request_id % 4 = 0")).withColumn("logged_at", F.col("requested_at"))
    log = log.select(*[F.col(f.name) if f.name in log.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.API_REQUESTS])
    log.repartition(3).write.parquet(str(tmp_path / "api_requests.parquet"))
    minutes = jobs.requests_per_minute(spark, str(tmp_path))
    assert minutes.count() == 40 and {r.requests for r in minutes.collect()} == {1}
    assert sorted(r.request_id for r in jobs.dedupe_request_log(spark, str(tmp_path)).collect()) == list(range(40))
