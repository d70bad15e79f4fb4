"""Jobs that keep a table: written, replaced or merged on a second run, resumed after a stop."""

import glob
import json
import os
import shutil

import pytest
from pyspark.sql import functions as F

from kavel import schemas
from kavel.operators import ingest, layout
from kavel.plans import jobs, publish
from kavel.sources import tables
from kavel.sources.sinks import write_geojson
from kavel.streaming import jobs as streams


@pytest.fixture
def two_registers(spark, smoke_dir, tmp_path):
    """The landing tables, and a later delivery that holds half of the buildings and units."""
    later = tmp_path / "later"
    later.mkdir()
    for name in ("woonplaats_xml", "postcode_areas"):
        shutil.copyfile(f"{smoke_dir}/{name}.parquet", later / f"{name}.parquet")
    for name in ("pand_xml", "vbo_xml"):
        spark.read.parquet(f"{smoke_dir}/{name}.parquet").where("record_id % 2 = 0").write.parquet(f"{later}/{name}.parquet")
    return smoke_dir, str(later)


def test_a_stopped_publication_resumes_with_its_own_data(spark, two_registers, tmp_path, monkeypatch):
    first, later = two_registers
    target = str(tmp_path / "register")
    before = {r.table: r.rows_written for r in publish.publish_register(spark, first, target, preview=False).collect()}
    load = tables.load_in_batches

    def stops_at_units(records, parse, to, *args, **kwargs):
        if "/units" in to:
            raise RuntimeError("stopped part-way")
        return load(records, parse, to, *args, **kwargs)

    monkeypatch.setattr(tables, "load_in_batches", stops_at_units)
    with pytest.raises(RuntimeError):
        publish.publish_register(spark, later, target, preview=False)
    monkeypatch.setattr(tables, "load_in_batches", load)
    after = {r.table: r.rows_written for r in publish.publish_register(spark, later, target, resume=True, preview=False).collect()}
    assert after["units"] == ingest.ingest_units(jobs._reg(spark, later).vbo_xml).count() < before["units"]
    assert publish.read_published(spark, target)["units"].count() == after["units"]
    assert publish.read_published(spark, target)["buildings"].count() == after["buildings"] < before["buildings"]


def test_ingest_replaces_and_merge_keeps(spark, two_registers, tmp_path):
    first, later = two_registers
    target, snapshot = str(tmp_path / "buildings"), str(tmp_path / "snapshot")
    assert jobs.ingest_buildings(spark, first, target).count() > jobs.ingest_buildings(spark, later, target).count()
    assert tables.read_loaded(spark, target, schemas.BUILDINGS).count() == jobs._reg(spark, later).buildings.count()
    half = jobs.merge_building_versions(spark, later, snapshot).collect()
    whole = sorted(jobs.merge_building_versions(spark, first, snapshot).collect())
    assert len(half) < len(whole)
    assert whole == sorted(jobs.merge_building_versions(spark, later, snapshot).collect())
    assert whole == sorted(jobs.merge_building_versions(spark, first).collect())


def test_quarantine_is_written(spark, smoke_dir, tmp_path):
    target = str(tmp_path / "quarantine")
    rows = jobs.quarantine_bad_records(spark, smoke_dir, target).count()
    assert rows == tables.read_loaded(spark, target).count() == jobs.quarantine_bad_records(spark, smoke_dir, target).count()


def test_an_export_replaces_the_earlier_one(spark, tmp_path):
    out = str(tmp_path / "export")
    features = spark.range(40).select(F.format_string('{"id": %d}', "id").alias("feature"))
    write_geojson(features.repartition(4), out)
    write_geojson(features.where("id < 7"), out, single_file=True)
    (file,) = glob.glob(f"{out}/*.geojson")
    with open(file) as f:
        assert sorted(x["id"] for x in json.load(f)["features"]) == list(range(7))


def test_log_streams_keep_every_request_in_any_file_order(spark, smoke_dir, tmp_path):
    log = spark.read.parquet(f"{smoke_dir}/api_requests.parquet")
    bounds = log.approxQuantile("request_id", [0.5], 0.0)[0]
    for n, part in enumerate([log.where(F.col("request_id") > bounds), log.where(F.col("request_id") <= bounds)]):
        part.coalesce(1).write.parquet(str(tmp_path / f"part{n}"))
        (file,) = glob.glob(str(tmp_path / f"part{n}" / "*.parquet"))
        os.makedirs(tmp_path / "log", exist_ok=True)
        os.rename(file, tmp_path / "log" / f"api-{n}.parquet")
        os.utime(tmp_path / "log" / f"api-{n}.parquet", (1e9 + n, 1e9 + n))
    stream = streams.read_landing_stream(spark, str(tmp_path / "log"), "*.parquet", schemas.API_REQUESTS, max_files=1)
    streams.start_requests_per_minute(stream, str(tmp_path / "out"), str(tmp_path / "progress"))
    counted = spark.read.parquet(str(tmp_path / "out" / "current")).agg(F.sum("requests")).first()[0]
    assert counted == log.select("request_id").distinct().count()


def test_clustering_computes_its_keys_once(spark, tmp_path):
    spark.range(50).selectExpr("id", "named_struct('x', 1000D * id, 'y', 300000D) AS geom").write.parquet(str(tmp_path / "points"))
    points = spark.read.parquet(str(tmp_path / "points"))
    ordered = layout.hilbert_order(points)
    assert sorted(ordered.collect()) == sorted(points.collect())
    assert not set(points.inputFiles()) & set(ordered.inputFiles())
