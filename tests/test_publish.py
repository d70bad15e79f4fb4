import os
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kavel import schemas
from kavel.operators import ingest
from kavel.plans import publish
from kavel.plans.register import Register
from kavel.sources import tables


def _rows(df):
    return Counter(tuple(str(v) for v in r) for r in df.collect())


def test_batched_load_resumes_without_loading_a_file_twice(spark, smoke_dir, tmp_path):
    reg = Register(spark, smoke_dir)
    target = str(tmp_path / "buildings")
    calls = {"n": 0}

    def failing(records):
        calls["n"] += 1
        if calls["n"] == 3:
            raise RuntimeError("stopped part-way")
        return ingest.ingest_buildings(records)

    with pytest.raises(RuntimeError):
        tables.load_in_batches(reg.pand_xml, failing, target, batches=4)
    tables.load_in_batches(reg.pand_xml, ingest.ingest_buildings, target, batches=4, resume=True)
    loaded = tables.read_loaded(spark, target, schemas.BUILDINGS)
    assert _rows(loaded) == _rows(reg.buildings)


def test_publish_writes_four_tables_and_a_rerun_replaces_them(spark, smoke_dir, tmp_path):
    reg = Register(spark, smoke_dir)
    target = str(tmp_path / "register")
    first = {r.table: r.rows_written for r in publish.publish_register(spark, smoke_dir, target, preview=False).collect()}
    assert first == {
        "buildings": reg.buildings.count(),
        "units": reg.units.count(),
        "localities": reg.localities.count(),
        "postcodes": reg.postcodes.count(),
    }
    again = {r.table: r.rows_written for r in publish.publish_register(spark, smoke_dir, target, preview=False).collect()}
    assert again == first
    resumed = {r.table: r.rows_written for r in publish.publish_register(spark, smoke_dir, target, resume=True, preview=False).collect()}
    assert resumed == first
    out = publish.read_published(spark, target)
    assert _rows(out["units"]) == _rows(reg.units)
    assert _rows(out["buildings"]) == _rows(reg.buildings)


def _delivery(spark, smoke_dir, folder, files):
    """The landing tables as the first so many of five extract files each."""
    os.makedirs(folder)
    shutil.copyfile(f"{smoke_dir}/postcode_areas.parquet", f"{folder}/postcode_areas.parquet")
    for name in publish.EXTRACTS.values():
        df = spark.read.parquet(f"{smoke_dir}/{name}.parquet")
        df.withColumn("source_file", F.concat(F.lit("file "), F.col("record_id") % 5)).where(F.col("record_id") % 5 < files).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_any_split_of_the_files_publishes_the_same_tables(spark, smoke_dir, tmp_path, monkeypatch):
    reg, target = Register(spark, smoke_dir), str(tmp_path / "register")
    first, second, whole = (_delivery(spark, smoke_dir, tmp_path / str(n), n) for n in (1, 3, 5))
    publish.publish_register(spark, first, target, preview=False)
    before = publish.read_published(spark, target)["buildings"].count()

    write = publish._write_table
    monkeypatch.setattr(publish, "_write_table", lambda table, *rest, **more: write(table, *rest, **more) if table == "buildings" else 1 / 0)
    with pytest.raises(ZeroDivisionError):
        publish.publish_new_files(spark, second, target)
    monkeypatch.setattr(publish, "_write_table", write)
    assert publish.read_published(spark, target)["buildings"].count() == before

    total = {}
    for base in (second, whole, whole):
        rows = {r.table: r for r in publish.publish_new_files(spark, base, target).collect()}
        for table, r in rows.items():
            assert r.rows_total == total.get(table, r.rows_total - r.rows_appended) + r.rows_appended
            total[table] = r.rows_total
    assert all((r.files_added, r.rows_appended) == (0, 0) for r in rows.values())
    out = publish.read_published(spark, target)
    assert _rows(out["buildings"]) == _rows(reg.buildings)
    assert _rows(out["units"]) == _rows(reg.units)
    assert _rows(out["localities"]) == _rows(reg.localities)
    assert _rows(out["postcodes"]) == _rows(reg.postcodes)


def test_clustered_units_are_in_curve_order_and_skip_row_groups(spark, data_dir, tmp_path):
    import pyarrow.parquet as pq

    from kavel.functions import geometry as G
    from kavel.operators import layout

    reg = Register(spark, os.path.join(data_dir, "sf0.01"))
    out = str(tmp_path / "units")
    layout.write_clustered(reg.units, out, partitions=4)
    back = spark.read.parquet(out)
    assert _rows(back) == _rows(reg.units)
    files = sorted(f for f in os.listdir(out) if f.endswith(".parquet"))
    keys = []
    for f in files:
        t = pq.read_table(os.path.join(out, f), columns=["geom"]).to_pylist()
        keys.append([row["geom"] for row in t])
    located = spark.createDataFrame([(g["x"], g["y"]) for part in keys for g in part if g], "x double, y double")
    curve = [r.k for r in located.select(G.hilbert_key("x", "y").alias("k")).collect()]
    assert curve == sorted(curve)
    meta = pq.ParquetFile(os.path.join(out, files[0])).metadata
    assert meta.row_group(0).column(0).compression == "ZSTD"
    assert back.where(F.col("geom").isNull()).count() == reg.units.where(F.col("geom").isNull()).count()
