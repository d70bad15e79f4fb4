"""Physical plans: filters reach the scan, joins are equi-joins, ingest does not shuffle."""

import os

from pyspark.sql import functions as F

from kavel.operators import ingest, search, zones
from kavel.plans.register import Register


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_box_filter_is_pushed_to_the_parquet_scan(spark, smoke_dir, tmp_path):
    path = str(tmp_path / "buildings")
    Register(spark, smoke_dir).buildings.write.parquet(path)
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        published = spark.read.parquet(path)
        plan = _plan(search.buildings_in_box(published, (140000, 430000, 200000, 490000)))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PushedFilters" in plan and "GreaterThanOrEqual(bbox.xmin,140000.0)" in plan


def test_spatial_joins_have_no_nested_loops(spark, smoke_dir):
    reg = Register(spark, smoke_dir)
    for df in (
        zones.building_locality_pairs(reg.buildings, reg.localities),
        zones.overlapping_buildings(reg.buildings),
    ):
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
        assert "HashJoin" in plan or "SortMergeJoin" in plan


def test_ingest_of_a_split_table_has_no_exchange(spark, smoke_dir, tmp_path):
    path = str(tmp_path / "pand")
    Register(spark, smoke_dir).pand_xml.repartition(16).write.parquet(path)
    records = spark.read.parquet(path)
    assert records.rdd.getNumPartitions() >= 4
    plan = _plan(ingest.ingest_buildings(records))
    assert "Exchange" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_page_is_a_top_k_not_a_full_sort(spark, smoke_dir):
    reg = Register(spark, smoke_dir)
    page = search.page(reg.buildings.select("id"), ["id"], 50, 0)
    plan = page._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
