import glob
import json
import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from kavel.operators import estimates, zones
from kavel.plans import jobs
from kavel.plans.register import Register


@pytest.fixture(scope="module")
def reg(spark, data_dir):
    return Register(spark, os.path.join(data_dir, "odd"))


def test_floor_area_quantiles_are_members_near_the_rank(reg):
    rows = reg.units.where(F.col("floor_area").isNotNull()).select("purpose", "floor_area").collect()
    groups = defaultdict(list)
    for r in rows:
        groups[r.purpose].append(r.floor_area)
    for r in estimates.approx_floor_area_quantiles(reg.units).collect():
        vals = sorted(groups[r.purpose])
        n = len(vals)
        assert r.n == n
        for p, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            exact = math.ceil(p * n)
            assert ranks and min(abs(k - exact) for k in ranks) <= 0.01 * n + 1


def test_sample_laws(reg):
    assignment = zones.building_locality_assignment(reg.buildings, reg.localities).cache()
    per = Counter(r.locality_id for r in assignment.collect() if r.locality_id is not None)
    members = {(r.locality_id, r.building_id) for r in assignment.collect()}
    s1 = estimates.sample_buildings_per_locality(assignment, k=7, seed=3).collect()
    s2 = estimates.sample_buildings_per_locality(assignment, k=7, seed=3).collect()
    assert sorted(s1) == sorted(s2)
    assert all((r.locality_id, r.building_id) in members for r in s1)
    assert len({r.building_id for r in s1}) == len(s1)
    got = Counter(r.locality_id for r in s1)
    assert got == {loc: min(7, n) for loc, n in per.items()}


def test_salted_sample_keeps_exactly_k_of_a_hot_group(spark):
    df = spark.range(5000).select(F.lit("hot").alias("g"), F.col("id").cast("string").alias("item"))
    df = df.unionByName(spark.createDataFrame([("cold", "a"), ("cold", "b")], "g string, item string"))
    got = Counter(r.g for r in estimates.sample_per_group(df, "g", "item", 100, 1, salts=16).collect())
    assert got == {"hot": 100, "cold": 2}


def test_imputed_years_fill_every_gap(reg):
    out = estimates.impute_build_year(reg.buildings, reg.localities).collect()
    assert all(r.build_year is not None for r in out)
    for r in out:
        if r.recorded_year is not None and r.recorded_year != 1005:
            assert r.build_year == r.recorded_year and not r.imputed
        else:
            assert r.imputed


def test_imputed_areas_keep_plausible_values(reg):
    out = estimates.impute_floor_area(reg.units, reg.buildings).collect()
    assert len(out) == reg.units.count()
    for r in out:
        if r.recorded_area is not None and 5 <= r.recorded_area <= 50000:
            assert r.floor_area == r.recorded_area and r.method == "observed"
        else:
            assert r.imputed


def test_imputing_areas_parses_the_units_once(reg):
    extract = set(reg.vbo_xml.inputFiles())
    assert extract and not extract & set(estimates.impute_floor_area(reg.units, reg.buildings).inputFiles())


def test_export_writes_exactly_the_returned_features(spark, smoke_dir, tmp_path):
    out = str(tmp_path / "export")
    feats = jobs.export_buildings_geojson(spark, smoke_dir, target="EPSG:4326", out=out)
    returned = Counter(r.feature for r in feats.collect())
    written = Counter()
    for f in glob.glob(os.path.join(out, "*.geojson")):
        for feat in json.load(open(f))["features"]:
            written[json.dumps(feat, separators=(",", ":"))] += 1
    assert written == Counter(json.dumps(json.loads(t), separators=(",", ":")) for t in returned.elements())
    sample = json.loads(next(iter(returned)))
    if sample["geometry"]:
        lon, lat = sample["geometry"]["coordinates"][0][0]
        assert 3 < lon < 8 and 50 < lat < 54
