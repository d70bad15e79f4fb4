"""Jobs parse only the fields they need, and the jobs built on them agree."""

from kavel.plans import jobs
from kavel.plans.register import Register


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_counting_and_narrow_jobs_parse_no_geometry(spark, smoke_dir):
    assert "pos" in plan(Register(spark, smoke_dir).units)
    for job in (jobs.collection_counts, jobs.floor_area_by_purpose, jobs.shared_main_addresses, jobs.units_per_building_profile):
        assert "gml:pos" not in plan(job(spark, smoke_dir))
    assert "identificatie" not in plan(jobs.collection_counts(spark, smoke_dir))


def test_narrow_tables_hold_the_same_values(spark, smoke_dir):
    reg = Register(spark, smoke_dir)
    assert sorted(map(str, reg.units_with("purpose", "geom").collect())) == sorted(map(str, reg.units.select("purpose", "geom").collect()))
    assert reg.buildings_with().count() == reg.buildings.count()


def test_units_in_localities_group_to_the_purpose_mix(spark, smoke_dir):
    rows = jobs.units_in_localities(spark, smoke_dir)
    got = {(r.locality_id, r.purpose): r["count"] for r in rows.groupBy("locality_id", "purpose").count().collect()}
    mix = jobs.locality_purpose_mix(spark, smoke_dir)
    assert got and got == {(r.locality_id, r.purpose): r.units for r in mix.collect()}


def test_search_window_gives_all_three_filters(spark, smoke_dir):
    rows = jobs.building_search_window(spark, smoke_dir).collect()
    assert rows and len({r.postcode for r in rows}) == 1 and all(r.locality_id for r in rows)
    term = jobs.most_searched_locality(Register(spark, smoke_dir))
    wider = jobs.building_search(spark, smoke_dir, locality=term, postcode=rows[0].postcode)
    assert {tuple(r) for r in rows} <= {tuple(r) for r in wider.collect()}
