"""The service's documents: pages hold every row once and in order, and single objects are answered."""

import json


from kavel.plans import jobs
from kavel.plans.register import Register


def check_pages(rows, limit=50):
    ids = []
    for number, r in enumerate(sorted(rows, key=lambda r: r.page)):
        d = json.loads(r.document)
        assert r.page == number and d["type"] == "FeatureCollection" and d["total_feature_count"] == r.total_feature_count
        assert [f["properties"]["id"] for f in d["features"]] == r.feature_ids
        assert d["nr_of_returned_features"] == len(r.feature_ids) and d["current_offset"] == number * limit
        offsets = {link["rel"]: int(link["href"].rsplit("=", 1)[1]) for link in d["links"]}
        assert offsets.get("next") == (number * limit + limit if number * limit + limit < r.total_feature_count else None)
        assert offsets.get("previous") == (max(0, number * limit - limit) if number else None)
        ids += r.feature_ids
    assert len(ids) == rows[0].total_feature_count
    return ids


def test_unit_listing_pages(spark, smoke_dir):
    ids = check_pages(jobs.unit_listing_documents(spark, smoke_dir).collect())
    want = [r.id for r in Register(spark, smoke_dir).units_with("id").collect()]
    assert ids == sorted(want, key=lambda i: (i is not None, i))


def test_building_search_pages(spark, smoke_dir):
    rows = jobs.building_search_documents(spark, smoke_dir).collect()
    term = jobs.most_searched_locality(Register(spark, smoke_dir))
    assert check_pages(rows) == sorted(r.id for r in jobs.building_search(spark, smoke_dir, locality=term).collect())
    (empty,) = jobs.building_search_documents(spark, smoke_dir, locality="no such place").collect()
    assert (empty.page, empty.total_feature_count, empty.feature_ids) == (0, 0, []) and json.loads(empty.document)["features"] == []


def test_item_requests_are_answered(spark, smoke_dir):
    reg = Register(spark, smoke_dir)
    rows = jobs.answer_item_requests(spark, smoke_dir).collect()
    found = {r.request_id: r.found for r in jobs.resolve_requested_ids(spark, smoke_dir).collect()}
    crs = {r.request_id: r.crs for r in reg.requests.select("request_id", "crs").collect()}
    features = {r.id: r.feature for r in jobs.building_features_geojson(spark, smoke_dir).collect()}
    known = {None, "EPSG:28992", "EPSG:4326", "CRS84", "EPSG:3857"}
    assert {r.request_id for r in rows} == set(found) and len(rows) == len(found)
    for r in rows:
        assert r.reason == ("crs" if crs[r.request_id] not in known else None if found[r.request_id] else "unknown_id")
        assert (r.feature is None) == (r.reason is not None)
        if r.feature and r.collection == "panden" and crs[r.request_id] in (None, "EPSG:28992"):
            assert json.loads(r.feature)["properties"] == json.loads(features[r.object_id])["properties"]
