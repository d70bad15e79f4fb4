import json
import math

import pytest
from pyspark.sql import functions as F

from kavel.operators import changes, ingest, tiles
from kavel.plans import jobs
from kavel.plans.register import Register
from records import building, history, landing, square

HOUSE, LARGER = square(0, 0, 10, 10), square(0, 0, 20, 10)


@pytest.fixture(scope="module")
def records(spark):
    h = history
    return landing(
        spark,
        [
            building("same", ring=HOUSE, hist=h(1, "2010-01-01")),
            building("new", ring=HOUSE, hist=h(1, "2020-06-01")),
            building("gone", ring=HOUSE, hist=h(1, "2010-01-01", "2021-01-01")),
            building("ends on the day", ring=HOUSE, hist=h(1, "2010-01-01", "2020-01-01")),
            building("rebuilt", "in use", "1960", ring=HOUSE, hist=h(1, "2010-01-01", "2020-05-05")),
            building("rebuilt", "in use", None, ring=LARGER, hist=h(2, "2020-05-05", empty_end=True)),
            building("renumbered only", ring=HOUSE, hist=h(1, "2010-01-01", "2020-05-05")),
            building("renumbered only", ring=HOUSE, hist=h(2, "2020-05-05")),
            building("corrected", "planned", ring=HOUSE, hist=h(1, "2010-01-01", registered="2010-01-01T00:00:00.000")),
            building("corrected", "in use", ring=HOUSE, hist=h(1, "2020-02-02", registered="2010-01-02T00:00:00.000")),
            building("two open", "planned", ring=HOUSE, hist=h(1, "2010-01-01")),
            building("two open", "in use", ring=HOUSE, hist=h(2, "2020-05-05")),
            building("no outline", hist=h(1, "2010-01-01", "2020-05-05")),
            building("no outline", ring=HOUSE, hist=h(2, "2020-05-05")),
            building("bad end", ring=HOUSE, hist=h(1, "2010-01-01", "soon")),
            building("bad begin", ring=HOUSE, hist=h(1, "2020-13-01")),
            building(None, ring=HOUSE, hist=h(1, "2020-06-01")),
        ],
    )


def test_changes_between_two_dates(records):
    found = {r.id: (r.change, r.changed_fields) for r in changes.changes(records, ingest.PAND, "2020-01-01", "2022-01-01").collect()}
    assert found == {
        "new": ("added", []),
        "gone": ("removed", []),
        "rebuilt": ("changed", ["build_year", "geom"]),
        "corrected": ("added", []),
        "two open": ("changed", ["status"]),
        "no outline": ("changed", ["geom"]),
    }


def test_swapped_dates_swap_the_changes(spark, smoke_dir):
    there = {(r[0], r[1]): (r[2], r[3]) for r in jobs.register_changes(spark, smoke_dir).collect()}
    back = {(r[0], r[1]): (r[2], r[3]) for r in jobs.register_changes(spark, smoke_dir, "2025-12-08", "2020-01-01").collect()}
    other = {"added": "removed", "removed": "added", "changed": "changed"}
    assert back == {k: (other[change], fields) for k, (change, fields) in there.items()}
    assert {k[0] for k in there} >= {"Pand", "Verblijfsobject"}


def test_register_changes_agree_with_the_register_on_either_date(spark, smoke_dir):
    old, new = ({r.id for r in jobs.buildings_as_of(spark, smoke_dir, d).collect()} for d in ("2020-01-01", "2025-12-08"))
    found = {(r.id, r.change) for r in jobs.register_changes(spark, smoke_dir).where("object_type = 'Pand' AND change != 'changed'").collect()}
    assert found == {(i, "added") for i in new - old} | {(i, "removed") for i in old - new}


@pytest.mark.parametrize("zoom, part", [(12, 1000), (9, 7)])
def test_every_building_is_in_every_tile_it_covers(spark, smoke_dir, monkeypatch, zoom, part):
    monkeypatch.setattr(tiles, "PART", part)
    rows = Register(spark, smoke_dir).buildings.where("geom IS NOT NULL").collect()
    edge, expected = 215.04 * 2 ** (12 - zoom), {}
    for r in rows:
        for x in range(math.floor((r.bbox.xmin + 285401.92) / edge), math.floor((r.bbox.xmax + 285401.92) / edge) + 1):
            for y in range(math.floor((903401.92 - r.bbox.ymax) / edge), math.floor((903401.92 - r.bbox.ymin) / edge) + 1):
                expected.setdefault((x, y), []).append((str(r.id), [[[p.x, p.y] for p in r.geom[0][0]]]))
    found = {}
    for r in jobs.building_map_tiles(spark, smoke_dir, zoom).collect():
        document = json.loads(r.document)
        assert list(document) == ["type", "features"] and document["type"] == "FeatureCollection" and r.buildings == len(document["features"])
        found[r.tile_x, r.tile_y] = sorted((str(f["properties"]["id"]), f["geometry"]["coordinates"]) for f in document["features"])
    assert found == {k: sorted(v) for k, v in expected.items()}


def test_large_building_and_rows_without_outline(spark):
    ring = square(-285401.0, 903001.0, -285001.0, 903401.0)
    b = ingest.ingest_buildings(landing(spark, [building("b", ring=ring), building("b", ring=ring), building("c")]))
    assert sorted(tiles.building_tiles(b).select("tile_x", "tile_y", F.col("buildings")).collect()) == [(x, y, 2) for x in (0, 1) for y in (0, 1)]
