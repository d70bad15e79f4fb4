"""Reports on the odd tables against plain-Python versions of their rules."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
import xml_model as M
from test_zone_jobs import intersects, odd, on_edge, rings_of

from kavel.operators import history as H
from kavel.operators import quality, zones
from kavel.operators import requests as R
from kavel.plans import jobs
from kavel.plans.register import Register


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def reg(spark, base):
    return Register(spark, base)


def test_changes_per_month(spark, reg):
    vers = []
    for t, table in (("Pand", reg.pand_xml), ("Verblijfsobject", reg.vbo_xml), ("Woonplaats", reg.woonplaats_xml)):
        vers += [r for r in H.versions(table, t).collect() if r.id is not None and r.version is not None]
    events = set()
    for r in vers:
        if r.begin is not None:
            events.add((r.object_type, r.id, r.version, r.begin.replace(day=1), "begin"))
        if r.end_date is not None:
            events.add((r.object_type, r.id, r.version, r.end_date.replace(day=1), "end"))
    want = defaultdict(lambda: [0, 0, 0])
    for t, _, v, m, kind in events:
        if kind == "begin":
            want[(t, m)][0 if v == 1 else 1] += 1 if v >= 1 else 0
        else:
            want[(t, m)][2] += 1
    want = {k: tuple(v) for k, v in want.items() if any(v)}
    got = {(r.object_type, r.month): (r.new_objects, r.changed, r.ended) for r in jobs.changes_per_month(spark, reg.base).collect()}
    assert got == want


def test_duplicate_current_ids(spark, reg):
    got = {(r.object_type, r.id): (r.rows, r.distinct_rows) for r in jobs.duplicate_current_ids(spark, reg.base).collect()}
    want = {}
    for t, df in (("Pand", reg.buildings), ("Verblijfsobject", reg.units), ("Woonplaats", reg.localities)):
        rows = defaultdict(list)
        for r in df.collect():
            if r.id is not None:
                rows[r.id].append(repr(tuple(r)))
        for k, v in rows.items():
            if len(v) > 1:
                want[(t, k)] = (len(v), len(set(v)))
    assert got == want and want


def test_quarantine_lists_present_values_that_fail(spark, reg, base):
    import pyarrow.parquet as pq

    got = Counter(tuple(r) for r in jobs.quarantine_bad_records(spark, base).collect())
    want = Counter()
    checks = {
        "Pand": (M.building_row, "pand_xml", [("doc_date", "Objecten:documentdatum", 3), ("build_year", "Objecten:oorspronkelijkBouwjaar", 2), ("geom", "gml:posList", 4)]),
        "Verblijfsobject": (M.unit_row, "vbo_xml", [("doc_date", "Objecten:documentdatum", 3), ("floor_area", "Objecten:oppervlakte", 4), ("geom", "gml:pos", 7)]),
        "Woonplaats": (M.locality_row, "woonplaats_xml", [("doc_date", "Objecten:documentdatum", 3), ("geom", "gml:posList", 4)]),
    }
    for t, (model, table, fields) in checks.items():
        tb = pq.read_table(os.path.join(base, f"{table}.parquet")).to_pylist()
        for rec in tb:
            row = model(rec["xml"])
            if row is None:
                continue
            root, prefixes = M.parse(rec["xml"], {"Pand": "Objecten:Pand", "Verblijfsobject": "Objecten:Verblijfsobject", "Woonplaats": "Objecten:Woonplaats"}[t])
            for name, qname, idx in fields:
                raw = M.first_text(root, prefixes, qname)
                if raw is not None and row[idx] is None:
                    want[(rec["record_id"], t, row[0], name, raw)] += 1
    assert got == want and want


def test_locality_adjacency_pairs(spark, reg):
    locs = [r for r in reg.localities.collect() if r.geom is not None and r.id is not None]
    want = set()
    for a in locs:
        for b in locs:
            if a.id < b.id and intersects(a.geom, b.geom):
                want.add((a.id, b.id))
    got = {(r.locality_a, r.locality_b) for r in zones.locality_adjacency(reg.localities).collect()}
    assert got == want and want


def test_assignment_by_envelope_centre(spark, reg):
    locs = [r for r in reg.localities.collect() if r.geom is not None and r.id is not None]
    best = {}
    for r in reg.buildings.collect():
        if r.id is None:
            continue
        key = (r.doc_date is not None, r.doc_date or dt.date.min, -(r.bbox.xmin if r.bbox else float("inf")) if r.bbox else float("-inf"))
        if r.id not in best or key > best[r.id][0]:
            best[r.id] = (key, r)
    want = {}
    for bid, (_, r) in best.items():
        if r.bbox is None:
            want[bid] = None
            continue
        c = ((r.bbox.xmin + r.bbox.xmax) / 2, (r.bbox.ymin + r.bbox.ymax) / 2)
        hits = sorted(z.id for z in locs if odd(c, rings_of(z.geom)) or on_edge(c, rings_of(z.geom)))
        want[bid] = hits[0] if hits else None
    got = {r.building_id: r.locality_id for r in zones.building_locality_assignment(reg.buildings, reg.localities).collect()}
    assert got == want


def test_top_terms_bounds(spark, reg):
    terms = [r.term for r in R.search_terms(reg.requests).collect()]
    n = len(terms)
    counts = Counter(terms)
    got = {r.term: r.searches_approx for r in R.approx_top_search_terms(reg.requests).collect()}
    for t, c in counts.items():
        if c >= 0.01 * n:
            assert t in got
        if c < 0.005 * n:
            assert t not in got
    for t, v in got.items():
        assert abs(v - counts[t]) <= 0.001 * n


def test_resolve_requested_ids(spark, reg):
    b = Counter(r.id for r in reg.buildings.collect())
    u = Counter(r.id for r in reg.units.collect())
    got = {r.request_id: (r.collection, r.object_id, r.matches, r.found) for r in R.resolve_requested_ids(reg.requests, reg.buildings, reg.units).collect()}
    want = {}
    for r in reg.requests.collect():
        for coll, prefix, table in (("panden", "/collections/panden/items/", b), ("verblijfsobjecten", "/collections/verblijfsobjecten/items/", u)):
            if r.path.startswith(prefix):
                oid = r.path.rsplit("/", 1)[-1]
                want[r.request_id] = (coll, oid, table[oid], table[oid] > 0)
    assert got == want


def test_units_without_building_and_profile(spark, reg):
    ids = {r.id for r in reg.buildings.collect() if r.id is not None}
    units = reg.units.collect()
    want = {(u.id, u.building_id, "no_reference" if u.building_id is None else "unknown_building") for u in units if u.building_id is None or u.building_id not in ids}
    got = {tuple(r) for r in quality.units_without_building(reg.units, reg.buildings).collect()}
    assert got == want
