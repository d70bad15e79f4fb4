import datetime as dt
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
import xml_model as M
from pyspark.sql import functions as F
from records import building, history, landing, locality, square, unit

from kavel.functions import xml as X
from kavel.operators import ingest


def test_building_fields_and_odd_values(spark):
    xmls = [
        building("0503100000000001", ring=square(0, 0, 10, 10), extra=(
            "<gml:interior><gml:LinearRing><gml:posList>3 3 0 7 3 0 7 7 0 3 7 0 3 3 0</gml:posList></gml:LinearRing></gml:interior>"
        )),
        building("0503100000000001", hist=history(version=0, end="2019-03-01")),
        building("0503100000000002", status="demolished", year="unknown", date="2020-02-30"),
        building("0503100000000003", year="1965.0", date="01-03-2019", pos_text="0 0 0  10 0 0\n10 10 0 0 10 0 0 0 0"),
        building("0503100000000004", year="19 65", pos_text="0 0 0 10 0 0 10 10 0 0 10 0 1 1 0"),
        building("0503100000000005", year="1005", pos_text="0 0 0 10 0 0 10 10 0 0 10 0 0 0 0 7"),
        building("0503100000000006", year="", date="", hist=history(empty_end=True)),
        building("0503100000000007", status="in &amp; out", pos_text="0 0 0 x 0 0 10 10 0 0 0 0"),
    ]
    rows = {r.id: r for r in ingest.ingest_buildings(landing(spark, xmls)).collect()}
    assert set(rows) == {f"050310000000000{i}" for i in range(1, 8)}
    a = rows["0503100000000001"]
    assert (a.status, a.build_year, a.doc_date) == ("in use", 1965, dt.date(2019, 3, 1))
    assert [(p.x, p.y) for p in a.geom[0][0]] == square(0, 0, 10, 10) and len(a.geom) == 1 and len(a.geom[0]) == 1
    assert (a.bbox.xmin, a.bbox.ymin, a.bbox.xmax, a.bbox.ymax) == (0, 0, 10, 10)
    b = rows["0503100000000002"]
    assert (b.status, b.build_year, b.doc_date, b.geom, b.bbox) == ("demolished", None, None, None, None)
    c = rows["0503100000000003"]
    assert c.build_year is None and c.doc_date is None and c.geom is not None
    assert rows["0503100000000004"].geom is None  # not closed
    assert rows["0503100000000005"].build_year == 1005 and rows["0503100000000005"].geom is None
    assert rows["0503100000000006"].build_year is None
    assert rows["0503100000000007"].status == "in & out" and rows["0503100000000007"].geom is None


def test_unit_first_values_and_main_address(spark):
    xmls = [
        unit("0503010000000001", building_id="0503100000000001", point=(1.5, 2.5), address="0503200000000001",
             secondary="0503200000000009", area="85"),
        unit("0503010000000002", area="85.5", pos_text="4 5"),
        unit("0503010000000003", area="999999", pos_text="4 abc 0"),
        unit("0503010000000004", area="0", hist=history(end="2020-01-01")),
    ]
    rows = {r.id: r for r in ingest.ingest_units(landing(spark, xmls)).collect()}
    assert set(rows) == {"0503010000000001", "0503010000000002", "0503010000000003"}
    a = rows["0503010000000001"]
    assert (a.purpose, a.floor_area, a.building_id, a.address_id) == ("residential", 85, "0503100000000001", "0503200000000001")
    assert (a.geom.x, a.geom.y) == (1.5, 2.5) and (a.bbox.xmin, a.bbox.xmax) == (1.5, 1.5)
    assert rows["0503010000000002"].floor_area is None and (rows["0503010000000002"].geom.x, rows["0503010000000002"].geom.y) == (4, 5)
    assert rows["0503010000000003"].floor_area == 999999 and rows["0503010000000003"].geom is None


def test_locality_keeps_name_and_first_ring(spark):
    xmls = [locality("0100", "Den Kor Veldijk", square(0, 0, 20, 20)), locality("0007", "'s-Hoek", square(0, 0, 1, 1))]
    rows = {r.id: r for r in ingest.ingest_localities(landing(spark, xmls)).collect()}
    assert rows["0100"].name == "Den Kor Veldijk" and rows["0007"].name == "'s-Hoek"
    assert [(p.x, p.y) for p in rows["0100"].geom[0][0]] == square(0, 0, 20, 20)


def _spark_rows(df, kind):
    out = Counter()
    for r in df.collect():
        if kind == "unit":
            g = (r.geom.x, r.geom.y) if r.geom else None
            out[(r.id, r.status, r.purpose, r.doc_date, r.floor_area, r.building_id, r.address_id, g)] += 1
        else:
            g = tuple((p.x, p.y) for p in r.geom[0][0]) if r.geom else None
            second = r.status if kind == "building" else r.name
            third = r.build_year if kind == "building" else r.status
            out[(r.id, second, third, r.doc_date, g)] += 1
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ingest_matches_element_tree_model(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    from kavel.sources.landing import read_table

    cases = [
        ("pand_xml", ingest.ingest_buildings, M.building_row, "building"),
        ("vbo_xml", ingest.ingest_units, M.unit_row, "unit"),
        ("woonplaats_xml", ingest.ingest_localities, M.locality_row, "locality"),
    ]
    for table, job, model, kind in cases:
        got = _spark_rows(job(read_table(spark, base, table)), kind)
        want = Counter()
        for x in pq.read_table(os.path.join(base, f"{table}.parquet")).column("xml").to_pylist():
            row = model(x)
            if row is not None:
                if kind == "locality":
                    row = (row[0], row[1], row[2], row[3], row[4])
                want[row] += 1
        assert got == want, table


def test_comments_and_cdata(spark):
    # Made-up records: a commented-out status and a CDATA-wrapped name.
    a = building("0001", status="in use").replace(
        "<Objecten:status>in use</Objecten:status>",
        "<!-- <Objecten:status>old</Objecten:status> --><Objecten:status>in use</Objecten:status>",
    )
    b = locality("0002", "<![CDATA[Den Hoek]]>", square(0, 0, 1, 1))
    assert ingest.ingest_buildings(ingest.without_markup(landing(spark, [a]))).first().status == "in use"
    assert ingest.ingest_localities(ingest.without_markup(landing(spark, [b]))).first().name == "Den Hoek"


def test_well_formed_looks_past_the_first_element(spark):
    good = ["<a/>", "<a x='>'/>", '<a x="1/">t<a>b</a></a >\n', "<?xml version='1.0'?><!-- a --><a>b</a><!-- c --> <?d e?>", "<a>" + "<b c='d'>e</b>" * 20_000 + "</a>"]
    bad = ["<a/>text", "<a>b</a> text", "<a>b</a><c/>", "<a/>b</a>", "<a>", "<a><b></a>", "text"]
    rows = spark.createDataFrame([(x,) for x in good + bad], "xml string").select("xml", X.well_formed(F.col("xml")).alias("good")).collect()
    assert [r.xml[:60] for r in rows if r.good] == [x[:60] for x in good]
