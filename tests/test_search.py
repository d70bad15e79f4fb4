import pytest
from pyspark.sql import functions as F
from records import building, landing, locality, square

from kavel.operators import ingest, search

PAGING = [
    (120, 50, 0, 50, 50, None),
    (120, 50, 20, 50, 70, 0),
    (120, 50, 100, 20, None, 50),
    (100, 50, 50, 50, None, 0),
    (120, 50, 500, 0, None, 450),
    (0, 50, 0, 0, None, None),
]


@pytest.mark.parametrize("total,limit,offset,returned,nxt,prev", PAGING)
def test_page_fields(spark, total, limit, offset, returned, nxt, prev):
    df = spark.range(total).select(F.format_string("%05d", "id").alias("id"))
    row = search.page(df, ["id"], limit, offset).first()
    assert row.total_feature_count == total and row.nr_of_returned_features == returned
    assert (row.next_offset, row.previous_offset) == (nxt, prev)
    assert row.feature_ids == [f"{i:05d}" for i in range(offset, min(total, offset + limit))]


@pytest.mark.parametrize("limit,offset", [(0, 0), (1001, 0), (50, -1)])
def test_bad_paging_is_rejected(spark, limit, offset):
    with pytest.raises(ValueError):
        search.page(spark.range(3).select(F.col("id").cast("string")), ["id"], limit, offset)


def test_result_pages_sum_to_total(spark):
    total = spark.createDataFrame([(120,)], "total_feature_count long")
    pages = search.result_pages(total, 50).orderBy("page").collect()
    assert [(p.offset, p.returned, p.next_offset, p.previous_offset) for p in pages] == [
        (0, 50, 50, None), (50, 50, 100, 0), (100, 20, None, 50)
    ]
    empty = search.result_pages(spark.createDataFrame([(0,)], "total_feature_count long"), 50).collect()
    assert [(p.page, p.returned) for p in empty] == [(0, 0)]


@pytest.fixture(scope="module")
def register(spark):
    b = ingest.ingest_buildings(landing(spark, [
        building("B1", ring=square(1, 1, 2, 2)),
        building("B2", ring=square(9, 9, 12, 12)),
        building("B3", ring=square(30, 30, 31, 31)),
        building("B3", ring=square(30, 30, 31, 31)),
        building("B4", ring=None),
        building("B5", ring=square(0, 0, 1, 1)),
    ]))
    L = ingest.ingest_localities(landing(spark, [
        locality("0001", "Den Hoek", square(0, 0, 10, 10)),
        locality("0002", "den hoek ", square(5, 5, 20, 20)),
        locality("0003", "Oost", square(25, 25, 40, 40)),
    ]))
    from pyspark.sql import types as T

    from kavel.functions import geometry as G
    from kavel.schemas import AREA

    P = spark.createDataFrame([(2628, [[square(0.0, 0.0, 15.0, 15.0)]]), (2629, None)], T.StructType([
        T.StructField("postcode", T.IntegerType()), T.StructField("geom", AREA)
    ])).withColumn("bbox", G.area_bbox("geom"))
    return b, L, P


def _ids(df):
    return sorted((r.id, r.locality_id, r.postcode) for r in df.collect())


def test_search_shapes(register):
    b, L, P = register
    assert len(search.building_search(b, L, P).collect()) == 6
    assert _ids(search.building_search(b, L, P, box=(0, 0, 2, 2))) == [("B1", None, None), ("B5", None, None)]
    assert _ids(search.building_search(b, L, P, locality="  DEN HOEK")) == [
        ("B1", "0001", None), ("B2", "0001", None), ("B2", "0002", None), ("B5", "0001", None)
    ]
    assert _ids(search.building_search(b, L, P, locality="0003")) == [("B3", "0003", None), ("B3", "0003", None)]
    assert _ids(search.building_search(b, L, P, locality="Oost", postcode=2628)) == []
    assert _ids(search.building_search(b, L, P, box=(0, 0, 100, 100), locality="den hoek", postcode=2628)) == [
        ("B1", "0001", 2628), ("B2", "0001", 2628), ("B2", "0002", 2628), ("B5", "0001", 2628)
    ]
    assert _ids(search.building_search(b, L, P, locality="Nowhere")) == []


def test_partial_box_is_an_error():
    with pytest.raises(ValueError):
        search.Box.of((0, 0, None, 5))


def test_zero_is_a_valid_coordinate(register):
    b, L, P = register
    assert _ids(search.building_search(b, L, P, box=(0, 0, 1, 1))) == [("B5", None, None)]


def test_semi_search_returns_each_building_row_once(register):
    b, L, P = register
    got = _ids(search.building_search(b, L, P, locality="den hoek", how="semi"))
    assert got == [("B1", None, None), ("B2", None, None), ("B5", None, None)]
    twice = _ids(search.building_search(b, L, P, locality="0003", how="semi"))
    assert twice == [("B3", None, None), ("B3", None, None)]


def test_deep_pages_match_top_k_pages(spark, monkeypatch):
    df = spark.range(3000).select(F.format_string("%05d", (F.col("id") * 7919) % 3000).alias("id"))
    df = df.unionByName(spark.createDataFrame([(None,), (None,)], "id string"))
    shallow = search.page(df, ["id"], 40, 2500).first()
    monkeypatch.setattr(search, "DEEP_OFFSET", 10)
    deep = search.page(df, ["id"], 40, 2500).first()
    assert deep == shallow and len(deep.feature_ids) == 40
    assert search.page(df, ["id"], 40, 0).first().feature_ids[:2] == [None, None]
    assert search.page(df, ["id"], 40, 2990).first().nr_of_returned_features == 12
