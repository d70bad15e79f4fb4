import glob
import json
import os
import struct

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from kavel.functions.wkb import decode_areas, encode_points, wkb_from_point
from kavel.sources.sinks import write_geojson, write_geoparquet

KNOWN = [
    ((155000, 463000), (5.38720358, 52.15517230)),
    ((85000, 447000), (4.36768349, 52.00694910)),
    ((250000, 590000), (6.81177364, 53.28804422)),
    ((176000, 317000), (5.68533364, 50.84246017)),
]


def _wkb_polygon(rings, order="<"):
    out = struct.pack(order + "BII", 1 if order == "<" else 0, 3, len(rings))
    for r in rings:
        out += struct.pack(order + "I", len(r)) + b"".join(struct.pack(order + "dd", *p) for p in r)
    return out


def test_wkb_decode_polygons_and_multipolygons():
    sq = [(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 0.0)]
    hole = [(0.2, 0.2), (0.4, 0.2), (0.4, 0.4), (0.2, 0.2)]
    multi = struct.pack("<BII", 1, 6, 2) + _wkb_polygon([sq]) + _wkb_polygon([hole], ">")
    arr = decode_areas(pa.array([_wkb_polygon([sq, hole]), None, multi], pa.binary()))
    got = arr.to_pylist()
    assert got[1] is None
    assert [[[(p["x"], p["y"]) for p in r] for r in part] for part in got[0]] == [[sq, hole]]
    assert [[[(p["x"], p["y"]) for p in r] for r in part] for part in got[2]] == [[sq], [hole]]


def test_wkb_point_encoding():
    arr = encode_points(pa.array([{"x": 1.5, "y": -2.0}, None], pa.struct([("x", pa.float64()), ("y", pa.float64())])))
    assert arr.to_pylist() == [struct.pack("<BIdd", 1, 1, 1.5, -2.0), None]


def test_empty_selection_writes_one_empty_collection(spark, tmp_path):
    out = str(tmp_path / "empty")
    write_geojson(spark.createDataFrame([], "feature string"), out)
    files = glob.glob(os.path.join(out, "*.geojson"))
    assert len(files) == 1 and json.load(open(files[0])) == {"type": "FeatureCollection", "features": []}


def test_geoparquet_metadata_and_points(spark, tmp_path):
    df = spark.createDataFrame([("a", (3.0, 4.0)), ("b", None)], "id string, geom struct<x:double,y:double>")
    out = str(tmp_path / "gp")
    write_geoparquet(df.select("id", wkb_from_point(F.col("geom")).alias("wkb")), out)
    t = pq.read_table(out)
    geo = json.loads(t.schema.metadata[b"geo"])
    assert geo["primary_column"] == "wkb" and geo["columns"]["wkb"]["encoding"] == "WKB"
    rows = dict(zip(t.column("id").to_pylist(), t.column("wkb").to_pylist()))
    assert rows == {"a": struct.pack("<BIdd", 1, 1, 3.0, 4.0), "b": None}
    meta = pq.ParquetFile(glob.glob(os.path.join(out, "*.parquet"))[0]).metadata
    assert meta.row_group(0).column(0).compression == "ZSTD"


def test_read_xml_files_cuts_records_across_files(spark, tmp_path):
    from records import NS, building, unit

    from kavel.sources.xml_files import read_xml_files

    # Made-up extract files: a header, wrapper elements and records split over lines.
    one = building("0001", ring=[(0, 0), (1, 0), (1, 1), (0, 0)]) + "\n" + building("0002")
    two = unit("0003", point=(5, 6)) + "\n  " + building("0004")
    for name, body in (("a.xml", one), ("b.xml", two)):
        (tmp_path / name).write_text(f'<?xml version="1.0"?>\n<sl:extract {NS}>\n{body}\n</sl:extract>\n')
    recs = read_xml_files(spark, str(tmp_path / "*.xml"), "sl:extractObject")
    rows = recs.collect()
    assert len(rows) == 4
    assert all(r.xml.startswith("<sl:extractObject") and r.xml.endswith("</sl:extractObject>") for r in rows)
    from kavel.operators import ingest

    assert sorted(r.id for r in ingest.ingest_buildings(recs).collect()) == ["0001", "0002", "0004"]


def test_read_geoparquet_uses_the_footer(spark, tmp_path):
    df = spark.createDataFrame([(7, struct.pack("<BII", 1, 3, 1) + struct.pack("<I", 4) + struct.pack("<8d", 0, 0, 1, 0, 1, 1, 0, 0))], "pc int, shape binary")
    out = str(tmp_path / "areas")
    write_geoparquet(df, out, geometry_column="shape", geometry_types=("Polygon",))
    from kavel.sources.geoparquet import read_geoparquet

    row = read_geoparquet(spark, out).first()
    assert row.pc == 7 and [(p.x, p.y) for p in row.geom[0][0]] == [(0, 0), (1, 0), (1, 1), (0, 0)]
    assert (row.bbox.xmin, row.bbox.ymax) == (0, 1)
