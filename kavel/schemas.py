"""Spark types of the register's feature tables.

Geometry is stored as native nested types so that arithmetic stays in the
JVM and filters on envelope fields reach the Parquet scan:

- ``POINT``: ``struct<x, y>``
- ``AREA``: parts -> rings (the first is the exterior) -> closed vertex list
- ``BBOX``: the envelope ``struct<xmin, ymin, xmax, ymax>``
"""

from __future__ import annotations

from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
RING = T.ArrayType(POINT)
AREA = T.ArrayType(T.ArrayType(RING))
BBOX = T.StructType(
    [
        T.StructField("xmin", T.DoubleType()),
        T.StructField("ymin", T.DoubleType()),
        T.StructField("xmax", T.DoubleType()),
        T.StructField("ymax", T.DoubleType()),
    ]
)

LANDING = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("xml", T.StringType()),
    ]
)

BUILDINGS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("build_year", T.IntegerType()),
        T.StructField("doc_date", T.DateType()),
        T.StructField("geom", AREA),
        T.StructField("bbox", BBOX),
    ]
)

UNITS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("purpose", T.StringType()),
        T.StructField("doc_date", T.DateType()),
        T.StructField("floor_area", T.IntegerType()),
        T.StructField("building_id", T.StringType()),
        T.StructField("address_id", T.StringType()),
        T.StructField("geom", POINT),
        T.StructField("bbox", BBOX),
    ]
)

LOCALITIES = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("doc_date", T.DateType()),
        T.StructField("geom", AREA),
        T.StructField("bbox", BBOX),
    ]
)

POSTCODES = T.StructType(
    [
        T.StructField("postcode", T.IntegerType()),
        T.StructField("geom", AREA),
        T.StructField("bbox", BBOX),
    ]
)

API_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("path", T.StringType()),
        T.StructField("minx", T.DoubleType()),
        T.StructField("miny", T.DoubleType()),
        T.StructField("maxx", T.DoubleType()),
        T.StructField("maxy", T.DoubleType()),
        T.StructField("crs", T.StringType()),
        T.StructField("woonplaats", T.StringType()),
        T.StructField("postcode_4", T.StringType()),
        T.StructField("pandRef", T.StringType()),
        T.StructField("limit", T.IntegerType()),
        T.StructField("offset", T.IntegerType()),
    ]
)

DRAWN_BOXES = T.StructType(
    [
        T.StructField("box_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("drawn_at", T.TimestampType()),
        T.StructField("lat1", T.DoubleType()),
        T.StructField("lng1", T.DoubleType()),
        T.StructField("lat2", T.DoubleType()),
        T.StructField("lng2", T.DoubleType()),
    ]
)

# The national extent that all land lies in, in EPSG:28992 metres.
NATIONAL_EXTENT = (0.0, 280000.0, 310000.0, 640000.0)
