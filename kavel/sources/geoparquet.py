"""Reading GeoParquet files as feature tables."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kavel.functions import geometry as G
from kavel.functions.wkb import area_from_wkb


def primary_column(path: str) -> str | None:
    """The geometry column named in a GeoParquet file's ``geo`` footer key.

    Only the footer of one file is read (on the driver), never the data.
    """
    import glob
    import os

    import pyarrow.parquet as pq

    target = path
    if os.path.isdir(path):
        files = sorted(glob.glob(os.path.join(path, "*.parquet")))
        if not files:
            return None
        target = files[0]
    meta = pq.read_schema(target).metadata or {}
    geo = meta.get(b"geo")
    return json.loads(geo).get("primary_column") if geo else None


def read_geoparquet(spark: SparkSession, path: str, geometry_column: str | None = None) -> DataFrame:
    """Read (Multi)Polygon GeoParquet: the WKB column becomes ``geom`` (AREA) plus its ``bbox``.

    Other columns are kept as they are.
    """
    col = geometry_column or primary_column(path) or "geometry"
    raw = spark.read.parquet(path)
    others = [c for c in raw.columns if c != col]
    decoded = raw.select(*others, area_from_wkb(F.col(col)).alias("geom"))
    return decoded.withColumn("bbox", G.area_bbox("geom"))
