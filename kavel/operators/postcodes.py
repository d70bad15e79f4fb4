"""Postcode areas: the outside GeoParquet file as a feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kavel.functions import geometry as G
from kavel.functions.wkb import area_from_wkb


def load_postcode_areas(raw: DataFrame, wkb_column: str = "geom") -> DataFrame:
    """Decode WKB areas: every polygon a part, every ring kept in order, vertices as stored.

    ``bbox`` spans all vertices of all parts; NULL WKB gives NULL geometry.
    Repeated rows are kept.
    """
    decoded = raw.select(F.col("postcode").cast("int").alias("postcode"), area_from_wkb(F.col(wkb_column)).alias("geom"))
    return decoded.select("postcode", "geom", G.area_bbox("geom").alias("bbox"))
