"""Landing tables of the register and the raw extract files they come from.

A landing table holds one row per XML record cut from an extract file:
``record_id``, ``source_file`` and ``xml``. Jobs read them by name from a
folder of Parquet tables; :mod:`kavel.sources.xml_files` produces the same
shape straight from extract files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kavel import schemas

TABLE_SCHEMAS = {
    "pand_xml": schemas.LANDING,
    "vbo_xml": schemas.LANDING,
    "woonplaats_xml": schemas.LANDING,
    "api_requests": schemas.API_REQUESTS,
    "drawn_boxes": schemas.DRAWN_BOXES,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


XML_TABLES = ("pand_xml", "vbo_xml", "woonplaats_xml")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one landing table from a folder of Parquet tables.

    XML landing tables are parsed record by record, which is the expensive
    part of every job that reads them. When a table arrives as a few large
    row groups, the scan yields fewer tasks than the cluster has cores; such a
    table is spread evenly over the cores first. A table delivered as many
    files already has enough tasks and is read as is.
    """
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    df = reader.parquet(table_path(base, name))
    if name in XML_TABLES:
        df = spread(df)
    return df


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over all cores when its scan has fewer partitions than cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
