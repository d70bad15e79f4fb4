"""File sinks that Spark's built-in writers do not provide, as Python data sources.

- ``kavel_geojson``: GeoJSON FeatureCollection files from a column of Feature
  JSON text. Each task streams its rows into one collection, so no partition is
  ever held whole in memory.
- ``kavel_geoparquet``: Parquet with the GeoParquet ``geo`` footer key naming
  a WKB column, written from Arrow batches with zstd compression.

Both write each task's file under a hidden staging name and publish it in the
job commit on the driver, so a retried or speculative task never leaves a
second copy behind. If no task produced a file, the GeoJSON commit writes one
empty collection. Files go through PyArrow's file systems, so the target may
be a local, HDFS or object-store path that every node can reach.
"""

from __future__ import annotations

import json
import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceWriter, WriterCommitMessage


@dataclass
class _Written(WriterCommitMessage):
    staged: list[str]


def file_system(path: str):
    """(file system, path inside it) for a local path or a URI."""
    from pyarrow import fs

    if "://" not in path:
        path = path[len("file:"):] if path.startswith("file:") else path
        return fs.LocalFileSystem(), os.path.abspath(path)
    return fs.FileSystem.from_uri(path)


def _publish(folder: str, messages) -> list[str]:
    filesystem, base = file_system(folder)
    out = []
    for m in messages:
        if m is None:
            continue
        for staged in m.staged:
            name = staged.rsplit("/", 1)[-1]
            final = f"{base}/{name[1:]}"
            filesystem.move(staged, final)
            out.append(final)
    return out


def _discard(folder: str, messages) -> None:
    from pyarrow import fs

    filesystem, _ = file_system(folder)
    for m in messages:
        if m is None:
            continue
        for staged in m.staged:
            if filesystem.get_file_info(staged).type != fs.FileType.NotFound:
                filesystem.delete_file(staged)


def _open_staged(folder: str, suffix: str):
    filesystem, base = file_system(folder)
    filesystem.create_dir(base, recursive=True)
    staged = f"{base}/.part-{uuid.uuid4().hex}{suffix}"
    return staged, filesystem.open_output_stream(staged)


_HEAD = b'{"type": "FeatureCollection", "features": [\n'
_TAIL = b"\n]}\n"


class _GeoJsonWriter(DataSourceWriter):
    def __init__(self, options):
        self.folder = options["path"]
        self.column = options.get("column", "feature")

    def write(self, rows):
        staged, out = None, None
        for row in rows:
            if out is None:
                staged, out = _open_staged(self.folder, ".geojson")
                out.write(_HEAD)
            else:
                out.write(b",\n")
            out.write(row[self.column].encode("utf-8"))
        if out is None:
            return _Written([])
        out.write(_TAIL)
        out.close()
        return _Written([staged])

    def commit(self, messages):
        if not _publish(self.folder, messages):
            staged, out = _open_staged(self.folder, ".geojson")
            out.write(_HEAD + b"]}\n")
            out.close()
            _publish(self.folder, [_Written([staged])])

    def abort(self, messages):
        _discard(self.folder, messages)


class GeoJsonSource(DataSource):
    @classmethod
    def name(cls):
        return "kavel_geojson"

    def writer(self, schema, overwrite):
        return _GeoJsonWriter(self.options)


class _GeoParquetWriter(DataSourceArrowWriter):
    def __init__(self, options):
        self.folder = options["path"]
        self.column = options.get("geometry_column", "wkb")
        self.crs = options.get("crs", "EPSG:28992")
        self.types = json.loads(options.get("geometry_types", '["Point"]'))

    def write(self, batches):
        import pyarrow as pa
        import pyarrow.parquet as pq

        staged, sink, writer = None, None, None
        for batch in batches:
            if writer is None:
                geo = {
                    "version": "1.0.0",
                    "primary_column": self.column,
                    "columns": {
                        self.column: {
                            "encoding": "WKB",
                            "geometry_types": self.types,
                            "crs": {"id": {"authority": self.crs.split(":")[0], "code": int(self.crs.split(":")[1])}},
                        }
                    },
                }
                schema = batch.schema.with_metadata({b"geo": json.dumps(geo).encode()})
                staged, sink = _open_staged(self.folder, ".parquet")
                writer = pq.ParquetWriter(sink, schema, compression="zstd")
            writer.write_table(pa.Table.from_batches([batch]).replace_schema_metadata(writer.schema.metadata))
        if writer is None:
            return _Written([])
        writer.close()
        sink.close()
        return _Written([staged])

    def commit(self, messages):
        _publish(self.folder, messages)

    def abort(self, messages):
        _discard(self.folder, messages)


class GeoParquetSource(DataSource):
    @classmethod
    def name(cls):
        return "kavel_geoparquet"

    def writer(self, schema, overwrite):
        return _GeoParquetWriter(self.options)


def register_sinks(spark: SparkSession) -> None:
    spark.dataSource.register(GeoJsonSource)
    spark.dataSource.register(GeoParquetSource)


def _replace_folder(spark: SparkSession, path: str) -> None:
    """Leaves an empty folder, as Spark's overwrite mode does for its own formats."""
    nothing = spark.createDataFrame([], "part int, value string")
    nothing.write.mode("overwrite").partitionBy("part").text(path)


def write_geojson(features: DataFrame, path: str, single_file: bool = False, column: str = "feature") -> None:
    """Write Feature JSON text as FeatureCollection files under ``path``, replacing what it holds.

    One collection per task; with ``single_file`` the finished features are
    brought into one partition (meant for selections that fit one writer).
    """
    register_sinks(features.sparkSession)
    df = features.select(column)
    if single_file:
        df = df.repartition(1)
    _replace_folder(features.sparkSession, path)
    df.write.format("kavel_geojson").mode("append").option("column", column).save(path)


def write_geoparquet(df: DataFrame, path: str, geometry_column: str = "wkb", crs: str = "EPSG:28992", geometry_types=("Point",)) -> None:
    """Write ``df`` as GeoParquet, zstd Parquet with a ``geo`` key naming the WKB column,
    replacing what ``path`` holds."""
    register_sinks(df.sparkSession)
    _replace_folder(df.sparkSession, path)
    (
        df.write.format("kavel_geoparquet")
        .mode("append")
        .option("geometry_column", geometry_column)
        .option("crs", crs)
        .option("geometry_types", json.dumps(list(geometry_types)))
        .save(path)
    )
