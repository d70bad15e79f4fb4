"""Publish the register: the tables that the search service reads.

``publish_register`` is a full refresh: it ingests buildings, units and localities from
their extracts, decodes the postcode areas and clusters the units along a Hilbert curve.
``publish_new_files`` adds the extract files that came since, and leaves the rest in place.

Every run writes its tables, and the list of the extract files in them, to a folder of
its own. A run is published by one last row in the list of runs, so readers see all of
its tables at once or none. They read the last full run and what was added to it since.
A full run that stops part-way can be resumed: its finished tables are kept, and the
ingest of buildings and units goes on by file batch. An addition that stops part-way
has published nothing, so the next one takes up the same files.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kavel import schemas
from kavel.operators import ingest, layout
from kavel.plans.register import Register
from kavel.sources import tables

SCHEMAS = {"buildings": schemas.BUILDINGS, "units": schemas.UNITS, "localities": schemas.LOCALITIES, "postcodes": schemas.POSTCODES}
TABLES = tuple(SCHEMAS)
EXTRACTS = {"buildings": "pand_xml", "units": "vbo_xml", "localities": "woonplaats_xml"}

_DONE = T.StructType([T.StructField("table", T.StringType()), T.StructField("rows_written", T.LongType())])
_STEPS = "run long, table string, rows_written long"
_RUNS = "run long, whole boolean, " + ", ".join(f"{t} long" for t in TABLES)
_FILES = "table string, source_file string"


def _note(spark: SparkSession, path: str, row: tuple, schema: str) -> None:
    spark.createDataFrame([row], schema).coalesce(1).write.mode("append").json(path)


def _visible_runs(spark: SparkSession, target: str) -> list:
    """The last full run and the additions since, as rows with the number of rows of each table written."""
    known = tables.rows_if_written(spark, f"{target}/_runs", _RUNS)
    runs = sorted(known.collect(), key=lambda r: r.run) if known else []
    last = max((at for at, r in enumerate(runs) if r.whole), default=len(runs))
    return runs[last:]


def _folder(target: str, run: int, table: str) -> str:
    return f"{target}/run-{run}/{table}"


def _write_files(records: dict[str, DataFrame], target: str, run: int) -> None:
    """Write down which extract files a run publishes."""
    files = [df.select(F.lit(t).alias("table"), "source_file").distinct() for t, df in records.items()]
    files[0].unionByName(files[1]).unionByName(files[2]).write.mode("overwrite").parquet(_folder(target, run, "_files"))


def _published_files(spark: SparkSession, target: str, runs: list) -> DataFrame:
    return spark.read.schema(_FILES).parquet(*[_folder(target, r.run, "_files") for r in runs])


def _write_table(table: str, records: DataFrame, target: str, run: int, batches: int) -> int:
    """Ingest the records of one table into the run's folder; returns the number of rows."""
    parse: Callable = {"buildings": ingest.ingest_buildings, "units": ingest.ingest_units, "localities": ingest.ingest_localities}[table]
    folder = _folder(target, run, table)
    if table == "localities":
        parse(records).write.mode("overwrite").option("compression", "zstd").parquet(folder)
    else:
        staged = f"{folder}_staged"
        tables.load_in_batches(records, parse, staged, batches, resume=True, generation=run)
        rows = tables.read_loaded(records.sparkSession, staged, SCHEMAS[table])
        if table == "units":
            layout.write_clustered(rows, folder)
        else:
            rows.write.mode("overwrite").option("compression", "zstd").parquet(folder)
    return records.sparkSession.read.schema(SCHEMAS[table]).parquet(folder).count()


def publish_register(
    spark: SparkSession, base: str, target: str, resume: bool = False, batches: int = 8, preview: bool = True
) -> DataFrame:
    """Write the four published tables under ``target``; returns (table, rows_written).

    Every run has a number of its own, and ``resume`` goes on with the last full one:
    it takes over only what that run has written.
    """
    reg = Register(spark, base)
    steps = tables.rows_if_written(spark, f"{target}/_steps", _STEPS) if resume else None
    steps = steps.collect() if steps else []
    run = max((r.run for r in steps), default=None)
    done = {r.table: r.rows_written for r in steps if r.run == run and r.table}
    records = {t: reg.table(extract) for t, extract in EXTRACTS.items()}
    if run is None:
        run = time.time_ns() // 1000
        _write_files(records, target, run)
        _note(spark, f"{target}/_steps", (run, None, None), _STEPS)
    for table in TABLES:
        if table in done:
            continue
        if table == "postcodes":
            reg.postcodes.write.mode("overwrite").option("compression", "zstd").parquet(_folder(target, run, table))
            done[table] = spark.read.parquet(_folder(target, run, table)).count()
        else:
            done[table] = _write_table(table, records[table], target, run, batches)
        _note(spark, f"{target}/_steps", (run, table, done[table]), _STEPS)
        if preview:
            print(f"{table}: {done[table]} rows")
            spark.read.schema(SCHEMAS[table]).parquet(_folder(target, run, table)).show(5, truncate=60)
    if run not in [r.run for r in _visible_runs(spark, target)]:
        _note(spark, f"{target}/_runs", (run, True, *[done[t] for t in TABLES]), _RUNS)
    return spark.createDataFrame([(t, done[t]) for t in TABLES], _DONE)


def publish_new_files(spark: SparkSession, base: str, target: str) -> DataFrame:
    """Add the extract files that ``target`` doesn't hold yet to its tables.

    ``table, files_added, rows_appended, rows_total`` for buildings, units and
    localities. Without new files nothing is written. The postcode areas stay as they are.
    """
    runs = _visible_runs(spark, target)
    if not runs:
        raise FileNotFoundError(f"no published register under {target}")
    reg = Register(spark, base)
    run = time.time_ns() // 1000
    records = {t: reg.table(extract) for t, extract in EXTRACTS.items()}
    known = _published_files(spark, target, runs)
    fresh = {t: df.join(known.where(F.col("table") == t), "source_file", "left_anti") for t, df in records.items()}
    _write_files(fresh, target, run)
    files = spark.read.schema(_FILES).parquet(_folder(target, run, "_files"))
    name = F.col("source_file")
    added, written = {}, {}
    for table, count, first, last in files.groupBy("table").agg(F.count(name), F.min(name), F.max(name)).collect():
        # the range of names lets the scan skip what was published before
        new = records[table].where(name.between(first, last)).join(files.where(F.col("table") == table), "source_file", "left_semi")
        added[table], written[table] = count, _write_table(table, new, target, run, batches=1)
    if written:
        _note(spark, f"{target}/_runs", (run, False, *[written.get(t) for t in TABLES]), _RUNS)
    rows = [(t, added.get(t, 0), written.get(t, 0), sum(r[t] or 0 for r in runs) + written.get(t, 0)) for t in EXTRACTS]
    return spark.createDataFrame(rows, "table string, files_added long, rows_appended long, rows_total long")


def read_published(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The published tables as DataFrames, all of the same state."""
    runs = _visible_runs(spark, target)
    if not runs:
        raise FileNotFoundError(f"no published register under {target}")
    return {t: spark.read.schema(s).parquet(*[_folder(target, r.run, t) for r in runs if r[t] is not None]) for t, s in SCHEMAS.items()}
