"""Restartable table loads into a folder of Parquet files.

A load splits its source records into batches of whole source files, writes each
batch to its own sub-folder with an atomic overwrite, and notes finished batches
in an append-only manifest written through Spark. Batches are ranges of file
names, so the scan of each skips the row groups of the others and the source is
read once in all. A load that stops part-way is resumed by running it again with
``resume=True``: finished batches are skipped and an interrupted one is rewritten
whole, so every source file is loaded exactly once. A finished load is never
resumed; the next one starts a new generation and leaves earlier ones untouched.
Readers always read the latest finished generation.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, as_completed

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MANIFEST = "generation long, batch int, batches int, rows long"
_PLAN = "batch int, first_file string, next_file string"


def rows_if_written(spark: SparkSession, path: str, schema: str | T.StructType, kind: str = "json") -> DataFrame | None:
    """The table at ``path``, or None if nothing was written there yet."""
    try:
        return spark.read.schema(schema).format(kind).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _generations(spark: SparkSession, target: str) -> dict[int, tuple[set[int], int]]:
    """The finished batches of every generation and how many it has."""
    manifest = rows_if_written(spark, f"{target}/_manifest", _MANIFEST)
    found: dict[int, tuple[set[int], int]] = {}
    for r in manifest.collect() if manifest else []:
        found.setdefault(r.generation, (set(), r.batches))[0].add(r.batch)
    return found


def latest_generation(spark: SparkSession, target: str) -> int | None:
    """The newest generation whose batches are all finished."""
    return max((g for g, (done, size) in _generations(spark, target).items() if len(done) == size), default=None)


def _plan(records: DataFrame, column: str, batches: int) -> DataFrame:
    """Ranges of file names with about as many files each, or none; the last is open."""
    names = sorted(r[0] for r in records.select(column).distinct().collect() if r[0] is not None)
    firsts = [None] + [names[len(names) * k // batches] for k in range(1, batches) if names]
    return records.sparkSession.createDataFrame(list(zip(range(len(firsts)), firsts, firsts[1:] + [None])), _PLAN)


def load_in_batches(
    records: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    target: str,
    batches: int = 8,
    resume: bool = False,
    batch_column: str = "source_file",
    generation: int | None = None,
) -> int:
    """Load ``transform(records)`` into ``target`` batch by batch; returns the generation.

    With ``resume`` an unfinished load goes on: the one named by ``generation``,
    or else the newest.
    """
    spark = records.sparkSession
    known = _generations(spark, target)
    if resume and generation is None:
        generation = max((g for g, (done, size) in known.items() if len(done) < size), default=None)
    generation = generation or time.time_ns() // 1000
    root = f"{target}/gen-{generation}"
    plan = rows_if_written(spark, f"{root}/_plan", _PLAN) if resume else None
    if plan is None:
        _plan(records, batch_column, batches).coalesce(1).write.mode("overwrite").json(f"{root}/_plan")
        plan = spark.read.schema(_PLAN).json(f"{root}/_plan")
    ranges = sorted(plan.collect())
    name = F.col(batch_column)

    def write(batch: int, first: str | None, following: str | None) -> tuple:
        part = records
        if following is not None:
            part = part.where(name < following) if first is not None else part.where(name.isNull() | (name < following))
        if first is not None:
            part = part.where(name >= first)
        return _write_batch(transform(part), target, generation, batch, len(ranges))

    # batches run side by side; each is noted as soon as it is written, one after another
    left = [r for r in ranges if r[0] not in known.get(generation, (set(), 0))[0]]
    with ThreadPoolExecutor(max_workers=max(1, len(left))) as pool:
        for done in as_completed([pool.submit(write, *r) for r in left]):
            _note_batch(spark, target, done.result())
    return generation


def _write_batch(df: DataFrame, target: str, generation: int, batch: int, batches: int) -> tuple:
    """Write one batch and return its row of the manifest."""
    path = f"{target}/gen-{generation}/batch-{batch:05d}"
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return generation, batch, batches, df.sparkSession.read.schema(df.schema).parquet(path).count()


def _note_batch(spark: SparkSession, target: str, row: tuple) -> None:
    spark.createDataFrame([row], _MANIFEST).coalesce(1).write.mode("append").json(f"{target}/_manifest")


def replace_table(df: DataFrame, target: str) -> DataFrame:
    """Write ``df`` as the new content of ``target``, which it may itself read; returns it as written."""
    _note_batch(df.sparkSession, target, _write_batch(df, target, time.time_ns() // 1000, 0, 1))
    return read_loaded(df.sparkSession, target, df.schema)


def read_loaded(spark: SparkSession, target: str, schema: T.StructType | None = None) -> DataFrame:
    """The rows of the latest finished generation of a batched load."""
    generation = latest_generation(spark, target)
    if generation is None:
        raise FileNotFoundError(f"no finished load under {target}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{target}/gen-{generation}/batch-*")
