"""Continuous versions of the ingest and request-log jobs.

Every stream writes through ``foreachBatch`` into one folder per micro-batch
(``epoch-<id>``) with an overwrite. Spark replays an interrupted micro-batch
with the same id after a restart, so the overwrite makes each batch land
exactly once; progress lives in the query's checkpoint folder. Readers take
the union of the epoch folders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kavel import schemas
from kavel.functions import xml as X
from kavel.operators import requests as R
from kavel.session import materialize
from kavel.sources.tables import rows_if_written


def read_landing_stream(
    spark: SparkSession, folder: str, file_glob: str, schema: T.StructType = schemas.LANDING, max_files: int | None = None
) -> DataFrame:
    """A stream of landing rows from the Parquet tables in ``folder`` matching ``file_glob``.

    A table is one file or a folder of files.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # braces make any name a pattern: a stream takes a plain path for a folder
    return reader.parquet(f"{folder.rstrip('/')}/{{{file_glob}}}")


def _epoch_path(target: str, epoch: int) -> str:
    return f"{target.rstrip('/')}/epoch-{epoch:012d}"


def read_epochs(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """All micro-batch outputs written under ``target`` (empty when there are none)."""
    found = rows_if_written(spark, f"{target.rstrip('/')}/epoch-*", schema, "parquet")
    return spark.createDataFrame([], schema) if found is None else found


def _run(query, wait: bool):
    if wait:
        query.awaitTermination()
        err = query.exception()
        if err is not None:
            raise RuntimeError(str(err))
    return query


def start_ingest(
    stream: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
    object_type: str,
    target: str,
    quarantine: str,
    checkpoint: str,
    available_now: bool = True,
    wait: bool = True,
):
    """Append parsed current versions of each arriving batch to ``target``.

    Records that are not well-formed XML are also written to ``quarantine``
    with their record id, source file and text.
    """

    def batch(df: DataFrame, epoch: int) -> None:
        parse(df).write.mode("overwrite").parquet(_epoch_path(target, epoch))
        bad = df.where(~X.well_formed(F.col("xml"))).select(
            "record_id", F.lit(object_type).alias("object_type"), "source_file", "xml"
        )
        bad.write.mode("overwrite").parquet(_epoch_path(quarantine, epoch))

    writer = stream.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return _run(writer.start(), wait and available_now)


def deduplicated(stream: DataFrame) -> DataFrame:
    """Each request id once, however late and in whatever order its rows arrive.

    No watermark drops anything, so the state holds one key per request; let a
    long-running log keep it in the RocksDB state store.
    """
    return stream.dropDuplicates(["request_id"])


def start_dedupe(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True, wait: bool = True):
    """Write the request log with repeated deliveries removed."""
    cols = ["request_id", "session_id", "requested_at", "logged_at", "path", "woonplaats", "postcode_4", "crs"]

    def batch(df: DataFrame, epoch: int) -> None:
        df.select(*cols).write.mode("overwrite").parquet(_epoch_path(target, epoch))

    writer = deduplicated(stream).writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return _run(writer.start(), wait and available_now)


def _answer(stream: DataFrame, path: str, answer: Callable[[DataFrame], DataFrame], target: str, checkpoint: str, available_now: bool, wait: bool):
    """Write ``answer`` of each batch's new requests for ``path``."""

    def batch(df: DataFrame, epoch: int) -> None:
        answer(df).write.mode("overwrite").parquet(_epoch_path(target, epoch))

    writer = deduplicated(stream.where(F.col("path") == path)).writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return _run(writer.start(), wait and available_now)


def start_replay(
    stream: DataFrame,
    buildings: DataFrame,
    localities: DataFrame,
    postcodes: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    wait: bool = True,
):
    """Answer each arriving building search against the published register, which is
    static and therefore staged, and paired with its zones, before the stream starts."""
    count = R.SearchCounter(buildings, localities, postcodes)
    return _answer(stream, R.BUILDING_SEARCH, lambda df: R.answer_building_searches(df, count), target, checkpoint, available_now, wait)


def start_listing_replay(stream: DataFrame, units: DataFrame, target: str, checkpoint: str, available_now: bool = True, wait: bool = True):
    """Answer each arriving unit listing against the static units."""
    known = materialize(units.select("building_id"), "listing-units")
    return _answer(stream, R.UNIT_LISTING, lambda df: R.replay_unit_listings(df, known), target, checkpoint, available_now, wait)


def start_requests_per_minute(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True, wait: bool = True):
    """Keep per-(minute, family) request counts of the deduplicated log stream in ``target``.

    Late arrivals (days late included) update their minute, so the counts are
    kept for every minute seen (a small state: minutes times families); each
    trigger rewrites the complete result table.
    """
    late = F.unix_micros("logged_at") - F.unix_micros("requested_at") > 10 * 60_000_000
    counts = (
        deduplicated(stream)
        .groupBy(R.utc_floor("requested_at", R.MINUTE_US).alias("minute"), R.family(F.col("path")).alias("family"))
        .agg(F.count(F.lit(1)).alias("requests"), F.count(F.when(late, 1)).alias("late"))
    )

    def batch(df: DataFrame, epoch: int) -> None:
        df.write.mode("overwrite").parquet(f"{target.rstrip('/')}/current")

    writer = counts.writeStream.outputMode("complete").foreachBatch(batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return _run(writer.start(), wait and available_now)


SESSION_LATENESS = "3 days"


def start_session_activity(
    stream: DataFrame,
    target: str,
    checkpoint: str,
    gap: str = "30 minutes",
    lateness: str = SESSION_LATENESS,
    available_now: bool = True,
    wait: bool = True,
):
    """Live activity sessions: each browser session's requests cut at silences over ``gap``.

    A session window per browser session, closed once the event-time
    watermark (``lateness`` behind the newest request) passes its end, then
    appended to ``target``. Requests later than ``lateness`` are not added to
    closed sessions; the batch job over the whole log gives the exact result.
    """
    # One watermark, on request time: copies of a request share it, so the same
    # watermark bounds both the deduplication and the open sessions.
    events = stream.withWatermark("requested_at", lateness).dropDuplicatesWithinWatermark(["request_id"])
    sessions = events.groupBy("session_id", F.session_window("requested_at", gap).alias("w")).agg(
        F.min("requested_at").alias("session_start"),
        F.max("requested_at").alias("session_end"),
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("path") == R.BUILDING_SEARCH, 1)).alias("searches"),
    )

    def batch(df: DataFrame, epoch: int) -> None:
        df.drop("w").write.mode("overwrite").parquet(_epoch_path(target, epoch))

    writer = sessions.writeStream.outputMode("append").foreachBatch(batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return _run(writer.start(), wait and available_now)
