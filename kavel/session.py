"""Session helpers: a tuned local session for tests and tools, and the shared
work folder that jobs use for checkpoints and staged tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, app: str = "kavel") -> SparkSession:
    """A local session configured the way the jobs expect: UTC, AQE on, no UI."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config(CHECKPOINT_CONF, tempfile.mkdtemp(prefix="kavel-work-"))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, staged tables and stream progress.

    It is the folder named by ``spark.checkpoint.dir``, which every executor
    can reach. A session in local mode that names none gets a temporary folder
    of its own; on a cluster a missing setting is an error, because a folder of
    one machine would be invisible to the others.
    """
    context = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None) or context.getCheckpointDir()
    if not path:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="kavel-work-"))
        path = context.getCheckpointDir()
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused path under the work folder for one run of one job.

    Only the path is made here; Spark creates the folder on its own file system
    when the job writes to it.
    """
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df, name: str):
    """Write ``df`` once to a fresh folder under the work folder and read it back.

    This cuts the lineage (a lost executor recomputes from the written files,
    not from the sources) and computes ``df`` exactly once, where
    ``checkpoint()`` would compute an unpersisted plan a second time to write it.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_all(frames):
    """:func:`materialize` several independent ``(df, name)`` pairs as concurrent jobs.

    Spark runs jobs submitted from several threads side by side, so small
    inputs share the cluster instead of queueing. Returns the read-back frames
    in the given order.
    """
    from concurrent.futures import ThreadPoolExecutor

    frames = list(frames)
    if len(frames) == 1:
        return [materialize(*frames[0])]
    with ThreadPoolExecutor(max_workers=len(frames)) as pool:
        return list(pool.map(lambda pair: materialize(*pair), frames))
