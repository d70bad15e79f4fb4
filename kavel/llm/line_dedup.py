"""Removal of runs of lines that stood in the corpus before.

A run counts as repeated when ``run`` or more successive lines, blank ones aside, or
fewer with more than ``WORDS`` words, occur earlier: in a document with a smaller id,
or further up in the same one.

Winnowing finds where to look. Windows are all runs of ``run`` lines and all shorter
ones with enough words. Of every window the line with the smallest hash is a fingerprint, so two places that share a whole window share a
fingerprint, while most lines are never compared. Only documents that share one are
looked at closer: each of their windows is matched with its first place in the
corpus, touching matches grow into whole runs, and all but the first go.

Every step sums or joins by hash. A line that a third of all documents hold is
counted where it lies and joined with one row, never with its other places.

Defined results for odd input: a null text stays null and an empty one empty;
a text with too few lines and words for a run is left as it is; rows that repeat an id are
taken for one document and all change alike; rows without an id stay as they are;
other columns are kept, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kavel.session import materialize

#: Successive lines that make a repeated run, at least.
RUN = 3

#: A run of more words than this needs no least number of lines.
WORDS = 50


def _lines(text: Column) -> Column:
    """Number, hash and number of words of each line that isn't blank."""
    every = F.transform(
        F.split(text, "\n", -1),
        lambda line, i: F.when(
            F.trim(line) != "",
            F.struct(i.alias("line"), F.xxhash64(F.trim(line)).alias("hash"), F.regexp_count(line, F.lit(r"\S++")).alias("words")),
        ),
    )
    return F.array_compact(every)


def _words(lines: Column) -> Column:
    return F.aggregate(lines, F.lit(0), lambda n, line: n + line["words"])


def _windows(lines: Column, run: int) -> Column:
    """Place and lines of each window: ``run`` successive lines, or fewer with more than ``WORDS`` words."""

    def of(size: int) -> Column:
        starts = F.when(F.size(lines) >= size, F.sequence(F.lit(1), F.size(lines) - size + 1)).otherwise(F.array().cast("array<int>"))
        if size < run:
            starts = F.filter(starts, lambda i: _words(F.slice(lines, i, F.lit(size))) > WORDS)
        return F.transform(starts, lambda i: F.struct((i - 1).alias("at"), F.slice(lines, i, F.lit(size)).alias("lines")))

    return F.concat(*map(of, range(1, run + 1)))


def _fingerprints(lines: Column, run: int) -> Column:
    """The line with the smallest hash of every window, each place once."""
    least = lambda window: F.array_min(F.transform(window["lines"], lambda x: F.struct(x["hash"].alias("hash"), x["line"].alias("line"))))
    return F.array_distinct(F.transform(_windows(lines, run), least))


def repeated_runs(docs: DataFrame, run: int = RUN, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, runs``: for each document with repeated runs, the ranges ``first, last`` of their lines."""
    hashed = materialize(
        docs.where(F.col(id_column).isNotNull())
        .select(F.col(id_column).alias("id"), _lines(F.col(text_column)).alias("lines"))
        .where((F.size("lines") >= run) | (_words(F.col("lines")) > WORDS)),
        "lines",
    )
    marks = hashed.select("id", F.explode(_fingerprints(F.col("lines"), run)).alias("mark")).select("id", F.col("mark.hash").alias("hash"))
    shared = marks.groupBy("hash").count().where("count > 1").select("hash")
    close = marks.join(shared, "hash").select("id").distinct()

    windows = (
        hashed.join(close, "id")
        .select("id", F.explode(_windows(F.col("lines"), run)).alias("window"))
        .select("id", "window.at", F.col("window.lines").alias("window"))
        .select(
            "id",
            "at",
            F.size("window").alias("size"),
            F.col("window")[0]["hash"].alias("opening"),
            F.xxhash64(F.transform("window", lambda x: x["hash"])).alias("hash"),
        )
    )
    windows = materialize(windows, "line-windows")
    place = F.struct("id", "at")
    firsts = windows.groupBy("size", "opening", "hash").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("count")).where("count > 1")
    # A window that overlaps its own first place, as in a row of equal lines, leaves that place whole.
    start = F.when(F.col("id") == F.col("first.id"), F.greatest("at", F.col("first.at") + F.col("size"))).otherwise(F.col("at"))
    later = (
        windows.join(firsts, ["size", "opening", "hash"])
        .where(place > F.col("first"))
        .select("id", F.explode(F.when(start < F.col("at") + F.col("size"), F.sequence(start, F.col("at") + F.col("size") - 1))).alias("at"))
        .distinct()
    )
    steady = F.col("at") - F.row_number().over(Window.partitionBy("id").orderBy("at"))
    runs = later.withColumn("run", steady).groupBy("id", "run").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    runs = runs.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("runs"))
    line = lambda at: F.element_at("lines", at + 1)["line"]
    numbered = F.transform("runs", lambda r: F.struct(line(r["first"]).alias("first"), line(r["last"]).alias("last")))
    return hashed.dropDuplicates(["id"]).join(runs, "id").select("id", numbered.alias("runs"))


def without_runs(text: Column, runs: Column) -> Column:
    """``text`` without the lines in ``runs``."""
    kept = F.filter(F.split(text, "\n", -1), lambda line, i: ~F.exists(runs, lambda r: i.between(r["first"], r["last"])))
    return F.when(runs.isNull(), text).otherwise(F.array_join(kept, "\n"))


def drop_repeated_runs(
    docs: DataFrame, run: int = RUN, id_column: str = "doc_id", text_column: str = "text", runs_column: str | None = None
) -> DataFrame:
    """``docs`` with later repeats of runs deleted from the text; ``runs_column`` adds their ranges."""
    found = materialize(repeated_runs(docs, run, id_column, text_column), "line-runs").select(
        F.col("id").alias("__id"), F.col("runs").alias("__runs")
    )
    text = without_runs(F.col(text_column), F.col("__runs")).alias(text_column)
    columns = [text if c == text_column else F.col(f"`{c}`") for c in docs.columns]
    extra = [F.col("__runs").alias(runs_column)] if runs_column else []
    return docs.join(found, docs[id_column] == found["__id"], "left").select(*columns, *extra)
