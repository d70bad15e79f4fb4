"""Mixing sources to target shares by entropy balancing.

Each source gets a number of words to contribute. Among all ways to repeat or
drop its documents that meet this number, the mix takes the one closest in
relative entropy to taking each document once. Its rates have the form
``exp(tilt * size)``, with one tilt per source, which Newton's method finds on
the convex dual: every iteration is one aggregation over the table of document
sizes. Rates are then rounded to copies at random but reproducibly, and a few
documents per source are rounded the other way to close what rounding left open.

The document table is only ever scanned and summed. A source that holds a third
of all documents is summed where its rows lie.

Defined results for odd input: a null text has size 0 and is never repeated; null
is a source of its own, last in order; repeated rows are mixed alike; an empty
table gives an empty mix; other columns are kept, whatever their names.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kavel.llm.text import or_empty, word_count
from kavel.session import materialize

#: Relative gap to the target at which a source's tilt is final.
PRECISION = 1e-7

#: Weights of the sources in order, repeating.
WEIGHTS = (5, 2, 1)

#: Words in the mix as a share of all words.
SHARE = 1.5

#: No document is taken more often, and so no source gives more than this many times its words.
MOST = 2


def targets(totals: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE, most: int = MOST) -> DataFrame:
    """Adds ``target`` to ``totals(source, source_size)``, one row per source.

    The mix is shared out by weight. A source stops at ``most`` times its size and
    what it can't give is shared again among the others, so that all others end at
    one common level of words per unit of weight.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(in_order) - 1) % len(weights) + 1)
    cap = F.col("source_size").cast("double") * most
    by_room = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * share - F.sum("cap").over(by_room) + F.col("cap")) / (
        F.sum("weight").over(everything) - F.sum("weight").over(by_room) + F.col("weight")
    )
    return (
        totals.withColumn("weight", weight.cast("double"))
        .withColumn("cap", cap)
        .withColumn("level", level)
        .withColumn("target", F.least("cap", F.max("level").over(everything) * F.col("weight")))
        .drop("weight", "cap", "level")
    )


def _rate(tilt: Column, size: Column, most: int) -> Column:
    return F.least(F.exp(tilt * size), F.lit(float(most)))


def tilts(sizes: DataFrame, goals: DataFrame, most: int = MOST) -> DataFrame:
    """Adds ``tilt`` to ``goals(source, source_size, target, shortest)`` so that the
    rates of ``sizes(source, size, documents)`` meet the targets."""
    ratio = F.col("target") / F.col("source_size")
    full = F.lit(math.log(most) * (1 + 1e-9)) / F.col("shortest")  # takes every document as often as allowed
    state = goals.where("target > 0").select(
        "*",
        F.when(ratio >= most * (1 - PRECISION), full).otherwise(0.0).alias("tilt"),
        (F.log(F.least(ratio, F.lit(1.0))) / F.col("shortest")).alias("low"),
        full.alias("high"),
    )
    keys = state.columns
    sizes = sizes.where("size > 0").withColumnRenamed("source", "__source")
    rate = _rate(F.col("tilt"), F.col("size"), most)
    words = F.col("size") * F.col("documents") * rate
    while True:
        gap = F.col("words") - F.col("target")
        state = (
            sizes.join(state, F.col("__source").eqNullSafe(F.col("source")))
            .groupBy(*keys)
            .agg(F.sum(words).alias("words"), F.sum(F.when(rate < most, words * F.col("size")).otherwise(0.0)).alias("slope"))
            .withColumn("low", F.when(gap < 0, F.col("tilt")).otherwise(F.col("low")))
            .withColumn("high", F.when(gap >= 0, F.col("tilt")).otherwise(F.col("high")))
            .withColumn("done", (F.abs(gap) <= PRECISION * F.col("target")) | (F.col("high") - F.col("low") <= 1e-15))
            .withColumn("newton", F.col("tilt") - F.try_divide(gap, F.col("slope")))
            .withColumn(
                "tilt",
                F.when(F.col("done"), F.col("tilt"))
                .when((F.col("newton") > F.col("low")) & (F.col("newton") < F.col("high")), F.col("newton"))
                .otherwise((F.col("low") + F.col("high")) / 2),
            )
            .select(*keys, "done")
        )
        state = materialize(state, "mix-tilts")
        if state.where("NOT done").isEmpty():
            return state.drop("done", "low", "high")
        state = state.drop("done")


def _settle(group: pd.DataFrame) -> pd.DataFrame:
    """Picks documents to round the other way: one or two at a time, while that narrows the gap."""
    gap = group["target"].iloc[0] - group["words"].sum()
    ids = [None] + [d["id"] for d in [*group["spare"], *group["taken"]] if d]
    moves = np.array([0] + [d["size"] for d in group["spare"] if d] + [-d["size"] for d in group["taken"] if d], float)
    open_, chosen = np.arange(len(ids)), []
    while True:
        left = np.abs(gap - moves[open_][:, None] - moves[open_])
        left[np.arange(1, len(open_)), np.arange(1, len(open_))] = np.inf  # no document twice
        best = np.unravel_index(np.argmin(left), left.shape)
        if left[best] >= abs(gap):
            return pd.DataFrame({"id": [ids[k] for k in chosen], "change": [int(np.sign(moves[k])) for k in chosen]})
        picked = [k for k in open_[list(best)] if k]
        gap -= moves[picked].sum()
        chosen += picked
        open_ = np.setdiff1d(open_, picked)


def mix_copies(
    docs: DataFrame,
    weights: Sequence[int] = WEIGHTS,
    share: float = SHARE,
    most: int = MOST,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    into: str = "mix",
) -> DataFrame:
    """``docs`` with a struct column ``into``: ``size, source_size, target, copies``."""
    size = word_count(or_empty(text_column))
    sizes = materialize(
        docs.groupBy(F.col(source_column).alias("source"), size.alias("size")).agg(F.count(F.lit(1)).alias("documents")), "mix-sizes"
    )
    totals = sizes.groupBy("source").agg(
        F.sum(F.col("size") * F.col("documents")).alias("source_size"), F.min(F.when(F.col("size") > 0, F.col("size"))).alias("shortest")
    )
    goals = materialize(targets(totals, weights, share, most), "mix-targets")
    solved = tilts(sizes, goals, most).select(F.col("source").alias("__s"), "tilt")
    goals = goals.join(solved, F.col("source").eqNullSafe(F.col("__s")), "left")
    # Written, so that Spark knows how few rows there are and leaves the documents in place.
    goals = materialize(goals.select(F.struct("source", "source_size", "target", "tilt").alias("__goal")), "mix-goals")

    chance = F.xxhash64(F.col(id_column), F.lit("mix")) / F.lit(2.0**64) + 0.5
    rated = (
        docs.withColumn("__size", size)
        .join(goals, F.col(source_column).eqNullSafe(F.col("__goal.source")))
        .withColumn("__rate", F.when(F.col("__size") > 0, _rate(F.col("__goal.tilt"), F.col("__size"), most)).otherwise(F.lit(1.0)))
        .withColumn("__copies", (F.floor("__rate") + (chance < F.col("__rate") - F.floor("__rate")).cast("long")))
    )
    # One document of each size class and rounding, at most: classes a fifth apart let
    # their sums come close to any gap that rounding leaves.
    one = F.struct(chance.alias("chance"), F.col(id_column).alias("id"), F.col("__size").alias("size"))
    whole = F.col("__rate") == F.floor("__rate")
    changes = (
        rated.where("__size > 0")
        .groupBy(F.col("__goal.source").alias("source"), F.col("__goal.target").alias("target"), F.floor(4 * F.log2("__size")).alias("class"))
        .agg(
            F.sum(F.col("__copies") * F.col("__size")).alias("words"),
            F.min(F.when(~whole & (F.col("__copies") < F.col("__rate")), one)).alias("spare"),
            F.min(F.when(~whole & (F.col("__copies") > F.col("__rate")), one)).alias("taken"),
        )
        .groupBy("source")
        .applyInPandas(_settle, f"id {docs.schema[id_column].dataType.simpleString()}, change long")
    )
    changes = materialize(changes.distinct(), "mix-changes").withColumnsRenamed({"id": "__id", "change": "__change"})
    mix = F.struct(
        F.col("__size").alias("size"),
        F.col("__goal.source_size").alias("source_size"),
        F.col("__goal.target").alias("target"),
        (F.col("__copies") + F.coalesce("__change", F.lit(0))).alias("copies"),
    )
    return rated.join(changes, F.col(id_column) == F.col("__id"), "left").select(*[F.col(f"`{c}`") for c in docs.columns], mix.alias(into))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, columns unchanged."""
    copies = F.explode(F.array_repeat(F.lit(0), F.col("__mix.copies").cast("int"))).alias("__copy")
    kept = [F.col(f"`{c}`") for c in docs.columns]
    return mix_copies(docs, **options, into="__mix").select(*kept, copies).drop("__copy")
