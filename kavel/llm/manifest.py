"""A Merkle tree over a dataset: one digest vouches for every row.

Every row is a leaf. Within a group, leaves stand in order of their ids, eight
neighbours become one node, and so on until one node is left; the groups' nodes,
in order of group, grow into the root the same way. A copy of the dataset is
checked row by row: a row's digest, folded with the digests beside its way up,
must give the root.

Leaves find their places without a sort. The ids of each group are a bitmap, kept
as its 64-bit words that are not empty, and a directory holds how many ids stand
before each word. A leaf's place is that number plus the ids before it in its own
word. Places key arrays of 4096 slots, and each array gives four levels of the tree
in one task, whatever the size of a group.

Defined results for odd input: NULL is a group and a field value of its own; rows
without an id have no place and are left out; rows of a group that repeat an id are
one leaf, the smallest digest of them; a row that the copy lacks, or repeats with
another content, is not verified; columns that are not named play no part.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from kavel.session import materialize

#: Nodes that become one.
FANOUT = 8

#: Levels that one task builds, and the nodes it starts from.
LEVELS = 4
BLOCK = FANOUT**LEVELS

#: Entries of a directory that are counted in one task, as a power of two.
DIRECTORY_BITS = 12

_PATH = "array<struct<left: string, right: string>>"


def leaf_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of the fields, each as its length in bytes, a colon and its text, or ``-`` if NULL."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _with_before(counts: DataFrame) -> DataFrame:
    """``counts(grp, at, n)`` with the sum ``before`` of ``n`` at smaller ``at`` in the group.

    Ranges of places are summed first, so no task goes through a whole group.
    """
    first, last = counts.agg(F.min("at"), F.max("at")).first()
    whole = first is None or last - first < 1 << DIRECTORY_BITS
    part = F.lit(0) if whole else F.shiftright("at", DIRECTORY_BITS)
    running = Window.partitionBy("grp", "part").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("part", part).withColumn("before", F.coalesce(F.sum("n").over(running), F.lit(0)))
    if whole:
        return counts.drop("part")
    parts = materialize(counts.groupBy("grp", F.col("part").alias("at")).agg(F.sum("n").alias("n")), "manifest-directory")
    parts = _with_before(parts).select("grp", F.col("at").alias("part"), F.col("before").alias("earlier"))
    return counts.join(parts, ["grp", "part"]).withColumn("before", F.col("before") + F.col("earlier")).drop("part", "earlier")


def _placed(leaves: DataFrame) -> DataFrame:
    """``leaves(grp, id, ...)`` with the place ``at`` of each in its group and the group's size ``total``."""
    bit = "cast(id & 63 AS int)"
    word = F.shiftright("id", 6)
    words = leaves.groupBy("grp", word.alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, {bit})")).alias("bits"))
    words = materialize(words.withColumn("n", F.bit_count("bits").cast("long")), "manifest-bitmaps")
    totals = words.groupBy("grp").agg(F.sum("n").alias("total"))
    words = _with_before(words).join(totals, "grp").withColumnRenamed("at", "word").drop("n")
    place = F.col("before") + F.expr(f"bit_count(bits & ~shiftleft(-1L, {bit}))")
    return leaves.withColumn("word", word).join(words, ["grp", "word"]).withColumn("at", place).drop("word", "bits", "before")


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _levels(nodes: list[str], total: int) -> list[list[str]]:
    """The nodes of a block, then each level above them as far as one block reaches or the group needs."""
    levels = [nodes]
    while total > 1 and len(levels) <= LEVELS:
        nodes = [_digest("".join(nodes[at : at + FANOUT])) for at in range(0, len(nodes), FANOUT)]
        total = -(-total // FANOUT)
        levels.append(nodes)
    return levels


def _beside(levels: list[list[str]], slot: int) -> list[tuple[str, str]]:
    """What stands left and right of a node's way up to the top of its block, joined."""
    found = []
    for nodes in levels[:-1]:
        first = slot - slot % FANOUT
        found.append(("".join(nodes[first:slot]), "".join(nodes[slot + 1 : first + FANOUT])))
        slot //= FANOUT
    return found


@F.pandas_udf(T.StringType())
def _top(nodes: pd.Series, total: pd.Series) -> pd.Series:
    return pd.Series([_levels(list(n), t)[-1][0] for n, t in zip(nodes, total)], dtype=object)


def _blocks(nodes: DataFrame, *carried: str) -> DataFrame:
    """``nodes(grp, at, digest, total)`` as arrays of slots, each with its ``top`` node."""
    slots = F.array_sort(F.collect_list(F.struct("at", "digest", *carried)))
    blocks = nodes.groupBy("grp", F.expr(f"at div {BLOCK}").alias("block"), "total").agg(slots.alias("slots"))
    return materialize(blocks.withColumn("top", _top(F.col("slots.digest"), "total")), "manifest-blocks")


def _with_paths(blocks: DataFrame) -> DataFrame:
    """Blocks with the ``path`` from their top to the top of their group, and that as ``summit``."""
    largest = blocks.agg(F.max("total")).first()[0] or 0
    if largest <= BLOCK:
        return blocks.select("*", F.array().cast(_PATH).alias("path"), F.col("top").alias("summit"))
    above = _paths(blocks.select("grp", F.col("block").alias("at"), F.col("top").alias("digest"), F.expr(f"ceil(total / {BLOCK})").alias("total")))
    return blocks.join(above.withColumnRenamed("at", "block"), ["grp", "block"])


def _paths(nodes: DataFrame) -> DataFrame:
    """``grp, at, path, summit`` of every node."""

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples():
                levels = _levels([s["digest"] for s in b.slots], b.total)
                above = [(p["left"], p["right"]) for p in b.path]
                yield pd.DataFrame(
                    {
                        "grp": b.grp,
                        "at": [s["at"] for s in b.slots],
                        "path": [_beside(levels, slot) + above for slot in range(len(b.slots))],
                        "summit": b.summit,
                    }
                )

    return _with_paths(_blocks(nodes)).mapInPandas(spread, f"grp string, at long, path {_PATH}, summit string")


def _check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of every block with their proofs, and the root that the copy's digests lead to."""
    for batch in batches:
        for b in batch.itertuples():
            levels = _levels([s["digest"] for s in b.slots], b.total)
            above = [(p["left"], p["right"]) for p in [*b.path, *b.root_path]]
            rest = "".join(left + right for left, right in above)
            rows = []
            for slot, s in enumerate(b.slots):
                inside, folded = _beside(levels, slot), s["shown"]
                if folded is not None:
                    for left, right in [*inside, *above]:
                        folded = _digest(left + folded + right)
                proof = _digest("".join(left + right for left, right in inside) + rest)
                rows.append((s["id"], s["digest"], b.summit, b.root, proof, folded, folded == b.root))
            yield pd.DataFrame(rows, columns=["id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])


def verify(rows: DataFrame, copy: DataFrame, columns: Sequence[str], id_column: str = "doc_id", group_column: str = "lang") -> DataFrame:
    """Checks the rows of ``copy`` against the tree over ``rows``, both with ``columns``.

    One row per leaf: ``id, leaf, subroot, root, proof_sha256, folded_root, verified``;
    the first five describe ``rows``, the proof being the digest of all nodes beside the
    leaf's way up; ``folded_root`` is where the copy's row leads.
    """
    id_, group = F.col(id_column).cast("long").alias("id"), F.col(group_column).cast("string")
    # NULL comes first, then every name in order of its bytes
    key = F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("grp")
    leaves = rows.where(F.col(id_column).isNotNull()).select(id_, key, leaf_digest(columns).alias("digest"))
    leaves = leaves.groupBy("id", "grp").agg(F.min("digest").alias("digest"))
    shown = copy.select(id_, leaf_digest(columns).alias("shown")).groupBy("id").agg(F.min("shown").alias("low"), F.max("shown").alias("high"))
    wrong = F.when(F.col("low") == F.col("digest"), F.col("high")).otherwise(F.col("low"))
    leaves = leaves.join(shown, "id", "left").select("grp", "id", "digest", wrong.alias("shown"))
    blocks = _with_paths(_blocks(_placed(materialize(leaves, "manifest-leaves")), "id", "shown"))

    # groups are few: their names are put in order in one task
    groups = blocks.where("block = 0").select("grp", F.col("summit").alias("digest"))
    in_order = groups.withColumn("at", F.row_number().over(Window.orderBy("grp")).cast("long") - 1)
    in_order = materialize(in_order.withColumn("total", F.count(F.lit(1)).over(Window.partitionBy())), "manifest-groups")
    roots = _paths(in_order.withColumn("grp", F.lit(""))).select("at", F.col("path").alias("root_path"), F.col("summit").alias("root"))
    roots = in_order.join(roots, "at").select("grp", "root_path", "root")
    return blocks.join(roots, "grp").mapInPandas(
        _check, "id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    )
