"""Near-equal vectors: groups linked by cosine, found by cross-polytope hashing.

A hash turns a vector by three fast Hadamard transforms with random signs and names
the axis that it then lies closest to. A table joins a few such hashes into buckets,
about one for every ``BUCKET`` vectors. Every vector has a home bucket in each table
and visits the ``VISITS`` buckets where a near-equal one most likely lives: those of
the axes that came close. There are as many tables as it takes for ``RECALL`` of the
pairs at the wanted cosine to meet, which is tried on random pairs first.

Pairs that meet are verified by their exact cosine. Each is counted at the first place
where it meets, so no pair has to be written out: a bucket gives one row per vector,
with its number of links there and the smallest vector it is connected to. Buckets of
more than ``BLOCK`` rows are compared in pairs of blocks, each a task of its own.
Equal vectors are hashed once.

Defined results for odd input: vectors that are null, zero, or hold null or non-finite
components link with nothing, nor do vectors of another length than most; rows without
an id are left out; rows that repeat id and vector count as one; other columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kavel.llm.nearest import usable
from kavel.operators.graph import linked_components
from kavel.session import materialize

RECALL = 0.995
BUCKET = 512
VISITS = 3
BLOCK = 4096

#: Rows that are compared with a block at once, and axes of a hash that a visit may go to.
ROWS = 512
AXES = 4


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of every row, whose length is a power of two."""
    rows, size = x.shape
    step = 1
    while step < size:
        pairs = x.reshape(rows, -1, 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows, size)
        step *= 2
    return x / np.sqrt(size)


@dataclass
class Tables:
    """Random signs of every table's hashes, and the number of axes that each hash tells apart."""

    signs: np.ndarray  # table, hash, transform, coordinate
    axes: list

    @classmethod
    def draw(cls, tables: int, vectors: int, size: int) -> Tables:
        padded = 1 << max(0, size - 1).bit_length()
        axes, left = [], max(1.0, vectors / BUCKET / 2)
        while not axes or left > 1:
            axes.append(int(min(padded, np.ceil(left))))
            left /= 2 * axes[-1]
        return cls(np.random.default_rng(11).choice([-1.0, 1.0], (tables, len(axes), 3, padded)), axes)

    def codes(self, x: np.ndarray) -> np.ndarray:
        """Per vector and table: the home bucket, then the buckets to visit; -1 where there are no more."""
        x = np.pad(x, ((0, 0), (0, self.signs.shape[-1] - x.shape[1])))
        return np.stack([self._table(x, signs) for signs in self.signs], axis=1)

    def _table(self, x: np.ndarray, table: np.ndarray) -> np.ndarray:
        names, losses = [], []
        for signs, axes in zip(table, self.axes):
            turned = x
            for s in signs:
                turned = hadamard(turned * s)
            turned = turned[:, :axes]
            order = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :AXES]
            near = np.take_along_axis(turned, order, axis=1)
            names.append(2 * order + (near < 0))
            losses.append(near[:, :1] ** 2 - near**2)
        # a visit leaves the closest axis in one hash or in two
        choices = [(0,) * len(names)]
        for changed in [(h,) for h in range(len(names))] + list(combinations(range(len(names)), 2)):
            for to in product(*[range(1, names[h].shape[1]) for h in changed]):
                choices.append(tuple(to[changed.index(h)] if h in changed else 0 for h in range(len(names))))
        code, loss = np.zeros((len(x), len(choices)), np.int64), np.zeros((len(x), len(choices)))
        for h, axes in enumerate(self.axes):
            at = [c[h] for c in choices]
            code = code * 2 * axes + names[h][:, at]
            loss += losses[h][:, at]
        best = np.argsort(loss, axis=1, kind="stable")[:, : 1 + VISITS]
        found = np.take_along_axis(code, best, axis=1)
        return np.pad(found, ((0, 0), (0, 1 + VISITS - found.shape[1])), constant_values=-1)


def _meet(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which of ``a`` and ``b``, both vectors' codes in one table, share a bucket that is home to one of them."""
    found = np.zeros((len(a), len(b)), bool)
    for visit in range(a.shape[1]):
        found |= a[:, :1] == b[:, visit]
        found |= a[:, visit, None] == b[:, 0]
    return found


def fitting_tables(vectors: int, size: int, cosine: float) -> Tables:
    """Enough tables for random pairs at ``cosine`` to meet."""
    random = np.random.default_rng(13)
    a, away = random.standard_normal((2, 2000, size))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    away -= (away * a).sum(axis=1, keepdims=True) * a
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-9)
    b = cosine * a + np.sqrt(1 - cosine**2) * away
    count, met = 0, 0.0
    while met < RECALL:
        count += 1
        tables = Tables.draw(count, vectors, size)
        codes = [tables.codes(x) for x in (a, b)]
        shared = (codes[0][:, :, :1] == codes[1]) | (codes[1][:, :, :1] == codes[0])
        met = shared.any(axis=(1, 2)).mean()
    return tables


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_list()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)  # so that no square overflows or vanishes
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _lowest(linked: np.ndarray, asking: np.ndarray, listening: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each row is connected to within a block."""
    lowest, before = ids.copy(), None
    while before is None or (lowest != before).any():
        before = lowest.copy()
        for at in range(0, len(asking), ROWS):
            rows, here = asking[at : at + ROWS], linked[at : at + ROWS]
            seen = np.where(here, lowest[listening], np.iinfo(np.int64).max).min(axis=1)
            lowest[rows] = np.minimum(lowest[rows], seen)
            back = np.where(here, lowest[rows][:, None], np.iinfo(np.int64).max).min(axis=0)
            lowest[listening] = np.minimum(lowest[listening], back)
    return lowest


def _links(hashed: DataFrame, tables: Tables, cosine: float) -> DataFrame:
    """``id, links, lowest``: for every place where a vector has links, their number and the smallest id it connects to."""
    count = len(tables.signs)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        table, bucket = rows["table"].iloc[0], rows["bucket"].iloc[0]
        ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
        codes = np.stack(rows["codes"].to_list()).reshape(len(rows), count, 1 + VISITS)
        unit = _unit(rows["vector"])
        asking, listening = np.flatnonzero(rows["asks"]), np.flatnonzero(rows["listens"])
        linked, links = np.zeros((len(asking), len(listening)), bool), np.zeros(len(rows), np.int64)
        for at in range(0, len(asking), ROWS):
            part = asking[at : at + ROWS]
            close = (unit[part] @ unit[listening].T >= cosine) & (ids[part][:, None] != ids[listening])
            linked[at : at + ROWS] = close
            a, b = part[close.any(axis=1)], listening[close.any(axis=0)]
            first = close[np.ix_(close.any(axis=1), close.any(axis=0))]
            for earlier in range(table):
                first &= ~_meet(codes[a, earlier], codes[b, earlier])
            # the two may also meet at the home of the other: the smaller id's home counts
            at_home = codes[b, table, 0] == bucket
            both_ways = (codes[a, table, 1:, None] == codes[b, table, 0]).any(axis=1) & ~at_home
            first &= ~both_ways | (ids[a][:, None] < ids[b])
            links[a] += first @ copies[b]
            links[b] += np.where(at_home, 0, copies[a] @ first)  # those at home ask themselves
        lowest = _lowest(linked, asking, listening, ids) if linked.any() else ids
        found = pd.DataFrame({"id": ids, "links": links, "lowest": lowest})
        return found[(links > 0) | (lowest != ids)]

    places = hashed.select("*", F.posexplode("codes").alias("place", "bucket")).where("bucket >= 0")
    places = places.withColumn("table", F.expr(f"place div {1 + VISITS}").cast("int")).withColumn("home", F.col("place") % (1 + VISITS) == 0)
    large = places.groupBy("table", "bucket").agg(F.expr(f"cast(ceil(count(1) / {BLOCK}) AS int)").alias("blocks")).where("blocks > 1")
    placed = places.drop("place").join(materialize(large, "large-buckets"), ["table", "bucket"], "left")
    placed = placed.withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    meetings = """
        explode(flatten(transform(sequence(0, blocks - 1), other -> array(
            named_struct('asked', own, 'heard', other, 'asks', home, 'listens', other = own),
            named_struct('asked', other, 'heard', own, 'asks', false, 'listens', other != own)))))"""
    placed = placed.withColumn("at", F.expr(meetings)).where("at.asks OR at.listens").select("*", "at.*").drop("at", "own", "home", "blocks")
    return placed.groupBy("table", "bucket", "asked", "heard").applyInPandas(compare, "id long, links long, lowest long")


def near_equal(rows: DataFrame, cosine: float = 0.95, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``id, links, component`` of every row: how many others it is linked to, and the smallest id its links lead to."""
    vector = F.col(vector_column)
    given = rows.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), vector.alias("vector")).distinct()
    sound = given.where(usable(F.col("vector")))
    sizes = sound.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    size = sizes[0].size if sizes else 0
    sound = sound.where(F.size("vector") == size)
    firsts = materialize(sound.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    tables = fitting_tables(firsts.count(), size or 1, cosine)

    def codes(batches):
        for batch in batches:
            found = tables.codes(_unit(batch["vector"])) if len(batch) else []
            yield batch.assign(codes=[c.ravel() for c in found])

    kind = firsts.schema["vector"].dataType.simpleString()
    hashed = materialize(firsts.mapInPandas(codes, f"vector {kind}, id long, copies long, codes array<long>"), "hashed-vectors")
    links = materialize(_links(hashed, tables, cosine), "vector-links")
    components = linked_components(links.select(F.col("id").alias("src"), F.col("lowest").alias("dst")))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    found = (
        firsts.join(counts, "id", "left")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    )
    return given.join(found, "vector", "left").select("id", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("component", "id").alias("component"))
