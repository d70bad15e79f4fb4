"""Nearest neighbours by inner product, with multiprobe p-stable hashing.

Vectors are lifted by one coordinate to equal length, which turns the largest
inner product into the smallest distance. Each of ``TABLES`` tables cuts a few
Gaussian projections into cells; a bucket is one combination of cells. Around a
query, a neighbour's projections scatter normally with the distance between the
two, so every bucket has a probability of holding it. A query visits buckets in
falling order of that probability until together they promise ``SUCCESS``; the
distance it reckons with is that of the last wanted neighbour, measured on a few
queries against all vectors. What the tables find is merged and ranked by exact
inner products.

Buckets are served in blocks: small ones share a block, a large one has several,
and queries come in blocks too, so a task's memory is bounded whatever the data.
Equal vectors are searched once; only the smallest ids of them can rank.

Defined results for odd input: vectors that are null, zero, or hold null or
non-finite components take no part, nor do vectors of another length than most;
ties go to the smaller id; with fewer vectors than asked for, all are returned;
rows that repeat an id count as one; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kavel.session import materialize

TABLES = 2

#: Probability that a wanted neighbour lies in a visited bucket of at least one table.
SUCCESS = 0.96

#: Vectors per bucket that the number of projections aims at, until there are ``BUCKETS``.
BUCKET = 1024
BUCKETS = 2048

#: Width of a cell, in standard deviations of a projection.
WIDTH = 1.5

#: Vectors, and queries, that a task holds at once, and queries that it multiplies at once.
BLOCK = 8192
QUERIES = 256

#: Queries on which the distance of neighbours is measured.
MEASURED = 64


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_list()) if len(vectors) else np.zeros((0, 0))


def _top(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` largest scores, ties to smaller ids."""
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


@dataclass
class Tables:
    """The projections and, once counted, the buckets of each table with the blocks that serve them."""

    projections: np.ndarray  # table, hash, coordinate
    offsets: np.ndarray  # table, hash
    longest: float
    near: float = 0.0  # distance that queries reckon with
    buckets: list = None  # per table: cells of each bucket
    first_block: list = None
    blocks: list = None

    @classmethod
    def draw(cls, count: int, size: int, longest: float) -> Tables:
        random = np.random.default_rng(7)
        hashes = int(np.ceil(np.log2(max(1, min(count / BUCKET, BUCKETS))) / 1.5))
        return cls(random.standard_normal((TABLES, hashes, size + 1)), random.uniform(0, 1, (TABLES, hashes)), longest)

    def places(self, lifted: np.ndarray, table: int) -> np.ndarray:
        """Each vector's projections, in cells."""
        return lifted @ self.projections[table].T / (WIDTH * self.longest) + self.offsets[table]

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0))
        return np.column_stack([vectors, rest])

    def cells(self, vectors: np.ndarray, table: int) -> np.ndarray:
        return np.floor(self.places(self.lift(vectors), table)).astype(np.int64)

    def visits(self, queries: np.ndarray, table: int) -> np.ndarray:
        """Which buckets of a table each query visits."""
        scaled = queries * (self.longest / np.linalg.norm(queries, axis=1, keepdims=True))
        places = self.places(np.column_stack([scaled, np.zeros(len(scaled))]), table)
        spread = max(self.near, 1e-9) / (WIDTH * self.longest)
        chance = np.ones((len(queries), len(self.buckets[table])))
        below = lambda x: 1 / (1 + np.exp(np.clip(-1.702 * x / spread, -500, 500)))  # close to the normal distribution
        for hash_ in range(places.shape[1]):
            low = self.buckets[table][:, hash_] - places[:, hash_, None]
            chance *= below(low + 1) - below(low)
        order = np.argsort(-chance, axis=1, kind="stable")
        sorted_ = np.take_along_axis(chance, order, axis=1)
        promised = np.cumsum(sorted_, axis=1) - sorted_  # before each bucket
        visited = np.zeros(chance.shape, bool)
        np.put_along_axis(visited, order, promised < 1 - (1 - SUCCESS) ** (1 / TABLES), axis=1)
        return visited


def usable(vector: Column) -> Column:
    """Whether a vector takes part."""
    sound = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(sound & F.exists(vector, lambda x: x != 0), F.lit(False))


def _neighbour_distance(vectors: DataFrame, queries: DataFrame, k: int, longest: float) -> float:
    """The largest distance of a ``k``-th neighbour among a few queries, over all vectors."""
    few = np.array([r.vector for r in queries.orderBy(F.xxhash64("id")).limit(MEASURED).collect()])

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        top = np.full((len(few), 0), 0.0)
        for batch in batches:
            top = np.sort(np.column_stack([top, few @ _matrix(batch["vector"]).T]), axis=1)[:, -k:]
        yield pd.DataFrame({"query": np.repeat(np.arange(len(few)), top.shape[1]), "score": top.ravel()})

    ranked = vectors.select("vector").mapInPandas(best, "query int, score double")
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))).where(F.col("rank") <= k)
    last = np.array([r.score for r in ranked.groupBy("query").agg(F.min("score").alias("score")).orderBy("query").collect()])
    cosine = last / np.linalg.norm(few, axis=1) / longest
    return float(longest * np.sqrt(np.max(2 - 2 * cosine)))


def _count_buckets(tables: Tables, vectors: DataFrame) -> None:
    """Lists each table's buckets and gives them blocks by size."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            matrix = _matrix(batch["vector"])
            for table in range(TABLES):
                cells, sizes = np.unique(tables.cells(matrix, table), axis=0, return_counts=True)
                yield pd.DataFrame({"table": table, "cells": list(cells), "size": sizes})

    found = vectors.select("vector").mapInPandas(count, "table int, cells array<long>, size long")
    found = found.groupBy("table", "cells").agg(F.sum("size").alias("size")).orderBy("table", "cells").collect()
    tables.buckets, tables.first_block, tables.blocks = [], [], []
    at = 0
    for table in range(TABLES):
        rows = [r for r in found if r.table == table]
        first, blocks, filled = [], [], 0
        for r in rows:
            if filled and filled + r.size > BLOCK:
                at, filled = at + 1, 0
            first.append(at)
            blocks.append(-(-r.size // BLOCK))
            filled += r.size
            if filled > BLOCK:
                at, filled = at + blocks[-1], 0
        at += 1
        tables.buckets.append(np.array([r.cells for r in rows], np.int64).reshape(len(rows), tables.projections.shape[1]))
        tables.first_block.append(np.array(first))
        tables.blocks.append(np.array(blocks))


def _search(vectors: DataFrame, queries: DataFrame, tables: Tables, k: int, query_blocks: int) -> DataFrame:
    """``query, neighbour, score`` with the ``k`` best of every block a query visits."""

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lists = [{tuple(c): i for i, c in enumerate(b.tolist())} for b in tables.buckets]
        for batch in batches:
            matrix, ids = _matrix(batch["vector"]), batch["id"].to_numpy()
            for table in range(TABLES):
                bucket = np.array([lists[table][tuple(c)] for c in tables.cells(matrix, table).tolist()])
                block = tables.first_block[table][bucket] + ids % tables.blocks[table][bucket]
                yield pd.DataFrame({"block": block, "bucket": bucket, "id": ids, "vector": batch["vector"]})

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.iloc[at : at + 1024].reset_index(drop=True)
                for table in range(TABLES):
                    query, bucket = np.nonzero(tables.visits(_matrix(part["vector"]), table))
                    times = tables.blocks[table][bucket]
                    nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                    visits = pd.DataFrame(
                        {
                            "query": np.repeat(query, times),
                            "block": np.repeat(tables.first_block[table][bucket], times) + nth,
                            "bucket": np.repeat(bucket, times),
                        }
                    )
                    grouped = visits.groupby(["query", "block"])["bucket"].agg(list).reset_index()
                    yield grouped.assign(id=part["id"].to_numpy()[grouped["query"]], vector=part["vector"].to_numpy()[grouped["query"]])[
                        ["block", "bucket", "id", "vector"]
                    ]

    def compare(stored: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        found = []
        matrix, ids = _matrix(stored["vector"]), stored["id"].to_numpy()
        buckets, column = np.unique(stored["bucket"], return_inverse=True)
        for at in range(0, len(asking) if len(stored) else 0, QUERIES):
            part = asking.iloc[at : at + QUERIES]
            queries = _matrix(part["vector"])
            visited = np.stack([np.isin(buckets, v) for v in part["bucket"]])
            scores = np.where(visited[:, column], queries @ matrix.T, -np.inf)
            least = np.partition(scores, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
            row, near = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
            ends = np.searchsorted(row, np.arange(len(part) + 1))
            for query, first, last in zip(range(len(part)), ends, ends[1:]):
                names = near[first:last]
                top = names[_top(scores[query, names], ids[names], k)]
                exact = (matrix[top] * queries[query]).sum(axis=1)  # the same for equal products, whatever the block
                found.append((np.full(len(top), part["id"].iloc[query]), ids[top], exact))
        query, neighbour, score = map(np.concatenate, zip(*found)) if found else ([], [], [])
        return pd.DataFrame({"query": query, "neighbour": neighbour, "score": score})

    stored = (
        vectors.select("id", "vector")
        .mapInPandas(index, "block long, bucket long, id long, vector array<double>")
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    )
    asking = (
        queries.select("id", "vector")
        .mapInPandas(probe, "block long, bucket array<long>, id long, vector array<double>")
        .withColumn("part", F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int"))
    )
    return (
        stored.groupBy("block", "part")
        .cogroup(asking.groupBy("block", "part"))
        .applyInPandas(compare, "query long, neighbour long, score double")
        .distinct()
    )


def nearest(rows: DataFrame, is_query: Column, k: int, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` nearest other rows of every row that ``is_query`` selects."""
    vector = F.col(vector_column)
    sound = rows.where(F.col(id_column).isNotNull() & usable(vector)).select(
        F.col(id_column).cast("long").alias("id"), vector.cast("array<double>").alias("vector"), is_query.alias("asks")
    )
    sizes = sound.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    size = sizes[0].size if sizes else 0
    sound = sound.where(F.size("vector") == size)
    firsts = sound.groupBy("vector").agg(F.min("id").alias("first"), F.max("asks").alias("asked"))
    firsts = materialize(firsts.select(F.col("first").alias("id"), "vector", "asked"), "nearest-vectors")
    members = materialize(
        sound.join(firsts.select("vector", F.col("id").alias("first")), "vector").select("id", "first", "asks").distinct(), "nearest-members"
    )
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    count, longest, asked = firsts.agg(F.count(F.lit(1)), F.max(length), F.count_if("asked")).first()

    wanted = k + 1  # the query itself may be among them
    in_group = Window.partitionBy("first").orderBy("id")
    able = members.withColumn("nth", F.row_number().over(in_group)).where(F.col("nth") <= wanted).select("first", "id")
    queries = firsts.where("asked")
    tables = Tables.draw(count, size, longest or 1.0)
    if asked:
        tables.near = _neighbour_distance(firsts, queries, wanted, tables.longest)
    _count_buckets(tables, firsts)
    found = _search(firsts, queries, tables, wanted, max(1, -(-asked // BLOCK)))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ranked = (
        found.join(able, F.col("neighbour") == F.col("first"))
        .select("query", "id", "score")
        .withColumn("place", F.row_number().over(best))
        .where(F.col("place") <= wanted)
    )
    own = Window.partitionBy("query_id").orderBy("place")
    return (
        members.where("asks")
        .select(F.col("id").alias("query_id"), F.col("first").alias("query"))
        .join(ranked, "query")
        .where("query_id != id")
        .withColumn("rank", F.row_number().over(own))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "id", "score")
    )
