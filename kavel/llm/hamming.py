"""Links between 64-bit fingerprints that differ in few bits.

The values are the leaves of a path-compressed binary trie. The self-join walks
pairs of trie nodes down together, counts the bits in which the two paths
differ, and drops a pair as soon as that count exceeds the error budget.

To spread the walk over a cluster, the 64 bits are cut into ``bits + k`` blocks:
two values within ``bits`` errors agree in at least ``k`` whole blocks. For every
choice of ``k`` blocks, values that agree in them form one subtree, and each task
walks the subtrees it receives. ``k`` grows with the number of values so that
subtrees stay small; every choice finds the same links.

A dense cluster of similar values would still meet in quadratically many pairs.
The walk therefore runs with budgets 1, 2, ... in turn and skips node pairs whose
leaves are already linked, and it reports a spanning forest, not all pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Values that a subtree should hold on average, at most.
SUBTREE = 64

#: Node pairs that are walked at once; bounds the memory of a task.
CHUNK = 1 << 18

#: ``LEADING[d]`` keeps the first ``d`` of 64 bits.
LEADING = np.array([(2**64 - 1) ^ (2 ** (64 - d) - 1) for d in range(65)], dtype=np.uint64)


def agreeing_blocks(bits: int, values: int) -> list[int]:
    """Bit masks of which any two values within ``bits`` errors agree in at least one."""
    agree = 1
    while agree < 12 and values > SUBTREE * 2 ** (64 * agree // (bits + agree)):
        agree += 1
    cuts = [round(i * 64 / (bits + agree)) for i in range(bits + agree + 1)]
    blocks = [2**b - 2**a for a, b in zip(cuts, cuts[1:])]
    return [sum(chosen) for chosen in combinations(blocks, agree)]


class Trie:
    """Path-compressed tries over ``values``, one for each range ``[lo, hi)`` of sorted distinct values.

    Node ``i`` below ``len(values)`` is the leaf of value ``i``; ``depth`` is the
    number of leading bits that all leaves of a node share.
    """

    def __init__(self, values: np.ndarray, lo: np.ndarray, hi: np.ndarray):
        n = len(values)
        self.values = values
        first, last, left, right, depth = ([np.arange(n)], [np.arange(n)], [np.full(n, -1)], [np.full(n, -1)], [np.full(n, 64)])
        self.roots, count = np.arange(n, n + len(lo)), n
        while len(lo):
            differ = values[lo] ^ values[hi - 1]
            for step in (1, 2, 4, 8, 16, 32):
                differ |= differ >> np.uint64(step)
            width = np.bitwise_count(differ).astype(np.int64)  # bits from the first difference on
            low, high = lo.copy(), hi - 1
            while (high - low > 1).any():
                mid = (low + high) // 2
                one = (values[mid] >> (width - 1).astype(np.uint64)) & np.uint64(1) == 1
                low, high = np.where(one, low, mid), np.where(one, mid, high)
            ends = np.stack([np.stack([lo, high]), np.stack([high, hi])])
            inner = ends[:, 1] - ends[:, 0] > 1
            below = ends[:, 0].copy()
            below[inner] = count + len(lo) + np.arange(inner.sum())
            for table, column in ((first, lo), (last, hi - 1), (left, below[0]), (right, below[1]), (depth, 64 - width)):
                table.append(column)
            count += len(lo)
            lo, hi = ends[:, 0][inner], ends[:, 1][inner]
        self.first, self.last, self.left, self.right, self.depth = map(np.concatenate, (first, last, left, right, depth))

    def links(self, budget: int, group: np.ndarray):
        """Yields arrays of leaf pairs within ``budget`` bits that ``group`` does not join yet."""
        run = np.cumsum(np.concatenate(([0], group[1:] != group[:-1])))
        whole = run[self.first] == run[self.last]
        open_pairs = [(self.roots, self.roots)]
        while open_pairs:
            u, v = open_pairs.pop()
            if len(u) > CHUNK:
                open_pairs.append((u[CHUNK:], v[CHUNK:]))
                u, v = u[:CHUNK], v[:CHUNK]
            a, b = self.first[u], self.first[v]
            errors = np.bitwise_count((self.values[a] ^ self.values[b]) & LEADING[np.minimum(self.depth[u], self.depth[v])])
            go = (errors <= budget) & ~(whole[u] & whole[v] & (group[a] == group[b]))
            u, v = u[go], v[go]
            leaves = (self.depth[u] == 64) & (self.depth[v] == 64)
            if leaves.any():
                yield u[leaves], v[leaves]
            u, v = u[~leaves], v[~leaves]
            same = u == v
            s = u[same]
            u, v = u[~same], v[~same]
            swap = self.depth[u] > self.depth[v]
            u, v = np.where(swap, v, u), np.where(swap, u, v)
            left, right = self.left, self.right
            below = (
                np.concatenate([left[s], right[s], left[s], left[u], right[u]]),
                np.concatenate([left[s], right[s], right[s], v, v]),
            )
            if len(below[0]):
                open_pairs.append(below)


def joined(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``group`` (each leaf's smallest linked leaf) after linking leaves ``a`` and ``b``."""
    while True:
        low, high = np.minimum(group[a], group[b]), np.maximum(group[a], group[b])
        if (low == high).all():
            return group
        np.minimum.at(group, high, low)
        while (group[group] != group).any():
            group = group[group]


def forest(values: np.ndarray, lo: np.ndarray, hi: np.ndarray, bits: int) -> np.ndarray:
    """For each value the index of the smallest one it is linked to within its range."""
    group = np.arange(len(values))
    trie = Trie(values, lo, hi)
    for budget in range(1, bits + 1):
        for a, b in trie.links(budget, group.copy()):
            group = joined(group, a, b)
    return group


def hamming_links(values: DataFrame, bits: int) -> DataFrame:
    """``values(value)``, distinct longs -> ``(src, dst)`` edges that connect exactly
    the values that chains of steps of at most ``bits`` differing bits connect."""
    masks = agreeing_blocks(bits, values.count())
    signed = [m - 2**64 if m >= 2**63 else m for m in masks]
    routed = values.select(
        "value", F.explode(F.array(*[F.struct(F.lit(i).alias("layout"), F.col("value").bitwiseAND(F.lit(m)).alias("shared")) for i, m in enumerate(signed)])).alias("at")
    ).select("at.layout", "at.shared", "value")

    def walk(batches):
        rows = pd.concat([pd.DataFrame({"layout": [], "shared": [], "value": []}, dtype=np.int64), *batches])
        value = rows["value"].to_numpy(np.int64).view(np.uint64)
        layout, shared = rows["layout"].to_numpy(), rows["shared"].to_numpy()
        order = np.lexsort((value, shared, layout))
        value, layout, shared = value[order], layout[order], shared[order]
        starts = np.flatnonzero(np.concatenate(([True], (layout[1:] != layout[:-1]) | (shared[1:] != shared[:-1])))) if len(value) else np.array([], int)
        ends = np.append(starts[1:], len(value)).astype(int)
        several = ends - starts > 1
        group = forest(value, starts[several], ends[several], bits)
        linked = np.flatnonzero(group != np.arange(len(group)))
        signed_value = value.view(np.int64)
        yield pd.DataFrame({"src": signed_value[linked], "dst": signed_value[group[linked]]})

    return routed.repartition("layout", "shared").mapInPandas(walk, "src long, dst long")
