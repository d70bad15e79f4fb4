"""Connected components over an edge list, as iterative DataFrame joins.

Edges are rewired round by round towards the smallest node they can see: first
every node hands its larger neighbours to the smallest one around it, then it
does the same with its smaller neighbours and itself. Components turn into
stars centred on their smallest node in a number of rounds that grows with the
logarithm of the graph, long chains included. Each round's edges are written to
the shared work folder, so lineage stays short and a lost executor costs one
round. The driver only compares two numbers per round; all data stays
distributed. Minima are aggregated before they are joined back, so the edges of
a hub can be split over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kavel.session import materialize


def _smallest(edges: DataFrame) -> DataFrame:
    """Every edge ``(u, v)`` with the smallest ``v`` of its ``u`` as ``m``."""
    return edges.join(edges.groupBy("u").agg(F.min("v").alias("m")), "u")


def _round(edges: DataFrame) -> DataFrame:
    """One rewiring of edges ``(u, v)`` with ``u > v``."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    large = (
        _smallest(both)
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.least("m", "u").alias("v"))
        .distinct()
    )
    near = _smallest(large)
    return (
        near.select("u", F.col("m").alias("v"))
        .unionByName(near.where(F.col("v") > F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v")))
        .distinct()
    )


def _mark(edges: DataFrame) -> tuple:
    """Number of edges and a checksum of them; equal marks mean nothing changed."""
    return tuple(edges.select(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())


def linked_components(edges: DataFrame) -> DataFrame:
    """``edges(src, dst)`` -> ``(node, component)`` for every node that has an edge
    to another one; the component is its smallest node."""
    edges = materialize(
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
        .distinct(),
        "components",
    )
    mark = _mark(edges)
    while mark[0]:
        edges = materialize(_round(edges), "components")
        before, mark = mark, _mark(edges)
        if mark == before:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes(node)`` and ``edges(src, dst)`` -> ``(node, component)`` where the
    component is the smallest node of its connected component."""
    found = linked_components(edges)
    return (
        nodes.select("node").distinct().join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
    )


def building_blocks(buildings: DataFrame, overlap_pairs: DataFrame) -> DataFrame:
    """Blocks of touching or overlapping footprints: each building with the
    smallest id of its block and the block's size."""
    nodes = buildings.where(F.col("id").isNotNull() & F.col("geom").isNotNull()).select(F.col("id").alias("node"))
    edges = overlap_pairs.select(F.col("building_a").alias("src"), F.col("building_b").alias("dst"))
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("block_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("building_id"), F.col("component").alias("block_id"), "block_size"
    )
