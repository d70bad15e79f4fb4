"""Connected components against a plain union-find, long chains and hubs included."""

import random

from kavel.operators.graph import connected_components


def plain_components(nodes, edges):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in edges:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {n: root(n) for n in nodes}


def test_components_of_chains_hubs_and_random_edges(spark):
    rng = random.Random(3)
    chain = list(range(1000, 1300))
    rng.shuffle(chain)
    edges = list(zip(chain, chain[1:])) + [(5, n) for n in range(6, 60)] + [(70, 70)]
    edges += [(rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(180)]
    nodes = sorted({n for e in edges for n in e} | {1, 2, 3})
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node long"), spark.createDataFrame(edges, "src long, dst long")
    )
    assert {r.node: r.component for r in got.collect()} == plain_components(nodes, edges)


def test_no_edges(spark):
    nodes = spark.createDataFrame([(4,), (2,)], "node long")
    assert sorted(connected_components(nodes, spark.createDataFrame([], "src long, dst long")).collect()) == [(2, 2), (4, 4)]
