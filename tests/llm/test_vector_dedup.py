"""Links between near-equal vectors against all pairs."""

import numpy as np
import pytest

from kavel.llm import vector_dedup

SCHEMA = "vec_id long, embedding array<float>, id int, codes string"


def clusters(count, size, seed, spread=0.15):
    """Vectors around a few centres, some of them far closer to each other than others."""
    r = np.random.default_rng(seed)
    centres = r.standard_normal((max(1, count // 20), size))
    x = centres[(len(centres) * r.random(count) ** 3).astype(int)]
    return (x + spread * r.random((count, 1)) * r.standard_normal((count, size))).astype(np.float32)


def expected(vectors, cosine=0.95):
    ids, x = list(vectors), np.array(list(vectors.values()), np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= cosine
    np.fill_diagonal(linked, False)
    component = np.array(ids)
    for _ in ids:
        seen = np.minimum(component, np.where(linked, component, max(ids)).min(axis=1))
        if (seen == component).all():
            break
        component = seen
    return {i: (n, c) for i, n, c in zip(ids, linked.sum(axis=1), component)}


def found(spark, rows):
    df = spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], 0, "") for i, v in rows], SCHEMA)
    return {r.id: (r.links, r.component) for r in vector_dedup.near_equal(df).collect()}


@pytest.mark.parametrize("count, size, bucket, block", [(1500, 64, 512, 4096), (1500, 48, 2, 4096), (1500, 64, 512, 100), (60, 3, 4, 4096)])
def test_same_links_as_comparing_all_pairs(spark, monkeypatch, count, size, bucket, block):
    monkeypatch.setattr(vector_dedup, "BUCKET", bucket)
    monkeypatch.setattr(vector_dedup, "BLOCK", block)
    vectors = dict(enumerate(clusters(count, size, 1), 10))
    vectors |= {5000 + i: vectors[10] for i in range(30)}  # equal ones
    wanted, got = expected(vectors), found(spark, vectors.items())
    assert got.keys() == wanted.keys()
    assert all(got[i][0] <= wanted[i][0] for i in wanted)
    assert sum(n for n, _ in got.values()) >= 0.99 * sum(n for n, _ in wanted.values())
    assert np.mean([got[i][1] == wanted[i][1] for i in wanted]) >= 0.99


def test_hadamard_keeps_lengths_and_angles():
    x = np.random.default_rng(2).standard_normal((5, 32))
    assert np.allclose(vector_dedup.hadamard(x) @ vector_dedup.hadamard(x).T, x @ x.T)


def test_odd_rows(spark):
    rows = [
        (1, [1, 0, 0]), (2, [1e20, 0, 0]), (3, None), (4, [0, 0, 0]), (5, [float("nan"), 0, 0]), (6, [1, None, 0]), (7, [1, 0]), (8, [-1, 0, 0]),
        (9, [1, 0, 0]), (9, [1, 0, 0]), (None, [1, 0, 0]), (10, []), (11, [float("inf"), 0, 0]),
    ]
    alone = {i: (0, i) for i in (3, 4, 5, 6, 7, 8, 10, 11)}
    assert found(spark, rows) == alone | {1: (2, 1), 2: (2, 1), 9: (2, 1)}
    assert found(spark, []) == {}
    assert found(spark, [(1, None)]) == {1: (0, 1)}
