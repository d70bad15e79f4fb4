"""Source mixing: targets against plain resharing, words near targets, odd rows."""

import random
from collections import defaultdict

import pytest

from kavel.llm import jobs, mixing


def reshared(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Targets by handing the excess of full sources to the others until none is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, rest = {}, share * sum(sizes.values())
    while True:
        free = [s for s in order if s not in full]
        goal = {s: rest * weight[s] / sum(weight[f] for f in free) for s in free}
        above = [s for s in free if goal[s] > most * sizes[s]]
        if not above:
            return full | goal
        for s in above:
            full[s] = most * sizes[s]
            rest -= full[s]


def rows(rng, sources, n):
    return [(i, "w " * int(rng.lognormvariate(4, 1)) + "x", rng.choice(sources)) for i in range(n)]


def check(got, tolerance):
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r.size
    want = reshared(sizes)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    for s in sizes:
        assert taken[s] == pytest.approx(want[s], rel=tolerance, abs=2)
    return sizes


def test_sources_meet_their_targets(spark, documents, corpus):
    docs = rows(random.Random(1), ["b", "a", "ä", "Z", "a", "a", None], 2500) + [(9001, None, "b"), (9002, " ", "empty"), (9003, "long " * 30_000, "Z")]
    base = corpus(documents(docs))
    got = jobs.source_mix(spark, base).collect()
    assert len(got) == len(docs)
    sizes = check(got, 0.002)
    assert sizes["empty"] == 0 and len(sizes) == 6
    assert sorted(got) == sorted(jobs.source_mix(spark, base).collect())


def test_one_source_and_one_document(spark, documents, corpus):
    (row,) = jobs.source_mix(spark, corpus(documents([(1, "a b c", None)]))).collect()
    assert (row.size, row.source_size, row.target) == (3, 3, 4.5) and row.taken in (3, 6)


def test_mixed_corpus_repeats_whole_rows(documents):
    docs = documents(rows(random.Random(3), ["a", "b", "c"], 300)).selectExpr("*", "1 as mix", "2 as size", "3 as target")
    copies = {r.doc_id: r.m.copies for r in mixing.mix_copies(docs, into="m").collect()}
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    found = defaultdict(int)
    for r in mixed.collect():
        found[r.doc_id] += 1
    assert found == {i: n for i, n in copies.items() if n} and set(copies.values()) == {0, 1, 2}


def test_empty_table(documents):
    assert mixing.mix_sources(documents([])).count() == 0
