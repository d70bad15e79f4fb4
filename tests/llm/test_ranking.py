"""Ranked search against scores computed document by document."""

import math
import random
import re
from collections import Counter

import pytest

from kavel.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return Counter(re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or ""))


def expected(docs, texts, k):
    counted = {i: terms_of(t) for i, t in docs}
    counted = {i: c for i, c in counted.items() if c}
    n_docs, words = len(counted), sum(c.total() for c in counted.values())
    holding = Counter(t for c in counted.values() for t in c)
    found = []
    for item, text in texts:
        scores = []
        for i, c in counted.items():
            m = 75 + 25 * c.total() * n_docs // words
            score = 0
            for t, repeats in terms_of(text).items():
                if c[t]:
                    w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                    score += repeats * w * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m))
            if score > 0:
                scores.append((-score, i))
        found += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def searched(spark, docs, texts, k=20):
    found = ranking.best_documents(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(3), spark.createDataFrame(texts, "item_id long, text string"), k
    )
    return sorted(map(tuple, found.collect()))


def made_texts(count, seed):
    """Texts over a vocabulary with some very frequent words, in three groups of topics."""
    r = random.Random(seed)
    common, topics = ["the", "De", "42"], [[f"w{t}x{i}é" for i in range(200)] for t in range(3)]
    for _ in range(count):
        topic = r.choice(topics)
        yield " ".join(r.choice(common) if r.random() < 0.4 else topic[int(200 * r.random() ** 3)] for _ in range(r.randint(1, 60)))


@pytest.mark.parametrize("part, block", [(4096, 64), (100, 4)])
def test_same_ranks_as_scoring_every_document(spark, monkeypatch, part, block):
    monkeypatch.setattr(ranking, "PART", part)
    monkeypatch.setattr(ranking, "BLOCK", block)
    docs = list(enumerate(made_texts(900, 1)))
    docs += [(1000 + i, docs[i % 7][1]) for i in range(60)]  # ties
    texts = list(enumerate(made_texts(25, 2)))
    assert searched(spark, docs, texts) == expected(docs, texts, 20)


def test_blocks_are_skipped():
    rows = [(i, t) for i, t in enumerate(made_texts(2000, 3))]
    searches = ranking.Searches.of([(0, rows[5][1])])
    import numpy as np
    import pandas as pd

    known = searches.vocabulary
    counts = [{known[t]: n for t, n in ranking._term_counts(text).items() if t in known} for _, text in rows]
    searches.documents, searches.words = len(rows), 60000
    holding = Counter(t for c in counts for t in c)
    searches.weights = np.array([math.floor(1000 * math.log(4002 / (2 * holding[t] + 1))) for t in range(len(known))])
    frame = pd.DataFrame({"id": range(len(rows)), "size": 30, "terms": [list(c) for c in counts], "counts": [list(c.values()) for c in counts]})
    part = ranking.Part(frame, searches)
    scored = []
    postings = part._postings
    asked, repeats = searches.texts[0]
    for term in asked:
        part.blocks(term)
    part._postings = lambda docs: scored.append(len(docs)) or postings(docs)
    part.search(asked, repeats, 5)
    assert sum(scored) < 0.5 * sum(1 for c in counts if c)


def test_odd_rows(spark):
    docs = [(1, "Alpha beta"), (2, None), (3, ""), (4, " -- "), (5, "ALPHA\nalpha"), (6, "Ünder under"), (None, "alpha"), (7, "x" * 300_000 + " alpha")]
    texts = [(1, "alpha alpha BETA"), (2, None), (3, "??"), (None, "ünder"), (5, "Ünder")]
    known = [d for d in docs if d[0] is not None]
    found = searched(spark, docs, texts[:3] + texts[4:])
    assert found == expected(known, texts[:3] + texts[4:], 20)
    assert [r[2] for r in found if r[0] == 5] == [6]
    assert [r[2] for r in searched(spark, docs + docs[:1] * 5, texts[:1], 2)] == [1, 5]
    assert searched(spark, [], texts[:1]) == []
    assert searched(spark, docs, []) == []
