"""Repeated passages: planted ones are found wherever they stand, clean documents stay."""

import random

import numpy as np

from kavel.llm import jobs
from kavel.llm import passage_dedup as module


def rows():
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefghijklmnoé", k=rng.randint(2, 8)))
    text = lambda n: [word() + rng.choice([" "] * 12 + ["\n"]) for _ in range(n)]
    shared = [text(rng.randint(51, 90)) for _ in range(12)]
    docs, holders = [], {}
    for i in range(260):
        body = text(rng.randint(0, 200))
        if i % 2:
            k, at = rng.randrange(12), rng.randint(0, len(body))
            body[at:at] = shared[k]
            holders.setdefault(k, []).append(i)
        docs.append((i, "".join(body)))
    docs += [(900, None), (901, ""), (902, "of the " * 3), (903, "\n\n"), (904, "again " * 50_000)]
    return docs, holders


def test_planted_passages_are_found_and_nothing_else(spark, documents, corpus):
    docs, holders = rows()
    got = jobs.repeated_passages(spark, corpus(documents(docs).repartition(3))).collect()
    later = {i for places in holders.values() for i in places[1:]}
    before = {i: places[:n] for places in holders.values() for n, i in enumerate(places)}
    found = {r.doc_id for r in got if r.doc_id < 900}
    assert found <= later and len(found) >= 0.95 * len(later)
    assert all(r.first_doc_id in before[r.doc_id] and r.places > 1 and r.words >= module.PASSAGE for r in got if r.doc_id < 900)
    assert {r.doc_id for r in got if r.doc_id >= 900} <= {904}


def test_similar_paragraphs_are_linked(spark):
    sets = [(1, [1, 2], list(range(10))), (2, [1, 5], list(range(9))), (3, [1, 7], [0, 50, 51]), (4, [8, 9], [70])]
    found = spark.createDataFrame(sets, "content long, smallest array<long>, shingles array<int>")
    links = {tuple(sorted(r)) for r in module.similar_contents(found, 0.8).collect()}
    assert links == {(1, 2)}


def test_similar_paragraphs_are_linked_wherever_they_stand_in_a_bucket(spark):
    phrase = list(range(8))
    sets = [(k, [1], phrase + list(range(100 * k, 100 * k + 8))) for k in range(1, 40)]
    sets[20] = (21, [1], sets[19][2][:-1])
    found = spark.createDataFrame(sets, "content long, smallest array<long>, shingles array<int>")
    assert {tuple(sorted(r)) for r in module.similar_contents(found, 0.8).collect()} == {(20, 21)}


def test_links_join_what_all_pairs_join():
    def joined(n, links):
        chain = list(range(n))
        for a, b in links:
            chain = [chain[a] if c == chain[b] else c for c in chain]
        return {frozenset(i for i in range(n) if chain[i] == c) for c in chain}

    rng = random.Random(3)
    for _ in range(100):
        whole = rng.sample(range(60), 24)
        sets = [np.array(rng.sample(whole, rng.randint(17, 24)) + rng.choices(range(60, 90), k=rng.randint(0, 3))) for _ in range(rng.randint(2, 25))]
        alike = lambda a, b: len({*a} & {*b}) >= 0.8 * len({*a} | {*b})
        every = [(i, j) for j in range(len(sets)) for i in range(j) if alike(sets[i].tolist(), sets[j].tolist())]
        links = list(module.links_within(sets, 0.8))
        assert {*links} <= {*every} and joined(len(sets), links) == joined(len(sets), every)


def test_bands_and_word_removal():
    assert module.bands(0.8, 0.95) == 2 and module.bands(0.5, 0.95) == 5
    assert module.bands(0.8, 0.95, 2) == 3 and module.bands(0.8, 0.95, 4) == 6
    assert module.without_words("a b\nc  d e", [(1, 2), (4, 1)]) == "a  d"
    assert module.without_words(None, []) is None


def test_empty_table(documents):
    assert module.repeated_passages(documents([])).count() == 0


def test_text_in_short_lines_is_found(spark, documents, corpus):
    rng = random.Random(8)
    words = lambda n: ["".join(rng.choices("abcdefghij", k=6)) for _ in range(n)]
    lines = lambda some: "\n".join(" ".join(some[i : i + 4]) for i in range(0, len(some), 4))
    verse = words(200)
    docs = [(1, lines(words(33) + verse + words(21))), (2, lines(words(50))), (3, lines(words(10) + verse)), (4, lines(words(6)))]
    got = jobs.repeated_passages(spark, corpus(documents(docs))).collect()
    assert {r.doc_id for r in got} == {3} and sum(r.words for r in got) >= 170
    assert all(r.start >= 10 and r.first_doc_id == 1 for r in got)


def test_paragraphs_cover_every_word():
    rng = random.Random(9)
    for n in (5, 6, 40, 400):
        text = "".join(rng.choice("abcdef") * 3 + rng.choice(" \n") for _ in range(n))
        first, size, _, _ = module.paragraphs(text)
        assert first[0] == 0 and size.min() >= module.SHINGLE and (first[1:] == (first + size)[:-1]).all() and first[-1] + size[-1] == n
