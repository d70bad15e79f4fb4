"""SimHash groups against brute force over fingerprints and links."""

import random
import re

import numpy as np
import xxhash

from kavel.llm import jobs
from kavel.llm.hamming import agreeing_blocks, forest, hamming_links
from kavel.llm.simhash_dedup import drop_near_duplicates, near_duplicates


def plain_print(text, words=4):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(found[i : i + words]) for i in range(max(1, len(found) - words + 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_groups(values, bits):
    """Index of the smallest linked value of each value."""
    group = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= bits and group[j] > group[i]:
                    group[j], changed = group[i], True
    return group


def scattered(rng, n):
    """Random values, chains of small steps, and values packed into a few bits."""
    values = {0, 2**64 - 1} | {rng.getrandbits(64) for _ in range(n)}
    at = rng.getrandbits(64)
    for _ in range(n):
        at ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5)))
        values.add(at)
    values |= {at ^ rng.getrandbits(9) << 20 for _ in range(n)}
    return sorted(values)


def test_forest_joins_exactly_the_linked_values():
    for seed in range(6):
        values = scattered(random.Random(seed), 60)
        got = forest(np.array(values, np.uint64), np.array([0]), np.array([len(values)]), 4)
        assert got.tolist() == plain_groups(values, 4)


def test_every_close_pair_agrees_in_some_blocks():
    rng = random.Random(1)
    for count in (10, 10**6, 10**9, 10**11):
        masks = agreeing_blocks(4, count)
        for _ in range(300):
            a = rng.getrandbits(64)
            b = a ^ sum(1 << k for k in rng.sample(range(64), 4))
            assert any(a & m == b & m for m in masks)


def test_links_connect_what_brute_force_connects(spark):
    values = scattered(random.Random(9), 50)
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    edges = hamming_links(spark.createDataFrame([(v,) for v in signed], "value long"), 4).collect()
    place = {v: i for i, v in enumerate(signed)}
    group = list(range(len(values)))
    for _ in values:
        for e in edges:
            a, b = place[e.src], place[e.dst]
            group[a] = group[b] = min(group[a], group[b])
    assert group == plain_groups(values, 4)


def texts():
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdeéß", k=rng.randint(1, 7)))
    rows = [None, "", " \n", "One", "one", "a b c", "A B\tC", "a b c d", "a b c d e"]
    for _ in range(12):
        base = [word() for _ in range(rng.randint(50, 400))]
        rows += [" ".join(base), " ".join(base).upper() if base[0].isascii() else " ".join(base)]
        for _ in range(3):
            copy = list(base)
            copy[rng.randrange(len(copy))] = word()
            rows.append("\n".join(copy))
    return rows + ["very long " * 70_000]


def test_documents_match_brute_force(spark, documents, corpus):
    rows = [(i * 3 + 1, t) for i, t in enumerate(texts())]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in jobs.simhash_groups(spark, corpus(documents(rows))).collect()}
    prints = [plain_print(t) for _, t in rows]
    want = {i: (f"{p:016x}", rows[g][0]) for (i, _), p, g in zip(rows, prints, plain_groups(prints, 4))}
    assert got == want


def test_one_of_each_group_stays(documents):
    docs = documents([(2, "a b c d e f"), (1, "a b c d e f"), (3, "something else is here now"), (4, None), (5, "")])
    left = drop_near_duplicates(docs.selectExpr("*", "1 as id", "2 as component", "3 as value"), 4, 4)
    assert sorted(r.doc_id for r in left.collect()) == [1, 3, 4]
    assert near_duplicates(documents([]), 4, 4).count() == 0
