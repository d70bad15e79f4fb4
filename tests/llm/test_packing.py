"""Packing: an exact round trip against the reference tokenizer, and little slack."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from kavel.llm import jobs, packing

ODD = [None, "", " ", "<|endoftext|>", "one <|endoftext|>\n two<|endoftext|><|endoftext", "\U0001f600 é́", "don't 123\n\n  x ", " " * 5000, "long " * 30_000, "same text " * 300]


def reference_ids(text):
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return t.encode(text or "", add_special_tokens=False).ids + [1]


def texts(rng, n):
    word = lambda: "".join(rng.choices("aeiounrstlß", k=rng.randint(1, 9)))
    return [" ".join(word() for _ in range(rng.randint(1, 900))) for _ in range(n)]


def test_round_trip_and_slack(spark, documents, corpus):
    rows = list(enumerate(texts(random.Random(1), 80) + ODD + ["same text " * 300] * 60))
    base = corpus(documents(rows).repartition(2))
    want = {i: reference_ids(t) for i, t in rows}
    pieces = packing.pack(jobs.read(spark, base, "documents")).collect()
    documents_, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length > 0 and p.doc_tokens == len(want[p.doc_id])
        documents_[p.doc_id].append((p.start, ids))
        sequences[p.sequence_id].append((p.offset, p.length))
    assert {i: [t for _, ids in sorted(parts) for t in ids] for i, parts in documents_.items()} == want
    short = 0
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == 2048 or end < 2048 and end.bit_count() == 1
        short += end < 2048
    assert short <= 2 * 11
    digests = {(r.doc_id, r.start): r.ids_crc32 for r in jobs.packed_sequences(spark, base).collect()}
    assert digests == {(p.doc_id, p.start): zlib.crc32(p.ids) for p in pieces}


def test_fullest_selection_matches_brute_force():
    rng = random.Random(2)
    for _ in range(200):
        counts = {rng.randint(1, 40): rng.randint(1, 4) for _ in range(rng.randint(0, 5))}
        room = rng.randint(0, 90)
        sums = {0}
        for length, n in counts.items():
            sums = {s + k * length for s in sums for k in range(n + 1)}
        chosen = packing.fullest(counts, room)
        assert all(0 < n <= counts[length] for length, n in chosen.items())
        assert sum(length * n for length, n in chosen.items()) == max(s for s in sums if s <= room)


def test_whole_rests_stay_whole_where_they_fit():
    packer, pieces = packing.Packer(100), []
    for i, length in enumerate([60, 60, 60, 40, 40, 40]):
        pieces += packer.add(i, np.zeros(length, "<u4"))
    pieces += packer.finish()
    assert len(pieces) == 6 and packer.sequence == 3


def test_empty_table_and_ids_that_are_null(documents):
    assert packing.pack(documents([])).count() == 0
    docs = documents([(None, "a"), (2**60 + 1, "b")]).selectExpr("*", "1 as ids", "2 as start")
    assert {r.doc_id for r in packing.pack(docs).collect()} == {None, 2**60 + 1}


def test_very_long_white_space():
    encoder = packing.encoding(packing.read_ranks(), tuple(packing.read_special().items()))
    run = " " * 2_000_000
    for text in (run, f"one{run}two", f"{run}\n\nthree", f"a{run[:150_000]}\t{run[:150_000]}b <|endoftext|>{run[:120_000]}", f"{run[:120_000]}\n", f"x \n{run[:99_999]}."):
        assert packing.token_ids(encoder, text).tolist() == reference_ids(text)[:-1]
