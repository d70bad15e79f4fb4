"""Exact duplicates against a brute-force grouping of normalised texts."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from kavel.llm import jobs, rows
from kavel.llm.exact_dedup import drop_exact_copies

LONG = "word " * 60_000
ROWS = [
    (1, "a b c"),
    (2, "abc"),
    (3, "a\tb\nc "),
    (4, "abd"),
    (5, None),
    (6, ""),
    (7, " \x0b\x0c"),
    (8, "a b"),
    (9, "ab"),
    (10, LONG),
    (11, LONG + " "),
    (12, LONG + "x"),
    (13, "x" * 300 + "1"),
    (14, "x" * 300 + "2"),
    (15, "\U0001f600 é"),
    (16, "\U0001f600é"),
]


def brute(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    return {
        i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(norm.encode()).hexdigest())
        for norm, g in groups.items()
        for _, i in g
    }


def test_matches_brute_force(spark, documents, corpus):
    got = jobs.exact_duplicates(spark, corpus(documents(ROWS))).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == brute(ROWS)
    assert len(got) == len(ROWS)


@pytest.mark.parametrize("sent", [0, 1_000_000])
def test_keeps_one_of_each_group_with_all_columns(documents, monkeypatch, sent):
    monkeypatch.setattr(rows, "SENT_IDS", sent)
    docs = documents(ROWS).withColumn("size", F.lit("mine")).withColumn("digest", F.lit(1)).withColumn("id", F.lit(2))
    left = drop_exact_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(i for i, v in brute(ROWS).items() if v[2])


def test_empty_table_and_repeated_rows(spark, documents, corpus):
    assert drop_exact_copies(documents([])).count() == 0
    found = jobs.exact_duplicates(spark, corpus(documents([(1, "x"), (1, "x"), (2, "x")]))).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in found) == [(1, 1, 3), (1, 1, 3), (2, 1, 3)]


def test_a_batch_loaded_twice_leaves_each_document_once(documents):
    rows_ = [(1, "x"), (2, " x "), (3, "y"), (4, None), (5, "z")]
    docs = documents(rows_ * 2 + [(5, "other"), (None, "x"), (None, "x")]).withColumn("digest", F.lit(1))
    left = drop_exact_copies(docs)
    assert left.columns == docs.columns
    assert sorted(((r.doc_id or 0, r.text) for r in left.collect()), key=str) == [
        (0, "x"), (0, "x"), (2, " x "), (3, "y"), (4, None), (5, "other"), (5, "z")
    ]
