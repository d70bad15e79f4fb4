"""Personal data spans: rules against Python's regular expressions, and what the judge adds.

All names, addresses and numbers here are made up for the tests.
"""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from kavel.llm import jobs, pii

SNIPPETS = [
    "a.b+c@mail.example.com",
    "x@y",
    "a@b-_x@c.d a@b.com_x@c.d",
    "@@a@b.c.",
    "1.2.3.4",
    "1.2.3.4.5.6.7.8",
    "0001.2.3.256 10.0.0.255",
    "99999999999999.1.1.1",
    "4111 1111 1111 1111",
    "4111-1111-1111-1112",
    "4111  1111",
    "+1 (168) 555-5254",
    "+12345678",
    "+1234567890123456",
    "++49 30 123456-",
    "\U0001f600é",
    "\n",
    "plain words",
    "12",
]


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def digits(match):
    return re.sub("[^0-9]", "", match[0])


RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
]


def plain_spans(text):
    found = [
        (m.start(), order, kind, m.end())
        for order, (kind, pattern, valid) in enumerate(RULES)
        for m in re.finditer(pattern, text or "")
        if valid(m)
    ]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]


def test_rules_match_plain_search(spark, documents, corpus):
    rng = random.Random(1)
    texts = [None, "", "1" * 20_000, "1 " * 20_000, "x" * 10_000 + "@", "a@b" + ".c" * 20_000, "1.2.3.4 " * 2000]
    texts += ["".join(rng.choice(SNIPPETS) + rng.choice([" ", "", ".", "é "]) for _ in range(rng.randint(1, 12))) for _ in range(200)]
    got = {r.doc_id: r for r in jobs.personal_data_spans(spark, corpus(documents(list(enumerate(texts))))).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        want = plain_spans(text)
        assert [s for s in got[i].spans.split(",") if s and s.split(":")[0] in pii.BASE_KINDS] == want
        assert got[i].base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        for kind in pii.BASE_KINDS:
            assert got[i][f"n_{kind}"] == sum(s.startswith(kind) for s in want)


def test_judge_adds_numbers_that_look_like_phones_and_leaves_others(documents):
    rng = random.Random(2)
    number = lambda n: "".join(rng.choices("0123456789", k=n))
    phone = lambda: f"1 ({number(3)}) {number(3)}-{number(4)}"
    rows = [(i, f"{rng.choice(['call me at', 'reach us under', 'or'])} +{phone()} soon") for i in range(400)]
    rows += [(1000 + i, f"{rng.choice(['order', 'parcel', 'please call for'])} {number(8)} today") for i in range(400)]
    rows += [(2000, f"please dial {phone()} now"), (2001, "nothing here"), (2001, None)]
    docs = documents(rows).selectExpr("*", "1 as row", "2 as base", "3 as label", "4 as features")
    found = pii.find_personal_data(docs).select("id", F.transform("spans", lambda s: s["kind"]).alias("kinds")).collect()
    kinds = {r.id: r.kinds for r in found}
    assert len(found) == len(rows) and kinds[2000] == ["digits"] and kinds[2001] == []
    assert all(kinds[i] == ["phone"] for i in range(400)) and not any(kinds[1000 + i] for i in range(400))


@pytest.mark.parametrize("others", [0, 1500])
def test_phones_without_a_plus_sign_are_found_where_most_have_one(documents, others):
    rng = random.Random(3)
    number = lambda n: "".join(rng.choices("0123456789", k=n))
    phone = lambda: f"{rng.choice(['49', '1', '31'])} ({number(3)}) {number(3)}-{number(4)}"
    rows = [(i, f"{rng.choice(['call me at', 'or tel:', 'and'])} {'' if i % 10 == 0 else '+'}{phone()} soon") for i in range(3000)]
    rows += [(5000 + i, f"{rng.choice(['order', 'call for', 'and'])} {rng.choice([number(8), '5' + number(3) + '-' + number(6)])} today") for i in range(others)]
    found = pii.find_personal_data(documents(rows)).select("id", F.size("spans").alias("n")).collect()
    counts = {r.id: r.n for r in found}
    assert sum(counts[i] == 1 for i in range(0, 3000, 10)) >= 285
    assert all(counts[i] == 1 for i in range(3000) if i % 10) and sum(counts[5000 + i] for i in range(others)) <= others // 100


def test_spelled_out_mail_addresses_are_found_and_sites_are_left(documents):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 8)))
    rows = [(i, f"write to {word()}@{word()}.com today") for i in range(300)] + [(500 + i, f"{word()} look at {word()}.com now") for i in range(100)]
    rows += [(1000, "write to jo [at] mail (dot) com"), (1001, "write to jo at mail dot com")]
    spans = {r.id: [s.kind for s in r.spans] for r in pii.find_personal_data(documents(rows)).collect()}
    assert spans[1000] == spans[1001] == ["spoken"] and all(spans[i] == ["email"] for i in range(300))
    assert not any(spans[500 + i] for i in range(100))


def test_without_proposals_there_is_no_judge(documents):
    assert pii.find_personal_data(documents([])).count() == 0
    (row,) = pii.find_personal_data(documents([(1, "write to a@b.com")])).collect()
    assert [s.kind for s in row.spans] == ["email"]
