"""Places of matches, also where one text holds a great many."""

import re
import time

from pyspark.sql import functions as F

from kavel.llm import pii, secrets, spans


def found(spark, texts, pattern):
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    rows = df.select("id", spans.matches(F.col("text"), "k", pattern).alias("spans")).orderBy("id").collect()
    return [[(s.start, s.end, s.value, s.before) for s in r.spans] for r in rows]


def expected(text, pattern):
    end, out = 0, []
    for m in re.finditer(pattern, text):
        out.append((m.start(), m.end(), m[0], text[max(end, m.start() - spans.CONTEXT) : m.start()]))
        end = m.end()
    return out


def test_places_match_the_text(spark):
    runs = [" ".join("ab12" for _ in range(n)) for n in (1, spans.RUN - 1, spans.RUN, spans.RUN + 1, 3 * spans.RUN + 5)]
    texts = ["", "none", "7", "7x", "x7", "é\U0001f60012 and a longer piece of text before 345.", "1 2 3", *runs]
    assert found(spark, texts, "[0-9]+") == [expected(t, "[0-9]+") for t in texts]


def test_a_hundred_thousand_matches_take_seconds(spark):
    text = "key 12 " * 100_000
    begun = time.time()
    (got,) = found(spark, [text], "[0-9]+")
    assert got == expected(text, "[0-9]+")
    assert time.time() - begun < 60


def test_texts_full_of_findings(spark):
    # made-up passwords and addresses
    text = "password=abcdefgh1 a.b@example.org 0031 20 555 01 " * 15_000
    docs = spark.createDataFrame([(1, text), (2, "nothing")], "doc_id int, text string")
    assert {r.id: len(r.spans) for r in secrets.find_secrets(docs).collect()} == {1: 15_000, 2: 0}
    found = {r.id: sum(s.kind == "email" for s in r.spans) for r in pii.find_personal_data(docs).collect()}
    assert found == {1: 15_000, 2: 0}
