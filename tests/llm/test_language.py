"""Language identification: held-out accuracy, rejection and odd rows."""

import random
import zlib

import numpy as np

from kavel.llm import jobs, language

# Made-up words over the letter habits of three invented languages.
PARTS = {"xa": "ka to mi ra lo ne su", "xb": "schl ung eit über ver acht ö", "xc": "ção lhe nho que ãe rri é"}


def sentence(rng, lang, words):
    return " ".join("".join(rng.choices(PARTS[lang].split(), k=rng.randint(1, 4))) for _ in range(words)).capitalize() + "."


def corpus_rows(rng, n):
    return [(i, sentence(rng, lang := rng.choice(list(PARTS)), rng.randint(1, 120)), "s", lang) for i in range(n)]


ODD = [(9001, None, "s", "xa"), (9002, "", "s", "xb"), (9003, "12 34 !!", "s", None), (9004, "кириллица здесь " * 30, "s", None), (9005, "kato " * 400_000, None, "xa")]


def test_held_out_texts_and_odd_rows(spark, documents, corpus):
    rows = corpus_rows(random.Random(2), 900)
    base = corpus(documents(rows + ODD))
    got = {r.doc_id: r for r in jobs.predicted_languages(spark, base).collect()}
    assert len(got) == len(rows) + len(ODD)
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) and 0 <= r.score <= 1 for i, r in got.items())
    held = [(got[i].lang_pred, lang) for i, _, _, lang in rows if got[i].held_out]
    assert sum(a == b for a, b in held) >= 0.97 * len(held) > 100
    assert [got[i].lang_pred for i in (9001, 9002, 9003)] == [language.UNKNOWN] * 3
    assert got[9004].lang_pred in PARTS and got[9004].rejected
    assert got[9005].lang_pred == "xa"
    assert not any(got[i].rejected for i, *_ in rows)


def test_filter_keeps_identified_rows_whole(documents):
    docs = documents(corpus_rows(random.Random(4), 200) + ODD).selectExpr("*", "'x' as score", "1 as found")
    left = language.keep_identified(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in docs.collect()} - {r.doc_id for r in left.collect()} == {9001, 9002, 9003, 9004}


def test_unlabelled_language_in_the_same_script_is_rejected(documents):
    rng = random.Random(5)
    parts = "ka to mi ra lo wyr".split()  # invented, close to one of the labelled languages
    unknown = [(5000 + i, " ".join("".join(rng.choices(parts, k=3)) for _ in range(rng.randint(20, 120))), "s", None) for i in range(100)]
    learned = corpus_rows(rng, 600)
    left = {r.doc_id for r in language.keep_identified(documents(learned + unknown)).collect()}
    assert left >= {i for i, *_ in learned} and len(left) - len(learned) <= 5


def test_without_labels_nothing_is_identified(documents):
    assert language.keep_identified(documents([])).count() == 0
    model = language.fit(documents([(1, "kato mira", "s", None)]))
    assert model.predict(["kato"]).values.tolist() == [[language.UNKNOWN, 0.0, True]]


def test_sequences_cover_whole_texts_and_ignore_case_and_signs():
    assert (language.letter_sequences("Kato, MIRA!") == language.letter_sequences("kato mira")).all()
    assert language.letter_sequences("ab " * 1_000_000).sum() >= 3_000_000 - 10
    assert not language.letter_sequences(None).any() and not language.letter_sequences("1 - 2").any()
    assert np.allclose(np.linalg.norm(language.spherical_kmeans(np.eye(5, dtype=np.float32), 3), axis=1), 1)
