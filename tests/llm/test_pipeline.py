"""The whole pipeline on a small corpus with foreign, copied, nearly copied and odd documents."""

import random

import corpus_pipeline
from kavel.llm import jobs


def corpus_rows():
    rng = random.Random(8)
    word = lambda: "".join(rng.choices(["ka", "to", "mi", "ra", "lo", "ne"], k=rng.randint(1, 4)))
    texts = [" ".join(word() for _ in range(rng.randint(500, 900))) for _ in range(60)]
    texts += [texts[0], "  " + texts[1], texts[0] + " changed", None, "", "12 34", "кириллица " * 50]
    return [(i, t, f"s{i % 3}", "en" if i < 66 else None) for i, t in enumerate(texts)]


def test_stages_pass_on_what_they_keep(spark, documents, corpus):
    base = corpus(documents(corpus_rows()))
    docs = first = jobs.read(spark, base, "documents")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, base)
        assert docs.columns == first.columns
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    everything = set(range(67))
    assert everything - kept[0] == {63, 64, 65, 66}
    assert kept[0] - kept[1] == {60, 1}  # 61 is the longer of its pair
    assert 62 not in kept[2] and len(kept[1] - kept[2]) == 1
    assert kept[3] <= kept[2]


def test_run_returns_pieces_of_kept_documents(spark, documents, corpus):
    pieces = corpus_pipeline.run(spark, corpus(documents(corpus_rows())))
    found = pieces.collect()
    assert {"doc_id", "ids", "sequence_id", "offset"} <= set(pieces.columns)
    assert found and not {p.doc_id for p in found} & {60, 62, 63, 64, 65, 66}


def test_empty_corpus(spark, documents, corpus):
    assert corpus_pipeline.run(spark, corpus(documents([]))).count() == 0
