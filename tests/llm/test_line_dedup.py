"""Repeated runs of lines against a plain scan of all windows."""

import random

from kavel.llm import jobs
from kavel.llm.line_dedup import drop_repeated_runs

RUN = 3


def plain(rows):
    """Texts without the lines of windows that have an earlier place."""
    first, gone = {}, {i: set() for i, _ in rows}
    for i, text in sorted(rows, key=lambda r: r[0]):
        lines = [(n, line.strip(" ")) for n, line in enumerate((text or "").split("\n")) if line.strip(" ")]
        for at in range(len(lines) - RUN + 1):
            window = tuple(line for _, line in lines[at : at + RUN])
            doc, start = first.setdefault(window, (i, at))
            begin = max(at, start + RUN) if doc == i and start != at else at
            if (doc, start) != (i, at):
                gone[i] |= set(range(begin, at + RUN))
        cut = sorted(gone[i])
        numbers = set()
        for k in cut:
            numbers.add(lines[k][0])
            if k + 1 in gone[i]:
                numbers |= set(range(lines[k][0], lines[k + 1][0]))
        gone[i] = numbers
    return {i: None if t is None else "\n".join(line for n, line in enumerate(t.split("\n")) if n not in gone[i]) for i, t in rows}


def rows():
    rng = random.Random(4)
    texts = [None, "", "one line", "\n\n\n\n", "a\na\na\na\na\na\na", "b\nc\nb\nc\nb\nc\nb\nc", "\n".join(map(str, range(30_000)))]
    block = [f"shared {i}" for i in range(9)]
    for i in range(150):
        own = [f"{rng.choice('xyz')} {rng.randrange(12)}" for _ in range(rng.randint(0, 25))]
        at, a = rng.randint(0, len(own)), rng.randrange(6)
        texts.append("\n".join(own[:at] + block[a : a + rng.randint(1, 9)] + [" ", ""][: rng.randint(0, 2)] + own[at:]))
    texts += [texts[20]] * 5
    return list(enumerate(texts))


def test_matches_plain_scan(spark, documents, corpus):
    docs = rows()
    got = jobs.repeated_lines(spark, corpus(documents(docs).repartition(3))).collect()
    assert {r.doc_id: r.text for r in got} == plain(docs)
    assert len(got) == len(docs)
    assert all((r.removed > 0) == bool(r.runs) for r in got)


def test_few_long_lines_are_a_run(documents):
    line = lambda name, words: " ".join(f"{name}{k}" for k in range(words))
    long, half, other, short = line("a", 51), line("b", 30), line("c", 21), line("d", 50)
    texts = [long, long, f"x\n{long}\ny", f"{half}\n{other}", f"u\n{half}\n\n{other}", half, short, short, f"{long}\n{short}"]
    left = {r.doc_id: r.text for r in drop_repeated_runs(documents(list(enumerate(texts)))).collect()}
    assert [left[i] for i in range(9)] == [long, "", "x\ny", f"{half}\n{other}", "u", half, short, short, short]


def test_columns_stay_and_odd_rows_pass(documents):
    text = "p\nq\nr"
    docs = documents([(1, text), (2, text + "\ns"), (None, text), (3, None), (3, "x")]).selectExpr("*", "1 as id", "2 as runs", "3 as line")
    left = drop_repeated_runs(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in left.collect()) == [(0, text), (1, text), (2, "s"), (3, ""), (3, "x")]
    assert drop_repeated_runs(documents([])).count() == 0
