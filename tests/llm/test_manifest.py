"""The tree over a dataset against one built level by level in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from kavel.llm import manifest

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, grp string, at int"


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def leaf_of(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def climb(nodes, way):
    """The top of a list of nodes; ``way`` collects the siblings of each place."""
    places = {at: at for at in range(len(nodes))}
    while len(nodes) > 1:
        for start, at in places.items():
            first = at - at % 8
            way.setdefault(start, []).extend(n for i, n in enumerate(nodes[first : first + 8], first) if i != at)
        places = {start: at // 8 for start, at in places.items()}
        nodes = [digest(*nodes[at : at + 8]) for at in range(0, len(nodes), 8)]
    return nodes[0]


def tree(rows):
    """``doc_id -> (leaf, subroot, root, proof)``."""
    groups = sorted({r[2] for r in rows}, key=lambda g: b"" if g is None else b"=" + g.encode())
    members, ways, tops = {}, {}, []
    for group in groups:
        members[group] = sorted(r for r in rows if r[2] == group)
        tops.append(climb([leaf_of(r) for r in members[group]], ways.setdefault(group, {})))
    last = {}
    root = climb(tops, last)
    return {
        r[0]: (leaf_of(r), tops[g], root, digest(*ways[group].get(at, []), *last.get(g, [])))
        for g, group in enumerate(groups)
        for at, r in enumerate(members[group])
    }


def made(count, langs):
    return [(i * i + 7, f"s{i % 3}", langs[i % len(langs)], None if i % 5 == 0 else i, f"Text {i} é", "clash", i) for i in range(count)]


@pytest.mark.parametrize("count, langs", [(1, ["en"]), (9, ["en"]), (66, [None, "en", "Zü", "é"]), (5000, ["en"]), (700, [f"l{i}" for i in range(11)])])
def test_same_tree_as_built_step_by_step(spark, count, langs):
    rows = made(count, langs)
    docs = spark.createDataFrame(rows, SCHEMA)
    copy = docs.withColumn("text", F.when(F.col("at") % 4 == 1, F.lower("text")).otherwise(F.col("text")))
    found = {r.id: r for r in manifest.verify(docs, copy, COLUMNS).collect()}
    expected = tree(rows)
    assert found.keys() == expected.keys()
    for row in rows:
        r = found[row[0]]
        assert (r.leaf, r.subroot, r.root, r.proof_sha256) == expected[row[0]]
        assert r.verified == (row[6] % 4 != 1) == (r.folded_root == r.root)


def test_places_in_large_and_negative_ids(spark):
    ids = [-(2**63), -70, -1, 0, 63, 64, 5 * 2**30, 2**62, 2**63 - 1]
    leaves = spark.createDataFrame([("a", i) for i in ids[::-1]] + [("b", 3)], "grp string, id long")
    placed = {(r.grp, r.id): (r.at, r.total) for r in manifest._placed(leaves).collect()}
    assert placed == {("a", i): (at, len(ids)) for at, i in enumerate(ids)} | {("b", 3): (0, 1)}


def test_repeated_missing_and_foreign_rows(spark):
    docs = spark.createDataFrame(made(4, ["en"]) + made(4, ["en"])[:1] + [(None, "s", "en", 1, "no id", "", 0)], SCHEMA)
    copy = docs.where("at != 2").unionByName(docs.where("at = 3").withColumn("text", F.lit("other")))
    found = {r.id: r.verified for r in manifest.verify(docs, copy, COLUMNS).collect()}
    assert found == {7: True, 8: True, 11: False, 16: False}
    assert next(iter({r.root for r in manifest.verify(docs, copy, COLUMNS).collect()})) == tree(made(4, ["en"]))[7][2]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert manifest.verify(docs, docs, COLUMNS).collect() == []
