"""Ranked lexical search: the best documents of a corpus for each of a set of texts.

A document scores, for every term of the text, the term's rarity times its share of
the document, dampened for repeats and for long documents. All of it is whole-number
arithmetic, so scores and ties are the same wherever they are computed.

Documents are counted in one pass. The index is built in parts of ``PART`` documents,
each by the task that holds them. There, the posting list of a term is cut into
blocks of similar documents: a few documents of the list attract the others that
point the same way. A block's summary holds the largest value that any of its
documents has for each term, so a text's score against the summary is never below
that of a document inside. A search opens lists by what they can contribute, skips
blocks whose summary can't reach the best documents found so far, scores the others
in full, and ends when the unopened lists together can't reach them either. Nothing
is estimated: each part's result is exact, and so is the merged one.

Lists are cut into blocks when a search first opens them; very frequent terms, whose
lists are long, are seldom needed.

Defined results for odd input: a text or document that is NULL or has no terms finds
nothing; equal scores go to the smaller id; documents without an id are left out;
rows that repeat an id all count in the statistics and rank once, by the best of them;
texts that repeat an id are searched each for itself; other columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import floor, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kavel.session import materialize

#: Documents that are indexed together, and those that a block has on average.
PART = 4096
BLOCK = 64

#: Texts that are searched together; more take further passes over the corpus.
TEXTS = 1000

#: Numbers that a document's direction is summed up in.
DIRECTIONS = 32

# a term is a run of ASCII letters and digits and of all characters beyond ASCII;
# only A-Z change case, and every other byte separates terms
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_LETTERS).split(b" ")


def _term_counts(text: str | None) -> Counter:
    found = Counter(terms(text))
    del found[b""]
    return found


@dataclass
class Searches:
    """Texts as terms with their repeats, over a vocabulary of their own."""

    names: list  # of each text
    texts: list  # per text: terms, repeats
    vocabulary: dict
    weights: np.ndarray = None
    documents: int = 0
    words: int = 0

    @classmethod
    def of(cls, rows: list) -> Searches:
        vocabulary, texts = {}, []
        for _, text in rows:
            counts = _term_counts(text)
            at = [vocabulary.setdefault(t, len(vocabulary)) for t in counts]
            texts.append((np.array(at, np.int64), np.array(list(counts.values()), np.int64)))
        return cls([name for name, _ in rows], texts, vocabulary)


def _count(docs: DataFrame, searches: Searches, id_column: str, text_column: str) -> DataFrame:
    """``id, size, terms, counts``: each document's number of terms, and those that texts ask for."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = searches.vocabulary
        for batch in batches:
            rows = []
            for name, text in zip(batch["id"], batch["text"]):
                counts = _term_counts(text)
                asked = [(known[t], n) for t, n in counts.items() if t in known]
                rows.append((name, counts.total(), [t for t, _ in asked], [n for _, n in asked]))
            yield pd.DataFrame(rows, columns=["id", "size", "terms", "counts"])

    found = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id IS NOT NULL")
    return materialize(found.mapInPandas(count, "id long, size long, terms array<int>, counts array<long>").where("size > 0"), "term-counts")


class Part:
    """The documents of one part, by document and by term, and the blocks of the lists opened so far."""

    def __init__(self, rows: pd.DataFrame, searches: Searches):
        rows = rows.sort_values("id", kind="stable")
        self.searches, self.ids = searches, rows["id"].to_numpy()
        self.repeated = (self.ids[1:] == self.ids[:-1]).any()
        held = np.array([len(t) for t in rows["terms"]])
        self.first = np.concatenate([[0], np.cumsum(held)])
        self.terms = np.concatenate([np.asarray(t, np.int64) for t in rows["terms"]])
        counts = np.concatenate([np.asarray(c, np.int64) for c in rows["counts"]])
        length = 75 + 25 * rows["size"].to_numpy() * searches.documents // searches.words
        self.values = searches.weights[self.terms] * (1_000_000_000 * counts // (1000 * counts + 12 * np.repeat(length, held)))

        doc = np.repeat(np.arange(len(rows)), held)
        order = np.argsort(self.terms, kind="stable")
        self.list_docs, listed = doc[order], self.terms[order]
        size = len(searches.weights)
        self.list_first = np.searchsorted(listed, np.arange(size + 1))
        self.most = np.zeros(size, np.int64)
        np.maximum.at(self.most, self.terms, self.values)

        signs = np.random.default_rng(5).choice([-1.0, 1.0], (size, DIRECTIONS))
        self.directions = np.zeros((len(rows), DIRECTIONS))
        np.add.at(self.directions, doc, signs[self.terms] * self.values[:, None])
        self.directions /= np.maximum(np.linalg.norm(self.directions, axis=1, keepdims=True), 1e-9)
        self.opened = {}

    def _postings(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the documents' terms, and which of ``docs`` each belongs to."""
        held = self.first[docs + 1] - self.first[docs]
        owner = np.repeat(np.arange(len(docs)), held)
        return np.arange(len(owner)) + np.repeat(self.first[docs] - np.cumsum(held) + held, held), owner

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A term's list in blocks: the documents, where each block starts, and the summaries."""
        if term not in self.opened:
            docs = self.list_docs[self.list_first[term] : self.list_first[term + 1]]
            if len(docs) <= BLOCK:
                return docs, np.array([0, len(docs)]), None
            centres = self.directions[docs[:: BLOCK]]
            block = np.argmax(self.directions[docs] @ centres.T, axis=1)
            order = np.argsort(block, kind="stable")
            docs, (_, block) = docs[order], np.unique(block[order], return_inverse=True)
            at, owner = self._postings(docs)
            summaries = np.zeros((block[-1] + 1) * len(self.most), np.int64)
            np.maximum.at(summaries, block[owner] * len(self.most) + self.terms[at], self.values[at])
            self.opened[term] = docs, np.searchsorted(block, np.arange(block[-1] + 2)), summaries.reshape(-1, len(self.most))
        return self.opened[term]

    def search(self, asked: np.ndarray, repeats: np.ndarray, k: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents of this part that score ``least`` or more."""
        wanted = np.zeros(len(self.most), np.int64)
        wanted[asked] = repeats
        order = np.argsort(-wanted[asked] * self.most[asked], kind="stable")
        reach = np.cumsum((wanted[asked] * self.most[asked])[order][::-1])[::-1]  # of a list and all after it
        seen = np.zeros(len(self.ids), bool)
        best, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for term, possible in zip(asked[order], reach):
            if possible < least:
                break
            docs, starts, summaries = self.blocks(term)
            bounds = np.array([possible]) if summaries is None else summaries[:, asked] @ wanted[asked]
            promising = np.argsort(-bounds, kind="stable")
            at = 0
            while at < len(promising) and bounds[promising[at]] >= least:
                taken = promising[at : at + max(1, at)]
                taken = taken[bounds[taken] >= least]
                at += max(1, at)
                found = np.concatenate([docs[starts[b] : starts[b + 1]] for b in taken])
                found = found[~seen[found]]
                seen[found] = True
                postings, owner = self._postings(found)
                # sums of whole numbers, exact in doubles up to 2**53
                total = np.bincount(owner, self.values[postings] * wanted[self.terms[postings]], len(found)).astype(np.int64)
                best, scores = np.concatenate([best, found]), np.concatenate([scores, total])
                top = np.lexsort((best, -scores))
                if self.repeated:
                    top = top[np.sort(np.unique(self.ids[best[top]], return_index=True)[1])]
                top = top[:k]
                best, scores = best[top], scores[top]
                if len(best) == k:
                    least = max(least, scores[-1])
        good = scores >= least
        return self.ids[best[good]], scores[good]


def _search(counted: DataFrame, searches: Searches, k: int) -> DataFrame:
    """``text, id, score``: the best documents of every part for every text."""

    def answer(part: pd.DataFrame) -> pd.DataFrame:
        index, found = Part(part, searches), []
        for text, (asked, repeats) in enumerate(searches.texts):
            here = index.most[asked] > 0
            ids, scores = index.search(asked[here], repeats[here], k)
            found.append(pd.DataFrame({"text": text, "id": ids, "score": scores}))
        return pd.concat(found)

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch])
            while len(held) >= PART:
                yield answer(held.iloc[:PART])
                held = held.iloc[PART:]
        if held is not None and len(held):
            yield answer(held)

    return counted.where(F.size("terms") > 0).mapInPandas(parts, "text int, id long, score long")


def best_documents(
    docs: DataFrame, texts: DataFrame, k: int, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id"
) -> DataFrame:
    """``item_id, rank, id, score``: the ``k`` best of ``docs`` for each row of ``texts``.

    ``texts`` has the columns ``item_column`` and ``text_column``; they are read in
    turns of ``TEXTS`` rows, which is what a task holds besides its documents.
    """
    spark = docs.sparkSession
    texts = texts.select(F.col(item_column).alias("item"), F.col(text_column).alias("text")).distinct()
    numbered = materialize(texts.withColumn("turn", F.pmod(F.xxhash64("item", "text"), F.lit(max(1, -(-texts.count() // TEXTS))))), "searches")
    kind = numbered.schema["item"].dataType.simpleString()
    found = spark.createDataFrame([], f"{item_column} {kind}, rank int, id long, score long")
    for (turn,) in numbered.select("turn").distinct().orderBy("turn").collect():
        searches = Searches.of([(r.item, r.text) for r in numbered.where(F.col("turn") == turn).orderBy("item", "text").collect()])
        counted = _count(docs, searches, id_column, text_column)
        searches.documents, searches.words = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
        holding = np.zeros(len(searches.vocabulary), np.int64)
        for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[term] = n
        searches.weights = np.array([floor(1000 * log((2 * searches.documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)

        order = Window.partitionBy("text").orderBy(F.desc("score"), "id")
        merged = _search(counted, searches, k).groupBy("text", "id").agg(F.max("score").alias("score"))
        merged = merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = spark.createDataFrame(list(enumerate(searches.names)), f"text int, {item_column} {kind}")
        found = found.unionByName(merged.join(F.broadcast(names), "text").select(item_column, "rank", "id", "score"))
    return found
