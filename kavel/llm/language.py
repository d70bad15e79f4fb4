"""Language identification by nearest centroid.

A text is a TF-IDF vector of hashed three-letter sequences, word edges included,
scaled to length one. Each language has several centroids, found by spherical
k-means, because a language comes in several manners (prose, tables, capitals).
A text takes the language of the centroid with the largest cosine, and is
rejected when it is farther from every centroid than texts of its length are.

Document frequencies count every labelled text. Only the centroids are fitted on
a sample, of ``SAMPLE`` distinct texts per language.

Defined results for odd input: a text that is null or has no letter gets
``UNKNOWN``, score 0, and is rejected; so does every text if no row is labelled;
labelled rows without text or letters teach nothing; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"

#: Length of a text vector; a power of two.
FEATURES = 1 << 13

#: Distinct texts per language that the centroids are fitted on.
SAMPLE = 500

CENTROIDS = 4
ROUNDS = 12

#: A text is rejected below this share of the cosine that nearly all sampled texts of its length reach.
#: With one of four related languages left out of the labels, 0.6 rejects over 99% of its texts and
#: under 0.3% of the others; 0.5 rejects only 40% of the English ones.
TOLERANCE = 0.6

_PIECE = 1 << 20
_ROWS = 128


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def letter_sequences(text: str | None) -> np.ndarray:
    """Counts of the hashed three-letter sequences of the whole text."""
    counts = np.zeros(FEATURES, np.int32)
    for at in range(0, len(text or ""), _PIECE):
        codes = np.frombuffer(text[at : at + _PIECE].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = _letters()[codes]
        if not letter.any():
            continue
        keep = letter.copy()
        keep[1:] |= letter[:-1]  # one separator after each word
        words = np.where(letter, codes, 0)[keep]
        codes = np.concatenate(([0], words[: len(words) - (words[-1] == 0)], [0])).astype(np.uint32)
        mixed = (codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1]) * np.uint32(0x85EBCA77) + codes[2:]
        mixed = (mixed ^ mixed >> np.uint32(15)) * np.uint32(0xC2B2AE3D)
        counts += np.bincount(mixed >> np.uint32(32 - 13), minlength=FEATURES).astype(np.int32)
    return counts


def _vectors(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    rows = counts.astype(np.float32)
    np.log(rows, out=rows, where=counts > 0)
    np.add(rows, 1, out=rows, where=counts > 0)
    rows *= rarity
    rows /= np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)
    return rows


def _length_class(counts: np.ndarray) -> np.ndarray:
    """Powers of two of the number of sequences."""
    return np.log2(np.maximum(counts.sum(axis=1), 1)).astype(int)


def spherical_kmeans(vectors: np.ndarray, centroids: int, rounds: int = ROUNDS) -> np.ndarray:
    """Unit centroids; starts from texts that are far from those chosen before."""
    chosen = [0]
    nearest = vectors @ vectors[0]
    while len(chosen) < min(centroids, len(vectors)):
        chosen.append(int(np.argmin(nearest)))
        nearest = np.maximum(nearest, vectors @ vectors[chosen[-1]])
    centres = vectors[chosen]
    for _ in range(rounds):
        owner = np.argmax(vectors @ centres.T, axis=1)
        sums = np.stack([vectors[owner == k].sum(axis=0) if (owner == k).any() else centres[k] for k in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centres


@dataclass
class LanguageModel:
    rarity: np.ndarray
    languages: list[str]  # of each centroid
    centres: np.ndarray
    floor: np.ndarray  # least cosine by length class

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        counts = np.stack([letter_sequences(t) for t in texts])
        blank = counts.sum(axis=1) == 0
        if not self.languages:
            return pd.DataFrame({"lang": [UNKNOWN] * len(texts), "score": 0.0, "rejected": True})
        cosines = _vectors(counts, self.rarity) @ self.centres.T
        best = np.argmax(cosines, axis=1)
        score = np.clip(cosines[np.arange(len(best)), best], 0, 1).astype(float)
        return pd.DataFrame(
            {
                "lang": np.where(blank, UNKNOWN, np.array(self.languages, dtype=object)[best]),
                "score": np.where(blank, 0.0, score),
                "rejected": blank | (score < self.floor[_length_class(counts)]),
            }
        )


def _document_frequencies(labelled: DataFrame) -> tuple[int, np.ndarray]:
    """Over all labelled texts; what comes back has one row per feature."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts, seen = 0, np.zeros(FEATURES, np.int64)
        for batch in batches:
            for text in batch["text"]:
                present = letter_sequences(text) > 0
                texts += bool(present.any())
                seen += present
        yield pd.DataFrame({"feature": np.arange(-1, FEATURES), "texts": np.append(texts, seen)})

    rows = labelled.select("text").mapInPandas(count, "feature int, texts long").groupBy("feature").agg(F.sum("texts").alias("texts")).collect()
    seen = np.zeros(FEATURES + 1, np.int64)
    for r in rows:
        seen[r.feature + 1] = r.texts
    return int(seen[0]), seen[1:]


def fit(docs: DataFrame, text_column: str = "text", lang_column: str = "lang") -> LanguageModel:
    """A model of the languages named in ``lang_column``; rows where it is null are ignored."""
    labelled = docs.select(F.col(text_column).alias("text"), F.col(lang_column).cast("string").alias("lang")).dropna()
    texts, seen = _document_frequencies(labelled)
    rarity = np.log((1 + texts) / (1 + seen)).astype(np.float32) + np.float32(1)

    hashed = labelled.withColumn("mark", F.xxhash64("text"))
    sizes = hashed.groupBy("lang").agg(F.approx_count_distinct("mark").alias("size"))
    share = F.col("mark") / F.lit(2.0**64) + 0.5
    sample = (
        hashed.join(F.broadcast(sizes), "lang")  # one row per language
        .where(share < SAMPLE / F.col("size"))
        .groupBy("lang", "mark")
        .agg(F.first("text").alias("text"))
    )

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"lang": batch["lang"], "mark": batch["mark"], "counts": [letter_sequences(t) for t in batch["text"]]})

    def cluster(group: pd.DataFrame) -> pd.DataFrame:
        counts = np.stack(group.sort_values("mark").pop("counts").to_list())
        counts = counts[counts.sum(axis=1) > 0]
        if not len(counts):
            return pd.DataFrame({"lang": [], "centre": [], "floors": []})
        vectors, length = _vectors(counts, rarity), _length_class(counts)
        centres = spherical_kmeans(vectors, CENTROIDS)
        nearest = (vectors @ centres.T).max(axis=1)
        floors = [float(np.quantile(nearest[length == k], 0.01)) if (length == k).any() else None for k in range(64)]
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centre": list(centres), "floors": [floors] * len(centres)})

    found = (
        sample.mapInPandas(counted, "lang string, mark long, counts array<int>")
        .groupBy("lang")
        .applyInPandas(cluster, "lang string, centre array<float>, floors array<double>")
        .collect()
    )
    found.sort(key=lambda r: (r.lang, r.centre))
    floor = np.full(64, np.inf)
    for r in found:
        floor = np.fmin(floor, np.array(r.floors, dtype=float))
    floor = np.minimum.accumulate(floor[::-1])[::-1]  # no stricter on short texts than on longer ones
    floor = np.where(np.isinf(floor), np.min(floor, initial=1.0), floor) * TOLERANCE
    return LanguageModel(rarity, [r.lang for r in found], np.array([r.centre for r in found], np.float32), floor)


def identify(model: LanguageModel, text: Column) -> Column:
    """Struct column ``lang, score, rejected`` for each text."""

    @F.pandas_udf("lang string, score double, rejected boolean")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for series in texts:
            parts = [model.predict(series.iloc[at : at + _ROWS].to_list()) for at in range(0, len(series), _ROWS)]
            yield pd.concat(parts, ignore_index=True) if parts else pd.DataFrame({"lang": [], "score": [], "rejected": []})

    return predict(text)


def keep_identified(docs: DataFrame, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """``docs`` without those whose language is rejected; all columns stay as they are."""
    model = fit(docs, text_column, lang_column)
    return docs.where(~identify(model, F.col(text_column))["rejected"])
