"""Repeated passages inside documents, by MinHash over paragraphs cut by content.

A passage that many documents share may stand in the middle of a line, or be wrapped
into other lines elsewhere. Line ends therefore mean nothing: a paragraph begins at
every word whose hash is the smallest for ``REACH`` words around it. Inside a shared
passage the same paragraphs come out, whatever surrounds it.

Paragraphs of equal content are one from the start. Others collide when several
smallest hashes of their word shingles are equal in one of a few bands, as many as the
similarity asks for. Colliding paragraphs are verified by exact Jaccard similarity,
links make components, and in each component every place but the first is a repeat.
Repeats that adjoin make one passage; very short ones are common phrases and stay.

A phrase that a third of the corpus holds is one content in a sum, never a group of
rows that meet each other. Of the contents in a bucket every similar pair ends in one
component; only pairs that can't be similar, or are joined already, go uncompared.

Defined results for odd input: null and empty texts, and texts with fewer words
than a shingle, hold no repeats; rows without an id are ignored; a repeated row
repeats itself, and its passages are reported once; other columns are ignored.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kavel.operators.graph import linked_components
from kavel.session import materialize

SHINGLE = 5
SIMILARITY = 0.8

#: Share of pairs at just that similarity that the bands must let collide.
RECALL = 0.95

#: Smallest hashes that must be equal for two contents to collide in a band. One is
#: often that of a common phrase; with more, buckets are smaller and bands more.
VALUES = 2

#: Words on either side that a cut looks at.
REACH = 6

#: Words of a repeated passage, at least.
PASSAGE = 15

_WORDS = re.compile(rb"[^\x20\x09-\x0D]+")


def bands(similarity: float = SIMILARITY, recall: float = RECALL, values: int = 1) -> int:
    """Bands of ``values`` smallest hashes each that reach ``recall`` at ``similarity``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**values))


#: A multiplier for word order, one for contents and one for each smallest hash.
_ODD = np.array([xxhash.xxh3_64_intdigest(bytes([k])) | 1 for k in range(2 + VALUES * bands(values=VALUES))], np.uint64)

#: Links that a task hands over at once.
_OUTPUT = 10_000


def _mixed(values: np.ndarray, by: int) -> np.ndarray:
    values = (values ^ values >> np.uint64(29)) * _ODD[by]
    return values ^ values >> np.uint64(32)


def _spaced(cuts: np.ndarray, end: int) -> np.ndarray:
    """Where paragraphs begin: at the cuts that leave each one a shingle long at least."""
    kept = [0]
    for at in cuts.tolist():
        if at - kept[-1] >= SHINGLE and end - at >= SHINGLE:
            kept.append(at)
    return np.array(kept)


def paragraphs(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of words and first shingle of each paragraph, and the hashes
    of all their shingles. Paragraphs cover all words of a text that has a shingle."""
    words = _WORDS.findall((text or "").encode())
    if len(words) < SHINGLE:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    padded = np.pad(hashed, REACH, constant_values=np.uint64(2**64 - 1))
    cut = np.lib.stride_tricks.sliding_window_view(padded, 2 * REACH + 1).min(axis=1) == hashed
    first = _spaced(np.flatnonzero(cut), len(words))
    size = np.diff(np.append(first, len(words)))
    shingles = np.zeros(len(words) - SHINGLE + 1, np.uint64)
    for k in range(SHINGLE):
        shingles = _mixed(shingles, 0) + hashed[k : k + len(shingles)]
    counts = size - SHINGLE + 1
    starts = np.cumsum(counts) - counts
    inside = np.repeat(first - starts, counts) + np.arange(counts.sum())
    return first, size, starts, shingles[inside]


def _band_keys(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One key per paragraph and band, made of the band's smallest hashes."""
    keys = np.zeros((len(starts), bands(values=VALUES)), np.uint64)
    for k in range(VALUES * keys.shape[1]):
        band = k // VALUES
        keys[:, band] = _mixed(keys[:, band], 0) + np.minimum.reduceat(_mixed(shingles, 2 + k), starts)
    return keys


def sketches(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """One row per paragraph: ``id, nth, start, words, content, smallest, shingles``."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [paragraphs(text.as_py()) for text in batch.column("text")]
            each = [len(first) for first, *_ in parts]
            if not sum(each):
                continue
            first, size, _, shingles = map(np.concatenate, zip(*parts))
            counts = size - SHINGLE + 1
            starts = np.cumsum(counts) - counts
            content = np.add.reduceat(_mixed(shingles, 1), starts)
            smallest = _band_keys(shingles, starts)
            lists = lambda at, values: pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(values))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(np.repeat(np.arange(len(each)), each))),
                    pa.array(np.concatenate([np.arange(n) for n in each]).astype(np.int32)),
                    pa.array(first.astype(np.int32)),
                    pa.array(size.astype(np.int32)),
                    pa.array(content.view(np.int64)),
                    lists(np.arange(len(size) + 1) * smallest.shape[1], smallest.ravel().view(np.int64)),
                    lists(np.append(starts, len(shingles)), (shingles >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                ],
                names=["id", "nth", "start", "words", "content", "smallest", "shingles"],
            )

    narrow = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return narrow.mapInArrow(sketch, "id long, nth int, start int, words int, content long, smallest array<long>, shingles array<int>")


def links_within(sets: list[np.ndarray], similarity: float) -> Iterator[tuple[int, int]]:
    """Pairs of similar sets, enough to join all that chains of such pairs connect.

    Two similar sets have one of the rarest members of each in common, so only sets
    that do are compared, and only while no chain joins them.
    """
    sets = [np.unique(members) for members in sets]
    sizes = np.array([len(members) for members in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, member, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    member = member[np.lexsort((member, often[member], owner))]
    place = np.arange(len(member)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    rare = place <= (sizes - np.ceil(similarity * sizes - 1e-9))[owner]
    member, owner = member[rare], owner[rare]
    by_member = np.argsort(member, kind="stable")
    holders, ends = owner[by_member], np.cumsum(np.bincount(member, minlength=len(often)))
    chain = np.arange(len(sets))
    for one, wanted in zip(owner.tolist(), member.tolist()):
        near = holders[ends[wanted - 1] if wanted else 0 : ends[wanted]]
        for other in near[(near > one) & (chain[near] != chain[one])].tolist():
            if chain[other] == chain[one]:
                continue
            shared = len(np.intersect1d(sets[one], sets[other], assume_unique=True))
            if shared >= similarity * (sizes[one] + sizes[other] - shared):
                chain[chain == chain[other]] = chain[one]
                yield one, other


def similar_contents(found: DataFrame, similarity: float) -> DataFrame:
    """``src, dst``: different contents that collide in a band and are similar enough.

    Contents of a bucket that a chain of such pairs joins may lack a pair of their own.
    """
    keyed = found.select("content", F.posexplode("smallest").alias("band", "least"))
    buckets = keyed.groupBy("band", "least").agg(F.collect_set("content").alias("contents")).where(F.size("contents") > 1)
    buckets = materialize(buckets, "passage-buckets").select("band", "least", F.explode("contents").alias("content"))
    sets = found.join(buckets.select("content").distinct(), "content").groupBy("content").agg(F.first("shingles").alias("shingles"))
    members = buckets.join(materialize(sets, "passage-sets"), "content").repartition("band", "least").sortWithinPartitions("band", "least")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            shingles = batch.column("shingles")
            each = np.split(shingles.flatten().to_numpy(), np.cumsum(shingles.value_lengths().to_numpy())[:-1])
            yield from zip(zip(batch.column("band").to_pylist(), batch.column("least").to_pylist()), batch.column("content").to_pylist(), each)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int]]:
        for _, bucket in groupby(rows(batches), lambda row: row[0]):
            _, contents, each = zip(*bucket)
            for one, other in links_within(each, similarity):
                yield contents[one], contents[other]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in batched(pairs(batches), _OUTPUT):
            yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*some)], names=["src", "dst"])

    return members.select("band", "least", "content", "shingles").mapInArrow(link, "src long, dst long").distinct()


def repeated_passages(
    docs: DataFrame, similarity: float = SIMILARITY, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Passages that stood in the corpus before, in order of id and place.

    Returns ``id, start, words, first_id, places``: the passage's first word and
    length, the document where its content stood first, and in how many places it stands.
    """
    found = materialize(sketches(docs, id_column, text_column), "passages")
    groups = materialize(linked_components(similar_contents(found, similarity)), "passage-groups")
    placed = found.select("id", "nth", "start", "words", "content").join(groups, F.col("content") == F.col("node"), "left")
    placed = placed.select("id", "nth", "start", "words", F.coalesce("component", "content").alias("component"))
    place = F.struct("id", "nth")
    firsts = placed.groupBy("component").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("places")).where("places > 1")
    repeats = placed.join(firsts, "component").where(place > F.col("first")).dropDuplicates(["id", "nth"])
    # Paragraphs that adjoin end where the next starts; each document's are few.
    joined = repeats.groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("start", "words", F.col("first.id").alias("first_id"), "places"))).alias("parts")
    )
    none = F.array().cast("array<struct<start:int,words:int,first_id:bigint,places:bigint>>")

    def grow(done, part):
        last = F.try_element_at(done, F.lit(-1))
        adjoins = F.coalesce(last["start"] + last["words"] == part["start"], F.lit(False))
        longer = F.struct(
            last["start"].alias("start"),
            (last["words"] + part["words"]).alias("words"),
            F.least(last["first_id"], part["first_id"]).alias("first_id"),
            F.greatest(last["places"], part["places"]).alias("places"),
        )
        return F.when(adjoins, F.array_append(F.slice(done, 1, F.size(done) - 1), longer)).otherwise(F.array_append(done, part))

    passages = joined.select("id", F.explode(F.aggregate("parts", none, grow)).alias("passage"))
    return passages.select("id", "passage.*").where(F.col("words") >= PASSAGE)


def without_words(text: str | None, ranges: list[tuple[int, int]]) -> str | None:
    """``text`` without the words in ``(start, words)`` ranges and the space after each."""
    if text is None or not ranges:
        return text
    pieces = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+", text)
    gone = {k for start, words in ranges for k in range(start, start + words)}
    return "".join(piece for k, piece in enumerate(pieces) if k not in gone)
