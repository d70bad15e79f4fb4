"""Near duplicates by SimHash.

A fingerprint has one bit for each bit of a 64-bit hash: set if more than half
of the text's word shingles have it set. Texts whose fingerprints differ in few
bits are linked, and chains of links make a group. Equal fingerprints are folded
into one value before the search, so copies never meet as rows.

Defined results for odd input: a null text counts as empty; a text without words
has fingerprint zero, which links like any other; a text with fewer words than a
shingle is one shingle; rows without an id are left alone; an empty table gives
an empty result; other columns are ignored, whatever their names.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kavel.llm.hamming import hamming_links
from kavel.llm.rows import drop_ids
from kavel.operators.graph import linked_components
from kavel.session import materialize

_WORDS = re.compile(rb"[^\x20\x09-\x0D]+")

#: Shingles whose bits are unpacked at once.
_BLOCK = 1 << 16


def simhash(text: str | None, words: int) -> int:
    """Fingerprint of a text: letters A-Z lowered, shingles of ``words`` words,
    XXH64 with seed 42 over each."""
    found = _WORDS.findall((text or "").encode().lower())
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    last = ends[words - 1 :] if len(found) > words else ends[-1:]
    first = np.concatenate(([0], ends[: len(last) - 1] + 1))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(first.tolist(), last.tolist())), np.uint64, len(last))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _BLOCK):
        block = hashes[at : at + _BLOCK].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text, words: int):
    """Column with the fingerprint of each text, as a signed long."""

    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in texts:
            yield pd.Series([simhash(t, words) for t in series], dtype="int64")

    return of(text)


def near_duplicates(docs: DataFrame, words: int, bits: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, fingerprint, component``: for every document the smallest id that
    chains of fingerprints within ``bits`` bits reach, itself included."""
    prints = materialize(
        docs.where(F.col(id_column).isNotNull()).select(
            F.col(id_column).alias("id"), fingerprint(F.col(text_column), words).alias("fingerprint")
        ),
        "simhash",
    )
    values = materialize(prints.groupBy(F.col("fingerprint").alias("value")).agg(F.min("id").alias("first")), "simhash-values")
    linked = materialize(linked_components(hamming_links(values.select("value"), bits)), "simhash-components")
    grouped = values.join(linked, values["value"] == linked["node"], "left").select(
        "value", "first", F.coalesce("component", "value").alias("component")
    )
    smallest = grouped.groupBy("component").agg(F.min("first").alias("smallest"))
    reached = grouped.join(smallest, "component").select("value", "smallest")
    return prints.join(reached, prints["fingerprint"] == reached["value"]).select(
        "id", "fingerprint", F.col("smallest").alias("component")
    )


def drop_near_duplicates(docs: DataFrame, words: int, bits: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one document, the one with the smallest id, of each group."""
    dropped = near_duplicates(docs, words, bits, id_column, text_column).where("id != component").select("id")
    return drop_ids(docs, dropped, id_column)
