"""Packing tokenised documents into training sequences by minimum bin slack.

Every document is cut into windows of full length and a rest. Rests share windows:
the longest open rest starts one, and a subset-sum over the lengths of the others,
kept as a bitset, finds the selection that fills it closest to capacity. The
counts found by backtracking are reused for as long as enough rests of those
lengths remain, so a long run of equal documents costs one search. Should even
the best selection leave slack, one more rest is cut to fill it.

Each task packs the documents it reads, in blocks, and hands what is left of one
block to the next. Only the end of a task can't fill a window; it becomes shorter
sequences whose lengths are powers of two. So nothing is shuffled, no sequence
needs padding, and a task's memory is one block of rests.

Defined results for odd input: a null text counts as empty, and an empty text is
its end token alone; repeated rows are packed like any others, each with its own
pieces; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Runs of white space from which on they are merged by themselves: the splitter's stack
#: ends at about a million. Their last character belongs to what follows them.
_LONG_SPACE = re.compile(r"([\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,})(?=[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]|$)")

#: Rests that are packed together.
BLOCK = 4096

#: Pieces that a task hands over at once.
OUTPUT = 1024

PIECES = ("start", "length", "ids", "doc_tokens", "sequence_id", "offset")


def read_ranks(path: str | None = None) -> bytes:
    """The vocabulary file; by default the byte-level one in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def read_special(path: str | None = None) -> dict[str, int]:
    """The special tokens that the JSON file beside the vocabulary adds, each one id wherever a text holds it."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(os.path.splitext(path)[0] + ".json", encoding="utf-8") as f:
        return {token["content"]: token["id"] for token in json.load(f)["added_tokens"]}


@lru_cache(1)
def encoding(ranks: bytes, special: tuple[tuple[str, int], ...] = ()) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "byte-level", pat_str=SPLIT, mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs}, special_tokens=dict(special)
    )


def token_ids(encoder: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a text, special tokens included."""
    if len(text) < 100_000 or not _LONG_SPACE.search(text):
        return encoder.encode_to_numpy(text, allowed_special="all")
    found, at = [], 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        found.append(encoder.encode_to_numpy(text[at : run.start()], allowed_special="all"))
        found.append(np.array(encoder._encode_single_piece(text[run.start() : end]), np.uint32))
        at = end
    return np.concatenate([*found, encoder.encode_to_numpy(text[at:], allowed_special="all")])


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many rests of each length, of those in ``counts``, fill ``room`` with the least slack."""
    reach, steps, goal = 1, [], 1 << room
    for length in sorted(counts, reverse=True):
        left, times = min(counts[length], room // length), 1
        while left and not reach & goal:
            times = min(times, left)
            steps.append((length, times, reach))
            reach |= reach << length * times & 2 * goal - 1
            left, times = left - times, times * 2
    at, chosen = reach.bit_length() - 1, defaultdict(int)
    for length, times, before in reversed(steps):
        if not before >> at & 1:
            chosen[length] += times
            at -= length * times
    return dict(chosen)


class Packer:
    """Collects documents and yields ``(document, start, ids, total, sequence, offset)`` pieces."""

    def __init__(self, capacity: int, first_sequence: int = 0):
        self.capacity, self.sequence = capacity, first_sequence
        self.rests: dict[int, list] = defaultdict(list)
        self.waiting = 0

    def _put(self, parts: Iterable[tuple]) -> Iterator[tuple]:
        """One sequence made of the given ``(document, start, ids, total)`` parts."""
        offset = 0
        for document, start, ids, total in parts:
            yield document, start, ids, total, self.sequence, offset
            offset += len(ids)
        self.sequence += 1

    def _keep(self, part: tuple) -> None:
        self.rests[len(part[2])].append(part)
        self.waiting += 1

    def _take(self, length: int) -> tuple:
        part = self.rests[length].pop()
        self.waiting -= 1
        if not self.rests[length]:
            del self.rests[length]
        return part

    def _cut(self, length: int, at: int) -> tuple:
        """The first ``at`` ids of a rest; what remains of it waits on."""
        document, start, ids, total = self._take(length)
        if at < length:
            self._keep((document, start + at, ids[at:], total))
        return document, start, ids[:at], total

    def add(self, document, ids: np.ndarray) -> Iterator[tuple]:
        whole = len(ids) - len(ids) % self.capacity
        for start in range(0, whole, self.capacity):
            yield from self._put([(document, start, ids[start : start + self.capacity], len(ids))])
        if whole < len(ids):
            self._keep((document, whole, ids[whole:].copy(), len(ids)))
        if self.waiting >= BLOCK:
            yield from self.fill()

    def fill(self) -> Iterator[tuple]:
        """Full sequences for as long as the rests suffice."""
        words = sum(length * len(parts) for length, parts in self.rests.items())
        while words >= self.capacity:
            lead = max(self.rests)
            counts = {length: len(parts) - (length == lead) for length, parts in self.rests.items()}
            chosen = fullest(counts, self.capacity - lead)
            chosen[lead] = chosen.get(lead, 0) + 1
            slack = self.capacity - sum(length * n for length, n in chosen.items())
            times = 1 if slack else min(len(self.rests[length]) // n for length, n in chosen.items())
            for _ in range(times):
                parts = [self._take(length) for length, n in chosen.items() for _ in range(n)]
                if slack:
                    parts.append(self._cut(max(self.rests), slack))
                yield from self._put(parts)
                words -= self.capacity

    def finish(self) -> Iterator[tuple]:
        """What can't fill a sequence, as sequences of falling powers of two."""
        yield from self.fill()
        words = sum(length * len(parts) for length, parts in self.rests.items())
        for size in (1 << k for k in reversed(range(words.bit_length())) if words >> k & 1):
            parts = []
            while size:
                longest = max(self.rests)
                parts.append(self._cut(longest, min(size, longest)))
                size -= len(parts[-1][2])
            yield from self._put(parts)


def pack(
    docs: DataFrame,
    capacity: int = 2048,
    end_id: int = 1,
    vocabulary: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per piece of a document: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit numbers;
    ``end_id`` closes each document and counts among its ``doc_tokens``. A
    sequence is the pieces with its id in the order of ``offset``.
    """
    ranks, special = read_ranks(vocabulary), tuple(read_special(vocabulary).items())

    def tokenised(batches: Iterator[pa.RecordBatch], packer: Packer) -> Iterator[tuple]:
        encoder = encoding(ranks, special)
        for batch in batches:
            for document, text in zip(batch.column("doc_id"), batch.column("text")):
                ids = np.append(token_ids(encoder, text.as_py() or ""), end_id).astype("<u4")
                yield from packer.add(document.as_py(), ids)
        yield from packer.finish()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each task numbers its sequences within a range of its own.
        for pieces in batched(tokenised(batches, Packer(capacity, TaskContext.get().partitionId() << 40)), OUTPUT):
            document, start, ids, total, sequence, offset = zip(*pieces)
            columns = (document, start, [len(i) for i in ids], [i.tobytes() for i in ids], total, sequence, offset)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    narrow = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    pieces = T.StructType([narrow.schema["doc_id"]] + [T.StructField(n, T.BinaryType() if n == "ids" else T.LongType()) for n in PIECES])
    schema = to_arrow_schema(pieces)
    return narrow.mapInArrow(run, pieces)
