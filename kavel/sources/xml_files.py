"""Records cut from XML extract files of any size, in parallel within each file.

A file is read in ranges of bytes. A record belongs to the range in which its
start tag begins; that range's task reads on to the matching end tag. What a range
can't tell by itself is whether it begins inside a comment, a CDATA section or a
processing instruction. So for files of several ranges a first pass notes for each
range how it would end from any of these states, and the notes are chained from the
file's beginning. Ranges meet at a ``<``, which no delimiter that ends one of these
states contains, so none is ever cut in two.

A file compressed with gzip can only be read in order. One task goes through all its
ranges and carries the state along, so it holds no more of the file than elsewhere.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from xml.sax.saxutils import escape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kavel.sources.sinks import file_system

#: Bytes of a file that one task reads.
RANGE = 64 << 20

#: Bytes by which a task reads on where a record passes the end of its range.
MORE = 1 << 20

#: Bytes of records handed to Spark at once.
BATCH = 8 << 20

#: How names of compressed files end, and the bytes of text counted for each of their bytes.
GZIP = ".gz"
GZIP_RATIO = 10

#: What a place in a file can lie in besides plain content: how it begins and ends.
SECTIONS = ((b"<!--", b"-->"), (b"<![CDATA[", b"]]>"), (b"<?", b"?>"))
CONTENT = len(SECTIONS)

_SECTION = rb"!--|!\[CDATA\[|\?"
_OPENING = re.compile(b"<(?:" + _SECTION + b")")
_MARKUP = re.compile(rb"<!--.*?-->|<!\[CDATA\[(.*?)\]\]>|<\?.*?\?>", re.DOTALL)
_REST_OF_TAG = re.compile(rb"""(?:[^>"']|"[^"]*"|'[^']*')*+>""")


class _Range:
    """The bytes of one range, up to the ``<`` at which the next begins; more on demand."""

    def __init__(self, path: str, start: int, end: int):
        filesystem, name = file_system(path)
        self.size = end - start
        self.in_order = path.endswith(GZIP)
        if self.in_order:
            self.file = filesystem.open_input_stream(name, compression="gzip")
        else:
            self.file = filesystem.open_input_file(name)
            self.file.seek(start)
        self.data = self.file.read(self.size)
        self.ended = False
        self.first = 0 if start == 0 else self.data.find(b"<")
        if self.first < 0:  # the whole range lies between two tags
            self.first = self.limit = len(self.data)
        else:
            self.limit = self.find(b"<", len(self.data))

    def __enter__(self) -> _Range:
        return self

    def __exit__(self, *_) -> None:
        self.file.close()

    def has_next(self) -> bool:
        """Whether more ranges of a compressed file follow; other files' are tasks of their own."""
        return self.in_order and self.limit < len(self.data)

    def move_on(self) -> None:
        """Become the next range of a compressed file."""
        self.data = self.data[self.limit :] + self.file.read(self.size)
        self.first, self.limit = 0, self.find(b"<", len(self.data))

    def read_on(self) -> bool:
        more = self.file.read(max(MORE, len(self.data) // 2))
        self.data += more
        self.ended = not more
        return bool(more)

    def find(self, what: bytes, at: int) -> int:
        """Where ``what`` next begins, or the end of the file."""
        while (found := self.data.find(what, at)) < 0:
            at = max(at, len(self.data) - len(what) + 1)
            if not self.read_on():
                return len(self.data)
        return found

    def search(self, start_of_markup: re.Pattern, at: int) -> re.Match | None:
        while not (found := start_of_markup.search(self.data, at)):
            last = self.data.rfind(b"<", at)
            at = last if last >= 0 else len(self.data)
            if not self.read_on():
                return None
        return found

    def end_of_tag(self, at: int) -> int:
        while not (found := _REST_OF_TAG.match(self.data, at)):
            if not self.read_on():
                return len(self.data)
        return found.end()

    def after_section(self, section: int, at: int) -> int:
        closing = SECTIONS[section][1]
        return self.find(closing, at) + len(closing)


def _section_of(opening: bytes) -> int:
    return next((i for i, (begin, _) in enumerate(SECTIONS) if opening == begin), CONTENT)


def _state_at_end(part: _Range, state: int) -> int:
    """The state in which a range ends that begins in ``state``."""
    at = part.first
    while True:
        if state != CONTENT:
            closing = SECTIONS[state][1]
            end = part.data.find(closing, at, part.limit)
            if end < 0:
                return state
            at = end + len(closing)
        found = _OPENING.search(part.data, at, part.limit)
        if not found:
            return CONTENT
        state, at = _section_of(found[0]), found.end()


def _plain(record: bytes) -> str:
    """A record without comments and instructions, its CDATA sections as ordinary text."""
    if b"<!" in record or b"<?" in record:
        record = _MARKUP.sub(lambda m: escape((m[1] or b"").decode("utf-8", "replace")).encode(), record)
    return record.decode("utf-8", "replace")


def _records(part: _Range, state: int, tag: str) -> Iterator[str]:
    """Every ``tag`` element that begins in a range, inner ones before those around them."""
    if part.first >= part.limit:
        return
    name = re.escape(tag.encode())
    markup = re.compile(b"<(?:" + _SECTION + b"|/?" + name + rb"(?=[\s/>]))")
    at = part.first if state == CONTENT else part.after_section(state, part.first)
    begun: list[int] = []
    while at < part.limit or begun:
        found = part.search(markup, at)
        if not found or (not begun and found.start() >= part.limit):
            return
        section = _section_of(found[0])
        if section != CONTENT:
            at = part.after_section(section, found.end())
            continue
        at = part.end_of_tag(found.end())
        if found[0].startswith(b"</"):
            start = begun.pop() if begun else part.limit  # else it began in an earlier range
        elif part.data[at - 2 : at] == b"/>":
            start = found.start()
        else:
            begun.append(found.start())
            continue
        if start < part.limit:
            yield _plain(part.data[start:at])


def _records_on(part: _Range, state: int, tag: str) -> Iterator[str]:
    """The records of a range and, in a compressed file, of all that follow."""
    yield from _records(part, state, tag)
    while part.has_next():
        state = _state_at_end(part, state)
        part.move_on()
        yield from _records(part, state, tag)


def _chained(notes: pd.DataFrame) -> pd.DataFrame:
    """The state in which each range of one file begins."""
    notes = notes.sort_values("start")
    states, state = [], CONTENT
    for ends in notes["ends"]:
        states.append(state)
        state = int(ends[state])
    return notes[["path", "start", "end"]].assign(state=states)


def _note_states(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, start, end in zip(batch["path"], batch["start"], batch["end"]):
            with _Range(path, start, end) as part:
                ends = [_state_at_end(part, state) for state in range(CONTENT + 1)]
                yield pd.DataFrame({"path": [path], "start": [start], "end": [end], "ends": [ends]})


def read_xml_files(spark: SparkSession, paths: str | list[str], record_tag: str, range_bytes: int = RANGE) -> DataFrame:
    """One row for every ``record_tag`` element in UTF-8 extract files, at any depth.

    Returns ``record_id, source_file, xml`` as in a landing table. An element inside
    another of its name is a row of its own and part of the outer one's too. Elements
    in comments or CDATA sections are none. In ``xml``, comments and processing
    instructions are left out and CDATA sections are written as ordinary text, so that
    fields can be read by their tags alone. An element that never ends is left out.

    Files whose names end in ``.gz`` are read as gzip, each by one task.
    """
    files = spark.read.format("binaryFile").load(paths).where("length > 0")
    files = files.select("path", "length", F.col("path").endswith(GZIP).alias("in_order"))
    text = F.when(F.col("in_order"), F.col("length") * GZIP_RATIO).otherwise(F.col("length"))
    total, longest = files.agg(F.sum(text), F.max(F.when(~F.col("in_order"), F.col("length")))).first()
    last = F.when(F.col("in_order"), 0).otherwise(F.col("length") - 1)
    starts = F.explode(F.sequence(F.lit(0).cast("long"), last, F.lit(range_bytes).cast("long")))
    end = F.when(F.col("in_order"), range_bytes).otherwise(F.least(F.col("start") + range_bytes, "length"))
    ranges = files.select("path", "length", "in_order", starts.alias("start")).select("path", "start", end.cast("long").alias("end"))
    tasks = max(spark.sparkContext.defaultParallelism, -(-(total or 0) // RANGE))
    ranges = ranges.repartition(tasks)
    if (longest or 0) > range_bytes:
        noted = ranges.mapInPandas(_note_states, "path string, start long, end long, ends array<int>")
        ranges = noted.groupBy("path").applyInPandas(_chained, "path string, start long, end long, state int").repartition(tasks)
    else:
        ranges = ranges.withColumn("state", F.lit(CONTENT))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start, end, state in zip(batch["path"], batch["start"], batch["end"], batch["state"]):
                with _Range(path, start, end) as part:
                    held, size = [], 0
                    for record in _records_on(part, state, record_tag):
                        held.append(record)
                        size += len(record)
                        if size >= BATCH:
                            yield pd.DataFrame({"source_file": path, "xml": held})
                            held, size = [], 0
                    if held:
                        yield pd.DataFrame({"source_file": path, "xml": held})

    found = ranges.mapInPandas(cut, "source_file string, xml string")
    return found.select(F.monotonically_increasing_id().alias("record_id"), "source_file", "xml")
