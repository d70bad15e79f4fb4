"""Finding pattern matches and their places with column expressions.

A span is a struct ``kind, start, end, value, before``; places count code points
from zero, ``end`` is exclusive, and ``before`` is the text just ahead of the match.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<kind:string,start:bigint,end:bigint,value:string,before:string>"

#: Code points of text kept ahead of a match.
CONTEXT = 24

#: Matches whose places are summed up from a common start, so that the sums stay short.
RUN = 128


def no_spans() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is named there."""
    return F.transform(F.array(value), body)[0]


def matches(text: Column, kind: str, pattern: str) -> Column:
    """All matches of ``pattern`` in ``text``, leftmost first and without overlap.

    Spark returns the matched texts and, by splitting, the texts between them;
    their lengths add up to places. Texts without a match cost one search.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.zip_with(
        found,
        F.split(text, pattern, -1),  # one more than there are matches
        lambda value, gap: F.struct(
            value.alias("value"), F.length(gap).cast("long").alias("gap"), F.length(value).alias("size"), F.right(gap, F.lit(CONTEXT)).alias("before")
        ),
    )
    runs = _with(
        parts,
        lambda all_: F.transform(F.sequence(F.lit(1), F.size(all_) - 1, F.lit(RUN)), lambda at: F.slice(all_, at, F.least(F.lit(RUN), F.size(all_) - at))),
    )
    total = lambda some: F.aggregate(some, F.lit(0).cast("long"), lambda sum_, part: sum_ + part["gap"] + part["size"])

    def place(run: Column, first: Column) -> Column:
        def span(part: Column, nth: Column) -> Column:
            start = first + total(F.slice(run, F.lit(1), nth)) + part["gap"]
            return _with(
                start,
                lambda at: F.struct(
                    F.lit(kind).alias("kind"), at.alias("start"), (at + part["size"]).alias("end"), part["value"].alias("value"), part["before"].alias("before")
                ),
            )

        return F.transform(run, span)

    def placed(runs: Column) -> Column:
        sizes = F.transform(runs, total)
        before = lambda sizes, nth: F.aggregate(F.slice(sizes, F.lit(1), nth), F.lit(0).cast("long"), lambda a, b: a + b)
        return _with(sizes, lambda sizes: F.flatten(F.transform(runs, lambda run, nth: _with(before(sizes, nth), lambda first: place(run, first)))))

    return F.when(F.regexp_like(text, F.lit(pattern)), _with(runs, placed)).otherwise(no_spans())


def in_order(spans: Column, kinds: Sequence[str]) -> Column:
    """Sorts spans by start, then by the order of ``kinds``, then by end."""
    rank = lambda s: F.array_position(F.array(*map(F.lit, kinds)), s["kind"])
    names = [F.lit(n) for n in ("start", "rank", "end", "span")]
    keyed = F.transform(
        spans, lambda s: F.named_struct(names[0], s["start"], names[1], rank(s), names[2], s["end"], names[3], s)
    )
    return F.transform(F.array_sort(keyed), lambda k: k["span"])


def written(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
