"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The characters that separate words: tab, line feed, vertical tab, form feed, carriage return, space.
SPACES = "\t\n\x0b\x0c\r "

#: A word is a run of anything else.
WORD = r"[^\x20\x09-\x0D]+"


def or_empty(text: str | Column) -> Column:
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def without_spaces(text: Column) -> Column:
    """``text`` with every separating character deleted."""
    for c in SPACES:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def word_count(text: Column) -> Column:
    """Number of words in ``text``."""
    return F.regexp_count(text, F.lit(WORD)).cast("long")
