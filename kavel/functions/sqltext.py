"""Helpers for writing column expressions as Spark SQL text.

Large expressions (geometry predicates, field extraction) are written as SQL
text and turned into a Column with one ``expr`` call. This keeps building a
plan cheap: the Python column API would make one round trip to the JVM per
expression node, which for a geometry predicate is thousands of calls.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column
from pyspark.sql import functions as F

_names = itertools.count()


def fresh(prefix: str = "v") -> str:
    """A lambda variable name unique within the process."""
    return f"_{prefix}{next(_names)}"


def lit(text: str) -> str:
    """A SQL string literal for ``text`` (backslashes and quotes escaped)."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def let(value: str, body) -> str:
    """Evaluate ``value`` once and pass its name to ``body``; returns SQL text."""
    v = fresh("let")
    return f"transform(array({value}), {v} -> {body(v)})[0]"


def col(sql: str) -> Column:
    return F.expr(sql)


def quote(name: str) -> str:
    """A column name as a quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"
