"""Secrets in texts, found through a trigram index.

Each rule is a regular expression. Most can only match a text that holds certain
three-letter sequences; the Boolean query over trigrams that says so is derived
from the expression itself. An inverted index lists the documents of every
trigram that the rules ask for, the query of each rule is answered by
intersecting those lists, and only the candidates are searched with the rule.
A rule without any mandatory trigram is searched in every text.

Defined results for odd input: a null text counts as empty and has no secrets;
rows without an id can't be looked up in the index and are searched with every
rule; rows that repeat an id are searched alike; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kavel.llm import spans
from kavel.llm.text import or_empty
from kavel.session import materialize

#: Strings that a part of an expression may stand for before its trigrams are no longer listed.
ALTERNATIVES = 64


@dataclass(frozen=True)
class Rule:
    """``valid`` tells which matched texts count; the others are dropped."""

    kind: str
    pattern: str
    valid: Callable[[Column], Column] | None = None


_ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

#: Passwords and keys that a text assigns, access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", _ASSIGN, lambda value: F.length(F.regexp_extract(value, _ASSIGN, 2)) >= 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)

#: Published formats of keys and tokens.
KEY_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("maps", r"AIza[0-9A-Za-z_-]{35}"),
    Rule("payment", r"[rs]k_live_[0-9A-Za-z]{16,}"),
)

RULES = BASE_RULES + KEY_RULES

#: A trigram, or ("all" | "any", parts); None where nothing is mandatory.
Query = str | tuple | None


def _both(kind: str, parts: list[Query]) -> Query:
    """Joins queries; an open part opens an "any" and is left out of an "all"."""
    if kind == "any" and None in parts:
        return None
    distinct = list(dict.fromkeys(p for p in parts if p is not None))
    return distinct[0] if len(distinct) == 1 else (kind, tuple(distinct)) if distinct else None


def _of_strings(strings: set[str]) -> Query:
    """Texts that hold at least one of ``strings``; those that hold another are left out."""
    needed = sorted(s for s in strings if not any(t != s and t in s for t in strings))
    return _both("any", [_both("all", [s[i : i + 3] for i in range(len(s) - 2)]) for s in needed])


def _strings(code, value) -> set[str] | None:
    """The lower-case strings that a part of an expression stands for, if they are few."""
    if code is op.LITERAL:
        return {chr(value).lower()}
    if code is op.IN and all(c is op.LITERAL for c, _ in value):
        return {chr(v).lower() for _, v in value}
    if code is op.SUBPATTERN:
        return _product(value[-1])
    if code is op.BRANCH:
        each = [_product(branch) for branch in value[1]]
        return None if None in each else set().union(*each)
    if code is op.MAX_REPEAT and value[1] <= 3:
        once = _product(value[2])
        return None if once is None else {"".join(p) for n in range(value[0], value[1] + 1) for p in product(once, repeat=n)}
    return None


def _product(parts) -> set[str] | None:
    found = {""}
    for part in parts:
        more = _strings(*part)
        if more is None or len(found) * len(more) > ALTERNATIVES:
            return None
        found = {a + b for a in found for b in more}
    return found


def _sequence(parts) -> Query:
    run, queries = {""}, []
    for code, value in parts:
        more = _strings(code, value)
        if more is not None and len(run) * len(more) <= ALTERNATIVES:
            run = {a + b for a in run for b in more}
            continue
        queries.append(_of_strings(run))
        run = more or {""}
        if more is None and code is op.SUBPATTERN:
            queries.append(_sequence(value[-1]))
        elif more is None and code is op.BRANCH:
            queries.append(_both("any", [_sequence(branch) for branch in value[1]]))
        elif more is None and code is op.MAX_REPEAT and value[0]:
            queries.append(_sequence(value[2]))
    return _both("all", queries + [_of_strings(run)])


def trigram_query(pattern: str) -> Query:
    """What every lower-cased text that ``pattern`` matches must hold."""
    return _sequence(_parser.parse(pattern))


def trigrams(query: Query) -> set[str]:
    return {query} if isinstance(query, str) else set().union(*map(trigrams, query[1])) if query else set()


def _holds(query: Query, present: Column) -> Column:
    if isinstance(query, str):
        return F.array_contains(present, query)
    parts = [_holds(part, present) for part in query[1]]
    return reduce(Column.__and__ if query[0] == "all" else Column.__or__, parts)


def trigram_index(docs: DataFrame, wanted: set[str], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``trigram, id``: the documents whose lower-cased text holds each wanted trigram."""
    text = F.lower(or_empty(text_column))
    present = F.array_compact(F.array(*[F.when(F.contains(F.col("text"), F.lit(t)), F.lit(t)) for t in sorted(wanted)]))
    return (
        docs.where(F.col(id_column).isNotNull())
        .select(F.col(id_column).alias("id"), text.alias("text"))
        .select(F.explode(present).alias("trigram"), "id")
    )


def candidates(index: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """``id, rules``: the documents in which each rule's query holds."""
    lists = index.groupBy("id").agg(F.collect_set("trigram").alias("present"))
    rules = F.array_compact(F.array(*[F.when(_holds(q, F.col("present")), F.lit(kind)) for kind, q in queries.items()]))
    return lists.select("id", rules.alias("rules")).where(F.size("rules") > 0)


def find_secrets(docs: DataFrame, rules=RULES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, spans`` for every document; spans are in order of start, then of the rules."""
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    indexed = {kind: query for kind, query in queries.items() if query}
    texts = docs.select(F.col(id_column).alias("id"), or_empty(text_column).alias("text"))
    if indexed:
        index = trigram_index(docs, set().union(*map(trigrams, indexed.values())), id_column, text_column)
        found = materialize(candidates(index, indexed), "secret-candidates").withColumnRenamed("id", "__id")
        texts = texts.join(found, F.col("id") == F.col("__id"), "left")
    else:
        texts = texts.withColumn("rules", F.array().cast("array<string>"))

    def search(rule: Rule) -> Column:
        all_ = spans.matches(F.col("text"), rule.kind, rule.pattern)
        valid = F.filter(all_, lambda s: rule.valid(s["value"])) if rule.valid else all_
        if not queries[rule.kind]:
            return valid
        return F.when(F.array_contains("rules", rule.kind) | F.col("id").isNull(), valid).otherwise(spans.no_spans())

    every = F.flatten(F.array(*map(search, rules)))
    return texts.select("id", spans.in_order(every, [r.kind for r in rules]).alias("spans"))
