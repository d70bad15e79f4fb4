"""Field extraction from XML records as JVM-side column expressions.

A record is one ``<sl:extractObject>`` element as text. The register names
every field by a literal prefixed element name (``Objecten:status``) and a
field is the text of the *first* element with exactly that name at any depth.
We find it with one regular expression per field; this keeps the work inside
the JVM instead of building a DOM per record and field. Element names are
matched exactly, so ``Historie:voorkomenidentificatie`` is never taken for
``Objecten:identificatie``. The predefined XML entities are decoded.

Functions ending in ``_sql`` return Spark SQL text over a SQL expression; the
others wrap them as Columns over a column name.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from kavel.functions.sqltext import lit


def _element_regex(qname: str) -> str:
    name = re.escape(qname)
    # Either an empty element <name .../> or <name ...>text</name>.
    return rf"<{name}(?:\s[^>]*?)?(?:/>|>([^<]*)</{name}\s*>)"


def decode_entities_sql(text: str) -> str:
    """Replace the five predefined XML entities by their characters."""
    out = text
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"), ("&amp;", "&")):
        out = f"replace({out}, {lit(entity)}, {lit(char)})"
    return out


def plain_markup_sql(xml: str) -> str:
    """The record with comments removed and simple CDATA sections unwrapped.

    Both start with ``<!``; records without it (nearly all) pass through after
    one quick search for those two characters.
    """
    stripped = f"regexp_replace({xml}, {lit('(?s)<!--.*?-->')}, '')"
    unwrapped = f"regexp_replace({stripped}, {lit(r'(?s)<!\[CDATA\[([^<&]*?)\]\]>')}, '$1')"
    return f"CASE WHEN instr({xml}, '<!') > 0 THEN {unwrapped} ELSE {xml} END"


def first_text_sql(xml: str, qname: str) -> str:
    """Text of the first element named ``qname``; '' when it is empty, NULL when absent."""
    found = f"try_element_at(regexp_extract_all({xml}, {lit(_element_regex(qname))}, 1), 1)"
    return decode_entities_sql(found)


def first_text_within_sql(xml: str, outer: str, inner: str) -> str:
    """Text of the first ``inner`` element inside the first ``outer`` element."""
    o = re.escape(outer)
    block = f"try_element_at(regexp_extract_all({xml}, {lit(rf'(?s)<{o}(?:\s[^>]*?)?>(.*?)</{o}\s*>')}, 1), 1)"
    return first_text_sql(block, inner)


def holds_element_sql(xml: str, qname: str) -> str:
    """True when the record contains an element named ``qname``."""
    return f"({xml} RLIKE {lit(rf'<{re.escape(qname)}[\s/>]')})"


def is_blank_sql(text: str) -> str:
    """True for absent, empty or white-space-only text."""
    return f"coalesce(regexp_replace({text}, {lit(r'\s')}, '') = '', true)"


def is_open_sql(xml: str) -> str:
    """A version is open (current) when its first end-of-validity is absent or empty."""
    return is_blank_sql(first_text_sql(xml, "Historie:eindGeldigheid"))


def plain_int_sql(text: str) -> str:
    """The value of a plain integer literal, else NULL ('1965.0' and '19 65' give NULL)."""
    return f"try_cast(regexp_extract({text}, {lit(r'^\s*([+-]?[0-9]+)\s*$')}, 1) AS INT)"


def iso_date_sql(text: str) -> str:
    """A valid yyyy-mm-dd calendar date, else NULL ('2020-02-30' gives NULL)."""
    return f"try_to_date(regexp_extract({text}, {lit(r'^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})\s*$')}, 1), 'yyyy-MM-dd')"


def iso_timestamp_sql(text: str) -> str:
    """A timestamp written as yyyy-mm-ddThh:mm:ss[.fff], else NULL."""
    pattern = r"^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)\s*$"
    return f"try_to_timestamp(regexp_replace(trim(regexp_extract({text}, {lit(pattern)}, 0)), 'T', ' '))"


def first_text(xml: str, qname: str) -> Column:
    return F.expr(first_text_sql(xml, qname))


def holds_element(xml: str, qname: str) -> Column:
    return F.expr(holds_element_sql(xml, qname))


def is_open(xml: str) -> Column:
    return F.expr(is_open_sql(xml))


def plain_int(text: str) -> Column:
    return F.expr(plain_int_sql(text))


def iso_date(text: str) -> Column:
    return F.expr(iso_date_sql(text))


#: A document whose first element is also its last: only comments and instructions may
#: stand around it.
_ONE_ROOT = (
    r"(?s)^\s*(?:<\?.*?\?>\s*|<!--.*?-->\s*|<!DOCTYPE[^>]*>\s*)*"
    r"""<([^\s/>!?]+)(?:\s(?:[^>"']++|"[^"]*+"|'[^']*+')*+)?/?(?:(?<=/)>|(?<!/)>.*</\1\s*>)"""
    r"\s*(?:<!--.*?-->\s*|<\?.*?\?>\s*)*$"
)


def well_formed(xml: Column) -> Column:
    """True when the record parses as XML.

    Spark's XML reader checks the first element and stops there; what follows it is
    checked by :data:`_ONE_ROOT`.
    """
    parsed = F.from_xml(
        xml,
        "_x string, _corrupt string",
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"},
    )
    return parsed["_corrupt"].isNull() & F.coalesce(F.regexp_like(xml, F.lit(_ONE_ROOT)), F.lit(True))
