"""A plain-Python model of the ingest rules, used by tests as an independent check.

It parses each record with ElementTree and applies the documented field rules
row by row; the Spark jobs must give the same multiset of rows.
"""

from __future__ import annotations

import datetime as dt
import re
import xml.etree.ElementTree as ET

NS = {
    "Objecten": "urn:x:register:objects",
    "Objecten-ref": "urn:x:register:refs",
    "Historie": "urn:x:register:history",
    "gml": "http://www.opengis.net/gml/3.2",
    "sl": "urn:x:register:extract",
}

_NUM = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _qualified_names(xml: str) -> dict[str, str]:
    prefixes = dict(re.findall(r'xmlns:([\w.-]+)="([^"]*)"', xml))
    return prefixes


def first(root, prefixes, qname):
    prefix, local = qname.split(":")
    tag = "{%s}%s" % (prefixes.get(prefix, ""), local)
    for el in root.iter(tag):
        return el
    return None


def first_text(root, prefixes, qname):
    el = first(root, prefixes, qname)
    if el is None:
        return None
    return el.text or ""


def plain_int(t):
    if t is None or not re.fullmatch(r"\s*[+-]?[0-9]+\s*", t):
        return None
    v = int(t)
    return v if -(2**31) <= v < 2**31 else None


def iso_date(t):
    if t is None or not re.fullmatch(r"\s*[0-9]{4}-[0-9]{2}-[0-9]{2}\s*", t):
        return None
    try:
        return dt.date.fromisoformat(t.strip())
    except ValueError:
        return None


def ring(text, stride):
    if text is None:
        return None
    toks = [t for t in re.split(r"\s+", text) if t]
    if not toks or not all(_NUM.match(t) for t in toks) or len(toks) % stride or len(toks) // stride < 4:
        return None
    nums = [float(t) for t in toks]
    pts = [(nums[i], nums[i + 1]) for i in range(0, len(nums), stride)]
    if pts[0] != pts[-1]:
        return None
    return pts


def parse(xml, tag):
    """Return (root, prefixes) when the record holds ``tag`` and is open, else None."""
    prefixes = _qualified_names(xml)
    root = ET.fromstring(xml)
    if first(root, prefixes, tag) is None:
        return None
    end = first_text(root, prefixes, "Historie:eindGeldigheid")
    if end is not None and end.strip() != "":
        return None
    return root, prefixes


def building_row(xml):
    got = parse(xml, "Objecten:Pand")
    if got is None:
        return None
    r, p = got
    g = ring(first_text(r, p, "gml:posList"), 3)
    return (
        first_text(r, p, "Objecten:identificatie"),
        first_text(r, p, "Objecten:status"),
        plain_int(first_text(r, p, "Objecten:oorspronkelijkBouwjaar")),
        iso_date(first_text(r, p, "Objecten:documentdatum")),
        tuple(g) if g else None,
    )


def unit_row(xml):
    got = parse(xml, "Objecten:Verblijfsobject")
    if got is None:
        return None
    r, p = got
    main = first(r, p, "Objecten:heeftAlsHoofdadres")
    address = None
    if main is not None:
        address = first_text(main, p, "Objecten-ref:NummeraanduidingRef")
    pos = first_text(r, p, "gml:pos")
    point = None
    if pos is not None:
        toks = [t for t in re.split(r"\s+", pos) if t]
        if len(toks) >= 2 and _NUM.match(toks[0]) and _NUM.match(toks[1]):
            point = (float(toks[0]), float(toks[1]))
    return (
        first_text(r, p, "Objecten:identificatie"),
        first_text(r, p, "Objecten:status"),
        first_text(r, p, "Objecten:gebruiksdoel"),
        iso_date(first_text(r, p, "Objecten:documentdatum")),
        plain_int(first_text(r, p, "Objecten:oppervlakte")),
        first_text(r, p, "Objecten-ref:PandRef"),
        address,
        point,
    )


def locality_row(xml):
    got = parse(xml, "Objecten:Woonplaats")
    if got is None:
        return None
    r, p = got
    g = ring(first_text(r, p, "gml:posList"), 2)
    return (
        first_text(r, p, "Objecten:identificatie"),
        first_text(r, p, "Objecten:naam"),
        first_text(r, p, "Objecten:status"),
        iso_date(first_text(r, p, "Objecten:documentdatum")),
        tuple(g) if g else None,
    )
