"""Ingest: XML records of the register into typed tables of current versions.

Each job keeps the records of one object type whose first end of validity is
absent or empty, reads every field as the text of the first element with that
exact prefixed name at any depth, casts it, and builds geometry and envelope.
Bad casts give NULL rather than failing the load; ids are not deduplicated and
status is not filtered. All of it is one narrow stage: no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kavel.functions import geometry as G
from kavel.functions import xml as X
from kavel.functions.sqltext import let

PAND = "Objecten:Pand"
UNIT = "Objecten:Verblijfsobject"
LOCALITY = "Objecten:Woonplaats"

OBJECT_TYPES = {PAND: "Pand", UNIT: "Verblijfsobject", LOCALITY: "Woonplaats"}


class Fields:
    """SQL text of the register's fields over a column of XML record text."""

    def __init__(self, xml: str = "xml"):
        self.xml = xml

    def text(self, qname: str) -> str:
        return X.first_text_sql(self.xml, qname)

    @property
    def id(self) -> str:
        return self.text("Objecten:identificatie")

    @property
    def status(self) -> str:
        return self.text("Objecten:status")

    @property
    def doc_date(self) -> str:
        return X.iso_date_sql(self.text("Objecten:documentdatum"))

    @property
    def version(self) -> str:
        return X.plain_int_sql(self.text("Historie:voorkomenidentificatie"))

    @property
    def begin(self) -> str:
        return X.iso_date_sql(self.text("Historie:beginGeldigheid"))

    @property
    def end_text(self) -> str:
        return self.text("Historie:eindGeldigheid")

    @property
    def end_date(self) -> str:
        return X.iso_date_sql(self.end_text)

    @property
    def registered_at(self) -> str:
        return X.iso_timestamp_sql(self.text("Historie:tijdstipRegistratie"))

    @property
    def is_open(self) -> str:
        return X.is_open_sql(self.xml)

    @property
    def build_year(self) -> str:
        return X.plain_int_sql(self.text("Objecten:oorspronkelijkBouwjaar"))

    @property
    def pos_list(self) -> str:
        return self.text("gml:posList")

    @property
    def purpose(self) -> str:
        return self.text("Objecten:gebruiksdoel")

    @property
    def floor_area(self) -> str:
        return X.plain_int_sql(self.text("Objecten:oppervlakte"))

    @property
    def building_id(self) -> str:
        return self.text("Objecten-ref:PandRef")

    @property
    def address_id(self) -> str:
        return X.first_text_within_sql(self.xml, "Objecten:heeftAlsHoofdadres", "Objecten-ref:NummeraanduidingRef")

    @property
    def pos(self) -> str:
        return self.text("gml:pos")

    @property
    def name(self) -> str:
        return self.text("Objecten:naam")

    def area(self, stride: int) -> str:
        """struct<geom, bbox> from the first coordinate list."""
        return let(
            G.ring_from_text_sql(self.pos_list, stride),
            lambda g: f"named_struct('geom', {g}, 'bbox', {G.area_bbox_sql(g)})",
        )

    def point(self) -> str:
        """struct<geom, bbox> from the first position."""
        return let(
            G.point_from_text_sql(self.pos),
            lambda p: f"named_struct('geom', {p}, 'bbox', {G.point_bbox_sql(p)})",
        )


def records_of(records: DataFrame, tag: str, current_only: bool = True) -> DataFrame:
    """Records that hold an element ``tag``; by default only open versions.

    Two regular expressions per record, evaluated before any field is read, so
    the filter runs where the records are scanned.
    """
    cond = X.holds_element_sql("xml", tag)
    if current_only:
        cond = f"{cond} AND {X.is_open_sql('xml')}"
    return records.where(F.expr(cond))


def without_markup(records: DataFrame) -> DataFrame:
    """Records with XML comments removed and simple CDATA sections unwrapped.

    The register's extracts carry neither inside records, so the ingest jobs
    do not pay for this pass; apply it first to extracts that do.
    """
    cols = [F.expr(X.plain_markup_sql("xml")).alias(c) if c == "xml" else F.col(c) for c in records.columns]
    return records.select(F.inline(F.array(F.struct(*cols))))


def _select(df: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Evaluate the field expressions once per record.

    The fields are produced by a generator over a one-element array, which
    the optimizer does not see through: a later filter on a parsed column
    (``geom IS NOT NULL``, an envelope test) reads the parsed value instead of
    being pushed below and re-parsing the XML for every predicate.
    """
    row = F.struct(*[F.expr(sql).alias(name) for name, sql in fields.items()])
    return df.select(F.inline(F.array(row)))


def building_fields(f: Fields, stride: int = 3) -> dict[str, str]:
    return {
        "id": f.id,
        "status": f.status,
        "build_year": f.build_year,
        "doc_date": f.doc_date,
        "_shape": f.area(stride),
    }


def unit_fields(f: Fields) -> dict[str, str]:
    return {
        "id": f.id,
        "status": f.status,
        "purpose": f.purpose,
        "doc_date": f.doc_date,
        "floor_area": f.floor_area,
        "building_id": f.building_id,
        "address_id": f.address_id,
        "_shape": f.point(),
    }


def locality_fields(f: Fields, stride: int = 2) -> dict[str, str]:
    return {
        "id": f.id,
        "name": f.name,
        "status": f.status,
        "doc_date": f.doc_date,
        "_shape": f.area(stride),
    }


def _parsed(records: DataFrame, fields: dict[str, str], columns: Sequence[str] | None) -> DataFrame:
    """The typed table, or only its ``columns``: no other field is read from the text."""
    shape = {"geom": F.col("_shape.geom").alias("geom"), "bbox": F.col("_shape.bbox").alias("bbox")}
    names = [*(c for c in fields if c != "_shape"), *shape] if columns is None else list(columns)
    needed = {("_shape" if c in shape else c): fields["_shape" if c in shape else c] for c in names}
    if not needed:
        return records.select()
    return _select(records, needed).select(*[shape.get(c, c) for c in names])


def ingest_buildings(records: DataFrame, stride: int = 3, columns: Sequence[str] | None = None) -> DataFrame:
    """Current building versions: id, status, build_year, doc_date, geom, bbox.

    ``geom`` is the first coordinate list read as one exterior ring with
    ``stride`` numbers per vertex (x y z); it is NULL when the list is missing,
    not numeric, not a whole number of vertices, under four vertices or not
    closed. Holes and further rings are not kept.
    """
    return _parsed(records_of(records, PAND), building_fields(Fields(), stride), columns)


def ingest_units(records: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Current unit versions with main purpose, floor area, parent building,
    main address (never a secondary one) and point.

    The point is the first two numbers of the first position; NULL when it is
    missing or either number is not numeric. ``bbox`` is the point as a
    zero-size envelope.
    """
    return _parsed(records_of(records, UNIT), unit_fields(Fields()), columns)


def ingest_localities(records: DataFrame, stride: int = 2) -> DataFrame:
    """Current localities: id, name (as stored), status, doc_date and the first
    exterior ring of their area (x y pairs); holes and further surfaces dropped."""
    return _parsed(records_of(records, LOCALITY), locality_fields(Fields(), stride), None)


# Reference SQL (DuckDB) of the current units, buildings and localities, without
# their geometry apart from unit points. Used to check the jobs against a
# second engine over the same landing tables.


def _duck_field(qname: str, source: str = "xml") -> str:
    import re as _re

    name = _re.escape(qname)
    pattern = rf"<{name}(?:\s[^>]*?)?(?:/>|>([^<]*)</{name}\s*>)"
    text = f"regexp_extract({source}, '{pattern}', 1)"
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "''"), ("&amp;", "&")):
        text = f"replace({text}, '{entity}', '{char}')"
    return f"CASE WHEN regexp_matches({source}, '{pattern}') THEN {text} END"


def _duck_int(text: str) -> str:
    return f"TRY_CAST(CASE WHEN regexp_full_match({text}, '\\s*[+-]?[0-9]+\\s*') THEN trim({text}) END AS INTEGER)"


def _duck_current(tag: str) -> str:
    end = _duck_field("Historie:eindGeldigheid")
    return f"regexp_matches(xml, '<{tag}[\\s/>]') AND coalesce(regexp_replace({end}, '\\s', '', 'g') = '', true)"


def _duck_date(text: str) -> str:
    return f"TRY_CAST(regexp_extract({text}, '^\\s*([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})\\s*$', 1) AS DATE)"


_DUCK_NUMBER = "[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?"
_DUCK_TOKENS = f"list_filter(string_split_regex({_duck_field('gml:pos')}, '\\s+'), lambda t: t <> '')"
_DUCK_MAIN = "regexp_extract(xml, '(?s)<Objecten:heeftAlsHoofdadres(?:\\s[^>]*?)?>(.*?)</Objecten:heeftAlsHoofdadres\\s*>', 1)"

CURRENT_UNITS_SQL = f"""
SELECT
  {_duck_field('Objecten:identificatie')} AS id,
  {_duck_field('Objecten:status')} AS status,
  {_duck_field('Objecten:gebruiksdoel')} AS purpose,
  {_duck_int(_duck_field('Objecten:oppervlakte'))} AS floor_area,
  {_duck_field('Objecten-ref:PandRef')} AS building_id,
  CASE WHEN regexp_matches(xml, '<Objecten:heeftAlsHoofdadres[\\s>]')
       THEN {_duck_field('Objecten-ref:NummeraanduidingRef', _DUCK_MAIN)} END AS address_id,
  CASE WHEN len(tok) >= 2 AND regexp_full_match(tok[1], '{_DUCK_NUMBER}') AND regexp_full_match(tok[2], '{_DUCK_NUMBER}')
       THEN CAST(tok[1] AS DOUBLE) END AS x,
  CASE WHEN len(tok) >= 2 AND regexp_full_match(tok[1], '{_DUCK_NUMBER}') AND regexp_full_match(tok[2], '{_DUCK_NUMBER}')
       THEN CAST(tok[2] AS DOUBLE) END AS y
FROM (SELECT xml, {_DUCK_TOKENS} AS tok FROM vbo_xml WHERE {_duck_current('Objecten:Verblijfsobject')})
"""

CURRENT_BUILDINGS_SQL = f"""
SELECT
  {_duck_field('Objecten:identificatie')} AS id,
  {_duck_field('Objecten:status')} AS status,
  {_duck_int(_duck_field('Objecten:oorspronkelijkBouwjaar'))} AS build_year,
  {_duck_date(_duck_field('Objecten:documentdatum'))} AS doc_date
FROM pand_xml WHERE {_duck_current('Objecten:Pand')}
"""

CURRENT_LOCALITIES_SQL = f"""
SELECT
  {_duck_field('Objecten:identificatie')} AS id,
  {_duck_field('Objecten:naam')} AS name,
  {_duck_field('Objecten:status')} AS status,
  {_duck_date(_duck_field('Objecten:documentdatum'))} AS doc_date
FROM woonplaats_xml WHERE {_duck_current('Objecten:Woonplaats')}
"""


def _duck_ring(text: str, stride: int) -> str:
    """DuckDB list of struct(x, y) for a closed ring of ``stride`` numbers per vertex, else NULL."""
    toks = f"list_filter(string_split_regex({text}, '\\s+'), lambda t: t <> '')"
    return f"""(SELECT CASE
  WHEN tk IS NOT NULL AND len(tk) % {stride} = 0 AND len(tk) // {stride} >= 4
   AND len(list_filter(tk, lambda t: NOT regexp_full_match(t, '{_DUCK_NUMBER}'))) = 0
   AND CAST(tk[1] AS DOUBLE) = CAST(tk[len(tk) - {stride} + 1] AS DOUBLE)
   AND CAST(tk[2] AS DOUBLE) = CAST(tk[len(tk) - {stride} + 2] AS DOUBLE)
  THEN list_transform(range(0, len(tk) // {stride}), lambda i: struct_pack(x := CAST(tk[i * {stride} + 1] AS DOUBLE), y := CAST(tk[i * {stride} + 2] AS DOUBLE)))
  END FROM (SELECT {toks} AS tk))"""


CURRENT_BUILDING_RINGS_SQL = f"""
SELECT id, status, build_year, doc_date, ring,
       list_min(list_transform(ring, lambda p: p.x)) AS xmin, list_min(list_transform(ring, lambda p: p.y)) AS ymin,
       list_max(list_transform(ring, lambda p: p.x)) AS xmax, list_max(list_transform(ring, lambda p: p.y)) AS ymax
FROM (
  SELECT {_duck_field('Objecten:identificatie')} AS id,
         {_duck_field('Objecten:status')} AS status,
         {_duck_int(_duck_field('Objecten:oorspronkelijkBouwjaar'))} AS build_year,
         {_duck_date(_duck_field('Objecten:documentdatum'))} AS doc_date,
         {_duck_ring(_duck_field('gml:posList'), 3)} AS ring
  FROM pand_xml WHERE {_duck_current('Objecten:Pand')}
)
"""


def _ingest_sqls() -> dict[str, str]:
    main = "regexp_extract(xml, '(?s)<Objecten:heeftAlsHoofdadres(?:\\s[^>]*?)?>(.*?)</Objecten:heeftAlsHoofdadres\\s*>', 1)"
    box = "CASE WHEN ring IS NOT NULL THEN struct_pack(xmin, ymin, xmax, ymax) END"
    units = f"""
SELECT id, status, purpose, doc_date, floor_area, building_id, address_id,
       CASE WHEN x IS NOT NULL THEN struct_pack(x, y) END AS geom,
       CASE WHEN x IS NOT NULL THEN struct_pack(xmin := x, ymin := y, xmax := x, ymax := y) END AS bbox
FROM (
  SELECT {_duck_field('Objecten:identificatie')} AS id, {_duck_field('Objecten:status')} AS status,
         {_duck_field('Objecten:gebruiksdoel')} AS purpose,
         {_duck_date(_duck_field('Objecten:documentdatum'))} AS doc_date,
         {_duck_int(_duck_field('Objecten:oppervlakte'))} AS floor_area,
         {_duck_field('Objecten-ref:PandRef')} AS building_id,
         CASE WHEN regexp_matches(xml, '<Objecten:heeftAlsHoofdadres[\\s>]')
              THEN {_duck_field('Objecten-ref:NummeraanduidingRef', main)} END AS address_id,
         CASE WHEN len(tok) >= 2 AND regexp_full_match(tok[1], '{_DUCK_NUMBER}') AND regexp_full_match(tok[2], '{_DUCK_NUMBER}')
              THEN CAST(tok[1] AS DOUBLE) END AS x,
         CASE WHEN len(tok) >= 2 AND regexp_full_match(tok[1], '{_DUCK_NUMBER}') AND regexp_full_match(tok[2], '{_DUCK_NUMBER}')
              THEN CAST(tok[2] AS DOUBLE) END AS y
  FROM (SELECT xml, {_DUCK_TOKENS} AS tok FROM vbo_xml WHERE {_duck_current('Objecten:Verblijfsobject')})
)
"""
    localities = f"""
SELECT id, name, status, doc_date, CASE WHEN ring IS NOT NULL THEN [[ring]] END AS geom, {box} AS bbox
FROM (
  SELECT *, list_min(list_transform(ring, lambda p: p.x)) AS xmin, list_min(list_transform(ring, lambda p: p.y)) AS ymin,
         list_max(list_transform(ring, lambda p: p.x)) AS xmax, list_max(list_transform(ring, lambda p: p.y)) AS ymax
  FROM (SELECT {_duck_field('Objecten:identificatie')} AS id, {_duck_field('Objecten:naam')} AS name,
               {_duck_field('Objecten:status')} AS status, {_duck_date(_duck_field('Objecten:documentdatum'))} AS doc_date,
               {_duck_ring(_duck_field('gml:posList'), 2)} AS ring
        FROM woonplaats_xml WHERE {_duck_current('Objecten:Woonplaats')})
)
"""
    return {
        "buildings": f"""
SELECT id, status, build_year, doc_date, CASE WHEN ring IS NOT NULL THEN [[ring]] END AS geom, {box} AS bbox
FROM ({CURRENT_BUILDING_RINGS_SQL})
""",
        "units": units,
        "localities": localities,
    }


_INGEST_SQL = _ingest_sqls()
# Reference SQL (DuckDB) of the three ingest jobs, with geometry and envelope.
INGEST_BUILDINGS_SQL = _INGEST_SQL["buildings"]
INGEST_UNITS_SQL = _INGEST_SQL["units"]
INGEST_LOCALITIES_SQL = _INGEST_SQL["localities"]
