"""Builders of small landing rows for tests.

All records, ids and coordinates here are made up for the tests.
"""

from __future__ import annotations

NS = (
    'xmlns:sl="urn:x:register:extract" xmlns:Objecten="urn:x:register:objects" '
    'xmlns:Objecten-ref="urn:x:register:refs" xmlns:Historie="urn:x:register:history" '
    'xmlns:gml="http://www.opengis.net/gml/3.2"'
)


def history(version=1, begin="2010-01-01", end=None, registered="2010-01-02T10:00:00.000", empty_end=False):
    parts = [f"<Historie:voorkomenidentificatie>{version}</Historie:voorkomenidentificatie>"]
    if begin is not None:
        parts.append(f"<Historie:beginGeldigheid>{begin}</Historie:beginGeldigheid>")
    if end is not None:
        parts.append(f"<Historie:eindGeldigheid>{end}</Historie:eindGeldigheid>")
    if empty_end:
        parts.append("<Historie:eindGeldigheid/>")
    parts.append(f"<Historie:tijdstipRegistratie>{registered}</Historie:tijdstipRegistratie>")
    return "<Objecten:voorkomen><Historie:Voorkomen>" + "".join(parts) + "</Historie:Voorkomen></Objecten:voorkomen>"


def wrap(body: str) -> str:
    return f"<sl:extractObject {NS}>{body}</sl:extractObject>"


def ring_text(points, z=True) -> str:
    return " ".join(f"{x} {y} 0.0" if z else f"{x} {y}" for x, y in points)


def building(bid, status="in use", year="1965", date="2019-03-01", ring=None, pos_text=None, hist=None, extra=""):
    body = f'<Objecten:identificatie domein="b">{bid}</Objecten:identificatie>' if bid is not None else ""
    if status is not None:
        body += f"<Objecten:status>{status}</Objecten:status>"
    if year is not None:
        body += f"<Objecten:oorspronkelijkBouwjaar>{year}</Objecten:oorspronkelijkBouwjaar>"
    if date is not None:
        body += f"<Objecten:documentdatum>{date}</Objecten:documentdatum>"
    text = pos_text if pos_text is not None else (ring_text(ring) if ring is not None else None)
    if text is not None:
        body += (
            "<Objecten:geometrie><gml:Polygon><gml:exterior><gml:LinearRing>"
            f"<gml:posList>{text}</gml:posList></gml:LinearRing></gml:exterior>{extra}</gml:Polygon></Objecten:geometrie>"
        )
    body += hist if hist is not None else history()
    return wrap(f"<Objecten:Pand>{body}</Objecten:Pand>")


def unit(uid, building_id=None, purpose="residential", area="85", point=None, pos_text=None, date="2021-06-15",
         address=None, secondary=None, hist=None, status="in use"):
    body = ""
    if secondary is not None:
        body += f"<Objecten:heeftAlsNevenadres><Objecten-ref:NummeraanduidingRef>{secondary}</Objecten-ref:NummeraanduidingRef></Objecten:heeftAlsNevenadres>"
    if address is not None:
        body += f"<Objecten:heeftAlsHoofdadres><Objecten-ref:NummeraanduidingRef>{address}</Objecten-ref:NummeraanduidingRef></Objecten:heeftAlsHoofdadres>"
    if uid is not None:
        body += f"<Objecten:identificatie>{uid}</Objecten:identificatie>"
    if status is not None:
        body += f"<Objecten:status>{status}</Objecten:status>"
    if purpose is not None:
        body += f"<Objecten:gebruiksdoel>{purpose}</Objecten:gebruiksdoel>"
    if area is not None:
        body += f"<Objecten:oppervlakte>{area}</Objecten:oppervlakte>"
    if date is not None:
        body += f"<Objecten:documentdatum>{date}</Objecten:documentdatum>"
    if building_id is not None:
        body += f"<Objecten:maaktDeelUitVan><Objecten-ref:PandRef>{building_id}</Objecten-ref:PandRef></Objecten:maaktDeelUitVan>"
    text = pos_text if pos_text is not None else (f"{point[0]} {point[1]} 0.0" if point is not None else None)
    if text is not None:
        body += f"<Objecten:geometrie><Objecten:punt><gml:Point><gml:pos>{text}</gml:pos></gml:Point></Objecten:punt></Objecten:geometrie>"
    body += hist if hist is not None else history()
    return wrap(f"<Objecten:Verblijfsobject>{body}</Objecten:Verblijfsobject>")


def locality(lid, name, ring, status="designated", date="2010-01-01", hist=None):
    body = (
        f"<Objecten:identificatie>{lid}</Objecten:identificatie><Objecten:naam>{name}</Objecten:naam>"
        f"<Objecten:status>{status}</Objecten:status><Objecten:documentdatum>{date}</Objecten:documentdatum>"
        "<Objecten:geometrie><gml:MultiSurface><gml:surfaceMember><gml:Polygon><gml:exterior><gml:LinearRing>"
        f"<gml:posList>{ring_text(ring, z=False)}</gml:posList></gml:LinearRing></gml:exterior></gml:Polygon>"
        "</gml:surfaceMember></gml:MultiSurface></Objecten:geometrie>"
    )
    body += hist if hist is not None else history()
    return wrap(f"<Objecten:Woonplaats>{body}</Objecten:Woonplaats>")


def square(x0, y0, x1, y1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]


def landing(spark, xmls, source="extract/test-000.xml"):
    rows = [(i, source, x) for i, x in enumerate(xmls)]
    return spark.createDataFrame(rows, "record_id long, source_file string, xml string")
