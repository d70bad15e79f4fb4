"""Geometry as JVM-side column expressions over native nested types.

Shapes are ``POINT``, ``AREA`` and ``BBOX`` from :mod:`kavel.schemas`. Every
predicate is built from Spark's higher-order array functions, so it runs on
the executors without Python and without a spatial add-on. Expressions are
written as SQL text (see :mod:`kavel.functions.sqltext`); functions ending in
``_sql`` take and return SQL text, the others take SQL text or column names
and return a Column.

Conventions:

- An area's rings are closed (the last vertex repeats the first).
- "Inside" uses the even-odd rule over all rings of all parts, so holes are
  outside and detached parts are inside.
- Intersection is closed: shapes that only touch intersect.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kavel.functions.sqltext import fresh, let, lit
from kavel.schemas import NATIONAL_EXTENT

NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


# Construction --------------------------------------------------------------


def tokens_sql(text: str) -> str:
    """Split coordinate text on any run of white space, dropping empty tokens."""
    t = fresh("tok")
    return f"filter(split({text}, {lit(r'\s+')}), {t} -> {t} != '')"


def point_sql(x: str, y: str) -> str:
    return f"named_struct('x', {x}, 'y', {y})"


def ring_from_text_sql(text: str, stride: int) -> str:
    """One-part, one-ring area from a coordinate list with ``stride`` numbers per vertex.

    NULL when the text is missing, a token is not numeric, the count is not a
    multiple of ``stride``, the ring has under four vertices or is not closed.
    """

    def closed(r: str) -> str:
        first, last = f"get({r}, 0)", f"get({r}, size({r}) - 1)"
        return f"CASE WHEN {first}.x = {last}.x AND {first}.y = {last}.y THEN array(array({r})) END"

    def build(toks: str) -> str:
        i, t = fresh("i"), fresh("t")
        n = f"(size({toks}) div {stride})"
        ring = (
            f"transform(sequence(0, {n} - 1), {i} -> "
            + point_sql(f"cast(get({toks}, {i} * {stride}) AS DOUBLE)", f"cast(get({toks}, {i} * {stride} + 1) AS DOUBLE)")
            + ")"
        )
        ok = f"size({toks}) % {stride} = 0 AND {n} >= 4 AND forall({toks}, {t} -> {t} RLIKE {lit(NUMBER)})"
        return f"CASE WHEN {ok} THEN {let(ring, closed)} END"

    return let(tokens_sql(text), build)


def point_from_text_sql(text: str) -> str:
    """Point from the first two numbers of a position; NULL if either is not numeric."""

    def build(toks: str) -> str:
        a, b = f"get({toks}, 0)", f"get({toks}, 1)"
        ok = f"size({toks}) >= 2 AND {a} RLIKE {lit(NUMBER)} AND {b} RLIKE {lit(NUMBER)}"
        return f"CASE WHEN {ok} THEN {point_sql(f'cast({a} AS DOUBLE)', f'cast({b} AS DOUBLE)')} END"

    return let(tokens_sql(text), build)


def bbox_sql(xmin: str, ymin: str, xmax: str, ymax: str) -> str:
    return f"named_struct('xmin', {xmin}, 'ymin', {ymin}, 'xmax', {xmax}, 'ymax', {ymax})"


def area_bbox_sql(geom: str) -> str:
    """Envelope of all vertices of an area; NULL with the area."""

    def build(pts: str) -> str:
        p = fresh("p")
        xs, ys = f"transform({pts}, {p} -> {p}.x)", f"transform({pts}, {p} -> {p}.y)"
        return bbox_sql(f"array_min({xs})", f"array_min({ys})", f"array_max({xs})", f"array_max({ys})")

    return f"CASE WHEN {geom} IS NOT NULL THEN {let(f'flatten(flatten({geom}))', build)} END"


def point_bbox_sql(p: str) -> str:
    """A point as a zero-size envelope; NULL with the point."""
    return f"CASE WHEN {p} IS NOT NULL THEN {bbox_sql(f'{p}.x', f'{p}.y', f'{p}.x', f'{p}.y')} END"


def bbox_centre_sql(box: str) -> str:
    return point_sql(f"({box}.xmin + {box}.xmax) / 2", f"({box}.ymin + {box}.ymax) / 2")


# Envelope tests ------------------------------------------------------------


def box_within_sql(inner: str, outer: str, strict: bool = False) -> str:
    """``inner`` lies wholly inside ``outer``; edges count unless ``strict``."""
    lo, hi = (">", "<") if strict else (">=", "<=")
    return (
        f"({inner}.xmin {lo} {outer}.xmin AND {inner}.ymin {lo} {outer}.ymin"
        f" AND {inner}.xmax {hi} {outer}.xmax AND {inner}.ymax {hi} {outer}.ymax)"
    )


def boxes_overlap_sql(a: str, b: str) -> str:
    """Closed envelopes share a point."""
    return f"({a}.xmin <= {b}.xmax AND {b}.xmin <= {a}.xmax AND {a}.ymin <= {b}.ymax AND {b}.ymin <= {a}.ymax)"


def _intersection_box_sql(a: str, b: str) -> str:
    return bbox_sql(
        f"greatest({a}.xmin, {b}.xmin)", f"greatest({a}.ymin, {b}.ymin)", f"least({a}.xmax, {b}.xmax)", f"least({a}.ymax, {b}.ymax)"
    )


# Segment tests -------------------------------------------------------------


def _orient(a: str, b: str, c: str) -> str:
    """Twice the signed area of triangle a, b, c: > 0 when c is left of a->b."""
    return f"(({b}.x - {a}.x) * ({c}.y - {a}.y) - ({b}.y - {a}.y) * ({c}.x - {a}.x))"


def _in_span(a: str, b: str, c: str) -> str:
    """c lies in the envelope of segment a-b (used once c is known to be collinear)."""
    return (
        f"(least({a}.x, {b}.x) <= {c}.x AND {c}.x <= greatest({a}.x, {b}.x)"
        f" AND least({a}.y, {b}.y) <= {c}.y AND {c}.y <= greatest({a}.y, {b}.y))"
    )


def _edge_meets_box(a: str, b: str, box: str) -> str:
    return (
        f"(least({a}.x, {b}.x) <= {box}.xmax AND greatest({a}.x, {b}.x) >= {box}.xmin"
        f" AND least({a}.y, {b}.y) <= {box}.ymax AND greatest({a}.y, {b}.y) >= {box}.ymin)"
    )


def segments_intersect_sql(a: str, b: str, c: str, d: str) -> str:
    """Closed segments a-b and c-d share a point (touching and collinear overlap count)."""
    d1, d2 = f"signum({_orient(c, d, a)})", f"signum({_orient(c, d, b)})"
    d3, d4 = f"signum({_orient(a, b, c)})", f"signum({_orient(a, b, d)})"
    return (
        f"(({d1} * {d2} < 0 AND {d3} * {d4} < 0)"
        f" OR ({d1} = 0 AND {_in_span(c, d, a)}) OR ({d2} = 0 AND {_in_span(c, d, b)})"
        f" OR ({d3} = 0 AND {_in_span(a, b, c)}) OR ({d4} = 0 AND {_in_span(a, b, d)}))"
    )


def segments_cross_sql(a: str, b: str, c: str, d: str) -> str:
    """Segments cross at a single interior point of both."""
    d1, d2 = f"signum({_orient(c, d, a)})", f"signum({_orient(c, d, b)})"
    d3, d4 = f"signum({_orient(a, b, c)})", f"signum({_orient(a, b, d)})"
    return f"({d1} * {d2} < 0 AND {d3} * {d4} < 0)"


def _edge_indices(r: str) -> str:
    return f"sequence(0, size({r}) - 2)"


def edges_near_sql(geom: str, box: str) -> str:
    """The edges of an area that meet a box, as an array of struct<a, b>."""
    r, i, e = fresh("r"), fresh("i"), fresh("e")
    edges = f"transform({_edge_indices(r)}, {i} -> named_struct('a', get({r}, {i}), 'b', get({r}, {i} + 1)))"
    return f"flatten(transform(flatten({geom}), {r} -> filter({edges}, {e} -> {_edge_meets_box(f'{e}.a', f'{e}.b', box)})))"


def _any_edge_pair(a_edges: str, b_edges: str, test) -> str:
    def body(eb: str) -> str:
        e, f = fresh("e"), fresh("f")
        return f"exists({a_edges}, {e} -> exists({eb}, {f} -> {test(f'{e}.a', f'{e}.b', f'{f}.a', f'{f}.b')}))"

    return let(b_edges, body)


# Point in area -------------------------------------------------------------


def on_boundary_sql(geom: str, p: str) -> str:
    r, i = fresh("r"), fresh("i")
    a, b = f"get({r}, {i})", f"get({r}, {i} + 1)"
    return f"exists(flatten({geom}), {r} -> exists({_edge_indices(r)}, {i} -> {_orient(a, b, p)} = 0 AND {_in_span(a, b, p)}))"


def odd_crossings_sql(geom: str, p: str) -> str:
    """Even-odd rule: a ray from p towards +x crosses the rings an odd number of times."""
    acc, r, i = fresh("acc"), fresh("r"), fresh("i")
    a, b = f"get({r}, {i})", f"get({r}, {i} + 1)"
    cross = f"(({a}.y > {p}.y) != ({b}.y > {p}.y)) AND (({_orient(a, b, p)} > 0) = ({b}.y > {a}.y))"
    count = f"size(filter({_edge_indices(r)}, {i} -> {cross}))"
    return f"(aggregate(flatten({geom}), 0, ({acc}, {r}) -> {acc} + {count}) % 2 = 1)"


def area_contains_point_sql(geom: str, p: str) -> str:
    """The point lies inside the area or on its boundary (holes are outside)."""
    return f"({geom} IS NOT NULL AND {p} IS NOT NULL AND ({on_boundary_sql(geom, p)} OR {odd_crossings_sql(geom, p)}))"


def area_strictly_contains_point_sql(geom: str, p: str) -> str:
    """The point lies in the interior of the area."""
    return f"(NOT {on_boundary_sql(geom, p)} AND {odd_crossings_sql(geom, p)})"


# Area relations ------------------------------------------------------------


def areas_intersect_sql(a: str, a_box: str, b: str, b_box: str) -> str:
    """Closed areas share at least one point.

    Envelopes first; then any pair of edges near the envelopes' overlap that
    meets; else one area lies inside the other, which one vertex of each part
    decides.
    """

    def exact(ibox: str) -> str:
        pa_, pb_ = fresh("part"), fresh("part")
        edges_meet = _any_edge_pair(edges_near_sql(a, ibox), edges_near_sql(b, ibox), segments_intersect_sql)
        a_in_b = f"exists({a}, {pa_} -> {odd_crossings_sql(b, f'get(get({pa_}, 0), 0)')})"
        b_in_a = f"exists({b}, {pb_} -> {odd_crossings_sql(a, f'get(get({pb_}, 0), 0)')})"
        return f"({edges_meet} OR {a_in_b} OR {b_in_a})"

    return (
        f"({a} IS NOT NULL AND {b} IS NOT NULL AND {boxes_overlap_sql(a_box, b_box)}"
        f" AND {let(_intersection_box_sql(a_box, b_box), exact)})"
    )


def areas_share_interior_sql(a: str, a_box: str, b: str, b_box: str) -> str:
    """Areas overlap in more than their boundaries: edges cross properly, or a
    vertex or edge midpoint of one lies strictly inside the other, or a point just
    beside an edge of one lies inside both, as in areas that coincide."""

    def probes(geom: str, box: str) -> str:
        e = fresh("e")
        mid = point_sql(f"({e}.a.x + {e}.b.x) / 2", f"({e}.a.y + {e}.b.y) / 2")
        edges = edges_near_sql(geom, box)
        return let(edges, lambda es: f"concat(transform({es}, {e} -> {e}.a), transform({es}, {e} -> {mid}))")

    def beside(geom: str, box: str) -> str:
        """Points a millimetre off either side of each edge's midpoint."""
        e = fresh("e")
        step = f"(0.001 / greatest(hypot({e}.b.x - {e}.a.x, {e}.b.y - {e}.a.y), 0.001))"
        off = [
            point_sql(
                f"({e}.a.x + {e}.b.x) / 2 {sign} ({e}.b.y - {e}.a.y) * {step}",
                f"({e}.a.y + {e}.b.y) / 2 {other} ({e}.b.x - {e}.a.x) * {step}",
            )
            for sign, other in ("-+", "+-")
        ]
        return f"flatten(transform({edges_near_sql(geom, box)}, {e} -> array({', '.join(off)})))"

    def exact(ibox: str) -> str:
        q1, q2, q3 = fresh("q"), fresh("q"), fresh("q")
        both = f"exists({beside(a, ibox)}, {q3} -> {odd_crossings_sql(a, q3)} AND {odd_crossings_sql(b, q3)})"
        crossing = _any_edge_pair(edges_near_sql(a, ibox), edges_near_sql(b, ibox), segments_cross_sql)
        a_in_b = f"exists({probes(a, ibox)}, {q1} -> {area_strictly_contains_point_sql(b, q1)})"
        b_in_a = f"exists({probes(b, ibox)}, {q2} -> {area_strictly_contains_point_sql(a, q2)})"
        return f"({crossing} OR {a_in_b} OR {b_in_a} OR {both})"

    return (
        f"({a} IS NOT NULL AND {b} IS NOT NULL AND {boxes_overlap_sql(a_box, b_box)}"
        f" AND {let(_intersection_box_sql(a_box, b_box), exact)})"
    )


# Measures ------------------------------------------------------------------


def area_distance_sql(geom: str, p: str) -> str:
    """Distance from a point to an area: 0 inside it, else the shortest one to its outline."""

    def square(q: str) -> str:
        ring, i, e, t = fresh("ring"), fresh("i"), fresh("e"), fresh("t")
        along = f"(({q}.x - {e}.a.x) * ({e}.b.x - {e}.a.x) + ({q}.y - {e}.a.y) * ({e}.b.y - {e}.a.y))"
        length = f"(pow({e}.b.x - {e}.a.x, 2) + pow({e}.b.y - {e}.a.y, 2))"
        share = f"CASE WHEN {length} = 0 THEN 0D ELSE least(1D, greatest(0D, {along} / {length})) END"
        off = f"pow({e}.a.x + {t} * ({e}.b.x - {e}.a.x) - {q}.x, 2) + pow({e}.a.y + {t} * ({e}.b.y - {e}.a.y) - {q}.y, 2)"
        edges = f"transform({_edge_indices(ring)}, {i} -> named_struct('a', get({ring}, {i}), 'b', get({ring}, {i} + 1)))"
        squares = f"transform({edges}, {e} -> transform(array({share}), {t} -> {off})[0])"
        return f"array_min(transform(flatten({geom}), {ring} -> array_min({squares})))"

    return let(p, lambda q: f"CASE WHEN {odd_crossings_sql(geom, q)} THEN 0D ELSE sqrt({square(q)}) END")


def ring_area_sql(ring: str) -> str:
    """Absolute planar area of a closed ring by the shoelace formula."""
    acc, i = fresh("acc"), fresh("i")
    a, b = f"get({ring}, {i})", f"get({ring}, {i} + 1)"
    twice = f"aggregate({_edge_indices(ring)}, CAST(0 AS DOUBLE), ({acc}, {i}) -> {acc} + {a}.x * {b}.y - {b}.x * {a}.y)"
    return f"abs({twice}) / 2"


def ring_perimeter_sql(ring: str) -> str:
    """Sum of the planar lengths of a closed ring's edges."""
    acc, i = fresh("acc"), fresh("i")
    a, b = f"get({ring}, {i})", f"get({ring}, {i} + 1)"
    return f"aggregate({_edge_indices(ring)}, CAST(0 AS DOUBLE), ({acc}, {i}) -> {acc} + hypot({b}.x - {a}.x, {b}.y - {a}.y))"


def hilbert_key_sql(x: str, y: str, extent=NATIONAL_EXTENT, bits: int = 16) -> str:
    """Position of (x, y) along a Hilbert curve of 2**bits cells per axis over the extent.

    Coordinates are clamped to the extent; NULL coordinates give NULL.
    """
    xmin, ymin, xmax, ymax = extent
    n = 1 << bits

    def scaled(v: str, lo: float, hi: float) -> str:
        return f"CAST(least(greatest(floor(({v} - {lo}) / {hi - lo} * {n}), 0), {n - 1}) AS BIGINT)"

    st, b = fresh("st"), fresh("b")
    s = f"shiftleft(CAST(1 AS BIGINT), {b})"
    rx = f"(CASE WHEN ({st}.x & {s}) > 0 THEN 1L ELSE 0L END)"
    ry = f"(CASE WHEN ({st}.y & {s}) > 0 THEN 1L ELSE 0L END)"
    lowx, lowy = f"({st}.x & ({s} - 1))", f"({st}.y & ({s} - 1))"
    flip = f"({ry} = 0 AND {rx} = 1)"
    fx = f"(CASE WHEN {flip} THEN {s} - 1 - {lowx} ELSE {lowx} END)"
    fy = f"(CASE WHEN {flip} THEN {s} - 1 - {lowy} ELSE {lowy} END)"
    step = (
        f"named_struct('x', CASE WHEN {ry} = 0 THEN {fy} ELSE {fx} END,"
        f" 'y', CASE WHEN {ry} = 0 THEN {fx} ELSE {fy} END,"
        f" 'd', {st}.d + {s} * {s} * ((3 * {rx}) ^ {ry}))"
    )
    start = f"named_struct('x', {scaled(x, xmin, xmax)}, 'y', {scaled(y, ymin, ymax)}, 'd', 0L)"
    fin = fresh("st")
    key = f"aggregate(sequence({bits - 1}, 0, -1), {start}, ({st}, {b}) -> {step}, {fin} -> {fin}.d)"
    return f"CASE WHEN {x} IS NOT NULL AND {y} IS NOT NULL THEN {key} END"


# Column wrappers ------------------------------------------------------------


def ring_from_text(text: str, stride: int) -> Column:
    return F.expr(ring_from_text_sql(text, stride))


def point_from_text(text: str) -> Column:
    return F.expr(point_from_text_sql(text))


def area_bbox(geom: str) -> Column:
    return F.expr(area_bbox_sql(geom))


def point_bbox(p: str) -> Column:
    return F.expr(point_bbox_sql(p))


def bbox_centre(box: str) -> Column:
    return F.expr(bbox_centre_sql(box))


def box_within(inner: str, outer: str, strict: bool = False) -> Column:
    return F.expr(box_within_sql(inner, outer, strict))


def boxes_overlap(a: str, b: str) -> Column:
    return F.expr(boxes_overlap_sql(a, b))


def box_literal_sql(minx: float, miny: float, maxx: float, maxy: float) -> str:
    return bbox_sql(*(f"CAST({float(v)!r} AS DOUBLE)" for v in (minx, miny, maxx, maxy)))


def area_contains_point(geom: str, p: str) -> Column:
    return F.expr(area_contains_point_sql(geom, p))


def areas_intersect(a: str, a_box: str, b: str, b_box: str) -> Column:
    return F.expr(areas_intersect_sql(a, a_box, b, b_box))


def areas_share_interior(a: str, a_box: str, b: str, b_box: str) -> Column:
    return F.expr(areas_share_interior_sql(a, a_box, b, b_box))


def ring_area(ring: str) -> Column:
    return F.expr(ring_area_sql(ring))


def ring_perimeter(ring: str) -> Column:
    return F.expr(ring_perimeter_sql(ring))


def hilbert_key(x: str, y: str, extent=NATIONAL_EXTENT, bits: int = 16) -> Column:
    return F.expr(hilbert_key_sql(x, y, extent, bits))
