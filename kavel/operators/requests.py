"""The map service's request log: traffic reports, sessions and replays.

The log delivers some requests more than once (same ``request_id``, same
row), so every report first keeps each request id once.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kavel.functions import geometry as G
from kavel.functions.crs import TARGETS
from kavel.operators import search, spatial
from kavel.session import materialize, materialize_all

BUILDING_SEARCH = "/collections/panden/items"
UNIT_LISTING = "/collections/verblijfsobjecten/items"
BUILDING_ITEM = BUILDING_SEARCH + "/"
UNIT_ITEM = UNIT_LISTING + "/"


_DAY_US = 86_400_000_000


def utc_day(ts: str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _DAY_US).cast("int"))


def utc_floor(ts: str, unit_us: int) -> Column:
    """A timestamp truncated to whole ``unit_us`` microseconds since the epoch (UTC minutes, hours)."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / unit_us) * unit_us)


MINUTE_US = 60_000_000
HOUR_US = 3_600_000_000


def unique_requests(requests: DataFrame) -> DataFrame:
    """Each request id once (repeated deliveries are identical rows)."""
    return requests.dropDuplicates(["request_id"])


def family(path: Column) -> Column:
    """Endpoint family of a request path."""
    return (
        F.when(path == "/", "landing")
        .when(path == "/collections", "collections")
        .when(path == BUILDING_SEARCH, "building_search")
        .when(path == UNIT_LISTING, "unit_listing")
        .when(path.rlike(r"^/collections/panden/items/[^/]+$"), "building_item")
        .when(path.rlike(r"^/collections/verblijfsobjecten/items/[^/]+$"), "unit_item")
        .otherwise("other")
    )


def request_mix_daily(requests: DataFrame) -> DataFrame:
    """Daily requests, distinct sessions and non-default output systems per endpoint family."""
    r = unique_requests(requests)
    return r.groupBy(utc_day("requested_at").alias("day"), family(F.col("path")).alias("family")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct("session_id").alias("sessions"),
        F.count(F.when(F.col("crs").isNotNull() & (F.col("crs") != "EPSG:28992"), 1)).alias("non_default_crs"),
    )


def approx_distinct_sessions_daily(requests: DataFrame, lg_k: int = 16) -> DataFrame:
    """Estimated distinct sessions per (day, family) from mergeable HLL sketches.

    Sketches ignore repeated rows, so no deduplication pass is needed, and daily
    sketches can be stored and unioned into weekly or monthly figures.
    """
    return requests.groupBy(utc_day("requested_at").alias("day"), family(F.col("path")).alias("family")).agg(
        F.round(F.hll_sketch_estimate(F.hll_sketch_agg("session_id", lg_k))).cast("long").alias("sessions_approx")
    )


def late_request_report(requests: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Requests that reached the log more than ``threshold_seconds`` after they were made."""
    r = unique_requests(requests)
    delay_us = F.unix_micros("logged_at") - F.unix_micros("requested_at")
    return r.where(delay_us > threshold_seconds * 1_000_000).select(
        "request_id", "path", "requested_at", F.floor(delay_us / 1_000_000).cast("long").alias("delay_seconds")
    )


def search_terms(requests: DataFrame) -> DataFrame:
    """Locality terms of building searches: trimmed, lower-cased, non-empty; each request once."""
    r = unique_requests(requests.where(F.col("path") == BUILDING_SEARCH))
    term = F.lower(search.strip(F.col("woonplaats")))
    return r.select("request_id", "requested_at", term.alias("term")).where(F.col("term").isNotNull() & (F.col("term") != ""))


def hot_localities_hourly(requests: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` most searched locality terms per hour (ties by term)."""
    counts = (
        search_terms(requests)
        .groupBy(utc_floor("requested_at", HOUR_US).alias("hour"), "term")
        .agg(F.count(F.lit(1)).alias("searches"))
    )
    w = Window.partitionBy("hour").orderBy(F.desc("searches"), "term")
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top).select(
        "hour", F.col("rank").cast("int").alias("rank"), "term", "searches"
    )


def approx_top_search_terms(requests: DataFrame, support: float = 0.0075) -> DataFrame:
    """Locality terms searched in at least ``support`` of all searches, with their counts.

    Counting is a partial-plus-final aggregation over terms, so each task holds
    at most its share of distinct terms and spills beyond memory; the reported
    counts are exact, which meets any error bound.
    """
    terms = search_terms(requests)
    total = terms.agg(F.count(F.lit(1))).scalar()
    counts = terms.groupBy("term").agg(F.count(F.lit(1)).alias("searches_approx"))
    return counts.where(F.col("searches_approx") >= total * F.lit(support))


def requests_per_minute(requests: DataFrame, late_minutes: int = 10) -> DataFrame:
    """Requests per (minute, family), with those logged over ``late_minutes`` late."""
    r = unique_requests(requests)
    late = F.unix_micros("logged_at") - F.unix_micros("requested_at") > late_minutes * 60_000_000
    return r.groupBy(utc_floor("requested_at", MINUTE_US).alias("minute"), family(F.col("path")).alias("family")).agg(
        F.count(F.lit(1)).alias("requests"), F.count(F.when(late, 1)).alias("late")
    )


def session_activity(requests: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Activity sessions: a browser session's requests cut at silences over ``gap_minutes``.

    Skew-safe: requests are handled in (session, hour) chunks, so one busy
    browser session is spread over many tasks. Each chunk learns the time of
    the session's previous request from a per-chunk summary, starts are
    numbered with per-chunk prefix sums, and sessions are assembled by an
    aggregation that combines partial results before the shuffle.
    """
    gap_us = gap_minutes * 60_000_000
    r = unique_requests(requests).select(
        "session_id",
        F.unix_micros("requested_at").alias("t"),
        (F.col("path") == BUILDING_SEARCH).alias("is_search"),
        utc_floor("requested_at", HOUR_US).alias("chunk"),
    )
    chunks = r.groupBy("session_id", "chunk").agg(F.min("t").alias("t_min"), F.max("t").alias("t_max"))
    per_session = Window.partitionBy("session_id").orderBy("chunk")
    chunks = chunks.withColumn("prev_t", F.lag("t_max").over(per_session))

    in_chunk = Window.partitionBy("session_id", "chunk").orderBy("t")
    flagged = r.join(chunks.select("session_id", "chunk", "prev_t"), ["session_id", "chunk"]).withColumn(
        "_prev", F.coalesce(F.lag("t").over(in_chunk), F.col("prev_t"))
    )
    flagged = flagged.withColumn("start", F.col("_prev").isNull() | (F.col("t") - F.col("_prev") > gap_us))
    flagged = flagged.withColumn("n_in_chunk", F.sum(F.col("start").cast("int")).over(in_chunk.rowsBetween(Window.unboundedPreceding, 0)))

    starts = flagged.groupBy("session_id", "chunk").agg(F.sum(F.col("start").cast("long")).alias("starts"))
    starts = starts.withColumn(
        "before", F.coalesce(F.sum("starts").over(per_session.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    numbered = flagged.join(starts.select("session_id", "chunk", "before"), ["session_id", "chunk"]).withColumn(
        "activity", F.col("before") + F.col("n_in_chunk")
    )
    out = numbered.groupBy("session_id", "activity").agg(
        F.min("t").alias("t0"),
        F.max("t").alias("t1"),
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("is_search"), 1)).alias("searches"),
    )
    return out.select(
        "session_id",
        F.timestamp_micros("t0").alias("session_start"),
        F.timestamp_micros("t1").alias("session_end"),
        "requests",
        "searches",
    )


def resolve_requested_ids(requests: DataFrame, buildings: DataFrame, units: DataFrame) -> DataFrame:
    """Single-object requests resolved to the number of current rows with that id."""
    r = unique_requests(
        requests.where(F.col("path").startswith(BUILDING_ITEM) | F.col("path").startswith(UNIT_ITEM))
    ).select(
        "request_id",
        F.when(F.col("path").startswith(BUILDING_ITEM), "panden").otherwise("verblijfsobjecten").alias("collection"),
        F.substring_index("path", "/", -1).alias("object_id"),
    )
    counts = (
        buildings.groupBy(F.col("id").alias("object_id"))
        .agg(F.count(F.lit(1)).alias("matches"))
        .withColumn("collection", F.lit("panden"))
        .unionByName(
            units.groupBy(F.col("id").alias("object_id"))
            .agg(F.count(F.lit(1)).alias("matches"))
            .withColumn("collection", F.lit("verblijfsobjecten"))
        )
    )
    out = r.join(counts, ["collection", "object_id"], "left")
    m = F.coalesce("matches", F.lit(0)).cast("long")
    return out.select("request_id", "collection", "object_id", m.alias("matches"), (m > 0).alias("found"))


def _paging_checks(limit: Column, offset: Column, crs: Column) -> list[tuple[str, Column]]:
    lim = F.coalesce(limit, F.lit(search.DEFAULT_LIMIT))
    off = F.coalesce(offset, F.lit(0))
    crs_ok = crs.isNull() | crs.isin(*TARGETS)
    return [
        ("limit", (lim >= 1) & (lim <= search.MAX_LIMIT)),
        ("offset", off >= 0),
        ("crs", crs_ok),
    ]


def _first_failure(checks: list[tuple[str, Column]]) -> Column:
    reason = F.lit(None).cast("string")
    for name, ok in reversed(checks):
        reason = F.when(~ok, F.lit(name)).otherwise(reason)
    return reason


def _returned(total: Column, limit: Column, offset: Column) -> Column:
    lim = F.coalesce(limit, F.lit(search.DEFAULT_LIMIT))
    off = F.coalesce(offset, F.lit(0))
    return F.least(lim.cast("long"), F.greatest(total - off, F.lit(0))).cast("long")


def replay_unit_listings(requests: DataFrame, units: DataFrame) -> DataFrame:
    """Every logged unit listing: validity, reason, total matching units and page size."""
    r = unique_requests(requests.where(F.col("path") == UNIT_LISTING))
    reason = _first_failure(_paging_checks(F.col("limit"), F.col("offset"), F.col("crs")))
    r = r.select("request_id", "pandRef", "limit", "offset", reason.alias("reason"))
    per_building = units.where(F.col("building_id").isNotNull()).groupBy(F.col("building_id").alias("pandRef")).agg(
        F.count(F.lit(1)).alias("n")
    )
    all_units = units.agg(F.count(F.lit(1))).scalar()
    joined = r.join(per_building, "pandRef", "left")
    total = F.when(F.col("pandRef").isNull(), all_units).otherwise(F.coalesce("n", F.lit(0))).cast("long")
    valid = F.col("reason").isNull()
    return joined.select(
        "request_id",
        valid.alias("valid"),
        "reason",
        F.when(valid, total).alias("total_feature_count"),
        F.when(valid, _returned(total, F.col("limit"), F.col("offset"))).alias("returned"),
    )


REQUEST_BOX_CELL = 5000.0


def _search_requests(requests: DataFrame) -> DataFrame:
    """Building searches with their validity, reason and normalised parameters."""
    r = unique_requests(requests.where(F.col("path") == BUILDING_SEARCH))
    coords = [F.col(c) for c in ("minx", "miny", "maxx", "maxy")]
    present = sum(c.isNotNull().cast("int") for c in coords)
    pc_text = search.strip(F.col("postcode_4"))
    pc_given = pc_text.isNotNull() & (pc_text != "")
    checks = _paging_checks(F.col("limit"), F.col("offset"), F.col("crs"))
    checks.insert(2, ("partial_box", (present == 0) | (present == 4)))
    checks.append(("postcode", ~pc_given | pc_text.rlike("^[0-9]+$")))
    loc = search.strip(F.col("woonplaats"))
    return r.select(
        "request_id",
        "limit",
        "offset",
        _first_failure(checks).alias("reason"),
        F.when(
            present == 4,
            F.struct(
                F.col("minx").alias("xmin"), F.col("miny").alias("ymin"), F.col("maxx").alias("xmax"), F.col("maxy").alias("ymax")
            ),
        ).alias("box"),
        F.when(loc != "", F.lower(loc)).alias("loc"),
        F.when(loc != "", loc).alias("loc_raw"),
        F.when(pc_given, F.coalesce(pc_text.try_cast("decimal(38,0)"), F.lit(-1).cast("decimal(38,0)"))).alias("pc"),
    )


class SearchCounter:
    """Counts the matches of many building searches at once, over a register staged once.

    ``signatures`` have ``sig`` (a key) and the search parameters ``box``,
    ``loc`` (lower-cased trimmed text), ``loc_raw`` (trimmed text, compared
    with locality ids) and ``pc``. The count of a search is the number of
    (building, selected locality, selected postcode) rows of its result, as
    :func:`kavel.operators.search.building_search` returns them.

    Buildings are paired with zones and summed per zone and grid cell before
    searches are joined, so neither a popular locality nor a large box multiplies
    its buildings by its searches. If the searches to come are known, only the
    zones that they select are paired.
    """

    def __init__(self, buildings: DataFrame, localities: DataFrame, postcodes: DataFrame, signatures: DataFrame | None = None):
        # Independent inputs are written by concurrent Spark jobs, so small
        # tables do not wait for each other.
        self.buildings, self.localities, self.postcodes = materialize_all(
            [
                (
                    buildings.where(F.col("id").isNotNull()).select("geom", "bbox").withColumn("bk", F.monotonically_increasing_id()),
                    "replay-buildings",
                ),
                (localities.withColumn("lrow", F.monotonically_increasing_id()), "replay-localities"),
                (postcodes.withColumn("prow", F.monotonically_increasing_id()), "replay-postcodes"),
            ]
        )
        loc, pc = (None, None) if signatures is None else self._selected(signatures)
        in_loc, in_pc = materialize_all(
            [(self._pairs(self.localities, "lrow", loc), "replay-pairs"), (self._pairs(self.postcodes, "prow", pc), "replay-pairs")]
        )
        boxes = self.buildings.select("bk", "bbox")
        # Buildings of each zone, and of each pair of zones, with their envelopes.
        self.rows = {
            ("lrow",): in_loc.join(boxes, "bk").select("lrow", "bbox"),
            ("prow",): in_pc.join(boxes, "bk").select("prow", "bbox"),
            ("lrow", "prow"): in_loc.join(in_pc, "bk").join(boxes, "bk").select("lrow", "prow", "bbox"),
            (): boxes.select("bbox"),
        }

    def _selected(self, s: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The locality rows and postcode rows that each search selects."""
        locs, pcs = self.localities, self.postcodes
        named = s.where(F.col("loc").isNotNull())
        by_name = named.join(locs, F.lower(search.strip(locs["name"])) == named["loc"]).select("sig", "lrow")
        by_id = named.join(locs, locs["id"] == named["loc_raw"]).select("sig", "lrow")
        coded = s.where(F.col("pc").isNotNull())
        return by_name.unionByName(by_id).distinct(), coded.join(pcs, pcs["postcode"].cast("decimal(38,0)") == coded["pc"]).select("sig", "prow")

    def _pairs(self, zones: DataFrame, key: str, wanted: DataFrame | None) -> DataFrame:
        """``bk`` and ``key`` of every building that intersects a zone."""
        if wanted is not None:
            zones = zones.join(wanted.select(key).distinct(), key, "left_semi")
        z = zones.where(F.col("geom").isNotNull()).select(key, F.col("geom").alias("r_geom"), F.col("bbox").alias("r_bbox"))
        pairs = spatial.spatial_join(self.buildings, z, lambda: G.areas_intersect("geom", "bbox", "r_geom", "r_bbox"))
        return pairs.select("bk", key)

    def _totals(self, searches: DataFrame, by: tuple[str, ...]) -> DataFrame:
        """Sums over the zones of each search; whole zones are summed before they are joined."""
        boxed = searches.where(F.col("box").isNotNull()).select(F.col("sig").alias("key"), "box", *by)
        inside = spatial.count_inside(boxed, self.rows[by], by, REQUEST_BOX_CELL).select(F.col("key").alias("sig"), "n")
        everywhere = searches.where(F.col("box").isNull())
        sums = self.rows[by].groupBy(*by).agg(F.count(F.lit(1)).alias("n"))
        if not by:
            return inside.unionByName(everywhere.select("sig", sums.scalar().alias("n")))
        return inside.unionByName(everywhere.join(sums, list(by)).groupBy("sig").agg(F.sum("n").alias("n")))

    def __call__(self, signatures: DataFrame) -> DataFrame:
        """``sig, total`` for every search."""
        s = signatures
        sel_loc, sel_pc = self._selected(s)
        loc, pc = F.col("loc").isNotNull(), F.col("pc").isNotNull()
        parts = [
            (s.where(~loc & ~pc).select("sig", "box"), ()),
            (s.where(loc & ~pc).select("sig", "box").join(sel_loc, "sig"), ("lrow",)),
            (s.where(~loc & pc).select("sig", "box").join(sel_pc, "sig"), ("prow",)),
            (s.where(loc & pc).select("sig", "box").join(sel_loc, "sig").join(sel_pc, "sig"), ("lrow", "prow")),
        ]
        with ThreadPoolExecutor(max_workers=len(parts)) as pool:  # independent jobs run side by side
            totals = reduce(DataFrame.unionByName, pool.map(lambda part: self._totals(*part), parts))
        return s.select("sig").join(totals, "sig", "left").select("sig", F.coalesce("n", F.lit(0)).cast("long").alias("total"))


def answer_building_searches(requests: DataFrame, count: Callable[[DataFrame], DataFrame] | None, register=None) -> DataFrame:
    """Every building search in ``requests`` with its validity and counts.

    Identical searches are counted once: by ``count``, or by a counter made for
    just these searches over ``register`` (buildings, localities, postcodes).
    """
    r = _search_requests(requests)
    valid = F.col("reason").isNull()
    sig = F.to_json(F.struct("box", "loc", "loc_raw", F.col("pc").cast("string").alias("pc")))
    r = r.withColumn("sig", F.when(valid, sig))
    signatures = materialize(r.where(valid).select("sig", "box", "loc", "loc_raw", "pc").dropDuplicates(["sig"]), "replay-signatures")
    counts = (count or SearchCounter(*register, signatures))(signatures)
    out = r.join(counts, "sig", "left")
    return out.select(
        "request_id",
        valid.alias("valid"),
        "reason",
        F.when(valid, F.col("total")).alias("total_feature_count"),
        F.when(valid, _returned(F.col("total"), F.col("limit"), F.col("offset"))).alias("returned"),
    )


def replay_building_searches(
    requests: DataFrame, buildings: DataFrame, localities: DataFrame, postcodes: DataFrame
) -> DataFrame:
    """Every logged building search re-run against the register.

    Invalid requests get the first failing check as ``reason`` and NULL counts;
    valid ones the total the search reports and the size of the page it returns.
    """
    return answer_building_searches(requests, None, (buildings, localities, postcodes))


# Reference SQL (DuckDB) of the log reports, over the raw ``api_requests`` table.

_FAMILY_SQL = """CASE WHEN path = '/' THEN 'landing'
  WHEN path = '/collections' THEN 'collections'
  WHEN path = '/collections/panden/items' THEN 'building_search'
  WHEN path = '/collections/verblijfsobjecten/items' THEN 'unit_listing'
  WHEN regexp_full_match(path, '/collections/panden/items/[^/]+') THEN 'building_item'
  WHEN regexp_full_match(path, '/collections/verblijfsobjecten/items/[^/]+') THEN 'unit_item'
  ELSE 'other' END"""

REQUEST_MIX_DAILY_SQL = f"""
SELECT CAST(requested_at AS DATE) AS day, {_FAMILY_SQL} AS family, count(*) AS requests,
       count(DISTINCT session_id) AS sessions,
       count(*) FILTER (WHERE crs IS NOT NULL AND crs <> 'EPSG:28992') AS non_default_crs
FROM (SELECT DISTINCT * FROM api_requests) GROUP BY ALL
"""

APPROX_DISTINCT_SESSIONS_DAILY_SQL = f"""
SELECT CAST(requested_at AS DATE) AS day, {_FAMILY_SQL} AS family, count(DISTINCT session_id) AS sessions_approx
FROM api_requests GROUP BY ALL
"""

LATE_REQUEST_REPORT_SQL = """
SELECT request_id, path, requested_at, (epoch_us(logged_at) - epoch_us(requested_at)) // 1000000 AS delay_seconds
FROM (SELECT DISTINCT * FROM api_requests)
WHERE epoch_us(logged_at) - epoch_us(requested_at) > 3600000000
"""

REQUESTS_PER_MINUTE_SQL = f"""
SELECT date_trunc('minute', requested_at) AS minute, {_FAMILY_SQL} AS family, count(*) AS requests,
       count(*) FILTER (WHERE epoch_us(logged_at) - epoch_us(requested_at) > 600000000) AS late
FROM (SELECT DISTINCT * FROM api_requests) GROUP BY ALL
"""

HOT_LOCALITIES_HOURLY_SQL = """
WITH t AS (
  SELECT date_trunc('hour', requested_at) AS hour, lower(regexp_replace(woonplaats, '^\\s+|\\s+$', '', 'g')) AS term
  FROM (SELECT DISTINCT * FROM api_requests) WHERE path = '/collections/panden/items'
), c AS (
  SELECT hour, term, count(*) AS searches FROM t WHERE term IS NOT NULL AND term <> '' GROUP BY ALL
)
SELECT hour, CAST(row_number() OVER (PARTITION BY hour ORDER BY searches DESC, term) AS INTEGER) AS rank, term, searches
FROM c QUALIFY rank <= 5
"""

SESSION_ACTIVITY_SQL = """
WITH r AS (SELECT DISTINCT request_id, session_id, requested_at, path FROM api_requests),
g AS (
  SELECT *, CASE WHEN lag(requested_at) OVER w IS NULL
                   OR epoch_us(requested_at) - epoch_us(lag(requested_at) OVER w) > 1800000000 THEN 1 ELSE 0 END AS s
  FROM r WINDOW w AS (PARTITION BY session_id ORDER BY requested_at)
),
n AS (SELECT *, sum(s) OVER (PARTITION BY session_id ORDER BY requested_at, request_id ROWS UNBOUNDED PRECEDING) AS k FROM g)
SELECT session_id, min(requested_at) AS session_start, max(requested_at) AS session_end, count(*) AS requests,
       count(*) FILTER (WHERE path = '/collections/panden/items') AS searches
FROM n GROUP BY session_id, k
"""


def _replay_units_sql() -> str:
    from kavel.operators.ingest import CURRENT_UNITS_SQL

    return f"""
WITH r AS (
  SELECT DISTINCT request_id, pandRef, "limit" AS lim, "offset" AS off, crs FROM api_requests
  WHERE path = '/collections/verblijfsobjecten/items'
), u AS ({CURRENT_UNITS_SQL}),
chk AS (
  SELECT *, CASE WHEN NOT (coalesce(lim, 50) BETWEEN 1 AND 1000) THEN 'limit'
                 WHEN coalesce(off, 0) < 0 THEN 'offset'
                 WHEN crs IS NOT NULL AND crs NOT IN ('EPSG:28992', 'EPSG:4326', 'CRS84', 'EPSG:3857') THEN 'crs' END AS reason
  FROM r
), tot AS (
  SELECT chk.*, CASE WHEN pandRef IS NULL THEN (SELECT count(*) FROM u)
                     ELSE (SELECT count(*) FROM u WHERE u.building_id = chk.pandRef) END AS total
  FROM chk
)
SELECT request_id, reason IS NULL AS valid, reason,
       CASE WHEN reason IS NULL THEN total END AS total_feature_count,
       CASE WHEN reason IS NULL THEN least(coalesce(lim, 50), greatest(0, total - coalesce(off, 0))) END AS returned
FROM tot
"""


REPLAY_UNIT_LISTINGS_SQL = _replay_units_sql()


def _resolve_sql() -> str:
    from kavel.operators.ingest import CURRENT_BUILDINGS_SQL, CURRENT_UNITS_SQL

    return f"""
WITH r AS (
  SELECT DISTINCT request_id, path FROM api_requests
  WHERE starts_with(path, '/collections/panden/items/') OR starts_with(path, '/collections/verblijfsobjecten/items/')
), q AS (
  SELECT request_id,
         CASE WHEN starts_with(path, '/collections/panden/items/') THEN 'panden' ELSE 'verblijfsobjecten' END AS collection,
         regexp_extract(path, '([^/]*)$', 1) AS object_id
  FROM r
), n AS (
  SELECT 'panden' AS collection, id, count(*) AS k FROM ({CURRENT_BUILDINGS_SQL}) GROUP BY id
  UNION ALL SELECT 'verblijfsobjecten', id, count(*) FROM ({CURRENT_UNITS_SQL}) GROUP BY id
)
SELECT q.request_id, q.collection, q.object_id, coalesce(n.k, 0) AS matches, coalesce(n.k, 0) > 0 AS found
FROM q LEFT JOIN n ON q.collection = n.collection AND q.object_id = n.id
"""


RESOLVE_REQUESTED_IDS_SQL = _resolve_sql()

DEDUPE_REQUEST_LOG_SQL = """
SELECT DISTINCT request_id, session_id, requested_at, logged_at, path, woonplaats, postcode_4, crs FROM api_requests
"""
