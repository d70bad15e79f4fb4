"""Register jobs over a folder of landing tables.

Every function here takes ``(spark, base)``, where ``base`` is a folder
holding the landing tables (``pand_xml``, ``vbo_xml``, ``woonplaats_xml``,
``postcode_areas``, ``api_requests``, ``drawn_boxes``) as Parquet, and
returns the job's result as a DataFrame. Parameters that a job needs and the
caller does not give take the defaults documented on each function; where a
job needs an object to look at (an id, a search term), the default is derived
from the request log, so the job follows what users asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as _T

from kavel import schemas
from kavel.operators import ingest, search, zones
from kavel.plans.register import Register

T_DEDUPED = _T.StructType(
    [
        _T.StructField("request_id", _T.LongType()),
        _T.StructField("session_id", _T.StringType()),
        _T.StructField("requested_at", _T.TimestampType()),
        _T.StructField("logged_at", _T.TimestampType()),
        _T.StructField("path", _T.StringType()),
        _T.StructField("woonplaats", _T.StringType()),
        _T.StructField("postcode_4", _T.StringType()),
        _T.StructField("crs", _T.StringType()),
    ]
)
T_REPLAY = _T.StructType(
    [
        _T.StructField("request_id", _T.LongType()),
        _T.StructField("valid", _T.BooleanType()),
        _T.StructField("reason", _T.StringType()),
        _T.StructField("total_feature_count", _T.LongType()),
        _T.StructField("returned", _T.LongType()),
    ]
)

# The layout benchmark's 10 km window.
LAYOUT_WINDOW = (250000.0, 590000.0, 260000.0, 600000.0)
# A 60 km box in the middle of the country, used when no box is given.
DEFAULT_BOX = (140000.0, 430000.0, 200000.0, 490000.0)


def _reg(spark: SparkSession, base: str) -> Register:
    return Register(spark, base)


def most_searched_locality(reg: Register) -> str | None:
    """The locality term typed most often in building searches (ties: smallest term)."""
    r = reg.requests
    terms = (
        r.where(F.col("path") == "/collections/panden/items")
        .dropDuplicates(["request_id"])
        .select(F.lower(search.strip(F.col("woonplaats"))).alias("term"))
        .where(F.col("term") != "")
    )
    top = terms.groupBy("term").count().orderBy(F.desc("count"), "term").limit(1).first()
    return top["term"] if top else None


def first_requested_id(reg: Register, collection: str) -> str:
    """The object id of the earliest logged single-object request of a collection."""
    prefix = f"/collections/{collection}/items/"
    row = (
        reg.requests.where(F.col("path").startswith(prefix))
        .select(F.substring_index("path", "/", -1).alias("oid"), "request_id")
        .orderBy("request_id")
        .limit(1)
        .first()
    )
    return row["oid"] if row else ""


def busiest_building(reg: Register) -> str:
    """The building id that most unit rows refer to (ties: smallest id)."""
    row = (
        reg.units_with("building_id")
        .where(F.col("building_id").isNotNull())
        .groupBy("building_id")
        .count()
        .orderBy(F.desc("count"), "building_id")
        .limit(1)
        .first()
    )
    return row["building_id"] if row else ""


# Ingest -------------------------------------------------------------------


def _load(records: DataFrame, parse, schema, name: str, target: str | None, resume: bool) -> DataFrame:
    """Write the parsed records to ``target`` and return the table as written."""
    from kavel.session import fresh_dir
    from kavel.sources import tables

    spark = records.sparkSession
    target = target or fresh_dir(spark, name)
    tables.load_in_batches(records, parse, target, batches=4, resume=resume)
    return tables.read_loaded(spark, target, schema)


def ingest_buildings(spark: SparkSession, base: str, target: str | None = None, resume: bool = False) -> DataFrame:
    """Write the buildings table, replacing an earlier load; ``resume`` goes on with a stopped one."""
    return _load(_reg(spark, base).pand_xml, ingest.ingest_buildings, schemas.BUILDINGS, "buildings", target, resume)


def ingest_units(spark: SparkSession, base: str, target: str | None = None, resume: bool = False) -> DataFrame:
    """Write the units table, replacing an earlier load; ``resume`` goes on with a stopped one."""
    return _load(_reg(spark, base).vbo_xml, ingest.ingest_units, schemas.UNITS, "units", target, resume)


def ingest_localities(spark: SparkSession, base: str, target: str | None = None, resume: bool = False) -> DataFrame:
    """Write the localities table, replacing an earlier load; ``resume`` goes on with a stopped one."""
    return _load(_reg(spark, base).woonplaats_xml, ingest.ingest_localities, schemas.LOCALITIES, "localities", target, resume)


def load_extract_files(
    spark: SparkSession, building_files: str, unit_files: str, locality_files: str, target: str | None = None
) -> DataFrame:
    """Load buildings, units and localities straight from raw extract files.

    Writes one table each under ``target``, replacing an earlier load, and returns
    what they have in common: ``object_type, id, status, doc_date, bbox``.
    """
    from kavel.session import fresh_dir
    from kavel.sources import tables
    from kavel.sources.xml_files import read_xml_files

    target = target or fresh_dir(spark, "extract")
    loaded = []
    for name, files, tag, parse in (
        ("buildings", building_files, ingest.PAND, ingest.ingest_buildings),
        ("units", unit_files, ingest.UNIT, ingest.ingest_units),
        ("localities", locality_files, ingest.LOCALITY, ingest.ingest_localities),
    ):
        table = tables.replace_table(parse(read_xml_files(spark, files, tag)), f"{target}/{name}")
        kind = F.lit(ingest.OBJECT_TYPES[tag]).alias("object_type")
        loaded.append(table.select(kind, "id", "status", "doc_date", "bbox"))
    return loaded[0].unionByName(loaded[1]).unionByName(loaded[2])


def load_postcode_areas(spark: SparkSession, base: str) -> DataFrame:
    return _reg(spark, base).postcodes


# Search -------------------------------------------------------------------


def building_search(spark: SparkSession, base: str, box=None, locality=None, postcode=None) -> DataFrame:
    """The building search; with no parameters every current building matches."""
    reg = _reg(spark, base)
    return search.building_search(reg.buildings, reg.localities, reg.postcodes, box, locality, postcode)


def building_search_window(spark: SparkSession, base: str) -> DataFrame:
    """The building search with a box, a locality and a postcode: the western half of
    the most searched locality, and the postcode with most matches there."""
    from kavel.session import materialize

    reg = _reg(spark, base)
    term = most_searched_locality(reg) or ""
    ends = search.select_localities(reg.localities, term).agg(
        F.min("bbox.xmin"), F.min("bbox.ymin"), F.max("bbox.xmax"), F.max("bbox.ymax")
    ).first()
    if ends[0] is None:
        return search.building_search(reg.buildings, reg.localities, reg.postcodes).limit(0)
    box = (ends[0], ends[1], (ends[0] + ends[2]) / 2, ends[3])
    inside = search.building_search(reg.buildings, reg.localities, reg.postcodes, box, term, extra=("geom", "bbox")).drop("postcode")
    inside = materialize(inside, "search-window")
    areas = reg.postcodes_once()
    busiest = (
        zones.building_postcode_pairs(inside, areas).groupBy("postcode").count().orderBy(F.desc("count"), "postcode").limit(1).first()
    )
    return search.building_search(reg.buildings, reg.localities, areas, box, term, busiest["postcode"] if busiest else -1)


def flagship_search(spark: SparkSession, base: str, limit: int = 50) -> DataFrame:
    """The first page of buildings intersecting the most searched locality."""
    reg = _reg(spark, base)
    term = most_searched_locality(reg)
    matches = search.building_search(reg.buildings, reg.localities, reg.postcodes, None, term, None)
    return search.page(matches, ["id", "locality_id", "postcode"], limit, 0)


def building_search_count(spark: SparkSession, base: str, box=None, locality=None, postcode=None) -> DataFrame:
    return search.matched_count(building_search(spark, base, box, locality, postcode))


def building_search_page(
    spark: SparkSession, base: str, box=None, locality=None, postcode=None, limit=None, offset=None
) -> DataFrame:
    matches = building_search(spark, base, box, locality, postcode)
    return search.page(matches, ["id", "locality_id", "postcode"], limit, offset)


def search_result_pages(spark: SparkSession, base: str, box=None, locality=None, postcode=None, limit=50) -> DataFrame:
    return search.result_pages(building_search_count(spark, base, box, locality, postcode), limit)


def unit_listing_page(spark: SparkSession, base: str, building_id=None, limit=None, offset=None) -> DataFrame:
    units = _reg(spark, base).units
    if building_id is not None:
        units = units.where(F.col("building_id") == F.lit(building_id))
    return search.page(units, ["id"], limit, offset, count_column=None)


def select_localities(spark: SparkSession, base: str, text: str | None = None) -> DataFrame:
    """Localities matching a typed name or id; by default the most searched term."""
    reg = _reg(spark, base)
    text = text if text is not None else (most_searched_locality(reg) or "")
    return search.select_localities(reg.localities, text).select("id", "name", "status", "doc_date")


def buildings_in_box(spark: SparkSession, base: str, box=DEFAULT_BOX) -> DataFrame:
    return search.buildings_in_box(_reg(spark, base).buildings, box).select(
        "id", "status", "build_year", "doc_date", "bbox"
    )


def units_strictly_within(spark: SparkSession, base: str, box=LAYOUT_WINDOW) -> DataFrame:
    units = search.units_strictly_within(_reg(spark, base).units, box)
    return units.select("id", "building_id", "purpose", "floor_area", F.col("geom.x").alias("x"), F.col("geom.y").alias("y"))


def count_units_in_window(spark: SparkSession, base: str, box=LAYOUT_WINDOW) -> DataFrame:
    units = search.units_strictly_within(_reg(spark, base).units_with("geom", "bbox"), box)
    return units.agg(F.count(F.lit(1)).cast("long").alias("unit_count"))


def building_by_id(spark: SparkSession, base: str, building_id: str | None = None) -> DataFrame:
    """A building by exact id; by default the first building requested in the log."""
    reg = _reg(spark, base)
    building_id = building_id if building_id is not None else first_requested_id(reg, "panden")
    found = search.features_by_id(reg.buildings, building_id)
    return found.select("id", "status", "build_year", "doc_date", "geom").distinct()


def unit_by_id(spark: SparkSession, base: str, unit_id: str | None = None) -> DataFrame:
    """A unit by exact id; by default the first unit requested in the log."""
    reg = _reg(spark, base)
    unit_id = unit_id if unit_id is not None else first_requested_id(reg, "verblijfsobjecten")
    found = search.features_by_id(reg.units, unit_id)
    return found.select("id", "status", "purpose", "doc_date", "floor_area", "building_id", "address_id", "geom").distinct()


def units_of_building(spark: SparkSession, base: str, building_id: str | None = None) -> DataFrame:
    """Units of one building, or by default of every building filtered on in the log."""
    reg = _reg(spark, base)
    if building_id is not None:
        units = reg.units.where(F.col("building_id") == F.lit(building_id))
    else:
        ids = reg.requests.select("pandRef").distinct()
        units = search.features_in_ids(reg.units, ids, "building_id")
    return units.select("building_id", "id", "status", "purpose", "floor_area")


def collection_counts(spark: SparkSession, base: str) -> DataFrame:
    """Row counts of the published collections and their sum."""
    reg = _reg(spark, base)
    b = reg.buildings_with().agg(F.count(F.lit(1)).alias("n")).select(F.lit("panden").alias("collection"), "n")
    u = reg.units_with().agg(F.count(F.lit(1)).alias("n")).select(F.lit("verblijfsobjecten").alias("collection"), "n")
    both = b.unionByName(u)
    total = both.agg(F.sum("n").alias("n")).select(F.lit("total").alias("collection"), "n")
    return both.unionByName(total).select("collection", F.col("n").cast("long").alias("row_count"))


# Zones --------------------------------------------------------------------


def building_locality_pairs(spark: SparkSession, base: str) -> DataFrame:
    reg = _reg(spark, base)
    return zones.building_locality_pairs(reg.buildings, reg.localities)


def building_postcode_pairs(spark: SparkSession, base: str) -> DataFrame:
    reg = _reg(spark, base)
    return zones.building_postcode_pairs(reg.buildings, reg.postcodes_once())


def units_in_localities(spark: SparkSession, base: str) -> DataFrame:
    """Every unit row with each locality whose area holds its point."""
    reg = _reg(spark, base)
    return zones.units_in_localities(reg.units_with("id", "purpose", "floor_area", "geom", "bbox"), reg.localities)


def buildings_per_locality(spark: SparkSession, base: str) -> DataFrame:
    reg = _reg(spark, base)
    return zones.buildings_per_locality(zones.building_locality_pairs(reg.buildings, reg.localities), reg.localities)


def units_per_postcode(spark: SparkSession, base: str) -> DataFrame:
    reg = _reg(spark, base)
    return zones.units_per_postcode(reg.units, reg.postcodes_once())


def building_locality_assignment(spark: SparkSession, base: str) -> DataFrame:
    reg = _reg(spark, base)
    return zones.building_locality_assignment(reg.buildings, reg.localities)


def buildings_straddling_localities(spark: SparkSession, base: str) -> DataFrame:
    reg = _reg(spark, base)
    return zones.buildings_straddling_localities(zones.building_locality_pairs(reg.buildings, reg.localities))


def locality_adjacency(spark: SparkSession, base: str) -> DataFrame:
    return zones.locality_adjacency(_reg(spark, base).localities)


def postcode_locality_overlap(spark: SparkSession, base: str) -> DataFrame:
    reg = _reg(spark, base)
    return zones.postcode_locality_overlap(reg.postcodes_once(), reg.localities)


def overlapping_buildings(spark: SparkSession, base: str) -> DataFrame:
    return zones.overlapping_buildings(_reg(spark, base).buildings)


def units_outside_footprint(spark: SparkSession, base: str) -> DataFrame:
    reg = _reg(spark, base)
    return zones.units_outside_footprint(reg.units, reg.buildings)


def nearest_building(spark: SparkSession, base: str) -> DataFrame:
    """Every current unit with the building nearest to its point, and whether that is the one it is registered in."""
    from kavel.operators import nearest

    reg = _reg(spark, base)
    return nearest.nearest_building(reg.units_with("id", "building_id", "geom"), reg.buildings_with("id", "geom", "bbox"))


def building_blocks(spark: SparkSession, base: str) -> DataFrame:
    """Blocks of touching footprints.

    Buildings that share a point are connected first. Footprints are then compared
    only between what is still apart.
    """
    from kavel.operators import graph
    from kavel.session import materialize

    b = materialize(_reg(spark, base).buildings_with("id", "geom", "bbox").where("id IS NOT NULL AND geom IS NOT NULL"), "block-buildings")
    sure = materialize(zones.buildings_sharing_points(b), "block-pairs")
    known = graph.linked_components(sure.select(F.col("building_a").alias("src"), F.col("building_b").alias("dst")))
    placed = b.join(known, b["id"] == known["node"], "left").withColumn("block", F.coalesce("component", "id"))
    return graph.building_blocks(b, sure.unionByName(zones.overlapping_buildings(placed, apart="block")))


# History ------------------------------------------------------------------

# The date the register is reconstructed for when none is given.
DEFAULT_AS_OF = "2020-01-01"


def _versions(reg: Register, object_type: str) -> DataFrame:
    from kavel.operators import history

    table = {"Pand": reg.pand_xml, "Verblijfsobject": reg.vbo_xml, "Woonplaats": reg.woonplaats_xml}[object_type]
    return history.versions(table, object_type)


def _all_versions(reg: Register) -> DataFrame:
    cols = ["record_id", "object_type", "id", "version", "begin", "end_text", "end_date", "active", "registered_at", "status"]
    parts = [_versions(reg, t).select(*cols) for t in ("Pand", "Verblijfsobject", "Woonplaats")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def object_version_summary(spark: SparkSession, base: str) -> DataFrame:
    from kavel.operators import history

    return history.object_version_summary(_all_versions(_reg(spark, base)))


def _merge_versions(spark: SparkSession, base: str, object_type: str, target: str | None) -> DataFrame:
    """Merge the extract's versions into the snapshot table at ``target`` and return it as written."""
    from kavel.operators import history
    from kavel.session import fresh_dir
    from kavel.sources import tables

    target = target or fresh_dir(spark, "snapshot")
    current = tables.read_loaded(spark, target) if tables.latest_generation(spark, target) else None
    merged = history.snapshot(_versions(_reg(spark, base), object_type), object_type, current)
    return tables.replace_table(merged, target).select(*history.snapshot_columns(object_type))


def merge_building_versions(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    return _merge_versions(spark, base, "Pand", target)


def merge_unit_versions(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    return _merge_versions(spark, base, "Verblijfsobject", target)


def merge_locality_versions(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    return _merge_versions(spark, base, "Woonplaats", target)


def building_status_transitions(spark: SparkSession, base: str) -> DataFrame:
    from kavel.operators import history

    return history.status_transitions(_versions(_reg(spark, base), "Pand"))


def changes_per_month(spark: SparkSession, base: str) -> DataFrame:
    from kavel.operators import history

    return history.changes_per_month(_all_versions(_reg(spark, base)))


def buildings_as_of(spark: SparkSession, base: str, date: str = DEFAULT_AS_OF) -> DataFrame:
    from kavel.operators import history

    return history.buildings_as_of(_versions(_reg(spark, base), "Pand"), date)


def register_changes(spark: SparkSession, base: str, earlier: str = DEFAULT_AS_OF, later: str = "2025-12-08") -> DataFrame:
    """Every building, unit and locality that differs between two dates, and in which fields."""
    from kavel.operators.changes import changes

    reg = _reg(spark, base)
    found = changes(reg.pand_xml, ingest.PAND, earlier, later)
    found = found.unionByName(changes(reg.vbo_xml, ingest.UNIT, earlier, later))
    return found.unionByName(changes(reg.woonplaats_xml, ingest.LOCALITY, earlier, later))


# Quality ------------------------------------------------------------------


def extract_file_inventory(spark: SparkSession, base: str) -> DataFrame:
    from kavel.operators import quality

    reg = _reg(spark, base)
    return quality.extract_file_inventory(
        {"Pand": reg.pand_xml, "Verblijfsobject": reg.vbo_xml, "Woonplaats": reg.woonplaats_xml}
    )


def quarantine_bad_records(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Write the quarantine table, replacing an earlier one, and return it as written."""
    from kavel.operators import quality
    from kavel.session import fresh_dir
    from kavel.sources import tables

    reg = _reg(spark, base)
    bad = (
        quality.quarantine_bad_records(reg.pand_xml, "Pand")
        .unionByName(quality.quarantine_bad_records(reg.vbo_xml, "Verblijfsobject"))
        .unionByName(quality.quarantine_bad_records(reg.woonplaats_xml, "Woonplaats"))
    )
    return tables.replace_table(bad, target or fresh_dir(spark, "quarantine"))


def units_without_building(spark: SparkSession, base: str) -> DataFrame:
    from kavel.operators import quality

    reg = _reg(spark, base)
    return quality.units_without_building(reg.units_with("id", "building_id"), reg.buildings_with("id"))


def buildings_without_units(spark: SparkSession, base: str) -> DataFrame:
    from kavel.operators import quality

    reg = _reg(spark, base)
    return quality.buildings_without_units(reg.buildings_with("id", "status"), reg.units_with("building_id"))


def duplicate_current_ids(spark: SparkSession, base: str) -> DataFrame:
    from kavel.operators import quality

    reg = _reg(spark, base)
    return quality.duplicate_current_ids(
        {"Pand": reg.buildings, "Verblijfsobject": reg.units, "Woonplaats": reg.localities}
    )


def shared_main_addresses(spark: SparkSession, base: str) -> DataFrame:
    from kavel.operators import quality

    return quality.shared_main_addresses(_reg(spark, base).units_with("id", "address_id"))


# Profiles -----------------------------------------------------------------


def units_with_building(spark: SparkSession, base: str) -> DataFrame:
    from kavel.operators import profiles

    reg = _reg(spark, base)
    return profiles.units_with_building(
        reg.units_with("id", "building_id", "purpose", "floor_area"), reg.buildings_with("id", "status", "build_year")
    )


def locality_purpose_mix(spark: SparkSession, base: str) -> DataFrame:
    from kavel.operators import profiles

    reg = _reg(spark, base)
    return profiles.locality_purpose_mix(reg.units, reg.localities)


def locality_building_age(spark: SparkSession, base: str) -> DataFrame:
    from kavel.operators import profiles

    reg = _reg(spark, base)
    z = reg.localities.where(F.col("geom").isNotNull()).select(
        F.col("id").alias("locality_id"), F.col("geom").alias("r_geom"), F.col("bbox").alias("r_bbox")
    )
    from kavel.functions import geometry as G
    from kavel.operators import spatial

    left = reg.buildings.where(F.col("geom").isNotNull()).select(F.col("id").alias("building_id"), "build_year", "geom", "bbox")
    pairs = spatial.spatial_join(left, z, lambda: G.areas_intersect("geom", "bbox", "r_geom", "r_bbox"))
    return profiles.locality_building_age(pairs.select("locality_id", "building_id", "build_year"))


def floor_area_by_purpose(spark: SparkSession, base: str) -> DataFrame:
    from kavel.operators import profiles

    return profiles.floor_area_by_purpose(_reg(spark, base).units_with("purpose", "floor_area"))


def locality_name_conflicts(spark: SparkSession, base: str) -> DataFrame:
    from kavel.operators import profiles

    return profiles.locality_name_conflicts(_reg(spark, base).localities)


def units_per_building_profile(spark: SparkSession, base: str) -> DataFrame:
    from kavel.operators import profiles

    reg = _reg(spark, base)
    return profiles.units_per_building_profile(reg.buildings_with("id"), reg.units_with("building_id"))


def footprint_metrics(spark: SparkSession, base: str) -> DataFrame:
    from kavel.operators import profiles

    return profiles.footprint_metrics(_reg(spark, base).buildings_with("id", "geom"))


def unit_density_grid(spark: SparkSession, base: str, cell: float = 1000.0) -> DataFrame:
    from kavel.operators import profiles

    return profiles.unit_density_grid(_reg(spark, base).units_with("purpose", "geom"), cell)


# Request log --------------------------------------------------------------


def request_mix_daily(spark: SparkSession, base: str) -> DataFrame:
    from kavel.operators import requests

    return requests.request_mix_daily(_reg(spark, base).requests)


def approx_distinct_sessions_daily(spark: SparkSession, base: str) -> DataFrame:
    from kavel.operators import requests

    return requests.approx_distinct_sessions_daily(_reg(spark, base).requests)


def late_request_report(spark: SparkSession, base: str) -> DataFrame:
    from kavel.operators import requests

    return requests.late_request_report(_reg(spark, base).requests)


def hot_localities_hourly(spark: SparkSession, base: str) -> DataFrame:
    from kavel.operators import requests

    return requests.hot_localities_hourly(_reg(spark, base).requests)


def approx_top_search_terms(spark: SparkSession, base: str) -> DataFrame:
    from kavel.operators import requests

    return requests.approx_top_search_terms(_reg(spark, base).requests)


def requests_per_minute(spark: SparkSession, base: str) -> DataFrame:
    """Per-minute counts kept by a streaming query over the log, read back when it is done."""
    from kavel.session import fresh_dir
    from kavel.streaming import jobs as S

    root = fresh_dir(spark, "requests-per-minute")
    stream = S.read_landing_stream(spark, base, "api_requests.parquet", schemas.API_REQUESTS)
    S.start_requests_per_minute(stream, f"{root}/table", f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/table/current")


def session_activity(spark: SparkSession, base: str) -> DataFrame:
    from kavel.operators import requests

    return requests.session_activity(_reg(spark, base).requests)


def resolve_requested_ids(spark: SparkSession, base: str) -> DataFrame:
    from kavel.operators import requests

    reg = _reg(spark, base)
    return requests.resolve_requested_ids(reg.requests, reg.buildings_with("id"), reg.units_with("id"))


def replay_unit_listings(spark: SparkSession, base: str) -> DataFrame:
    from kavel.operators import requests

    reg = _reg(spark, base)
    return requests.replay_unit_listings(reg.requests, reg.units_with("building_id"))


def replay_building_searches(spark: SparkSession, base: str) -> DataFrame:
    from kavel.operators import requests

    reg = _reg(spark, base)
    return requests.replay_building_searches(reg.requests, reg.buildings, reg.localities, reg.postcodes)


# Geometry output ----------------------------------------------------------

DEFAULT_TARGET = "EPSG:4326"


def reproject_buildings(spark: SparkSession, base: str, target: str = DEFAULT_TARGET) -> DataFrame:
    from kavel.operators import reproject

    b = _reg(spark, base).buildings.select("id", "geom", "bbox")
    return reproject.reproject_areas(b, target)


def reproject_units(spark: SparkSession, base: str, target: str = DEFAULT_TARGET) -> DataFrame:
    from kavel.functions import crs

    u = _reg(spark, base).units
    p = crs.reproject_point(F.col("geom"), target)
    return u.select("id", p.alias("p")).select("id", F.col("p.x").alias("x"), F.col("p.y").alias("y"))


def drawn_box_windows(spark: SparkSession, base: str) -> DataFrame:
    from kavel.operators import reproject

    return reproject.drawn_box_windows(_reg(spark, base).drawn_boxes)


def drawn_box_building_counts(spark: SparkSession, base: str) -> DataFrame:
    from kavel.operators import reproject

    reg = _reg(spark, base)
    return reproject.drawn_box_building_counts(reproject.drawn_box_windows(reg.drawn_boxes), reg.buildings_with("bbox"))


def building_features_geojson(spark: SparkSession, base: str) -> DataFrame:
    from kavel.operators import geojson

    return geojson.building_features(_reg(spark, base).buildings)


def building_map_tiles(spark: SparkSession, base: str, zoom: int = 12) -> DataFrame:
    """The tiles of the web map, each with all buildings that its part of the map shows."""
    from kavel.operators import tiles

    return tiles.building_tiles(_reg(spark, base).buildings, zoom)


def unit_features_geojson(spark: SparkSession, base: str) -> DataFrame:
    from kavel.operators import geojson

    return geojson.unit_features(_reg(spark, base).units)


def unit_listing_documents(spark: SparkSession, base: str, limit: int = 50) -> DataFrame:
    """The whole unit listing as the service's page documents, in WGS84."""
    from kavel.operators import documents, geojson, reproject

    units = reproject.reproject_points(_reg(spark, base).units, "EPSG:4326")
    query = F.lit("crs=EPSG:4326")
    return documents.page_documents(geojson.unit_features(units), ["id"], "/collections/verblijfsobjecten/items", limit, query)


def building_search_documents(spark: SparkSession, base: str, locality: str | None = None, limit: int = 50) -> DataFrame:
    """Every page of a locality's building search as the service's documents, in WGS84;
    by default the most searched locality."""
    from kavel.operators import documents, geojson, reproject

    reg = _reg(spark, base)
    term = locality or most_searched_locality(reg) or ""
    found = search.building_search(reg.buildings, reg.localities, reg.postcodes, None, term, extra=("geom", "bbox"))
    features = geojson.building_features(reproject.reproject_areas(found, "EPSG:4326"), "locality_id")
    query = F.concat(F.lit("crs=EPSG:4326&woonplaats="), F.url_encode(F.lit(term)))
    return documents.page_documents(features, ["id", "locality_id"], "/collections/panden/items", limit, query)


def answer_item_requests(spark: SparkSession, base: str) -> DataFrame:
    """Every logged request for one building or unit with its Feature in the CRS asked for."""
    from kavel.operators import documents

    reg = _reg(spark, base)
    return documents.answer_item_requests(reg.requests, reg.buildings, reg.units)


def export_buildings_geojson(
    spark: SparkSession,
    base: str,
    box=None,
    locality=None,
    postcode=None,
    default_box=None,
    target: str = "EPSG:28992",
    out: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """A whole building selection as GeoJSON, written as FeatureCollections in one pass.

    ``default_box`` applies when no filter is given. The files go to ``out``,
    or to a fresh folder under the session's work folder.
    """
    from kavel.operators import geojson, reproject
    from kavel.session import fresh_dir
    from kavel.sources.sinks import write_geojson

    reg = _reg(spark, base)
    if box is None and locality is None and postcode is None and default_box is not None:
        box = default_box
    rows = search.building_search(
        reg.buildings, reg.localities, reg.postcodes, box, locality, postcode, extra=("geom", "bbox")
    )
    if target != "EPSG:28992":
        rows = reproject.reproject_areas(rows, target)
    features = geojson.building_features(rows)
    write_geojson(features, out or fresh_dir(spark, "buildings-geojson"), single_file=single_file)
    return features


def export_units_of_building_geojson(
    spark: SparkSession, base: str, building_id: str | None = None, out: str | None = None
) -> DataFrame:
    """All units of one building as one FeatureCollection file; by default the
    building with the most units."""
    from kavel.operators import geojson
    from kavel.session import fresh_dir
    from kavel.sources.sinks import write_geojson

    reg = _reg(spark, base)
    building_id = building_id if building_id is not None else busiest_building(reg)
    features = geojson.unit_features(reg.units.where(F.col("building_id") == F.lit(building_id)))
    write_geojson(features, out or fresh_dir(spark, "units-geojson"), single_file=True)
    return features


def export_units_geoparquet(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Current units as GeoParquet (WKB points, ``geo`` metadata, zstd)."""
    from kavel.functions.wkb import wkb_from_point
    from kavel.session import fresh_dir
    from kavel.sources.sinks import write_geoparquet

    units = _reg(spark, base).units.select(
        "id", "status", "purpose", "floor_area", "building_id", wkb_from_point(F.col("geom")).alias("wkb")
    )
    write_geoparquet(units, out or fresh_dir(spark, "units-geoparquet"))
    return units


# Layout -------------------------------------------------------------------


def cluster_units_layout(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write current units in Hilbert order as zstd Parquet and return what was written."""
    from kavel.operators import layout
    from kavel.session import fresh_dir

    path = out or fresh_dir(spark, "units-clustered")
    layout.write_clustered(_reg(spark, base).units, path)
    return spark.read.parquet(path)


def quadtree_tiles(spark: SparkSession, base: str, capacity: int = 10000) -> DataFrame:
    from kavel.operators import layout

    pts = _reg(spark, base).units_with("geom").where(F.col("geom").isNotNull()).select(F.col("geom.x").alias("x"), F.col("geom.y").alias("y"))
    return layout.quadtree_tiles(pts, capacity)


# Estimates ----------------------------------------------------------------


def approx_build_year_quantiles(spark: SparkSession, base: str) -> DataFrame:
    from kavel.operators import estimates

    reg = _reg(spark, base)
    assignment = zones.building_locality_assignment(reg.buildings, reg.localities)
    return estimates.approx_build_year_quantiles(reg.buildings, assignment)


def approx_floor_area_quantiles(spark: SparkSession, base: str) -> DataFrame:
    from kavel.operators import estimates

    return estimates.approx_floor_area_quantiles(_reg(spark, base).units_with("purpose", "floor_area"))


def sample_buildings_per_locality(spark: SparkSession, base: str, k: int = 100, seed: int = 42) -> DataFrame:
    from kavel.operators import estimates

    reg = _reg(spark, base)
    assignment = zones.building_locality_assignment(reg.buildings, reg.localities)
    return estimates.sample_buildings_per_locality(assignment, k, seed)


def impute_build_year(spark: SparkSession, base: str) -> DataFrame:
    from kavel.operators import estimates

    reg = _reg(spark, base)
    return estimates.impute_build_year(reg.buildings, reg.localities)


def impute_floor_area(spark: SparkSession, base: str) -> DataFrame:
    from kavel.operators import estimates

    reg = _reg(spark, base)
    return estimates.impute_floor_area(reg.units, reg.buildings)


# Publishing and streams ---------------------------------------------------


def publish_register(spark: SparkSession, base: str, target: str | None = None, resume: bool = False) -> DataFrame:
    """Load and write the buildings, units, localities and postcodes tables; ``resume`` goes on with a stopped run."""
    from kavel.plans import publish
    from kavel.session import fresh_dir

    return publish.publish_register(spark, base, target or fresh_dir(spark, "register"), resume)


def publish_new_files(spark: SparkSession, base: str, target: str) -> DataFrame:
    """Add the extract files that came since the last publication to the register under ``target``."""
    from kavel.plans import publish

    return publish.publish_new_files(spark, base, target)


def _stream_ingest(spark: SparkSession, base: str, table: str, object_type: str, parse, schema, name: str) -> DataFrame:
    from kavel.session import fresh_dir
    from kavel.streaming import jobs as S

    root = fresh_dir(spark, name)
    stream = S.read_landing_stream(spark, base, f"{table}.parquet")
    S.start_ingest(stream, parse, object_type, f"{root}/table", f"{root}/quarantine", f"{root}/_checkpoint")
    return S.read_epochs(spark, f"{root}/table", schema)


def stream_ingest_buildings(spark: SparkSession, base: str) -> DataFrame:
    return _stream_ingest(spark, base, "pand_xml", "Pand", ingest.ingest_buildings, schemas.BUILDINGS, "stream-buildings")


def stream_ingest_units(spark: SparkSession, base: str) -> DataFrame:
    return _stream_ingest(spark, base, "vbo_xml", "Verblijfsobject", ingest.ingest_units, schemas.UNITS, "stream-units")


def dedupe_request_log(spark: SparkSession, base: str) -> DataFrame:
    from kavel.session import fresh_dir
    from kavel.streaming import jobs as S

    root = fresh_dir(spark, "dedupe-log")
    stream = S.read_landing_stream(spark, base, "api_requests.parquet", schemas.API_REQUESTS)
    S.start_dedupe(stream, f"{root}/table", f"{root}/_checkpoint")
    return S.read_epochs(spark, f"{root}/table", T_DEDUPED)


def _stream_answers(spark: SparkSession, base: str, start) -> DataFrame:
    """Run a stream of answers over the request log and read them back when it is done."""
    from kavel.session import fresh_dir
    from kavel.streaming import jobs as S

    root = fresh_dir(spark, "replay")
    stream = S.read_landing_stream(spark, base, "api_requests.parquet", schemas.API_REQUESTS)
    start(stream, f"{root}/table", f"{root}/_checkpoint")
    return S.read_epochs(spark, f"{root}/table", T_REPLAY)


def stream_replay_searches(spark: SparkSession, base: str) -> DataFrame:
    from kavel.streaming import jobs as S

    reg = _reg(spark, base)
    return _stream_answers(spark, base, lambda log, *to: S.start_replay(log, reg.buildings, reg.localities, reg.postcodes, *to))


def replay_unit_listings_stream(spark: SparkSession, base: str) -> DataFrame:
    from kavel.streaming import jobs as S

    units = _reg(spark, base).units_with("building_id")
    return _stream_answers(spark, base, lambda log, *to: S.start_listing_replay(log, units, *to))


def _collection_counts_sql() -> str:
    from kavel.operators.ingest import CURRENT_BUILDINGS_SQL, CURRENT_UNITS_SQL

    return f"""
WITH b AS (SELECT count(*) AS n FROM ({CURRENT_BUILDINGS_SQL})), u AS (SELECT count(*) AS n FROM ({CURRENT_UNITS_SQL}))
SELECT 'panden' AS collection, n AS row_count FROM b
UNION ALL SELECT 'verblijfsobjecten', n FROM u
UNION ALL SELECT 'total', (SELECT n FROM b) + (SELECT n FROM u)
"""


# Reference SQL (DuckDB): collection row counts over the landing tables.
COLLECTION_COUNTS_SQL = _collection_counts_sql()


def _publish_sql() -> str:
    from kavel.operators.ingest import INGEST_BUILDINGS_SQL, INGEST_LOCALITIES_SQL, INGEST_UNITS_SQL

    return f"""
SELECT 'buildings' AS "table", (SELECT count(*) FROM ({INGEST_BUILDINGS_SQL})) AS rows_written
UNION ALL SELECT 'units', (SELECT count(*) FROM ({INGEST_UNITS_SQL}))
UNION ALL SELECT 'localities', (SELECT count(*) FROM ({INGEST_LOCALITIES_SQL}))
UNION ALL SELECT 'postcodes', (SELECT count(*) FROM postcode_areas)
"""


def _lookup_sqls() -> dict[str, str]:
    from kavel.operators.ingest import INGEST_BUILDINGS_SQL, INGEST_UNITS_SQL

    def first(prefix: str) -> str:
        return (
            f"(SELECT regexp_extract(path, '([^/]*)$', 1) FROM api_requests WHERE starts_with(path, '{prefix}') "
            "ORDER BY request_id LIMIT 1)"
        )

    return {
        "building": f"""SELECT DISTINCT id, status, build_year, doc_date, geom FROM ({INGEST_BUILDINGS_SQL})
WHERE id = {first('/collections/panden/items/')}""",
        "unit": f"""SELECT DISTINCT id, status, purpose, doc_date, floor_area, building_id, address_id, geom FROM ({INGEST_UNITS_SQL})
WHERE id = {first('/collections/verblijfsobjecten/items/')}""",
    }


# Reference SQL (DuckDB): rows written per published table.
PUBLISH_REGISTER_SQL = _publish_sql()
# Reference SQL (DuckDB): the first building and unit requested in the log, looked up.
BUILDING_BY_ID_SQL = _lookup_sqls()["building"]
UNIT_BY_ID_SQL = _lookup_sqls()["unit"]
