"""Approximate statistics, reproducible samples and imputation of missing values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kavel.operators import zones
from kavel.session import materialize

# Rank accuracy of the quantile sketches: relative rank error about 1/ACCURACY.
ACCURACY = 10_000


def approx_build_year_quantiles(buildings: DataFrame, assignment: DataFrame) -> DataFrame:
    """Quartiles of construction year per locality, one year per distinct building.

    The building row used is the one the locality assignment chose (latest
    doc_date, then smallest envelope xmin); NULL years are ignored.
    """
    pick = F.struct(F.col("doc_date").isNotNull(), F.col("doc_date"), -F.col("bbox.xmin"))
    years = (
        buildings.where(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("building_id"))
        .agg(F.max_by("build_year", pick).alias("build_year"))
    )
    per = assignment.where(F.col("locality_id").isNotNull()).join(years, "building_id").where(F.col("build_year").isNotNull())
    q = F.percentile_approx("build_year", [0.25, 0.5, 0.75], ACCURACY)
    agg = per.groupBy("locality_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(
        "locality_id",
        "n",
        F.col("q")[0].cast("int").alias("q25"),
        F.col("q")[1].cast("int").alias("q50"),
        F.col("q")[2].cast("int").alias("q75"),
    )


def approx_floor_area_quantiles(units: DataFrame) -> DataFrame:
    """Median and 90th percentile of floor area per purpose (NULL purpose is a group)."""
    q = F.percentile_approx("floor_area", [0.5, 0.9], ACCURACY)
    agg = units.where(F.col("floor_area").isNotNull()).groupBy("purpose").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("purpose", "n", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))


def sample_per_group(df: DataFrame, group: str, item: str, k: int, seed: int, salts: int = 64) -> DataFrame:
    """A uniform sample of ``min(k, n)`` distinct items per group, reproducible by seed.

    Every item gets a seeded hash as its random key and each group keeps its
    ``k`` smallest keys. To keep a huge group from landing in one task, items
    are first spread over ``salts`` sub-groups that each keep their own ``k``
    smallest; the final pick per group then sees at most ``salts * k`` rows.
    """
    items = df.where(F.col(group).isNotNull() & F.col(item).isNotNull()).select(group, item).distinct()
    keyed = items.withColumn("_key", F.xxhash64(F.col(item), F.lit(seed))).withColumn(
        "_salt", F.pmod(F.xxhash64(F.col(item), F.lit(seed + 1)), F.lit(salts))
    )
    local = Window.partitionBy(group, "_salt").orderBy("_key", item)
    pre = keyed.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k)
    final = Window.partitionBy(group).orderBy("_key", item)
    return pre.withColumn("_r", F.row_number().over(final)).where(F.col("_r") <= k).select(group, item)


def sample_buildings_per_locality(assignment: DataFrame, k: int = 100, seed: int = 42) -> DataFrame:
    return sample_per_group(assignment, "locality_id", "building_id", k, seed).select("locality_id", "building_id")


# Imputation -----------------------------------------------------------------

PLACEHOLDER_YEARS = (1005,)
# Floor areas outside this range are taken as implausible.
PLAUSIBLE_AREA = (5, 50_000)
NEIGHBOURHOOD_CELL = 500.0


def _median(column: str) -> F.Column:
    return F.percentile_approx(column, 0.5, ACCURACY)


def impute_build_year(buildings: DataFrame, localities: DataFrame, assignment: DataFrame | None = None) -> DataFrame:
    """Estimate missing, placeholder or unreadable construction years.

    One row per distinct building id (row as chosen by the locality
    assignment). A known year is kept. Otherwise the estimate is the median
    year of known buildings in the same 500 m neighbourhood cell, else in the
    same locality, else over the whole register; ``method`` names the source.
    """
    if assignment is None:
        assignment = zones.building_locality_assignment(buildings, localities)
    pick = F.struct(F.col("doc_date").isNotNull(), F.col("doc_date"), -F.col("bbox.xmin"))
    chosen = (
        buildings.where(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("building_id"))
        .agg(F.max_by(F.struct("build_year", "bbox"), pick).alias("_r"))
        .select("building_id", F.col("_r.build_year").alias("year"), F.col("_r.bbox").alias("bbox"))
    )
    b = chosen.join(assignment, "building_id", "left").withColumn(
        "cell",
        F.when(
            F.col("bbox").isNotNull(),
            F.concat_ws(
                ":",
                F.floor((F.col("bbox.xmin") + F.col("bbox.xmax")) / 2 / NEIGHBOURHOOD_CELL),
                F.floor((F.col("bbox.ymin") + F.col("bbox.ymax")) / 2 / NEIGHBOURHOOD_CELL),
            ),
        ),
    )
    known = F.col("year").isNotNull() & ~F.col("year").isin(*PLACEHOLDER_YEARS)
    kb = b.where(known)
    by_cell = kb.groupBy("cell").agg(_median("year").alias("cell_year"))
    by_loc = kb.where(F.col("locality_id").isNotNull()).groupBy("locality_id").agg(_median("year").alias("loc_year"))
    overall = kb.agg(_median("year")).scalar()
    out = b.join(by_cell, "cell", "left").join(by_loc, "locality_id", "left")
    estimate = F.coalesce("cell_year", "loc_year", overall)
    method = (
        F.when(known, "observed")
        .when(F.col("cell_year").isNotNull(), "neighbourhood_median")
        .when(F.col("loc_year").isNotNull(), "locality_median")
        .otherwise("register_median")
    )
    return out.select(
        "building_id",
        F.col("year").alias("recorded_year"),
        F.when(known, F.col("year")).otherwise(estimate).cast("int").alias("build_year"),
        (~known).alias("imputed"),
        method.alias("method"),
    )


def impute_floor_area(units: DataFrame, buildings: DataFrame) -> DataFrame:
    """Estimate missing or implausible unit floor areas.

    One row per unit row. A plausible area is kept. Otherwise the estimate is
    the median area of plausible units with the same purpose in the same
    building, else with the same purpose in the same 500 m cell, else the
    building's footprint area shared over its units, else the purpose's
    median over the whole register.
    """
    from kavel.functions import geometry as G

    lo, hi = PLAUSIBLE_AREA
    # four summaries and the result read the units, which are parsed once
    units = materialize(units.select("id", "building_id", "purpose", "floor_area", "geom"), "floor-area-units")
    u = units.withColumn(
        "cell",
        F.when(
            F.col("geom").isNotNull(),
            F.concat_ws(":", F.floor(F.col("geom.x") / NEIGHBOURHOOD_CELL), F.floor(F.col("geom.y") / NEIGHBOURHOOD_CELL)),
        ),
    )
    plausible = F.col("floor_area").between(lo, hi)
    ok = u.where(plausible)
    by_building = ok.groupBy("building_id", "purpose").agg(_median("floor_area").alias("b_med"))
    by_cell = ok.groupBy("cell", "purpose").agg(_median("floor_area").alias("c_med"))
    by_purpose = ok.groupBy("purpose").agg(_median("floor_area").alias("p_med"))
    fp = (
        buildings.where(F.col("geom").isNotNull() & F.col("id").isNotNull())
        .groupBy(F.col("id").alias("building_id"))
        .agg(F.max(G.ring_area("get(get(geom, 0), 0)")).alias("fp_area"))
    )
    per_building = u.where(F.col("building_id").isNotNull()).groupBy("building_id").agg(F.count(F.lit(1)).alias("n_units"))
    share = fp.join(per_building, "building_id").select(
        "building_id", (F.col("fp_area") / F.col("n_units")).alias("share")
    )
    out = (
        u.join(by_building, ["building_id", "purpose"], "left")
        .join(by_cell, ["cell", "purpose"], "left")
        .join(share, "building_id", "left")
        .join(by_purpose, "purpose", "left")
    )
    estimate = F.coalesce("b_med", "c_med", F.round("share"), "p_med")
    method = (
        F.when(plausible, "observed")
        .when(F.col("b_med").isNotNull(), "building_purpose_median")
        .when(F.col("c_med").isNotNull(), "neighbourhood_purpose_median")
        .when(F.col("share").isNotNull(), "footprint_share")
        .when(F.col("p_med").isNotNull(), "purpose_median")
        .otherwise("none")
    )
    return out.select(
        F.col("id").alias("unit_id"),
        "building_id",
        "purpose",
        F.col("floor_area").alias("recorded_area"),
        F.when(plausible, F.col("floor_area")).otherwise(estimate).cast("int").alias("floor_area"),
        (~F.coalesce(plausible, F.lit(False))).alias("imputed"),
        method.alias("method"),
    )
