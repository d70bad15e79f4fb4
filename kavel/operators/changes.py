"""What differs in the register between two dates.

Each object is compared by the version that was in force on either date. Versions are
read with the fields of the ingest tables, ended ones too. Outlines and points are
carried as digests, and everything is reduced by maxima that Spark combines before the
shuffle, so an object with a long history costs one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kavel.functions import xml as X
from kavel.operators import ingest
from kavel.operators.ingest import Fields

_FIELDS = {ingest.PAND: ingest.building_fields, ingest.UNIT: ingest.unit_fields, ingest.LOCALITY: ingest.locality_fields}


def _versions(records: DataFrame, tag: str) -> DataFrame:
    """``id, version, begin, open, end_date, fields`` with one record for each version of an object.

    Of several records of a version, the one registered last counts, then the one with
    the highest number.
    """
    f = Fields()
    fields = _FIELDS[tag](f)
    history = {"version": f.version, "begin": f.begin, "open": X.is_open_sql("xml"), "end_date": f.end_date, "registered_at": f.registered_at}
    parsed = ingest.records_of(records, tag, current_only=False).select(
        "record_id", F.inline(F.array(F.struct(*[F.expr(sql).alias(name) for name, sql in {**fields, **history}.items()])))
    )
    compared = [c for c in fields if c not in ("id", "_shape")]
    shape = F.sha2(F.to_json(F.struct("_shape.geom")), 256)
    chosen = F.struct("begin", "open", "end_date", F.struct(*compared, F.when(F.col("_shape.geom").isNotNull(), shape).alias("geom")).alias("fields"))
    return (
        parsed.where("id IS NOT NULL AND version IS NOT NULL AND begin IS NOT NULL")
        .select("id", "version", "registered_at", "record_id", chosen.alias("chosen"))
        .groupBy("id", "version")
        .agg(F.max_by("chosen", F.struct("registered_at", "record_id")).alias("chosen"))
        .select("id", "version", "chosen.*")
    )


def _in_force(date: str) -> Column:
    day = F.to_date(F.lit(date))
    return (F.col("begin") <= day) & (F.col("open") | F.coalesce(F.col("end_date") > day, F.lit(False)))


def changes(records: DataFrame, tag: str, earlier: str, later: str) -> DataFrame:
    """``object_type, id, change, changed_fields`` of the objects that differ between two dates.

    An object is 'added', 'removed' or 'changed'. A date of end that can't be read
    counts as an end before either date.
    """
    state = F.struct("version", "fields")
    both = (
        _versions(records, tag)
        .groupBy("id")
        .agg(F.max(F.when(_in_force(earlier), state)).alias("old"), F.max(F.when(_in_force(later), state)).alias("new"))
    )
    names = sorted(both.schema["old"].dataType["fields"].dataType.names)
    differing = F.array_compact(F.array(*[F.when(~F.col(f"old.fields.{n}").eqNullSafe(F.col(f"new.fields.{n}")), F.lit(n)) for n in names]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    found = both.where("old IS NOT NULL OR new IS NOT NULL").select("id", change.alias("change"), differing.alias("differing"))
    kept = F.when(F.col("change") == "changed", F.col("differing")).otherwise(F.array().cast("array<string>"))
    return found.where("change != 'changed' OR size(differing) > 0").select(
        F.lit(ingest.OBJECT_TYPES[tag]).alias("object_type"), "id", "change", kept.alias("changed_fields")
    )
