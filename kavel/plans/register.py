"""The register's tables over one folder of landing tables.

``Register(spark, base)`` gives lazily built DataFrames for the ingested
tables (buildings, units, localities, postcode areas) and the raw logs. Each
property is a plan, not data: nothing is read until an action runs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from kavel.operators import ingest
from kavel.operators.postcodes import load_postcode_areas
from kavel.sources.landing import read_table


class Register:
    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    @property
    def pand_xml(self) -> DataFrame:
        return self.table("pand_xml")

    @property
    def vbo_xml(self) -> DataFrame:
        return self.table("vbo_xml")

    @property
    def woonplaats_xml(self) -> DataFrame:
        return self.table("woonplaats_xml")

    @property
    def requests(self) -> DataFrame:
        return self.table("api_requests")

    @property
    def drawn_boxes(self) -> DataFrame:
        return self.table("drawn_boxes")

    @cached_property
    def buildings(self) -> DataFrame:
        return ingest.ingest_buildings(self.pand_xml)

    @cached_property
    def units(self) -> DataFrame:
        return ingest.ingest_units(self.vbo_xml)

    def buildings_with(self, *columns: str) -> DataFrame:
        """Buildings with only these columns; nothing else is parsed, and no column at all is enough to count."""
        return ingest.ingest_buildings(self.pand_xml, columns=columns)

    def units_with(self, *columns: str) -> DataFrame:
        """Units with only these columns, as :meth:`buildings_with`."""
        return ingest.ingest_units(self.vbo_xml, columns=columns)

    @cached_property
    def localities(self) -> DataFrame:
        return ingest.ingest_localities(self.woonplaats_xml)

    @cached_property
    def postcodes(self) -> DataFrame:
        """Decoded postcode areas (a lazy plan; decoding runs in Python on Arrow batches)."""
        return load_postcode_areas(self.table("postcode_areas"))

    def postcodes_once(self) -> DataFrame:
        """The decoded postcode areas written once to the work folder.

        The areas are a bounded outside table; jobs that read them several
        times (a probe and both sides of a spatial join) decode them once.
        """
        from kavel.session import materialize

        if not hasattr(self, "_postcodes_once"):
            self._postcodes_once = materialize(self.postcodes, "postcodes")
        return self._postcodes_once
