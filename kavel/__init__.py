"""kavel: building and address register analytics on Apache Spark.

The package turns raw register extracts (XML records of buildings, units and
localities, postcode areas as GeoParquet, and the map service's request log)
into typed feature tables, and answers the register's questions over them as
DataFrame jobs: box, locality and postcode search, spatial joins, paging,
history, quality audits, reprojection and GeoJSON/GeoParquet export.

Modules:

- ``kavel.functions``: column expressions (XML fields, geometry, projections).
- ``kavel.sources``: readers and writers for landing tables and GeoParquet.
- ``kavel.operators``: DataFrame-to-DataFrame operators.
- ``kavel.plans``: jobs that wire operators to a folder of landing tables.
- ``kavel.streaming``: Structured Streaming versions of ingest and log jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
