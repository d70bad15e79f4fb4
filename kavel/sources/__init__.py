"""Readers and writers: landing tables, raw XML extracts, GeoParquet."""
