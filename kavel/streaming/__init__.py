"""Structured Streaming jobs: continuous ingest and request-log processing."""
