"""Structured Streaming jobs: the rollup, line ingest, document loading, the archive, live edit volume."""
