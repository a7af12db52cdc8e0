"""Structured Streaming jobs: stateful change capture, ingest into the event table,
restart-safe appends and continuously updated metrics."""
