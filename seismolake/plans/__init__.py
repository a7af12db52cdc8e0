"""Composed jobs: capture, publish, ingest, register and the dashboard, each a Spark job."""
