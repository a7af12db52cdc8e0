"""Closing the gaps of an event table from the feed.

The table is the one that ``start_counted_ingest`` keeps: a folder for each micro-batch, which appears
in one step.  A repair adds a folder of its own, numbered below zero, so the ingest goes on from its
checkpoint as if nothing had happened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismolake.operators.revisions import first_listings, listed_revisions, missing_revisions
from seismolake.schemas import EVENT_COLUMNS, EVENT_TABLE
from seismolake.sources.versions import write_once


def repair_table(features: DataFrame, table: str, work_dir: str) -> DataFrame:
    """Append every revision in flattened ``features`` that ``table`` never received; returns the new rows.

    The rows appear in one step.  A repair that was stopped before has appended nothing, and one that
    is repeated afterwards finds nothing missing.  Only one repair of a table may run at a time.
    ``work_dir`` is a new folder for what is read more than once.
    """
    spark = features.sparkSession
    features.write.parquet(f"{work_dir}/features")
    features = spark.read.schema(features.schema).parquet(f"{work_dir}/features")
    listed_revisions(features).write.parquet(f"{work_dir}/listed")
    events = spark.read.parquet(table)
    missing_revisions(spark.read.parquet(f"{work_dir}/listed"), events).write.parquet(f"{work_dir}/missing")
    missing = spark.read.parquet(f"{work_dir}/missing")
    if missing.isEmpty():
        return spark.createDataFrame([], EVENT_TABLE)
    number = min(events.agg(F.min("batch")).first()[0] or 0, 0) - 1
    write_once(first_listings(features, missing), f"{table}/batch={number}")
    return spark.read.schema(EVENT_TABLE).parquet(f"{table}/batch={number}").select(*EVENT_COLUMNS)
