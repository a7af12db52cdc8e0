"""The whole dashboard kept current while rows are appended to the event table.

A refresh reads only the new rows.  Their map points go to a folder of their own.  Their counts and
newest events are merged with those of the refresh before and stored as a new version, which appears
in one step and names all points up to it.  So readers always find three panels of one moment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seismolake.functions.metrics import round_metric, zero_if_null
from seismolake.operators.analytics import (
    RECENT_LIMIT,
    filter_located,
    filter_magnitude,
    map_points,
    newest_order,
    recent_events,
)
from seismolake.plans.dashboard import Dashboard, panel_frame
from seismolake.schemas import EVENT_TABLE
from seismolake.sources.versions import is_written, newest_version, write_once
from seismolake.streaming.triggers import DEFAULT_REFRESH_SECONDS, trigger

_RECENT = ["time", "id", "updated", "mag", "place", "depth_km", "latitude", "longitude"]
_STATE = "total long, largest double, summed double, flags long, " + ", ".join(
    f"{name} {EVENT_TABLE[name].dataType.simpleString()}" for name in _RECENT)


def refresh_batch(rows: DataFrame, batch_id: int, out_dir: str, min_mag: float = 0.0) -> None:
    """Add one micro-batch of event rows to the dashboard under ``out_dir``.

    A version holds one row of sums and, beside it, the newest located events.  A batch that is
    repeated after a failure finds what it stored and adds nothing.
    """
    spark, version = rows.sparkSession, f"{out_dir}/versions/version={batch_id}"
    if is_written(spark, version):
        return
    write_once(map_points(rows, min_mag), f"{out_dir}/points/batch={batch_id}")
    before = newest_version(spark, f"{out_dir}/versions")
    known = (spark.createDataFrame([], _STATE) if before is None else
             spark.read.schema(_STATE).parquet(f"{out_dir}/versions/version={before}"))
    strong = filter_magnitude(rows, min_mag)
    sums = strong.agg(F.count("mag").alias("total"), F.max("mag").alias("largest"), F.sum("mag").alias("summed"),
                      F.sum("tsunami").alias("flags"))
    sums = sums.unionByName(known.where("total is not null").select(*sums.columns)).agg(
        F.sum("total").alias("total"), F.max("largest").alias("largest"), F.sum("summed").alias("summed"),
        F.sum("flags").alias("flags"))
    newest = (filter_located(strong).select(*_RECENT).unionByName(known.where("total is null").select(*_RECENT))
              .orderBy(*newest_order()).limit(RECENT_LIMIT))
    write_once(sums.unionByName(newest, allowMissingColumns=True).coalesce(1), version)


def start_live_dashboard(events: DataFrame, out_dir: str, min_mag: float = 0.0,
                         seconds: float | None = DEFAULT_REFRESH_SECONDS, until_caught_up: bool = False) -> StreamingQuery:
    """Refresh the dashboard under ``out_dir`` from a stream of event rows, every ``seconds`` or on demand."""
    return (events.writeStream.option("checkpointLocation", f"{out_dir}/checkpoint")
            .foreachBatch(lambda batch, batch_id: refresh_batch(batch, batch_id, out_dir, min_mag))
            .trigger(**trigger(seconds, until_caught_up)).start())


def current_dashboard(spark: SparkSession, out_dir: str) -> DataFrame:
    """All panels of the newest refresh, in the shape of ``panel_frame``."""
    version = newest_version(spark, f"{out_dir}/versions")
    if version is None:
        state, points = spark.createDataFrame([(0,)], "total long"), spark.createDataFrame([], "lat double, lon double")
        state = state.unionByName(spark.createDataFrame([], _STATE), allowMissingColumns=True)
    else:
        state = spark.read.schema(_STATE).parquet(f"{out_dir}/versions/version={version}")
        points = (spark.read.schema("lat double, lon double, batch long").parquet(f"{out_dir}/points")
                  .where(F.col("batch") <= version).select("lat", "lon"))
    metrics = state.where("total is not null").select(
        "total", round_metric(F.col("largest"), 1).alias("max_mag"),
        round_metric(F.try_divide("summed", "total"), 2).alias("avg_mag"), zero_if_null(F.col("flags")).alias("tsunami_flags"))
    recent = recent_events(state.where("total is null"), float("-inf"))
    return panel_frame(Dashboard(metrics=metrics, points=points, recent=recent))
