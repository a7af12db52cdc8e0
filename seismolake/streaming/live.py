"""Headline metrics kept current while rows are appended to the event table.

A streaming aggregate with one group: each micro-batch folds its new rows into the four
partial aggregates held in state, so a refresh costs the new rows only.  Each refresh is a version
of its own that appears in one step, so readers always find a whole row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seismolake.functions.metrics import qualifies, round_metric, zero_if_null
from seismolake.sources.versions import newest_version, write_once
from seismolake.streaming.triggers import DEFAULT_REFRESH_SECONDS, trigger


def running_metrics(events: DataFrame, min_mag: float = 0.0) -> DataFrame:
    """The headline aggregate over a stream of event rows (complete output mode)."""
    rows = events.where(qualifies(F.col("mag"), min_mag))
    agg = rows.agg(F.count("mag").alias("total"), F.max("mag").alias("_max"),
                   F.avg("mag").alias("_avg"), F.sum("tsunami").alias("_flags"))
    return agg.select(zero_if_null(F.col("total")).alias("total"),
                      round_metric(F.col("_max"), 1).alias("max_mag"),
                      round_metric(F.col("_avg"), 2).alias("avg_mag"),
                      zero_if_null(F.col("_flags")).alias("tsunami_flags"))


def start_live_metrics(events: DataFrame, result_path: str, checkpoint: str,
                       min_mag: float = 0.0, seconds: float | None = DEFAULT_REFRESH_SECONDS,
                       until_caught_up: bool = False) -> StreamingQuery:
    """Keep ``result_path`` holding the current metrics, every ``seconds`` or on demand; see ``current_metrics``."""
    metrics = running_metrics(events, min_mag)

    def write_result(batch: DataFrame, batch_id: int) -> None:
        write_once(batch.coalesce(1), f"{result_path}/version={batch_id}")

    return (metrics.writeStream.outputMode("complete")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(write_result)
            .trigger(**trigger(seconds, until_caught_up)).start())


def current_metrics(spark: SparkSession, result_path: str) -> DataFrame:
    """The newest metrics row under ``result_path``."""
    return spark.read.parquet(f"{result_path}/version={newest_version(spark, result_path)}")
