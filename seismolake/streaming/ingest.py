"""Topic to event table: decode each message and append it, one row per message.

The job is stateless: a single stage of projections per micro-batch, no shuffle.  The
Parquet sink records each committed batch in its ``_spark_metadata`` log, and the
checkpoint records each planned batch's offsets, so a restart replays at most the batch
that was in flight and the sink ignores its half-written files.  Readers must go through
the sink's log (a plain ``spark.read.parquet`` of the folder does) and nothing else may
write to the folder.
"""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seismolake.operators.messages import event_rows
from seismolake.schemas import FLAT_COLUMNS
from seismolake.sources.topic import Topic, subscribe_topic
from seismolake.sources.versions import is_written, write_once
from seismolake.streaming.triggers import trigger

_STOPPED = "the ingest was stopped here"
_TOTALS = "ingest_time timestamp, n_messages long, n_decoded long, n_null long"


def checkpoint_for(table_path: str) -> str:
    """The checkpoint kept beside a table folder: one checkpoint per table."""
    return table_path.rstrip("/") + "_checkpoint"


def append_stream(rows: DataFrame, table_path: str, checkpoint: str | None = None,
                  seconds: float | None = 30, until_caught_up: bool = False,
                  name: str | None = None, fmt: str = "parquet") -> StreamingQuery:
    """Append a stream of rows to the table at ``table_path``, restart-safe.

    ``fmt`` is ``parquet`` (the file sink and its commit log) or a table format whose
    connector is on the class path, such as ``delta``.
    """
    writer = (rows.writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint or checkpoint_for(table_path))
              .trigger(**trigger(seconds, until_caught_up)))
    if name:
        writer = writer.queryName(name)
    return writer.start(table_path)


def start_ingest(spark: SparkSession, topic: Topic, table_path: str,
                 seconds: float | None = 30, until_caught_up: bool = False,
                 max_per_trigger: int | None = None, clock: Column | None = None, fmt: str = "parquet",
                 checkpoint: str | None = None) -> StreamingQuery:
    """Start the ingest job: subscribe from the earliest offset, decode, append.

    ``fmt`` and ``checkpoint`` are those of ``append_stream``.
    """
    rows = event_rows(subscribe_topic(spark, topic, max_per_trigger), clock)
    return append_stream(rows, table_path, checkpoint, seconds=seconds, until_caught_up=until_caught_up, fmt=fmt)


def stop_ingest_at(spark: SparkSession, topic: Topic, table_path: str, partition: int, offset: int) -> None:
    """Run the ingest until it meets the message at ``partition`` and ``offset``, and break off there.

    The micro-batch that holds the message fails after some of its rows may have been written.  This
    rehearses a crash: the next start must take the batch again and store every row once.
    """
    here = (F.col("partition") == partition) & (F.col("offset") == offset)
    messages = subscribe_topic(spark, topic).withColumn(
        "value", F.when(here, F.raise_error(F.lit(_STOPPED)).cast("binary")).otherwise(F.col("value")))
    try:
        run_until_caught_up(append_stream(event_rows(messages), table_path, until_caught_up=True))
    except StreamingQueryException as stopped:
        if _STOPPED not in str(stopped):
            raise


def store_counted(rows: DataFrame, batch_id: int, out_dir: str) -> None:
    """Append one micro-batch of event rows to the table under ``out_dir``, and store its totals.

    Totals are counted while the rows are written.  If an earlier attempt wrote the rows but not the
    totals, the batch's messages are counted again; the table is not read.
    """
    spark, seen = rows.sparkSession, Observation("ingested")
    found = F.coalesce(*[F.col(name).cast("string") for name in FLAT_COLUMNS]).isNotNull()
    counted = rows.observe(seen, F.max("ingest_time").alias("ingest_time"), F.count("*").alias("n_messages"),
                           F.count(F.when(found, 1)).alias("n_decoded"))
    totals = f"{out_dir}/totals/batch={batch_id}"
    if not write_once(counted, f"{out_dir}/events/batch={batch_id}"):
        if is_written(spark, totals):
            return
        counted.write.format("noop").mode("overwrite").save()
    n = seen.get
    if n["n_messages"]:
        write_once(spark.createDataFrame(
            [(n["ingest_time"], n["n_messages"], n["n_decoded"], n["n_messages"] - n["n_decoded"])], _TOTALS), totals)


def start_counted_ingest(spark: SparkSession, topic: Topic, out_dir: str, seconds: float | None = 30,
                         until_caught_up: bool = False, max_per_trigger: int | None = None) -> StreamingQuery:
    """The ingest with a health report: rows go to ``<out_dir>/events``, each batch's totals to ``<out_dir>/totals``."""
    rows = event_rows(subscribe_topic(spark, topic, max_per_trigger))
    return (rows.writeStream.option("checkpointLocation", f"{out_dir}/checkpoint")
            .foreachBatch(lambda batch, batch_id: store_counted(batch, batch_id, out_dir))
            .trigger(**trigger(seconds, until_caught_up)).start())


def ingest_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """What each micro-batch that held messages read, decoded and left all-null."""
    return spark.read.schema(f"{_TOTALS}, batch long").parquet(f"{out_dir}/totals").select(
        F.col("batch").alias("batch_id"), "ingest_time", "n_messages", "n_decoded", "n_null")


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, raising its error if it failed."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
