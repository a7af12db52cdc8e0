"""Change capture over a stream of snapshots, one batch capture per micro-batch.

Each micro-batch runs the same change detection as a batch job, so a hot event is split over many
tasks and all work stays in Spark's own operators.  What a batch needs from earlier ones is the last
version of each id, kept as a table with one folder per micro-batch.  Most folders hold only the ids
that their batch saw; every ``FULL_EVERY``-th holds all ids, so a batch reads a bounded number of
folders.

Every folder is named by its micro-batch and overwritten when Spark repeats that batch after a
failure, so each change is stored once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seismolake.plans.capture import capture
from seismolake.schemas import CAPTURE_COLUMNS, EVENT_TABLE
from seismolake.session import run_dir
from seismolake.streaming.triggers import DEFAULT_INGEST_SECONDS, trigger

# Micro-batches between two folders that hold the last version of every id.
FULL_EVERY = 50

_VERSIONS = "id string, version long, poll_id long, pos int"
_FLAT_TYPES = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in EVENT_TABLE.fields
                        if f.name in CAPTURE_COLUMNS)
_CHANGES = f"poll_id long, pos int, {_FLAT_TYPES}"
_TOTALS = ["first_poll_id", "last_poll_id", "n_snapshots", "n_rejected", "n_features", "n_changes"]


def _latest(versions: DataFrame) -> DataFrame:
    """One row per id: its version at the greatest ``(poll_id, pos)``."""
    newest = F.max_by(F.struct("version", "poll_id", "pos"), F.struct("poll_id", "pos"))
    return versions.groupBy("id").agg(newest.alias("_newest")).select("id", "_newest.*")


def known_versions(spark: SparkSession, out_dir: str, batch_id: int) -> DataFrame:
    """The last version of every id seen before micro-batch ``batch_id``."""
    if batch_id == 0:
        return spark.createDataFrame([], _VERSIONS)
    full = (batch_id - 1) // FULL_EVERY * FULL_EVERY
    folders = [f"{out_dir}/versions/batch={b}" for b in range(full, batch_id)]
    return _latest(spark.read.schema(_VERSIONS).parquet(*folders))


def capture_batch(snapshots: DataFrame, batch_id: int, out_dir: str) -> None:
    """Capture one micro-batch of ``(poll_id, body)`` snapshots into the tables under ``out_dir``.

    Its totals are counted while its tables are written, and stored last.
    """
    spark = snapshots.sparkSession
    seen, emitted = Observation("seen"), Observation("emitted")
    known = known_versions(spark, out_dir, batch_id)
    result = capture(snapshots, work_dir=run_dir(spark, "capture-batch"), known=known, seen=seen)
    oldest = result.observations.agg(F.min("poll_id")).first()[0]
    newest = known.agg(F.max("poll_id")).first()[0]
    if oldest is not None and newest is not None and oldest < newest:
        raise ValueError(f"poll {oldest} arrived after poll {newest}: snapshots must arrive in poll order")
    (result.records.observe(emitted, F.count("*").alias("n_changes"))
     .write.mode("overwrite").parquet(f"{out_dir}/changes/batch={batch_id}"))
    result.rejects.write.mode("overwrite").parquet(f"{out_dir}/rejects/batch={batch_id}")
    versions = result.observations.select("id", "version", "poll_id", "pos")
    if batch_id % FULL_EVERY == 0:
        versions = versions.unionByName(known)
    _latest(versions).write.mode("overwrite").parquet(f"{out_dir}/versions/batch={batch_id}")
    totals = {**seen.get, **emitted.get}
    if totals["n_snapshots"]:
        (spark.createDataFrame([tuple(totals[name] for name in _TOTALS)], ", ".join(f"{name} long" for name in _TOTALS))
         .coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/totals/batch={batch_id}"))


def start_capture(snapshots: DataFrame, out_dir: str, seconds: float | None = DEFAULT_INGEST_SECONDS,
                  until_caught_up: bool = False) -> StreamingQuery:
    """Capture changes of a stream of ``(poll_id, body)`` snapshots into tables under ``out_dir``.

    Snapshots must arrive in poll order across micro-batches; inside one batch any order is fine.
    A batch with polls older than those of an earlier batch stops the query with an error.  A
    restart with the same ``out_dir`` goes on from its checkpoint.
    """
    return (snapshots.writeStream
            .option("checkpointLocation", f"{out_dir}/checkpoint")
            .foreachBatch(lambda batch, batch_id: capture_batch(batch, batch_id, out_dir))
            .trigger(**trigger(seconds, until_caught_up)).start())


def batch_changes(spark: SparkSession, out_dir: str, batch_id: int) -> DataFrame:
    """The changes that one micro-batch has stored under ``out_dir``."""
    return spark.read.schema(_CHANGES).parquet(f"{out_dir}/changes/batch={batch_id}")


def batch_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """What each micro-batch that held snapshots read, rejected, saw and emitted."""
    fields = ", ".join(f"{name} long" for name in ["batch", *_TOTALS])
    return spark.read.schema(fields).parquet(f"{out_dir}/totals").select(F.col("batch").alias("batch_id"), *_TOTALS)


def captured_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    """All changes that ``start_capture`` has stored under ``out_dir``."""
    return spark.read.schema(_CHANGES).parquet(f"{out_dir}/changes").select(*CAPTURE_COLUMNS)


def captured_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """All snapshots that ``start_capture`` could not read, text unchanged."""
    return spark.read.schema("poll_id long, body string").parquet(f"{out_dir}/rejects").select("poll_id", "body")
