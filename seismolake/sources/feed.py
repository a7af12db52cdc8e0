"""Feed snapshots: one row per polled document, with its poll identifier and whole text.

Snapshots arrive either as a table ``(poll_id, body)`` or as a folder of landed documents,
one file per poll named by its zero-padded poll identifier (``000000000042.json``).  A
document is read whole by one task, which suits feed documents of a few hundred KB; the
folder form reads as a batch or as a stream with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismolake.functions.codec import decode_utf8
from seismolake.sources.versions import located

# The poll identifier is the first run of digits in the file name.
POLL_ID_PATTERN = r"(\d+)"


def snapshots_from_table(table: DataFrame) -> DataFrame:
    """Project a snapshot table to the two columns capture works on."""
    return table.select(F.col("poll_id").cast("bigint").alias("poll_id"),
                        F.col("body").cast("string").alias("body"))


def spread_documents(snapshots: DataFrame, key: str = "poll_id") -> DataFrame:
    """Spread a batch of documents over every core when it arrives in fewer partitions.

    A Parquet row group is never split, and one may hold many documents of a few hundred
    KB, so a small folder can land in one task and parse on one core.  When the batch has
    fewer partitions than the default parallelism it is hash-partitioned on ``key`` into
    that many; the shuffle then moves at most one row group per core.  A batch that is
    already spread is returned unchanged, so a large input never pays this shuffle.
    """
    if snapshots.isStreaming:
        return snapshots
    target = snapshots.sparkSession.sparkContext.defaultParallelism
    if snapshots.rdd.getNumPartitions() >= target:
        return snapshots
    return snapshots.repartition(target, key)


def _poll_id_from_name(name: F.Column) -> F.Column:
    return F.regexp_extract(name, POLL_ID_PATTERN, 1).cast("bigint")


def read_landed_documents(spark: SparkSession, folder: str, stream: bool = False,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of landed documents as ``(poll_id, body)``, one row per file.

    Files are read as bytes, so each document is kept exactly as landed; bytes that are no UTF-8
    become U+FFFD.  Spark's readers pass over empty files: the batch form adds a row for each from
    the folder's listing, and the stream form leaves them out.  In stream form files are taken in
    modification order, so writers must land polls in poll order.
    """
    files = spark.read.format("binaryFile")
    if stream:
        reader = spark.readStream.schema(files.load(folder).schema).format("binaryFile")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        raw = reader.load(folder)
    else:
        system, where = located(spark, folder)
        empty = [(f.getPath().getName(), b"") for f in system.listStatus(where) if f.isFile() and not f.getLen()]
        raw = files.load(folder).select("path", "content")
        raw = raw.union(spark.createDataFrame(empty, "path string, content binary")) if empty else raw
    return raw.select(_poll_id_from_name(F.element_at(F.split("path", "/"), -1)).alias("poll_id"),
                      decode_utf8(F.col("content")).alias("body"))
