"""Folders that appear in one step, complete or not at all.

A job that repeats a micro-batch after a failure must not store it twice, and readers must never
meet half a result.  Both hold if a result is written beside its place and moved there as the last
step.  That needs a file system with an atomic rename of folders, such as HDFS or a shared disk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def located(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it takes it."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def is_written(spark: SparkSession, path: str) -> bool:
    files, where = located(spark, path)
    return files.exists(where)


def write_once(rows: DataFrame, path: str) -> bool:
    """Store ``rows`` as Parquet at ``path``, which appears in one step; False if it was there already.

    An attempt that failed leaves its files under ``_unfinished``, which readers of the parent
    folder do not see.
    """
    spark = rows.sparkSession
    if is_written(spark, path):
        return False
    folder, _, name = path.rstrip("/").rpartition("/")
    staged = f"{folder}/_unfinished/{name}-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(staged)
    files, where = located(spark, path)
    if not files.rename(located(spark, staged)[1], where):
        raise OSError(f"could not move {staged} to {path}")
    return True


def newest_version(spark: SparkSession, folder: str) -> int | None:
    """The greatest N of the folders ``version=N`` in ``folder``."""
    if not is_written(spark, folder):
        return None
    files, where = located(spark, folder)
    names = [status.getPath().getName() for status in files.listStatus(where)]
    return max((int(name.removeprefix("version=")) for name in names if name.startswith("version=")), default=None)
