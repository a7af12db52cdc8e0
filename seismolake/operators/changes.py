"""Change detection: keep an observation when its version differs from that of the same
key's previous observation, and the per-poll reports built on it.

The test is null-safe inequality with the previous version, with "no previous" counting
as null.  So versions A, B, A give three rows, a repeat gives none, and a first
observation whose version is null gives none.

Skew.  A hot key can hold a large share of all observations, so a plain
``lag`` over ``Window.partitionBy(key)`` would sort that whole key in one task.  Instead
each key's history is cut into chunks by a column that never decreases along the order
(equal-count buckets of poll identifiers or of message times, more of them as the input
grows).  ``lag`` runs per ``(key, chunk)``; the
first row of each chunk takes the last version of the key's previous chunk, found from a
per-``(key, chunk)`` aggregate that is combined map-side and has at most one row per chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Chunks never fall below this count, so that a hot key is split even in a small input.
MIN_CHUNKS = 64


def chunk_count(rows: int, rows_per_chunk: int, minimum: int = MIN_CHUNKS) -> int:
    """How many chunks to cut ``rows`` ordered rows into: one per ``rows_per_chunk``, at least ``minimum``."""
    return max(minimum, -(-rows // rows_per_chunk))


def chunk_bounds(df: DataFrame, column: str, chunks: int) -> list[float]:
    """Boundaries that cut the range of numeric ``column`` into about ``chunks`` equal-count buckets.

    Computed with ``approxQuantile``, one distributed pass over one column that returns at
    most ``chunks - 1`` numbers to the Spark driver.
    """
    if chunks <= 1:
        return []
    probs = [i / chunks for i in range(1, chunks)]
    found = df.approxQuantile(column, probs, 1.0 / (4 * chunks))
    return sorted({float(b) for b in found if b is not None and b == b})


def with_chunk(df: DataFrame, column: str, bounds: Sequence[float], out: str = "chunk") -> DataFrame:
    """Add ``out``: the number of ``bounds`` at or below ``column``, never decreasing with it.

    Spark's ``Bucketizer`` places each row by binary search over the bounds inside
    generated code, however many bounds there are.  A null value goes to chunk 0.
    """
    if not bounds:
        return df.withColumn(out, F.lit(0))
    value, bucket = f"_{out}_value", f"_{out}_bucket"
    splits = [float("-inf"), *sorted(set(bounds)), float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol=value, outputCol=bucket, handleInvalid="keep")
    placed = bucketizer.transform(df.withColumn(value, F.col(column).cast("double")))
    return (placed.withColumn(out, F.coalesce(F.col(bucket).cast("int"), F.lit(0)))
            .drop(value, bucket))


def with_previous(df: DataFrame, key: str, value: str, order: Sequence[str],
                  chunk: str, prev: str = "prev", position: Column | None = None) -> DataFrame:
    """Add ``prev``: ``value`` of the same key's previous row in ``order``, null for the first.

    ``chunk`` must never decrease along ``order`` within a key.  ``position`` is one number that
    rises with ``order``, where there is one: the last values are then found by hashing, without
    a sort of all rows.
    """
    order_cols = [F.col(c) for c in order]
    w = Window.partitionBy(key, chunk).orderBy(*order_cols)
    ranked = (df.withColumn("_rn", F.row_number().over(w))
              .withColumn("_prev", F.lag(value).over(w)))
    # one row per (key, chunk), combined map-side before its shuffle
    last = (F.max_by(value, position) if position is not None else
            F.max_by(F.struct(F.col(value).alias("v")), F.struct(*order_cols))["v"])
    lasts = df.groupBy(key, chunk).agg(last.alias("_last"))
    before = (lasts.withColumn("_before", F.lag("_last").over(Window.partitionBy(key).orderBy(chunk)))
              .select(key, chunk, "_before"))
    joined = ranked.join(before, on=[key, chunk], how="left")
    return (joined.withColumn(prev, F.when(F.col("_rn") == 1, F.col("_before"))
                              .otherwise(F.col("_prev")))
            .drop("_rn", "_prev", "_before"))


def detect_changes(observations: DataFrame, key: str = "id", version: str = "version",
                   order: Sequence[str] = ("poll_id", "pos"), chunk: str = "chunk",
                   position: Column | None = None) -> DataFrame:
    """Rows whose ``version`` is distinct, null-safe, from the key's previous row's."""
    with_prev = with_previous(observations, key, version, order, chunk, prev="_pv", position=position)
    return with_prev.where(~F.col(version).eqNullSafe(F.col("_pv"))).drop("_pv")


def changes_per_poll(polls: DataFrame, changes: DataFrame) -> DataFrame:
    """``(poll_id, n_changes)`` for every poll, 0 for polls that emitted nothing."""
    counts = changes.groupBy("poll_id").agg(F.count("*").alias("n"))
    return (polls.select("poll_id").join(counts, "poll_id", "left")
            .select("poll_id", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_changes")))


def running_total(per_poll: DataFrame, value: str, out: str, chunk: str = "chunk") -> DataFrame:
    """Running sum of ``value`` in poll order, computed in two levels.

    A global ``Window.orderBy`` would move every poll to one task.  Here each chunk sums
    its polls, a window over the few chunk totals gives each chunk's offset, and the
    running sum inside a chunk is a window partitioned by chunk.
    """
    totals = per_poll.groupBy(chunk).agg(F.sum(value).alias("_t"))
    offsets = totals.select(
        chunk,
        F.coalesce(F.sum("_t").over(Window.orderBy(chunk).rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(chunk).orderBy("poll_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (per_poll.join(F.broadcast(offsets), chunk, "left")
            .select("poll_id", (F.col("_offset") + F.sum(value).over(inside)).cast("long").alias(out)))


def tracked_ids(polls: DataFrame, changes: DataFrame, chunk: str = "chunk") -> DataFrame:
    """``(poll_id, n_tracked)``: distinct ids emitted at or before each poll.

    Each id is counted once, at the first poll that emitted it (a map-side combined
    ``min``), and the per-poll counts are summed in poll order.
    """
    first = changes.groupBy("id").agg(F.min("poll_id").alias("poll_id"))
    new_ids = first.groupBy("poll_id").agg(F.count("*").alias("n_new"))
    per_poll = (polls.select("poll_id", chunk).join(new_ids, "poll_id", "left")
                .select("poll_id", chunk, F.coalesce(F.col("n_new"), F.lit(0)).alias("n_new")))
    return running_total(per_poll, "n_new", "n_tracked", chunk)


def version_regressions(changes: DataFrame, key: str = "id", version: str = "version",
                        order: Sequence[str] = ("poll_id", "pos"), chunk: str = "chunk") -> DataFrame:
    """Changes whose version is lower than the key's previous change's version."""
    with_prev = with_previous(changes, key, version, order, chunk, prev="previous_version")
    return with_prev.where(F.col(version) < F.col("previous_version"))
