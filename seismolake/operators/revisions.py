"""Revisions of events: their history, those that never arrived, and how long they took.

A revision is a distinct pair of ``id`` and ``updated``; rows without either are skipped.  Resends
are merged before anything is shuffled on the id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seismolake.functions.times import event_time, ingest_time
from seismolake.operators.changes import chunk_bounds, chunk_count, with_chunk
from seismolake.schemas import EVENT_COLUMNS

HISTORY_COLUMNS = ["time", "mag", "place", "tsunami", "longitude", "latitude", "depth_km"]
ROWS_PER_CHUNK = 1_000_000
# Groups that revisions fall into by hash, to leave out most rows of a table before a join.
SLOTS = 1 << 20
SHARES = {"median_ms": 50, "p95_ms": 95}      # percent of a day's delays at or below the value


def _revised(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("id").isNotNull() & F.col("updated").isNotNull())


def revision_history(events: DataFrame) -> DataFrame:
    """Every revision with its number and the time until which it was the latest.

    At any moment at most one row of an id has ``updated`` at or before it and ``valid_until`` null
    or after it.  Other columns are the greatest non-null values among the revision's rows.

    An event with very many revisions is numbered in ranges of ``updated``, each by its own task;
    every range then adds the number of revisions before it and looks up the start of the next.
    """
    rows = _revised(events)
    bounds = chunk_bounds(rows, "updated", chunk_count(rows.count(), ROWS_PER_CHUNK))
    merged = with_chunk(rows.groupBy("id", "updated").agg(
        F.min("ingest_time").alias("first_ingest"), *[F.max(c).alias(c) for c in HISTORY_COLUMNS]), "updated", bounds)
    along = Window.partitionBy("id").orderBy("chunk")
    ranges = (merged.groupBy("id", "chunk").agg(F.count("*").alias("_n"), F.min("updated").alias("_first"))
              .select("id", "chunk", F.lead("_first").over(along).alias("_next"), F.coalesce(
                  F.sum("_n").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before")))
    inside = Window.partitionBy("id", "chunk").orderBy("updated")
    numbered = (merged.withColumn("_row", F.row_number().over(inside))
                .withColumn("_then", F.lead("updated").over(inside)).join(ranges, ["id", "chunk"]))
    return numbered.select("id", "updated", (F.col("_before") + F.col("_row")).cast("int").alias("revision"),
                           F.coalesce("_then", "_next").alias("valid_until"), "first_ingest", *HISTORY_COLUMNS)


def listed_revisions(features: DataFrame) -> DataFrame:
    """Each revision in flattened features: the first and last poll that list it, and how many do."""
    once = _revised(features).select("id", "updated", "poll_id").distinct()
    return once.groupBy("id", "updated").agg(F.min("poll_id").alias("first_poll_id"), F.max("poll_id").alias("last_poll_id"),
                                             F.count("*").alias("n_polls"))


def missing_revisions(listed: DataFrame, events: DataFrame) -> DataFrame:
    """The ``listed`` revisions for which ``events`` has no row.

    The event table is by far the larger side.  Its rows whose hash slot no listed revision has are
    left out first, by a broadcast of at most ``SLOTS`` numbers, so that few are shuffled.
    ``listed`` is read twice and should be stored.
    """
    slot = F.pmod(F.xxhash64("id", "updated"), F.lit(SLOTS)).cast("int").alias("slot")
    wanted = F.broadcast(listed.select(slot).distinct())
    received = _revised(events).select("id", "updated", slot).join(wanted, "slot", "left_semi")
    return listed.join(received.select("id", "updated"), ["id", "updated"], "left_anti")


def first_listings(features: DataFrame, missing: DataFrame) -> DataFrame:
    """Event-table rows for the ``missing`` revisions, as flattened ``features`` first listed them.

    A poll can list a revision twice; the first counts.
    """
    wanted = missing.select("id", "updated", F.col("first_poll_id").alias("poll_id"))
    listed = Window.partitionBy("id", "updated").orderBy("pos")
    return (features.join(wanted, ["id", "updated", "poll_id"]).withColumn("_nth", F.row_number().over(listed)).where("_nth = 1")
            .withColumn("event_time", event_time(F.col("time"))).withColumn("ingest_time", ingest_time()).select(*EVENT_COLUMNS))


def delay_counts(events: DataFrame) -> DataFrame:
    """``day``, ``delay`` and ``n``: how many revisions arrived on a UTC day with each delay in milliseconds.

    A revision arrives at the earliest ``ingest_time`` of its rows.
    """
    first = _revised(events).groupBy("id", "updated").agg(F.min("ingest_time").alias("_arrived"))
    return (first.select(F.to_date("_arrived").alias("day"), (F.unix_millis("_arrived") - F.col("updated")).alias("delay"))
            .groupBy("day", "delay").agg(F.count("*").alias("n")))


def arrival_delays(counts: DataFrame) -> DataFrame:
    """Per day of ``delay_counts``, the revisions and their median, 95th percentile and greatest delay.

    Percentiles are delays that occur.  Equal delays are counted, added up over ranges of delays and
    then inside each range, so no task sorts a whole day.  ``counts`` is read several times and
    should be stored.
    """
    counts = with_chunk(counts, "delay", chunk_bounds(counts, "delay", chunk_count(counts.count(), ROWS_PER_CHUNK)))
    day = Window.partitionBy("day")
    before = day.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.groupBy("day", "chunk").agg(F.sum("n").alias("_n")).select(
        "day", "chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"), F.sum("_n").over(day).alias("_total"))
    inside = Window.partitionBy("day", "chunk").orderBy("delay").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    upto = counts.join(ranges, ["day", "chunk"]).withColumn("_upto", F.col("_before") + F.sum("n").over(inside))
    reached = [F.min(F.when(100 * F.col("_upto") >= share * F.col("_total"), F.col("delay"))).alias(name)
               for name, share in SHARES.items()]
    return upto.groupBy("day").agg(F.sum("n").alias("n_revisions"), *reached, F.max("delay").alias("max_ms"))
