"""The dashboard's questions over the event table.

The table is a log of revisions: every revision and every resend is a row, and the
metrics count rows, not earthquakes.  ``latest_revisions`` is the one view that collapses
them, for users who want to count events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seismolake.functions.metrics import qualifies, round_metric, zero_if_null
from seismolake.functions.times import when_utc
from seismolake.schemas import EVENT_COLUMNS
from seismolake.session import shared_dir

DETAIL_COLUMNS = ["id", "place", "mag", "depth_km", "latitude", "longitude", "when_utc"]
RECENT_COLUMNS = ["when_utc", "place", "mag", "depth_km"]
METRIC_COLUMNS = ["total", "max_mag", "avg_mag", "tsunami_flags"]
# The thresholds the dashboard offers: 0 to 8 in steps of 0.5.
DASHBOARD_THRESHOLDS = [i / 2 for i in range(17)]
RECENT_LIMIT = 25


def filter_magnitude(events: DataFrame, min_mag: float = 0.0) -> DataFrame:
    """Rows whose magnitude is a number at or above ``min_mag``; NaN and null never pass."""
    return events.where(qualifies(F.col("mag"), min_mag))


def filter_located(events: DataFrame) -> DataFrame:
    """Rows with both coordinates; no range check."""
    return events.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def with_when_utc(events: DataFrame) -> DataFrame:
    return events.select("time", when_utc(F.col("time")).alias("when_utc"))


def _details(events: DataFrame, min_mag: float, extra: Sequence[str] = ()) -> DataFrame:
    located = filter_located(filter_magnitude(events, min_mag))
    return located.select(*extra, *[c for c in DETAIL_COLUMNS if c != "when_utc"],
                          when_utc(F.col("time")).alias("when_utc"))


def event_details(events: DataFrame, min_mag: float = 0.0) -> DataFrame:
    """Located rows at or above ``min_mag`` with the detail columns."""
    return _details(events, min_mag)


def map_points(events: DataFrame, min_mag: float = 0.0) -> DataFrame:
    """``(lat, lon)`` of every detail row; duplicates kept, no order."""
    return (filter_located(filter_magnitude(events, min_mag))
            .select(F.col("latitude").alias("lat"), F.col("longitude").alias("lon")))


def has_matches(events: DataFrame, min_mag: float = 0.0) -> DataFrame:
    """One row, ``matches``: whether any detail row exists.  Stops at the first match."""
    found = filter_located(filter_magnitude(events, min_mag)).select(F.lit(1).alias("one")).limit(1)
    return found.agg((F.count("*") > 0).alias("matches"))


def newest_order() -> list[Column]:
    return [F.col("time").desc_nulls_last(), F.col("id").asc_nulls_last(),
            F.col("updated").desc_nulls_last(), F.col("mag").desc_nulls_last(),
            F.col("place").asc_nulls_last(), F.col("depth_km").asc_nulls_last(),
            F.col("latitude").asc_nulls_last(), F.col("longitude").asc_nulls_last()]


def newest_first(events: DataFrame, min_mag: float = 0.0) -> DataFrame:
    """Every detail row with its ``rank`` from the most recent occurrence to the oldest.

    Ranks come from a range-partitioned sort that spreads over the cluster, numbered
    without a single-task window (see ``global_rank``).
    """
    details = _details(events, min_mag, extra=["time", "updated"])
    return global_rank(details, newest_order(), "rank").select("rank", *DETAIL_COLUMNS)


def global_rank(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Number the rows of ``df`` 1, 2, ... in ``order`` without a single-task window.

    A global sort range-partitions the rows over the cluster.  Each row is tagged with its
    part and its index within the part (its ``monotonically_increasing_id`` less the part
    shifted left by 33 bits), and the tagged rows are checkpointed into the shared folder:
    range bounds come from sampling and may differ between two evaluations, so the counts
    per part and the ranks must read the same materialised tags.  The rows before each part
    come from a table with one row per part, which is broadcast.
    """
    shared_dir(df.sparkSession)
    ordered = df.orderBy(*order)
    part = F.spark_partition_id()
    tagged = (ordered.withColumn("_part", part)
              .withColumn("_row", F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33))
              .checkpoint(eager=True))
    counts = tagged.groupBy("_part").agg(F.count("*").alias("_n"))
    bases = counts.select("_part", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_base"))
    return (tagged.join(F.broadcast(bases), "_part")
            .withColumn(name, (F.col("_base") + F.col("_row") + 1).cast("int"))
            .drop("_part", "_row", "_base"))


def recent_events(events: DataFrame, min_mag: float = 0.0, k: int = RECENT_LIMIT) -> DataFrame:
    """The first ``k`` rows of ``newest_first``: a top-k, planned as TakeOrderedAndProject."""
    details = _details(events, min_mag, extra=["time", "updated"])
    top = details.orderBy(*newest_order()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*newest_order())))
    return ranked.select(F.col("rank").cast("int"), *RECENT_COLUMNS)


def _metric_aggs(mag: Column, tsunami: Column) -> list[Column]:
    return [F.count(mag).alias("total"), F.max(mag).alias("_max"),
            F.avg(mag).alias("_avg"), F.sum(tsunami).alias("_flags")]


def _finish_metrics(agg: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return agg.select(
        *keys,
        zero_if_null(F.col("total")).alias("total"),
        round_metric(F.col("_max"), 1).alias("max_mag"),
        round_metric(F.col("_avg"), 2).alias("avg_mag"),
        zero_if_null(F.col("_flags")).alias("tsunami_flags"),
    )


def headline_metrics(events: DataFrame, min_mag: float = 0.0) -> DataFrame:
    """``(total, max_mag, avg_mag, tsunami_flags)`` in one pass; always one row."""
    rows = filter_magnitude(events, min_mag)
    return _finish_metrics(rows.agg(*_metric_aggs(F.col("mag"), F.col("tsunami"))))


def event_count(events: DataFrame, min_mag: float = 0.0) -> DataFrame:
    return headline_metrics(events, min_mag).select("total")


def max_magnitude(events: DataFrame, min_mag: float = 0.0) -> DataFrame:
    return headline_metrics(events, min_mag).select("max_mag")


def avg_magnitude(events: DataFrame, min_mag: float = 0.0) -> DataFrame:
    return headline_metrics(events, min_mag).select("avg_mag")


def tsunami_flags(events: DataFrame, min_mag: float = 0.0) -> DataFrame:
    return headline_metrics(events, min_mag).select("tsunami_flags")


def whole_number_metrics(events: DataFrame, min_mag: float = 0.0) -> DataFrame:
    return headline_metrics(events, min_mag).select("total", "tsunami_flags")


def rounded_magnitudes(events: DataFrame) -> DataFrame:
    return events.select("mag", round_metric(F.col("mag"), 1).alias("mag_1"),
                         round_metric(F.col("mag"), 2).alias("mag_2"))


def threshold_sweep(events: DataFrame,
                    thresholds: Sequence[float] = DASHBOARD_THRESHOLDS) -> DataFrame:
    """Headline metrics at every threshold in one scan.

    Each row is aggregated once into conditional sums per threshold (a fixed, small number
    of aggregate slots), so the table is read and shuffled once, not once per threshold.
    """
    mag, flag = F.col("mag"), F.col("tsunami")
    aggs = []
    for i, t in enumerate(thresholds):
        ok = qualifies(mag, t)
        aggs += [F.count(F.when(ok, mag)).alias(f"n{i}"), F.max(F.when(ok, mag)).alias(f"x{i}"),
                 F.avg(F.when(ok, mag)).alias(f"a{i}"), F.sum(F.when(ok, flag)).alias(f"f{i}")]
    wide = events.where(qualifies(mag, min(thresholds))).agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(float(t)).alias("min_mag"), F.col(f"n{i}").alias("total"),
                 F.col(f"x{i}").alias("_max"), F.col(f"a{i}").alias("_avg"),
                 F.col(f"f{i}").alias("_flags"))
        for i, t in enumerate(thresholds)]))
    return _finish_metrics(wide.select(rows.alias("r")).select("r.*"), keys=["min_mag"])


def latest_revisions(events: DataFrame) -> DataFrame:
    """One row per id: its latest revision.

    Latest rows have the greatest ``updated``, then the latest ``ingest_time``; each other
    column is the greatest non-null value among them.  Struct ordering does this in one
    ``max``: ``(updated, ingest_time, value)`` sorts nulls lowest and NaN above every
    number, so its maximum holds the greatest value of the latest rows, null only when all
    of them are null.  One ``groupBy(id)`` with map-side partial aggregation, so a hot id
    costs one partial aggregate per map task rather than a sort of all its rows.
    """
    cols = ["time", "mag", "place", "tsunami", "longitude", "latitude", "depth_km"]
    rows = events.where(F.col("id").isNotNull())
    rank = [F.col("updated"), F.col("ingest_time")]
    aggs = [F.count("*").alias("n_rows"), F.max("updated").alias("updated")]
    aggs += [F.max(F.struct(*rank, F.col(c).alias("v"))).alias(f"_{c}") for c in cols]
    return rows.groupBy("id").agg(*aggs).select(
        "id", "n_rows", "updated", *[F.col(f"_{c}.v").alias(c) for c in cols])


def latest_headline_metrics(events: DataFrame, min_mag: float = 0.0) -> DataFrame:
    """Headline metrics over ``latest_revisions``: counts earthquakes, not revisions."""
    return headline_metrics(latest_revisions(events), min_mag)


def revisions_per_event(events: DataFrame) -> DataFrame:
    """Per id: rows, distinct non-null revisions, and resent rows (rows minus distinct rows).

    Distinct rows are counted by a first ``groupBy`` on all columns but ``ingest_time``
    (NaN equals NaN and null equals null in grouping), then a ``groupBy(id)``; both combine
    map-side, so a hot id with many resends is reduced before it is shuffled.
    """
    cols = [c for c in EVENT_COLUMNS if c != "ingest_time"]
    rows = events.where(F.col("id").isNotNull())
    distinct_rows = rows.groupBy(*cols).agg(F.count("*").alias("_copies"))
    return distinct_rows.groupBy("id").agg(
        F.sum("_copies").cast("long").alias("n_rows"),
        F.count_distinct("updated").alias("n_versions"),
        (F.sum("_copies") - F.count("*")).cast("long").alias("n_resent"),
    )
