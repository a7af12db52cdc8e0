"""Ready-to-run jobs over a folder of tables, one function per question.

Each function takes a session and the folder that holds ``feed_snapshots``,
``feed_messages`` and ``quake_events`` (``<folder>/<name>.parquet``) and returns a lazy
DataFrame.  Jobs that must write (tables, topics, checkpoints) write under a fresh run
folder inside the shared folder named by ``spark.checkpoint.dir`` and return what they
read back.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismolake.operators import analytics as A
from seismolake.operators import changes as C
from seismolake.operators import features as FE
from seismolake.operators import messages as M
from seismolake.operators import revisions as R
from seismolake.operators.aftershocks import aftershocks
from seismolake.operators.sequences import earthquake_sequences
from seismolake.plans.capture import capture, write_capture
from seismolake.plans.dashboard import refresh_frame
from seismolake.plans.publish import publish, round_trip
from seismolake.plans.repair import repair_table
from seismolake.schemas import CAPTURE_COLUMNS, EVENT_COLUMNS, MESSAGE, TOPIC_COLUMNS
from seismolake.session import configure, run_dir
from seismolake.sources import catalog
from seismolake.sources.feed import snapshots_from_table
from seismolake.sources.object_store import store_run_dir
from seismolake.sources.tables import read_table, stream_table, table_path
from seismolake.sources.topic import Topic, replay_topic, subscribe_topic
from seismolake.sources.versions import write_once
from seismolake.streaming.alerts import strong_event_alerts
from seismolake.streaming.capture import batch_totals, captured_changes, start_capture
from seismolake.streaming.dashboard import current_dashboard, start_live_dashboard
from seismolake.streaming.ingest import (
    append_stream,
    ingest_totals,
    run_until_caught_up,
    start_counted_ingest,
    start_ingest,
    stop_ingest_at,
)
from seismolake.streaming.live import current_metrics, start_live_metrics
from seismolake.streaming.publish import start_publishing

NAMESPACE = "quake_lake"


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, "quake_events")


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return snapshots_from_table(read_table(spark, data_dir, "feed_snapshots"))


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return replay_topic(spark, _topic(data_dir))


def _stored(rows: DataFrame, job: str) -> DataFrame:
    """``rows`` written to a new run folder and read back, for plans that read them more than once."""
    path = f"{run_dir(rows.sparkSession, job)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _topic(data_dir: str) -> Topic:
    return Topic(fmt="parquet", path=table_path(data_dir, "feed_messages"), name="quakes")


# ---- event table analytics -------------------------------------------------------------

def filter_magnitude_job(spark, data_dir, min_mag: float = 0.0):
    return A.filter_magnitude(_events(spark, data_dir), min_mag)


def filter_located_job(spark, data_dir):
    return A.filter_located(_events(spark, data_dir))


def event_details_job(spark, data_dir, min_mag: float = 0.0):
    return A.event_details(_events(spark, data_dir), min_mag)


def map_points_job(spark, data_dir, min_mag: float = 0.0):
    return A.map_points(_events(spark, data_dir), min_mag)


def has_matches_job(spark, data_dir, min_mag: float = 0.0):
    return A.has_matches(_events(spark, data_dir), min_mag)


def newest_first_job(spark, data_dir, min_mag: float = 0.0):
    return A.newest_first(_events(spark, data_dir), min_mag)


def recent_events_job(spark, data_dir, min_mag: float = 0.0, k: int = A.RECENT_LIMIT):
    return A.recent_events(_events(spark, data_dir), min_mag, k)


def when_utc_job(spark, data_dir):
    return A.with_when_utc(_events(spark, data_dir))


def event_count_job(spark, data_dir, min_mag: float = 0.0):
    return A.event_count(_events(spark, data_dir), min_mag)


def max_magnitude_job(spark, data_dir, min_mag: float = 0.0):
    return A.max_magnitude(_events(spark, data_dir), min_mag)


def avg_magnitude_job(spark, data_dir, min_mag: float = 0.0):
    return A.avg_magnitude(_events(spark, data_dir), min_mag)


def tsunami_flags_job(spark, data_dir, min_mag: float = 0.0):
    return A.tsunami_flags(_events(spark, data_dir), min_mag)


def headline_metrics_job(spark, data_dir, min_mag: float = 0.0):
    return A.headline_metrics(_events(spark, data_dir), min_mag)


def round_metric_job(spark, data_dir):
    return A.rounded_magnitudes(_events(spark, data_dir))


def zero_if_null_job(spark, data_dir, min_mag: float = 0.0):
    return A.whole_number_metrics(_events(spark, data_dir), min_mag)


def threshold_sweep_job(spark, data_dir):
    return A.threshold_sweep(_events(spark, data_dir))


def latest_revisions_job(spark, data_dir):
    return A.latest_revisions(_events(spark, data_dir))


def latest_headline_metrics_job(spark, data_dir, min_mag: float = 0.0):
    return A.latest_headline_metrics(_events(spark, data_dir), min_mag)


def revisions_per_event_job(spark, data_dir):
    return A.revisions_per_event(_events(spark, data_dir))


def table_row_count_job(spark, data_dir):
    return catalog.count_rows(_events(spark, data_dir))


def revision_history_job(spark, data_dir):
    """Every revision of every event with the time until which it was the latest."""
    return R.revision_history(_events(spark, data_dir))


def arrival_delays_job(spark, data_dir):
    """Per day, how long revisions took to reach the event table."""
    counts = R.delay_counts(_events(spark, data_dir))
    return R.arrival_delays(_stored(counts, "arrival-delays"))


def aftershocks_job(spark, data_dir, main_min: float = 5.0, days: float = 30, radius_km: float = 100):
    """Every event with the strongest main shock that it followed nearby."""
    latest = _stored(A.latest_revisions(_events(spark, data_dir)), "aftershocks")
    return aftershocks(latest, main_min, days, radius_km)


def earthquake_sequences_job(spark, data_dir, min_mag: float = 1.0, radius_km: float = 50, days: float = 3):
    """Every event with the sequence of earthquakes that it belongs to, and that sequence's main shock."""
    return earthquake_sequences(A.latest_revisions(_events(spark, data_dir)), lambda rows: _stored(rows, "sequences"),
                                min_mag, radius_km, days)


def dashboard_refresh_job(spark, data_dir, min_mag: float = 0.0):
    return refresh_frame(_events(spark, data_dir), min_mag)


# ---- feed snapshots and capture ---------------------------------------------------------

def feed_scan_job(spark, data_dir):
    return _snapshots(spark, data_dir)


def skip_bad_snapshots_job(spark, data_dir):
    return FE.rejected_snapshots(FE.classify_snapshots(_snapshots(spark, data_dir)))


def explode_features_job(spark, data_dir):
    return FE.explode_features(FE.classify_snapshots(_snapshots(spark, data_dir)))


def _flat(spark, data_dir):
    return FE.flatten_features(FE.explode_features(FE.classify_snapshots(_snapshots(spark, data_dir))))


def flatten_features_job(spark, data_dir):
    return _flat(spark, data_dir).drop("version")


def unpack_coordinates_job(spark, data_dir):
    return _flat(spark, data_dir).select("poll_id", "pos", "longitude", "latitude", "depth_km")


def version_token_job(spark, data_dir):
    return _flat(spark, data_dir).select("poll_id", "pos", "id", "version")


def drop_missing_id_job(spark, data_dir):
    return FE.drop_missing_id(_flat(spark, data_dir)).select("poll_id", "pos", "id")


def repeat_listings_job(spark, data_dir):
    return FE.repeat_listings(FE.drop_missing_id(_flat(spark, data_dir)))


def missing_revisions_job(spark, data_dir):
    """Event revisions that the feed listed but the event table never received."""
    listed = _stored(R.listed_revisions(_flat(spark, data_dir)), "missing-revisions")
    return R.missing_revisions(listed, _events(spark, data_dir))


def table_repair_job(spark, data_dir):
    """Append what the feed listed but the event table never received; returns the new rows.

    The event table starts as a copy, so the given one stays as it is.
    """
    base = run_dir(spark, "table-repair")
    write_once(_events(spark, data_dir).select(*EVENT_COLUMNS), f"{base}/events/batch=0")
    return repair_table(_flat(spark, data_dir), f"{base}/events", f"{base}/work")


def feed_schema_drift_job(spark, data_dir):
    """Which fields the feed carries, in which JSON types and between which polls."""
    return FE.field_types(FE.explode_features(FE.classify_snapshots(_snapshots(spark, data_dir))))


def _capture(spark: SparkSession, data_dir: str, job: str, base: str | None = None):
    """Capture over the snapshot table, its observations written under a new run folder."""
    snapshots = _snapshots(spark, data_dir)
    return capture(snapshots, work_dir=f"{base or run_dir(spark, job)}/work")


def feed_capture_job(spark, data_dir):
    """Capture changes and write the rejects and the changes as tables; returns the changes."""
    base = run_dir(spark, "feed-capture")
    result = _capture(spark, data_dir, "feed-capture", base)
    paths = write_capture(result, base)
    return spark.read.parquet(paths["changes"]).select(*CAPTURE_COLUMNS)


def changes_per_poll_job(spark, data_dir):
    result = _capture(spark, data_dir, "changes-per-poll")
    return C.changes_per_poll(result.polls, result.changes)


def tracked_ids_job(spark, data_dir):
    result = _capture(spark, data_dir, "tracked-ids")
    return C.tracked_ids(result.polls, result.changes)


def version_regressions_job(spark, data_dir):
    result = _capture(spark, data_dir, "version-regressions")
    return C.version_regressions(result.changes).select(
        "poll_id", "pos", "id", "version", "previous_version")


def encode_key_job(spark, data_dir):
    changes = _capture(spark, data_dir, "encode-key").records
    return M.encode_messages(changes, keep=["poll_id", "pos"]).select("poll_id", "pos", "key")


def encode_json_job(spark, data_dir):
    changes = _capture(spark, data_dir, "encode-json").records
    return M.encode_messages(changes, keep=["poll_id", "pos"]).select("poll_id", "pos", "value")


def feed_publish_job(spark, data_dir):
    """Publish every captured change to a topic folder and read the messages back."""
    base = run_dir(spark, "feed-publish")
    topic = Topic(fmt="parquet", path=f"{base}/topic")
    publish(_capture(spark, data_dir, "feed-publish", base).records, topic)
    return spark.read.parquet(topic.path).select("key", "value")


def feed_to_metrics_job(spark, data_dir, min_mag: float = 0.0):
    """Capture, encode, decode and aggregate in one plan: the minimum end-to-end slice."""
    rows = round_trip(_capture(spark, data_dir, "feed-to-metrics").records)
    return A.headline_metrics(rows, min_mag)


def feed_capture_stream_job(spark, data_dir, max_files: int | None = None):
    """Capture over the snapshots read as a stream; run, then restart with no new input.

    ``max_files`` bounds a micro-batch; files are then taken by age, so they must have landed in
    poll order.
    """
    base = run_dir(spark, "feed-capture-stream")
    for _ in range(2):
        stream = snapshots_from_table(stream_table(spark, data_dir, "feed_snapshots", max_files))
        run_until_caught_up(start_capture(stream, base, until_caught_up=True))
    return captured_changes(spark, base)


def capture_batch_totals_job(spark, data_dir, max_files: int | None = None):
    """What each micro-batch of the stream capture read, rejected, saw and emitted."""
    base = run_dir(spark, "capture-batch-totals")
    stream = snapshots_from_table(stream_table(configure(spark), data_dir, "feed_snapshots", max_files))
    run_until_caught_up(start_capture(stream, base, until_caught_up=True))
    return batch_totals(spark, base)


def _publish_stream(spark: SparkSession, data_dir: str, base: str, max_files: int | None = None) -> Topic:
    """Publish the feed's changes as a stream under ``base``, then restart it with no new snapshots."""
    configure(spark)
    topic = Topic(fmt="parquet", path=f"{base}/topic")
    for _ in range(2):
        stream = snapshots_from_table(stream_table(spark, data_dir, "feed_snapshots", max_files))
        run_until_caught_up(start_publishing(stream, f"{base}/capture", topic, until_caught_up=True))
    return topic


def feed_publish_stream_job(spark, data_dir, max_files: int | None = None):
    """Watch the feed as a stream and send each change to the topic in the batch that finds it."""
    topic = _publish_stream(spark, data_dir, run_dir(spark, "feed-publish-stream"), max_files)
    return spark.read.schema(MESSAGE).parquet(topic.path).select("key", "value")


def feed_to_table_job(spark, data_dir):
    """Snapshots to the registered event table: capture and publish as a stream, ingest as another, register.

    Both streams are restarted from their checkpoints.
    """
    base = run_dir(spark, "feed-to-table")
    topic = _publish_stream(spark, data_dir, base)
    for _ in range(2):
        run_until_caught_up(start_ingest(spark, topic, f"{base}/events", until_caught_up=True))
    name = _register(spark, f"{base}/events", base)
    return catalog.scan_table(spark, name).select(*EVENT_COLUMNS)


# ---- topic and ingest -------------------------------------------------------------------

def topic_replay_job(spark, data_dir):
    return _messages(spark, data_dir).select(*TOPIC_COLUMNS)


def topic_read_job(spark, data_dir):
    """Subscribe from the earliest offset, land the records, restart, and read them back."""
    configure(spark)
    base = run_dir(spark, "topic-read")
    for _ in range(2):
        stream = subscribe_topic(spark, _topic(data_dir)).select(*TOPIC_COLUMNS)
        run_until_caught_up(append_stream(stream, f"{base}/records", until_caught_up=True))
    return spark.read.parquet(f"{base}/records")


def decode_utf8_job(spark, data_dir):
    return M.decode_text(_messages(spark, data_dir))


def decode_json_job(spark, data_dir):
    return M.decode_records(_messages(spark, data_dir), keep=M.ENVELOPE_KEY)


def expand_record_job(spark, data_dir):
    return M.expand_record(_messages(spark, data_dir))


def undecodable_messages_job(spark, data_dir):
    return M.undecodable_messages(_messages(spark, data_dir))


def event_time_job(spark, data_dir):
    rows = M.decode_records(_messages(spark, data_dir), keep=M.ENVELOPE_KEY)
    return rows.select(*M.ENVELOPE_KEY, "time", F.timestamp_millis("time").alias("event_time"))


def topic_headline_metrics_job(spark, data_dir, min_mag: float = 0.0):
    return A.headline_metrics(M.expand_record(_messages(spark, data_dir)), min_mag)


# Messages per chunk of topic change detection, so that a hot id's group stays bounded.
MESSAGES_PER_CHUNK = 1_000_000


def topic_changes_job(spark, data_dir):
    """Change detection on the topic, per id in (timestamp, partition, offset) order.

    Change detection reads its input twice, so the decoded columns it needs are written
    once to the run folder and the message JSON is parsed once.  Messages are cut into
    equal-count ranges of time (one per million messages, at least 64) so that a hot id
    is spread over many tasks.
    """
    rows = M.decode_records(_messages(spark, data_dir), keep=[*M.ENVELOPE_KEY, "timestamp"])
    rows = rows.where(F.col("id").isNotNull()).select(
        *M.ENVELOPE_KEY, "timestamp", "id", "updated",
        F.unix_micros("timestamp").alias("ts_micros"))
    path = f"{run_dir(spark, 'topic-changes')}/decoded"
    rows.write.mode("errorifexists").parquet(path)
    rows = spark.read.parquet(path)
    bounds = C.chunk_bounds(rows, "ts_micros",
                            C.chunk_count(rows.count(), MESSAGES_PER_CHUNK))
    rows = C.with_chunk(rows, "ts_micros", bounds)
    kept = C.detect_changes(rows, key="id", version="updated",
                            order=("timestamp", "partition", "offset"), chunk="chunk")
    return kept.select(*M.ENVELOPE_KEY, "id", "updated")


def _ingest(spark, data_dir, job: str, seconds=None, until_caught_up=True, runs: int = 1):
    configure(spark)
    base = run_dir(spark, job)
    for _ in range(runs):
        run_until_caught_up(start_ingest(spark, _topic(data_dir), f"{base}/events",
                                         seconds=seconds, until_caught_up=until_caught_up))
    return spark.read.parquet(f"{base}/events")


def topic_ingest_job(spark, data_dir):
    return _ingest(spark, data_dir, "topic-ingest")


def ingest_restart_job(spark, data_dir, stops: int = 3):
    """The ingest stopped inside a micro-batch ``stops`` times while messages keep arriving.

    Each time some of the messages arrive, and the ingest breaks off at the last of them, when other
    tasks of the batch may have written their rows.  Started again from its checkpoint, it takes
    that batch once more.  The last start finds no new messages.
    """
    base = run_dir(spark, "ingest-restart")
    topic, table = Topic(fmt="parquet", path=f"{base}/topic"), f"{base}/events"
    messages = _messages(spark, data_dir)
    for part in range(stops):
        arriving = messages.where(F.pmod("offset", F.lit(stops)) == part)
        arriving.repartition(4).write.mode("append").parquet(topic.path)
        last = arriving.agg(F.max(F.struct("offset", "partition")).alias("last")).first()["last"]
        if last is not None:
            stop_ingest_at(spark, topic, table, last["partition"], last["offset"])
        run_until_caught_up(start_ingest(spark, topic, table, until_caught_up=True))
    run_until_caught_up(start_ingest(spark, topic, table, until_caught_up=True))
    return spark.read.parquet(table)


def ingest_batch_totals_job(spark, data_dir, max_files: int | None = None):
    """How many messages each micro-batch of the ingest read, decoded and left all-null."""
    configure(spark)
    base = run_dir(spark, "ingest-batch-totals")
    for _ in range(2):
        run_until_caught_up(start_counted_ingest(spark, _topic(data_dir), base, until_caught_up=True,
                                                 max_per_trigger=max_files))
    return ingest_totals(spark, base)


def strong_event_alerts_job(spark, data_dir, min_mag: float = 5.0):
    """One alert per event, from the topic read as a stream, the first time it reaches ``min_mag``."""
    configure(spark)
    base = run_dir(spark, "strong-event-alerts")
    for _ in range(2):
        alerts = strong_event_alerts(subscribe_topic(spark, _topic(data_dir)), min_mag)
        run_until_caught_up(append_stream(alerts, f"{base}/alerts", until_caught_up=True))
    return spark.read.parquet(f"{base}/alerts")


def micro_batches_job(spark, data_dir, seconds: float | None = None):
    """The ingest until caught up, as for backfills, or on a timer of ``seconds``.

    On a timer the job stops the query once every message that was there has been ingested.
    """
    if seconds is None:
        return _ingest(spark, data_dir, "micro-batches")
    configure(spark)
    table = f"{run_dir(spark, 'micro-batches')}/events"
    query = start_ingest(spark, _topic(data_dir), table, seconds=seconds)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return spark.read.parquet(table)


def ingest_time_job(spark, data_dir):
    """Ingest by stream keeping the envelope key and the batch's processing time."""
    configure(spark)
    base = run_dir(spark, "ingest-time")
    stream = subscribe_topic(spark, _topic(data_dir)).select(
        *M.ENVELOPE_KEY, F.current_timestamp().alias("ingest_time"))
    run_until_caught_up(append_stream(stream, f"{base}/stamps", until_caught_up=True))
    return spark.read.parquet(f"{base}/stamps")


# ---- tables and catalog -----------------------------------------------------------------

def _table_name(location: str) -> str:
    digest = hashlib.sha1(location.encode("utf-8")).hexdigest()[:10]
    return f"spark_catalog.{NAMESPACE}.quakes_{digest}"


def _register(spark, location: str, base: str) -> str:
    catalog.create_namespace(spark, f"spark_catalog.{NAMESPACE}", f"{base}/namespace")
    name = _table_name(location)
    catalog.register_table(spark, name, location)
    return name


def create_namespace_job(spark, data_dir, namespace: str = NAMESPACE, location: str | None = None):
    """Create the namespace at ``location`` unless it exists, and register the event table in it."""
    configure(spark)
    name = f"spark_catalog.{namespace}"
    created = catalog.create_namespace(spark, name, location or run_dir(spark, "namespace"))
    events = table_path(data_dir, "quake_events")
    catalog.register_table(spark, f"{name}.{_table_name(events).rpartition('.')[2]}", events)
    return created


def register_table_job(spark, data_dir):
    """Register the event table files under a name twice; the second time does nothing."""
    configure(spark)
    location = table_path(data_dir, "quake_events")
    base = run_dir(spark, "register")
    name = _register(spark, location, base)
    _register(spark, location, base)
    return catalog.scan_table(spark, name).select(*EVENT_COLUMNS)


def table_register_job(spark, data_dir):
    return catalog.count_rows(register_table_job(spark, data_dir))


def table_scan_job(spark, data_dir):
    configure(spark)
    name = _register(spark, table_path(data_dir, "quake_events"), run_dir(spark, "scan"))
    return catalog.scan_table(spark, name).select(*EVENT_COLUMNS)


def table_append_job(spark, data_dir):
    """Stream the event rows into a new table at a path, restart once, read the table back."""
    configure(spark)
    base = run_dir(spark, "table-append")
    for _ in range(2):
        rows = stream_table(spark, data_dir, "quake_events").select(*EVENT_COLUMNS)
        run_until_caught_up(append_stream(rows, f"{base}/events", until_caught_up=True))
    return spark.read.parquet(f"{base}/events")


def object_store_job(spark, data_dir):
    """The event table and its stream checkpoint kept on the object store, restart-safe.

    Build the session with ``s3a_settings(endpoint, access_key, secret_key)`` and set
    ``seismolake.store.root`` to an ``s3a://`` folder; without a root the shared folder
    stands in.  The rows are appended by a stream whose checkpoint sits beside the table,
    the stream is restarted once, and the table is read back through the sink's log.
    """
    configure(spark)
    base = store_run_dir(spark, "object-store")
    for _ in range(2):
        rows = stream_table(spark, data_dir, "quake_events").select(*EVENT_COLUMNS)
        run_until_caught_up(append_stream(rows, f"{base}/quake_events", until_caught_up=True))
    return spark.read.parquet(f"{base}/quake_events")


# Analyst SQL used when none is given: revisions and strength per magnitude type.
DEFAULT_ANALYST_SQL = """
SELECT lower(magType) AS mag_type, count(*) AS n_rows, round(max(mag), 1) AS max_mag
FROM {table}
WHERE mag >= :min_mag AND NOT isnan(mag)
GROUP BY lower(magType)
"""


def sql_query_job(spark, data_dir, text: str | None = None, args: dict | None = None):
    """Run analyst SQL against the registered event table; ``{table}`` names it."""
    configure(spark)
    name = _register(spark, table_path(data_dir, "quake_events"), run_dir(spark, "sql"))
    sql = (text or DEFAULT_ANALYST_SQL).replace("{table}", catalog.quote_name(name))
    return catalog.sql_query(spark, sql, args if args is not None else {"min_mag": 0.0})


def live_metrics_job(spark, data_dir, min_mag: float = 0.0):
    """Keep the metrics current over the table read as a stream; refresh on demand twice."""
    configure(spark)
    base = run_dir(spark, "live-metrics")
    for _ in range(2):
        rows = stream_table(spark, data_dir, "quake_events")
        run_until_caught_up(start_live_metrics(rows, f"{base}/metrics", f"{base}/checkpoint",
                                               min_mag, until_caught_up=True))
    return current_metrics(spark, f"{base}/metrics")


LIVE_PANELS = ["panel", "total", "max_mag", "avg_mag", "tsunami_flags", "lat", "lon", "rank", "when_utc", "place", "mag",
               "depth_km"]


def live_dashboard_job(spark, data_dir, min_mag: float = 0.0, max_files: int | None = None):
    """Keep the whole dashboard current over the table read as a stream; refresh on demand twice."""
    configure(spark)
    base = run_dir(spark, "live-dashboard")
    for _ in range(2):
        rows = stream_table(spark, data_dir, "quake_events", max_files)
        run_until_caught_up(start_live_dashboard(rows, base, min_mag, until_caught_up=True))
    return current_dashboard(spark, base).select(*LIVE_PANELS)
