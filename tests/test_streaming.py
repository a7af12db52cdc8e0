"""Streams give what the batch jobs give, however input is split and restarted."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from seismolake.operators import messages as M
from seismolake.operators.analytics import headline_metrics
from seismolake.plans import jobs
from seismolake.plans.capture import capture
from seismolake.plans.dashboard import refresh_frame
from seismolake.schemas import CAPTURE_COLUMNS, EVENT_COLUMNS, FLAT_COLUMNS
from seismolake.sources.feed import snapshots_from_table
from seismolake.sources.tables import read_table, stream_parquet
from seismolake.sources.topic import Topic, replay_topic, subscribe_topic
from seismolake.streaming import capture as stream_capture
from seismolake.streaming import dashboard, ingest
from seismolake.streaming import publish as publishing
from seismolake.streaming.alerts import strong_event_alerts
from seismolake.streaming.ingest import append_stream, run_until_caught_up, start_ingest

from compare import normalise, spark_rows


def _land_in_parts(df, column, cuts, folder):
    """Write ``df`` to ``folder`` as one file per range of ``column``, in order."""
    edges = [None, *cuts, None]
    for lo, hi in zip(edges, edges[1:]):
        part = df
        if lo is not None:
            part = part.where(F.col(column) >= lo)
        if hi is not None:
            part = part.where(F.col(column) < hi)
        part.coalesce(1).write.mode("append").parquet(folder)
        yield


@pytest.mark.parametrize("cuts,per_trigger", [([], None), ([3, 4, 8], 1), ([1, 2, 3, 5, 6, 7, 9], 2)])
def test_stream_capture_equals_batch(spark, sf001, tmp_path, cuts, per_trigger):
    snaps = read_table(spark, sf001, "feed_snapshots").select("poll_id", "body")
    first = snaps.agg(F.min("poll_id")).first()[0]
    cuts = [first + c for c in cuts]
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    for _ in _land_in_parts(snaps, "poll_id", cuts, landing):
        for _restart in range(2):
            stream = snapshots_from_table(stream_parquet(spark, landing, per_trigger))
            run_until_caught_up(stream_capture.start_capture(stream, out, until_caught_up=True))
    got = stream_capture.captured_changes(spark, out)
    batch = capture(snapshots_from_table(snaps))
    want = batch.records
    assert normalise(spark_rows(stream_capture.captured_rejects(spark, out))) == normalise(spark_rows(batch.rejects))
    assert got.columns == CAPTURE_COLUMNS
    assert normalise(spark_rows(got)) == normalise(spark_rows(want))


def test_ingest_restarts_append_each_message_once(spark, sf001, tmp_path):
    messages = read_table(spark, sf001, "feed_messages")
    landing, table = str(tmp_path / "topic"), str(tmp_path / "events")
    topic = Topic(fmt="parquet", path=landing)
    stamps = []
    for _ in _land_in_parts(messages, "offset", [50, 400, 900], landing):
        for _restart in range(2):
            run_until_caught_up(start_ingest(spark, topic, table, until_caught_up=True,
                                             max_per_trigger=1))
            stamps.append(spark.read.parquet(table).count())
    got = spark.read.parquet(table)
    assert got.columns == EVENT_COLUMNS
    assert stamps[1::2] == stamps[0::2]          # a restart with no new input appends nothing
    want = M.event_rows(replay_topic(spark, Topic(fmt="parquet", path=f"{sf001}/feed_messages.parquet")))
    assert normalise(spark_rows(got.drop("ingest_time"))) == normalise(spark_rows(want.drop("ingest_time")))
    assert got.where(F.col("ingest_time").isNull()).count() == 0


def test_ingest_keeps_every_message(spark, sf001):
    got = jobs.topic_ingest_job(spark, sf001)
    assert got.count() == read_table(spark, sf001, "feed_messages").count()
    undecodable = jobs.undecodable_messages_job(spark, sf001).count()
    all_null = got.where(~F.greatest(*[F.col(c).isNotNull() for c in FLAT_COLUMNS])).count()
    assert all_null >= undecodable


def test_live_metrics_equal_batch_metrics(spark, sf001):
    live = jobs.live_metrics_job(spark, sf001).collect()
    batch = jobs.headline_metrics_job(spark, sf001).collect()
    assert [tuple(r) for r in live] == [tuple(r) for r in batch]


def test_feed_to_table_equals_round_trip(spark, sf001):
    table = jobs.feed_to_table_job(spark, sf001)
    direct = jobs.feed_to_metrics_job(spark, sf001).collect()
    assert [tuple(r) for r in headline_metrics(table).collect()] == [tuple(r) for r in direct]
    assert table.count() == jobs.feed_capture_job(spark, sf001).count()


def _poll(poll_id, *listed):
    """A made-up snapshot that lists ``(id, updated)`` features."""
    features = [{"id": i, "properties": {"updated": u}} for i, u in listed]
    return poll_id, json.dumps({"features": features})


def test_batches_continue_from_known_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stream_capture, "FULL_EVERY", 2)
    out = str(tmp_path / "out")
    batches = [[_poll(1, ("a", 1), ("n", None)), _poll(2, ("a", 1), ("hot", 5))],
               [_poll(3, ("a", 2), ("n", None))],
               [(4, "{}")],
               [_poll(5, ("a", 2), ("hot", 5)), _poll(6, ("a", 1), ("a", 3))],
               [_poll(7, ("hot", 6), ("n", 1), ("a", None))]]
    for number, polls in enumerate(batches):
        frame = spark.createDataFrame(polls, "poll_id long, body string")
        for _repeat in range(2):                     # a batch repeated after a failure stores the same
            stream_capture.capture_batch(frame, number, out)
    got = sorted((r.poll_id, r.pos, r.id) for r in stream_capture.captured_changes(spark, out).collect())
    assert got == [(1, 0, "a"), (2, 1, "hot"), (3, 0, "a"), (6, 0, "a"), (6, 1, "a"),
                   (7, 0, "hot"), (7, 1, "n"), (7, 2, "a")]
    late = spark.createDataFrame([_poll(2, ("a", 9))], "poll_id long, body string")
    with pytest.raises(ValueError, match="poll order"):
        stream_capture.capture_batch(late, len(batches), out)


def test_ingest_on_a_timer_equals_caught_up_run(spark, sf001):
    timed = jobs.micro_batches_job(spark, sf001, seconds=1).drop("ingest_time")
    assert normalise(spark_rows(timed)) == normalise(spark_rows(jobs.micro_batches_job(spark, sf001).drop("ingest_time")))


def test_stream_capture_equals_batch_on_odd_tables(spark, odd, tmp_path):
    snaps = read_table(spark, odd, "feed_snapshots").select("poll_id", "body")
    out = str(tmp_path / "out")
    for _restart in range(2):
        stream = snapshots_from_table(stream_parquet(spark, f"{odd}/feed_snapshots.parquet"))
        run_until_caught_up(stream_capture.start_capture(stream, out, until_caught_up=True))
    got = stream_capture.captured_changes(spark, out)
    want = capture(snapshots_from_table(snaps)).records
    assert normalise(spark_rows(got)) == normalise(spark_rows(want))


def _message(number, event_id, mag, minute):
    """A made-up topic record."""
    value = json.dumps({"id": event_id, "mag": mag, "place": f"m{number}", "time": None if number % 3 else number})
    return number, "quakes", number % 2, value.encode(), dt.datetime(2026, 3, 1) + dt.timedelta(minutes=minute)


@pytest.mark.parametrize("cuts", [[], [1, 8, 9, 20]])
def test_one_alert_per_event_over_any_split(spark, tmp_path, cuts):
    draw = random.Random(6)
    rows = [_message(n, draw.choice(["a", "b", "B", "b ", "", None, "c", f"x{n}"]), draw.choice([4.9, 5.0, 7.2, None]), n // 4)
            for n in range(120)]
    first = {}
    for number, topic, partition, value, at in sorted(rows, key=lambda r: (r[4], r[1], r[2], r[0])):
        record = json.loads(value)
        if record["id"] is not None and (record["mag"] or 0) >= 5:
            first.setdefault(record["id"], (record["id"], at, partition, number, record["mag"], record["place"], record["time"]))
    frame = spark.createDataFrame(rows, "offset long, topic string, partition int, value binary, timestamp timestamp")
    landing, out = str(tmp_path / "topic"), str(tmp_path / "alerts")
    for _ in _land_in_parts(frame, "offset", [4 * c for c in cuts], landing):
        for _restart in range(2):
            alerts = strong_event_alerts(subscribe_topic(spark, Topic(path=landing)))
            run_until_caught_up(append_stream(alerts, out, until_caught_up=True))
    got = spark.read.parquet(out).select("id", "timestamp", "partition", "offset", "mag", "place", "time").collect()
    assert sorted(map(tuple, got)) == sorted(first.values())


def _failing(real, when):
    """``real``, but the calls that ``when`` counts down to fail before or after their work."""
    calls = iter(when)

    def call(*args):
        step = next(calls, None)
        if step == "before":
            raise RuntimeError("stopped")
        done = real(*args)
        if step == "after":
            raise RuntimeError("stopped")
        return done

    return call


def _run_with_stops(start):
    """Start a query again until it ends without an error; returns how often it was stopped."""
    for stops in range(20):
        try:
            run_until_caught_up(start())
            return stops
        except StreamingQueryException as error:
            assert "stopped" in str(error)
    raise AssertionError("the query never ended")


def test_publishing_stopped_inside_batches_sends_each_change_once(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(publishing, "write_once", _failing(publishing.write_once, ["before", "after", None, "after"]))
    snaps = read_table(spark, sf001, "feed_snapshots").select("poll_id", "body")
    edge = snaps.agg(F.percentile_approx("poll_id", 0.4)).first()[0]
    landing, topic = str(tmp_path / "landing"), Topic(path=str(tmp_path / "topic"))
    stops = 0
    for _ in _land_in_parts(snaps, "poll_id", [edge], landing):
        stops += _run_with_stops(lambda: publishing.start_publishing(
            snapshots_from_table(stream_parquet(spark, landing, 1)), str(tmp_path / "out"), topic, until_caught_up=True))
    assert stops >= 2
    got = spark.read.parquet(topic.path).select("key", "value")
    assert normalise(spark_rows(got)) == normalise(spark_rows(jobs.feed_publish_job(spark, sf001)))
    totals = stream_capture.batch_totals(spark, str(tmp_path / "out")).orderBy("batch_id").collect()
    assert len(totals) == 2 and totals[0].last_poll_id < totals[1].first_poll_id
    assert sum(t.n_snapshots for t in totals) == snaps.count()
    assert sum(t.n_rejected for t in totals) == jobs.skip_bad_snapshots_job(spark, sf001).count()
    assert sum(t.n_features for t in totals) == jobs.explode_features_job(spark, sf001).count()
    assert sum(t.n_changes for t in totals) == got.count()


def test_live_dashboard_equals_a_refresh_however_it_is_stopped(spark, odd, tmp_path, monkeypatch):
    steps = [None, None, None, "before", None, "after", None, "after"]
    monkeypatch.setattr(dashboard, "write_once", _failing(dashboard.write_once, steps))
    events = read_table(spark, odd, "quake_events")
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    assert [r.total for r in dashboard.current_dashboard(spark, out).collect()] == [0]
    seen = spark.createDataFrame([], events.schema)
    for number, _ in enumerate(_land_in_parts(events.where("time is not null"), "time", [1773000000000, 1774000000000], landing)):
        _run_with_stops(lambda: dashboard.start_live_dashboard(stream_parquet(spark, landing), out, 1.0, until_caught_up=True))
        seen = spark.read.parquet(landing)
        got = normalise(spark_rows(dashboard.current_dashboard(spark, out)))
        assert got == normalise(spark_rows(refresh_frame(seen, 1.0))), number


def test_ingest_totals_count_each_batch_once(spark, odd, tmp_path, monkeypatch):
    monkeypatch.setattr(ingest, "write_once", _failing(ingest.write_once, ["after", "before", None, None, "after"]))
    messages = read_table(spark, odd, "feed_messages")
    landing, out = str(tmp_path / "topic"), str(tmp_path / "out")
    for _ in _land_in_parts(messages, "offset", [300], landing):
        _run_with_stops(lambda: ingest.start_counted_ingest(spark, Topic(path=landing), out, until_caught_up=True))
    events = spark.read.parquet(f"{out}/events")
    null = events.where(~F.greatest(*[F.col(c).isNotNull() for c in FLAT_COLUMNS])).count()
    totals = ingest.ingest_totals(spark, out).collect()
    assert len(totals) == 2 and {t.ingest_time for t in totals} == {r[0] for r in events.select("ingest_time").distinct().collect()}
    assert [sum(t[k] for t in totals) for k in (2, 3, 4)] == [messages.count(), messages.count() - null, null]


def test_ingest_stopped_inside_batches_stores_each_message_once(spark, odd):
    got = jobs.ingest_restart_job(spark, odd, stops=2)
    want = M.event_rows(replay_topic(spark, Topic(path=f"{odd}/feed_messages.parquet")))
    assert normalise(spark_rows(got.drop("ingest_time"))) == normalise(spark_rows(want.drop("ingest_time")))
    assert got.select("ingest_time").distinct().count() == 2
