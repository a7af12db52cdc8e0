"""Job-level checks of the encode, decode, publish, dashboard, catalog and ingest jobs against
plain-Python or DuckDB statements of what they return."""

from __future__ import annotations

import json
import math
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from seismolake.operators import analytics as A
from seismolake.operators.analytics import headline_metrics
from seismolake.plans import jobs
from seismolake.schemas import FLAT_COLUMNS

from compare import duck_rows, normalise, spark_rows

ENVELOPE = ["topic", "partition", "offset"]


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _records(spark, data_dir):
    return {(r.poll_id, r.pos): r for r in jobs.feed_capture_job(spark, data_dir).collect()}


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a):
        return math.isnan(b)
    return a == b


def test_encoded_messages_carry_each_change(spark, folder):
    records = _records(spark, folder)
    keys = {(r.poll_id, r.pos): r.key for r in jobs.encode_key_job(spark, folder).collect()}
    values = {(r.poll_id, r.pos): r.value for r in jobs.encode_json_job(spark, folder).collect()}
    assert set(keys) == set(values) == set(records)
    for k, rec in records.items():
        assert keys[k] == (None if rec.id == "" else bytes(rec.id.encode("utf-8")))
        doc = json.loads(bytes(values[k]).decode("utf-8"))
        assert sorted(doc) == sorted(FLAT_COLUMNS)
        for name in FLAT_COLUMNS:
            got, want = doc[name], getattr(rec, name)
            assert _same(float(got) if isinstance(want, float) and got is not None else got, want), name


def test_publish_sends_every_change(spark, folder):
    records = _records(spark, folder)
    sent = jobs.feed_publish_job(spark, folder)
    assert sent.columns == ["key", "value"]
    rows = sent.collect()
    assert len(rows) == len(records)
    assert Counter(None if r.key is None else bytes(r.key).decode("utf-8") for r in rows) == \
        Counter(None if r.id == "" else r.id for r in records.values())


def test_decode_utf8_replaces_invalid_bytes(spark, folder):
    table = pq.read_table(f"{folder}/feed_messages.parquet", columns=[*ENVELOPE, "key", "value"])
    want = {(r["topic"], r["partition"], r["offset"]): tuple(
        None if r[c] is None else r[c].decode("utf-8", errors="replace") for c in ("key", "value"))
        for r in table.to_pylist()}
    got = {(r.topic, r.partition, r.offset): (r.key_text, r.value_text)
           for r in jobs.decode_utf8_job(spark, folder).collect()}
    assert got == want


def test_expand_record_is_decode_without_envelope(spark, folder):
    decoded = jobs.decode_json_job(spark, folder).select(*FLAT_COLUMNS)
    expanded = jobs.expand_record_job(spark, folder)
    assert expanded.columns == FLAT_COLUMNS
    assert normalise(spark_rows(expanded)) == normalise(spark_rows(decoded))


def test_topic_metrics_equal_a_plain_statement_and_the_ingested_table(spark, folder):
    rows = [r for r in jobs.decode_json_job(spark, folder).select("mag", "tsunami").collect()
            if r.mag is not None and not math.isnan(r.mag) and r.mag >= 0.0]
    got = jobs.topic_headline_metrics_job(spark, folder).first()
    assert got.total == len(rows)
    assert got.tsunami_flags == sum(r.tsunami for r in rows if r.tsunami is not None)
    if rows:
        assert got.max_mag == pytest.approx(round(max(r.mag for r in rows), 1))
        assert got.avg_mag == pytest.approx(sum(r.mag for r in rows) / len(rows), abs=0.005 + 1e-9)
    else:
        assert got.max_mag is None and got.avg_mag is None
    ingested = headline_metrics(jobs.topic_ingest_job(spark, folder)).first()
    assert tuple(ingested) == tuple(got)


@pytest.mark.parametrize("job", ["micro_batches", "ingest_restart"])
def test_ingest_modes_equal_topic_ingest(spark, folder, job):
    cols = [*FLAT_COLUMNS, "event_time"]
    want = jobs.topic_ingest_job(spark, folder).select(*cols)
    got = getattr(jobs, f"{job}_job")(spark, folder)
    assert got.columns == [*cols, "ingest_time"]
    assert got.where("ingest_time IS NULL").count() == 0
    assert normalise(spark_rows(got.select(*cols))) == normalise(spark_rows(want))


def test_create_namespace_twice_is_harmless(spark, sf0001):
    first = jobs.create_namespace_job(spark, sf0001).collect()
    again = jobs.create_namespace_job(spark, sf0001).collect()
    assert [r.namespace for r in first] == [r.namespace for r in again]
    assert first[0].location == again[0].location        # the first location is kept


def test_default_analyst_sql_equals_duckdb(spark, folder):
    got = jobs.sql_query_job(spark, folder)
    cols, want = duck_rows(folder, """
        SELECT lower(magType) AS mag_type, count(*) AS n_rows, round(max(mag), 1) AS max_mag
        FROM quake_events WHERE mag >= 0.0 AND NOT isnan(mag) GROUP BY lower(magType)""")
    assert got.columns == cols
    assert normalise(spark_rows(got)) == normalise(want)


def test_analyst_sql_takes_bound_parameters(spark, folder):
    got = jobs.sql_query_job(spark, folder, "SELECT count(*) AS n FROM {table} WHERE mag >= :m",
                             {"m": 2.5}).first().n
    _, want = duck_rows(folder, "SELECT count(*) FROM quake_events WHERE mag >= 2.5")
    assert got == want[0][0]


def test_dashboard_refresh_holds_the_three_panels(spark, folder):
    board = jobs.dashboard_refresh_job(spark, folder, 1.0)
    rows = board.collect()
    panels = Counter(r.panel for r in rows)
    assert panels["metrics"] == 1
    metrics = next(r for r in rows if r.panel == "metrics")
    want = jobs.headline_metrics_job(spark, folder, 1.0).first()
    assert (metrics.total, metrics.tsunami_flags) == (want.total, want.tsunami_flags)
    assert panels["map"] == jobs.map_points_job(spark, folder, 1.0).count()
    recent = sorted((r for r in rows if r.panel == "recent"), key=lambda r: r.rank)
    want_recent = jobs.recent_events_job(spark, folder, 1.0).orderBy("rank").collect()
    assert [(r.place, r.mag) for r in recent] == [(r.place, r.mag) for r in want_recent]


def test_stream_capture_job_equals_batch_capture(spark, folder):
    got = jobs.feed_capture_stream_job(spark, folder)
    want = jobs.feed_capture_job(spark, folder)
    assert got.columns == want.columns
    assert normalise(spark_rows(got)) == normalise(spark_rows(want))


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_newest_first_ranks_equal_one_window(spark, folder, parts):
    """Ranks from the spread sort equal those of a single ordered window, for any part count."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        got = [tuple(r) for r in jobs.newest_first_job(spark, folder).orderBy("rank").collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    details = A._details(jobs._events(spark, folder), 0.0, extra=["time", "updated"])
    want = details.select(F.row_number().over(Window.orderBy(*A.newest_order())).alias("rank"),
                          *A.DETAIL_COLUMNS).orderBy("rank")
    assert normalise(got) == normalise(spark_rows(want))
    assert [g[0] for g in got] == list(range(1, len(got) + 1))
    assert [g[1:] for g in got] == [tuple(r)[1:] for r in want.collect()]
