"""Message codecs: decoding values with the fixed flat-record schema, and encoding changes."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from seismolake.functions.times import event_time, when_utc
from seismolake.operators import messages as M
from seismolake.plans import jobs
from seismolake.plans.publish import round_trip
from seismolake.schemas import CAPTURE_COLUMNS, FLAT_COLUMNS, FLAT_RECORD

# Made-up message values for the test, including deliberately broken ones.
CASES = [
    ('{"id":"ab1","mag":2,"place":"x","time":5,"updated":6,"tsunami":1,"sig":3}', True,
     {"id": "ab1", "mag": 2.0, "time": 5, "updated": 6, "tsunami": 1, "sig": 3}),
    ('{"test":"hello"}', True, {"id": None, "mag": None}),
    ('{"id":"q","mag":"2.5"}', True, {"id": "q", "mag": None}),
    ('{"id":"q","tsunami":0.5,"sig":7}', True, {"tsunami": None, "sig": 7}),
    ('{"id":"q","mag":NaN}', True, {"mag": "NaN"}),
    ('{"ID":"q","id":"r"}', True, {"id": "r"}),
    ('{"id":12,"place":3.5}', True, {"id": "12", "place": "3.5"}),
    ('[{"id":"q"}]', False, {"id": None}),
    ('"just text"', False, {"id": None}),
    ("not json", False, {"id": None}),
    ('{"id":"q","mag":', False, {"id": None, "mag": None}),
    ("", False, {"id": None}),
    (None, False, {"id": None}),
]


@pytest.fixture(scope="module")
def decoded(spark):
    rows = [(i, None if text is None else text.encode("utf-8")) for i, (text, _, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "offset long, value binary").select(
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), "offset", "value")
    return {r.offset: r for r in M.decode_records(df, keep=["offset"]).collect()}, df


@pytest.mark.parametrize("i", range(len(CASES)))
def test_decode_case(decoded, i):
    rows, _ = decoded
    _, parsed, fields = CASES[i]
    row = rows[i]
    assert row.parsed is parsed
    for name, value in fields.items():
        if value == "NaN":
            assert math.isnan(row[name])
        else:
            assert row[name] == value


def test_undecodable_report(decoded):
    rows, df = decoded
    bad = {r.offset for r in M.undecodable_messages(df).collect()}
    assert bad == {i for i, (_, parsed, _) in enumerate(CASES) if not parsed}


def test_utf8_decoding_replaces_invalid_bytes(spark):
    df = spark.createDataFrame([(b"\xff\xfeab", b""), (None, "é".encode())], "key binary, value binary")
    df = df.select(F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                   F.lit(1).cast("long").alias("offset"), "key", "value")
    rows = M.decode_text(df).collect()
    assert rows[0].key_text == "��ab" and rows[0].value_text == ""
    assert rows[1].key_text is None and rows[1].value_text == "é"


def test_encode_writes_every_field_and_round_trips(spark):
    # A made-up change with awkward text and nulls.
    change = (1, 0, "qa0000000001", 0.1 + 0.2, ' "Ünïcode" \\ place ', 1700000000123, None,
              None, 5, "ml", "earthquake", None, "u", -179.99999999, 0.0, None)
    df = spark.createDataFrame([change, (1, 1, "", *change[3:])],
                               "poll_id long, pos int, id string, mag double, place string, "
                               "time long, updated long, tsunami int, sig int, magType string, "
                               "type string, title string, url string, longitude double, "
                               "latitude double, depth_km double")
    msgs = M.encode_messages(df, keep=["pos"]).orderBy("pos").collect()
    value = json.loads(msgs[0].value.decode("utf-8"))
    assert list(value) == CAPTURE_COLUMNS[2:]
    assert value["mag"] == 0.1 + 0.2 and value["updated"] is None and value["depth_km"] is None
    assert msgs[0].key == b"qa0000000001" and msgs[1].key is None
    back = round_trip(df).drop("event_time", "ingest_time").orderBy("id").collect()
    assert tuple(back[1]) == change[2:]


def test_event_time_keeps_milliseconds(spark):
    df = spark.createDataFrame([(-1,), (1999,), (None,)], "time long")
    rows = df.select(event_time(F.col("time")).alias("e"), when_utc(F.col("time")).alias("w")).collect()
    epoch = dt.datetime(1970, 1, 1)
    assert rows[0].e == epoch - dt.timedelta(milliseconds=1) and rows[0].w == epoch
    assert rows[1].e == epoch + dt.timedelta(milliseconds=1999) and rows[1].w == epoch + dt.timedelta(seconds=1)
    assert rows[2].e is None and rows[2].w is None


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_topic_changes_equal_a_plain_statement(spark, request, folder):
    """Per id in (timestamp, partition, offset) order, keep a message whose updated differs
    null-safe from the previous one's; no previous counts as null."""
    data_dir = request.getfixturevalue(folder)
    decoded = jobs.decode_json_job(spark, data_dir)
    stamps = jobs.topic_replay_job(spark, data_dir).select("topic", "partition", "offset", "timestamp")
    rows = decoded.join(stamps, ["topic", "partition", "offset"]).where(F.col("id").isNotNull())
    rows = sorted(rows.select("id", "timestamp", "partition", "offset", "topic", "updated").collect(),
                  key=lambda r: (r.id, r.timestamp, r.partition, r.offset))
    expected, last = set(), {}
    for r in rows:
        if r.id not in last or last[r.id] != r.updated:
            if not (r.id not in last and r.updated is None):
                expected.add((r.topic, r.partition, r.offset, r.id, r.updated))
        last[r.id] = r.updated
    got = jobs.topic_changes_job(spark, data_dir)
    assert got.columns == ["topic", "partition", "offset", "id", "updated"]
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_decoding_leaves_the_flat_record_schema_alone():
    assert FLAT_RECORD.fieldNames() == FLAT_COLUMNS
