"""What counts as a JSON object, and capture over a feed that lists nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from seismolake.functions.codec import parse_record, record_fields
from seismolake.operators.features import classify_snapshots, explode_features, flatten_features
from seismolake.plans.capture import capture
from seismolake.plans.jobs import sql_query_job


def test_messages_are_one_object_and_nothing_else(spark):
    texts = {
        '\n{"id":"a","mag":"2.5","sig":5}': ("a", None, 5), '{"id":"a","mag":"NaN","sig":1}': ("a", None, 1),
        '{"id":"a","mag":"Infinity"}': ("a", None, None), '{"id":"a","mag":2}': ("a", 2.0, None),
        '{"id":"a"} trailing': None, '{"id":"a"}{"id":"b"}': None, '{"id":"a"},{"id":"b"}': None,
        "{'id':'a'}": None, "[1]": None, "null": None, "": None}
    rows = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("rec", parse_record(F.col("text")))
    found = rows.select("text", F.col("rec").isNotNull().alias("ok"), *record_fields(F.col("rec"), F.col("text")))
    for row in found.collect():
        assert ((row.id, row.mag, row.sig) if row.ok else None) == texts[row.text], row.text


def test_snapshots_with_more_than_one_document_are_rejected(spark):
    bodies = {'{"features":[]}</html>': True, '\n{"features":7}': True, '{"features":[]}': False, "{}": False,
              '{"features":null}': False, "": False, " ": True, "[1]": False, '{"features":[': True}
    rows = spark.createDataFrame(list(enumerate(bodies)), "poll_id long, body string")
    assert {r.body: r.rejected for r in classify_snapshots(rows).collect()} == bodies


def test_capture_of_a_quiet_feed_is_empty(spark, tmp_path):
    rows = spark.createDataFrame([(1, "{}"), (2, '{"features":[]}')], "poll_id long, body string")
    result = capture(rows, work_dir=str(tmp_path / "quiet"))
    assert result.records.count() == 0 and result.rejects.count() == 0


def test_analyst_sql_may_hold_braces(spark, sf0001):
    text = "SELECT count(*) AS n FROM {table} WHERE id RLIKE '^[a-z]{2}'"
    assert sql_query_job(spark, sf0001, text, {}).first().n > 0


def test_properties_keep_their_json_type(spark):
    """Made-up features with values of the wrong JSON type."""
    cases = [
        ('{"place":5,"title":{"a":1},"type":true,"url":[1],"updated":1700000000000.0}', (None,) * 4, 1700000000000),
        ('{"place":"5","title":"{}","type":"true","url":"[1]","updated":"7"}', ("5", "{}", "true", "[1]"), None),
        ('{"place":"5 km N","title":"","updated":null}', ("5 km N", "", None, None), None),
        ('{"place":null}', (None,) * 4, 0),
    ]
    body = '{"features":[' + ",".join(f'{{"id":"a","properties":{text}}}' for text, _, _ in cases) + "]}"
    snapshots = spark.createDataFrame([(1, body)], "poll_id long, body string")
    rows = flatten_features(explode_features(classify_snapshots(snapshots))).orderBy("pos").collect()
    assert [((r.place, r.title, r.type, r.url), r.version) for r in rows] == [c[1:] for c in cases]
