"""Physical plans: filters and columns reach the scan, top-k stays a top-k, and no Python
runs."""

from __future__ import annotations

import re

from seismolake.plans import jobs
from seismolake.plans.capture import capture
from seismolake.sources.feed import snapshots_from_table
from seismolake.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "FlatMapGroupsInPandasWithState")


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schema(plan: str) -> list[str]:
    found = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    return [f.split(":")[0] for part in found for f in part.split(",") if f]


def test_headline_metrics_push_filter_and_prune(spark, sf001):
    plan = _plan(jobs.headline_metrics_job(spark, sf001, 2.5))
    assert "PushedFilters: [IsNotNull(mag), GreaterThanOrEqual(mag,2.5)]" in plan
    assert sorted(set(_read_schema(plan))) == ["mag", "tsunami"]
    assert plan.count("HashAggregate") == 2          # partial and final


def test_details_read_only_needed_columns(spark, sf001):
    plan = _plan(jobs.event_details_job(spark, sf001, 1.0))
    assert set(_read_schema(plan)) == {"id", "mag", "place", "time", "longitude", "latitude", "depth_km"}
    assert "IsNotNull(latitude)" in plan and "IsNotNull(longitude)" in plan


def test_recent_events_is_a_top_k(spark, sf001):
    plan = _plan(jobs.recent_events_job(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    assert "Exchange rangepartitioning" not in plan


def test_threshold_sweep_reads_once(spark, sf001):
    plan = _plan(jobs.threshold_sweep_job(spark, sf001))
    assert plan.count("FileScan parquet") == 1


def test_no_python_in_feed_jobs(spark, sf001):
    for job in (jobs.feed_capture_job, jobs.headline_metrics_job, jobs.newest_first_job,
                jobs.topic_changes_job, jobs.latest_revisions_job, jobs.tracked_ids_job,
                jobs.decode_json_job):
        plan = _plan(job(spark, sf001))
        assert not any(node in plan for node in PYTHON_NODES), job.__name__


def test_capture_shuffles_on_id_and_chunk(spark, sf001):
    plan = _plan(jobs.version_token_job(spark, sf001))
    assert "Exchange" not in plan                   # flattening is row-local
    changes = capture(snapshots_from_table(read_table(spark, sf001, "feed_snapshots"))).changes
    assert re.search(r"hashpartitioning\(id#\d+, chunk#\d+", _plan(changes))


def test_filters_never_repeat_a_parse(spark, sf001):
    for job in (jobs.topic_headline_metrics_job, jobs.undecodable_messages_job, jobs.flatten_features_job,
                jobs.drop_missing_id_job, jobs.repeat_listings_job):
        filters = [line for line in _plan(job(spark, sf001)).splitlines() if " Filter " in f" {line}"]
        assert not any("from_json" in line and "_unparsed" not in line for line in filters), job.__name__
