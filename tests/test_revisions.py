"""Revisions, aftershocks and feed fields against plain-Python statements of their rules."""

from __future__ import annotations

import json
import math
import random
from collections import defaultdict

import pytest

from seismolake.operators.aftershocks import aftershocks
from seismolake.operators.sequences import earthquake_sequences
from seismolake.plans import jobs
from seismolake.plans.repair import repair_table
from seismolake.schemas import FLAT_COLUMNS
from seismolake.sources.topic import Topic
from seismolake.streaming.ingest import run_until_caught_up, start_counted_ingest


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_missing_revisions_are_the_set_difference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    polls = defaultdict(set)
    for r in jobs.flatten_features_job(spark, data_dir).select("id", "updated", "poll_id").collect():
        if r.id is not None and r.updated is not None:
            polls[r.id, r.updated].add(r.poll_id)
    received = {tuple(r) for r in spark.read.parquet(f"{data_dir}/quake_events.parquet").select("id", "updated").collect()}
    want = sorted((*key, min(p), max(p), len(p)) for key, p in polls.items() if key not in received)
    assert want and sorted(map(tuple, jobs.missing_revisions_job(spark, data_dir).collect())) == want


def test_repair_appends_first_listings_once_and_the_ingest_goes_on(spark, odd, tmp_path):
    """The table is filled by the ingest, loses touch with the feed, is repaired twice, and takes new messages."""
    topic, base = Topic(fmt="parquet", path=str(tmp_path / "topic")), str(tmp_path / "table")
    messages = spark.read.parquet(f"{odd}/feed_messages.parquet")
    ingest = lambda: run_until_caught_up(start_counted_ingest(spark, topic, base, until_caught_up=True))
    messages.where("offset % 3 = 0").write.parquet(topic.path)
    ingest()
    flat = jobs.flatten_features_job(spark, odd)
    before = spark.read.parquet(f"{base}/events").drop("batch")
    held, kept = {(r.id, r.updated) for r in before.collect()}, before.count()
    first = {}
    for r in flat.orderBy("poll_id", "pos").collect():
        if r.id is not None and r.updated is not None and (r.id, r.updated) not in held:
            first.setdefault((r.id, r.updated), tuple(r[name] for name in FLAT_COLUMNS))
    added = repair_table(flat, f"{base}/events", str(tmp_path / "one")).collect()
    assert first and sorted(map(repr, (tuple(r)[:14] for r in added))) == sorted(map(repr, first.values()))
    assert all(r.ingest_time is not None and (r.event_time is None) == (r.time is None) for r in added)
    assert repair_table(flat, f"{base}/events", str(tmp_path / "two")).count() == 0
    messages.where("offset % 3 = 1").write.mode("append").parquet(topic.path)
    ingest()
    assert spark.read.parquet(f"{base}/events").count() == kept + len(added) + messages.where("offset % 3 = 1").count()


def apart(a, b):
    """Great-circle distance of two events in km."""
    x, y = ([math.radians(v) for v in e[3:]] for e in (a, b))
    h = math.sin((x[0] - y[0]) / 2) ** 2 + math.cos(x[0]) * math.cos(y[0]) * math.sin((x[1] - y[1]) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def test_aftershocks_equal_all_pairs_at_the_date_line_and_poles(spark):
    """Invented events crowded around the date line, both poles and one town, with equal times and magnitudes."""
    draw, day = random.Random(3), 86_400_000
    around = [(10, 180), (10, -180), (89.9, 0), (-89.8, 120), (45, 7), (45, 367)]
    events = []
    for i in range(700):
        lat, lon = draw.choice(around)
        events.append((f"e{i}", draw.randrange(60) * day, draw.choice([3.0, 4.9, 5.0, 6.5, 6.5, 7.0]),
                       lat + draw.uniform(-0.9, 0.9) * (abs(lat) < 80), lon + draw.uniform(-0.9, 0.9) * (1 + 99 * (abs(lat) > 80))))
    odd = [("n1", None, 6.0, 10.0, 180.0), ("n2", 5 * day, float("nan"), 10.0, 180.0), ("n3", 5 * day, 6.0, None, 180.0),
           ("far", 5 * day, 6.0, float("inf"), 0.0)]
    frame = spark.createDataFrame(events + odd, "id string, time long, mag double, latitude double, longitude double")
    got = {r.id: r for r in aftershocks(frame).collect()}
    assert set(got) == {e[0] for e in events} | {"far"}
    linked = 0
    for b in events:
        mains = [a for a in events if a[2] >= 5 and a[2] > b[2] and 0 < b[1] - a[1] <= 30 * day and apart(a, b) <= 100]
        best = min(mains, key=lambda a: (-a[2], a[1], a[0]), default=None)
        assert got[b[0]].main_id == (best and best[0])
        if best:
            linked += 1
            assert got[b[0]].lag_ms == b[1] - best[1] and got[b[0]].distance_km == pytest.approx(apart(best, b), abs=1e-6)
    assert linked > 300


@pytest.mark.parametrize("radius_km,days", [(50, 3), (0.4, 1), (700, 0.01)])
def test_sequences_equal_joining_all_pairs(spark, radius_km, days):
    """Invented events: crowded towns, some a little more than a step apart, chains over the date line and a pole."""
    draw, day = random.Random(8), 86_400_000
    around = [(10, 179.9), (10, -179.7), (89.9, 0), (89.8, 180), (45, 7), (45, 7.64), (45, 367.9), (-30, 60)]
    events = []
    for i in range(900):
        lat, lon = draw.choice(around)
        wide = draw.choice([0, 0.01, 0.3])
        events.append((f"e{i}", int(draw.paretovariate(0.6) * day) % (90 * day), draw.choice([1.0, 2.5, 4.0]),
                       lat + draw.uniform(-wide, wide) * (lat < 80), lon + draw.uniform(-wide, wide)))
    odd = [("low", 0, 0.9, 45.0, 7.0), ("n", None, 2.0, 45.0, 7.0), ("far", 0, 2.0, float("inf"), 7.0)]
    schema = "id string, time long, mag double, latitude double, longitude double"
    found = earthquake_sequences(spark.createDataFrame(events + odd, schema), lambda rows: rows.checkpoint(),
                                 radius_km=radius_km, days=days)
    got = {r.id: (r.sequence_id, r.n_events, r.main_id) for r in found.collect()}
    group = {e[0]: [e] for e in events}
    for i, a in enumerate(events):
        for b in events[:i]:
            if group[a[0]] is not group[b[0]] and abs(a[1] - b[1]) <= days * day and apart(a, b) <= radius_km:
                group[a[0]] += group[b[0]]
                for e in group[b[0]]:
                    group[e[0]] = group[a[0]]
    want = {name: (min(e[0] for e in g), len(g), min(g, key=lambda e: (-e[2], e[1], e[0]))[0]) for name, g in group.items()}
    assert got == {**want, "far": ("far", 1, "far")}
    assert 1 < len({w[0] for w in want.values()}) < 850


def test_feed_fields_equal_parsed_json(spark, odd):
    kinds = {str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array", int: "number", float: "number"}
    polls = defaultdict(list)
    for r in jobs.explode_features_job(spark, odd).collect():
        feature = json.loads(r.feature) if r.feature is not None else None
        if isinstance(feature, dict):
            inner = feature.get("properties")
            for section, fields in (("feature", feature), ("properties", inner if isinstance(inner, dict) else {})):
                for name, value in fields.items():
                    polls[section, name, kinds[type(value)]].append(r.poll_id)
    want = sorted((*key, len(p), min(p), max(p)) for key, p in polls.items())
    assert sorted(map(tuple, jobs.feed_schema_drift_job(spark, odd).collect())) == want
