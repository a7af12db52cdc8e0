"""Change capture over snapshots: the Spark jobs against a plain-Python statement of the
rules, on the given tables and on small hand-written polls."""

from __future__ import annotations

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from seismolake.operators import changes as C
from seismolake.operators import features as FE
from seismolake.plans import jobs
from seismolake.plans.capture import capture, write_capture

import brute_capture as B


def _snapshots(data_dir):
    rows = pq.read_table(f"{data_dir}/feed_snapshots.parquet", columns=["poll_id", "body"]).to_pylist()
    return [(r["poll_id"], r["body"]) for r in rows]


@pytest.fixture(scope="module", params=["sf001", "odd"])
def case(request, spark):
    data_dir = request.getfixturevalue(request.param)
    snaps = _snapshots(data_dir)
    return data_dir, snaps, B.capture(snaps)


def test_feed_capture_equals_plain_statement(spark, case):
    data_dir, _, (_, expected) = case
    got = jobs.feed_capture_job(spark, data_dir)
    assert got.columns == ["poll_id", "pos", "id", "mag", "place", "time", "updated", "tsunami",
                           "sig", "magType", "type", "title", "url", "longitude", "latitude",
                           "depth_km"]
    rows = {(r.poll_id, r.pos): r for r in got.collect()}
    assert sorted(rows) == sorted((c[0], c[1]) for c in expected)
    for c in expected:
        r = rows[(c[0], c[1])]
        assert r.id == c[2]
        nums = [r.mag, r.time, r.updated, r.longitude, r.latitude, r.depth_km]
        assert all(B.same_number(a, b) for a, b in zip(nums, c[4:])), (r, c)


def test_rejects_equal_plain_statement(spark, case):
    data_dir, _, (rejected, _) = case
    got = [r.poll_id for r in jobs.skip_bad_snapshots_job(spark, data_dir).collect()]
    assert sorted(got) == sorted(rejected)


def test_per_poll_reports(spark, case):
    data_dir, snaps, (_, expected) = case
    per_poll = Counter(c[0] for c in expected)
    got = {r.poll_id: r.n_changes for r in jobs.changes_per_poll_job(spark, data_dir).collect()}
    assert got == {p: per_poll.get(p, 0) for p, _ in snaps}

    seen, tracked = set(), {}
    for poll_id, _ in sorted(snaps):
        seen |= {c[2] for c in expected if c[0] == poll_id}
        tracked[poll_id] = len(seen)
    got = {r.poll_id: r.n_tracked for r in jobs.tracked_ids_job(spark, data_dir).collect()}
    assert got == tracked


def test_version_regressions(spark, case):
    data_dir, _, (_, expected) = case
    last, want = {}, set()
    for c in expected:
        prev = last.get(c[2], "none")
        if prev not in ("none", None) and c[3] is not None and c[3] < prev:
            want.add((c[0], c[1], c[2], c[3], prev))
        last[c[2]] = c[3]
    got = {tuple(r) for r in jobs.version_regressions_job(spark, data_dir).collect()}
    assert got == want


def test_repeat_listings(spark, case):
    data_dir, snaps, _ = case
    want = Counter()
    for poll_id, body in snaps:
        bad, feats = B.parse_body(body)
        for f in feats:
            fid = B.feature_id(f)
            if fid is not None and fid is not B._ABSENT:
                want[(poll_id, fid)] += 1
    want = {k: v for k, v in want.items() if v >= 2}
    got = {(r.poll_id, r.id): r.n_listings for r in jobs.repeat_listings_job(spark, data_dir).collect()}
    assert got == want


# ---- hand-written polls -----------------------------------------------------------------
# Made-up feed documents for the test; ids and values are invented.

def _feature(fid, updated="absent", mag=1.0, coords=(10.0, 20.0, 5.0), props=True):
    properties = {"mag": mag, "place": "x", "time": 1000}
    if updated != "absent":
        properties["updated"] = updated
    feature = {"type": "Feature", "id": fid,
               "properties": properties if props else None,
               "geometry": {"type": "Point", "coordinates": list(coords)}}
    return feature


def _doc(*features):
    return json.dumps({"type": "FeatureCollection", "features": list(features)})


def _run(spark, polls):
    df = spark.createDataFrame(polls, "poll_id bigint, body string")
    result = capture(df, chunks=3)
    rows = result.records.select("poll_id", "pos", "id").collect()
    return sorted((r.poll_id, r.pos, r.id) for r in rows), result


def test_change_rules_on_hand_written_polls(spark):
    polls = [
        (1, _doc(_feature("a", 100), _feature("b"), _feature("c", None), _feature("d", 100))),
        (2, _doc(_feature("a", 100), _feature("b", 0), _feature("c", None), _feature("d", None))),
        (3, _doc(_feature("a", 200), _feature("b", props=False), _feature("d", None))),
        (4, _doc(_feature("a", 100), _feature("a", 100), _feature("a", 300))),
        (5, _doc(_feature(None, 1), _feature("", 1), _feature(" e ", 7))),
    ]
    got, _ = _run(spark, polls)
    assert got == [
        (1, 0, "a"),            # unseen id with a version
        (1, 1, "b"),            # absent updated counts as 0, emitted
        (1, 3, "d"),
        # poll 2: a repeats, b is 0 again, c is still unseen null, d becomes null
        (2, 3, "d"),
        (3, 0, "a"),            # 100 -> 200
        (4, 0, "a"),            # back to an older version: emitted
        (4, 2, "a"),            # repeat inside a poll compared with its first listing
        (5, 1, ""),             # empty id kept, null id dropped
        (5, 2, " e "),
    ]


def test_numeric_id_and_short_coordinates(spark):
    body = json.dumps({"features": [
        {"id": 12345, "properties": {"updated": 5}, "geometry": {"coordinates": [1.5]}},
        {"id": "z", "properties": {"updated": 5, "mag": 3}, "geometry": None},
        {"id": "y", "properties": {"updated": 5}, "geometry": {"coordinates": [1, 2, 3, 4]}},
        None,
    ]})
    df = spark.createDataFrame([(7, body)], "poll_id bigint, body string")
    flat = FE.flatten_features(FE.explode_features(FE.classify_snapshots(df)))
    rows = {r.pos: r for r in flat.collect()}
    assert rows[0].id == "12345" and rows[0].longitude == 1.5 and rows[0].latitude is None
    assert rows[1].mag == 3.0 and rows[1].longitude is None
    assert (rows[2].longitude, rows[2].latitude, rows[2].depth_km) == (1.0, 2.0, 3.0)
    assert rows[3].id is None


@pytest.mark.parametrize("body,rejected", [
    ("", False), ("{}", False), ('{"features":null}', False), ('{"features":[]}', False),
    ("[1, 2]", False), ('{"features":7}', True), ('{"features":{"a":1}}', True),
    ("   ", True), ("<html><body>502 Bad Gateway</body></html>", True),
    ('{"type":"FeatureCollection","features":[{"id":"a"', True),
])
def test_snapshot_rejection(spark, body, rejected):
    df = spark.createDataFrame([(1, body)], "poll_id bigint, body string")
    got = FE.classify_snapshots(df).select("rejected").first()[0]
    assert got is rejected


def test_chunked_previous_equals_single_window(spark):
    """Cutting a key's history into chunks gives the same previous values as one window."""
    rows = [("k", i, v) for i, v in enumerate([1, 1, 2, None, None, 3, 1, 1, 2])]
    rows += [("j", i, v) for i, v in enumerate([None, 5, 5])]
    df = spark.createDataFrame(rows, "id string, poll_id long, version long")
    for bounds in ([], [3], [2, 4, 6], [1, 2, 3, 4, 5, 6, 7, 8]):
        chunked = C.with_chunk(df, "poll_id", bounds)
        kept = C.detect_changes(chunked, order=("poll_id",))
        got = sorted((r.id, r.poll_id) for r in kept.collect())
        assert got == [("j", 1), ("k", 0), ("k", 2), ("k", 3), ("k", 5), ("k", 6), ("k", 8)]


@pytest.mark.parametrize("bounds", [[], [0], [3], [2, 4, 6], [1, 2, 3, 4, 5, 6, 7, 8]])
def test_chunks_count_bounds_at_or_below(spark, bounds):
    df = spark.createDataFrame([(v,) for v in [None, -1, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9]], "v long")
    got = [(r.v, r.c) for r in C.with_chunk(df, "v", bounds, out="c").select("v", "c").collect()]
    assert got == [(v, 0 if v is None else sum(b <= v for b in bounds)) for v, _ in got]


def test_changes_survive_column_pruning(spark, case):
    """A bare count prunes every column; the chunk and previous-version columns must still bind."""
    data_dir, _, (_, expected) = case
    result = capture(jobs._snapshots(spark, data_dir))
    assert result.changes.count() == len(expected)
    assert result.changes.select("id").distinct().count() == len({c[2] for c in expected})


# ---- feature-level jobs against the plain statement ---------------------------------------

def _features(snaps):
    """``{(poll_id, pos): feature}`` of every readable snapshot, as the standard parser reads it."""
    out = {}
    for poll_id, body in snaps:
        bad, feats = B.parse_body(body)
        if not bad:
            for pos, feature in enumerate(feats):
                out[(poll_id, pos)] = feature
    return out


def test_explode_features_equals_plain_statement(spark, case):
    data_dir, snaps, _ = case
    want = _features(snaps)
    got = jobs.explode_features_job(spark, data_dir)
    assert got.columns == ["poll_id", "pos", "feature"]
    rows = {(r.poll_id, r.pos): r.feature for r in got.collect()}
    assert sorted(rows) == sorted(want)
    for key, text in rows.items():
        assert (text is None) == (want[key] is None)
        if text is not None:
            assert json.loads(text) == want[key]


def test_flat_fields_equal_plain_statement(spark, case):
    data_dir, snaps, _ = case
    want = _features(snaps)
    flat = {(r.poll_id, r.pos): r for r in jobs.flatten_features_job(spark, data_dir).collect()}
    tokens = {(r.poll_id, r.pos): r.version for r in jobs.version_token_job(spark, data_dir).collect()}
    coords = {(r.poll_id, r.pos): (r.longitude, r.latitude, r.depth_km)
              for r in jobs.unpack_coordinates_job(spark, data_dir).collect()}
    kept = {(r.poll_id, r.pos) for r in jobs.drop_missing_id_job(spark, data_dir).collect()}
    assert set(flat) == set(tokens) == set(coords) == set(want)
    for key, feature in want.items():
        row, fid = flat[key], B.feature_id(feature)
        if fid is not B._ABSENT:
            assert row.id == fid
            assert (key in kept) == (fid is not None)
        nums = B.flat_numbers(feature)
        assert all(B.same_number(a, b) for a, b in
                   zip([row.mag, row.time, row.updated, *coords[key]], nums)), (key, feature)
        assert tokens[key] == B.version_of(feature)
        props = feature.get("properties") if isinstance(feature, dict) else None
        for name in B.PROPS_STRING:
            value = props.get(name) if isinstance(props, dict) else None
            if value is None or isinstance(value, str):
                assert getattr(row, name) == value, (key, name)


def test_chunk_count_grows_with_rows():
    assert C.chunk_count(0, 10_000) == 64
    assert C.chunk_count(640_000, 10_000) == 64
    assert C.chunk_count(640_001, 10_000) == 65
    assert C.chunk_count(10**9, 10_000) == 100_000


def test_many_chunks_keep_capture_exact(spark, case):
    """Thousands of bounds, far more than polls, still give the same changes."""
    data_dir, _, (_, expected) = case
    result = capture(jobs._snapshots(spark, data_dir), chunks=5000)
    assert result.changes.count() == len(expected)


def test_written_rejects_and_changes_equal_plain_statement(spark, case, tmp_path):
    """Capture with a work folder writes observations and rejects in one pass over the documents."""
    data_dir, _, (rejected, expected) = case
    result = capture(jobs._snapshots(spark, data_dir), work_dir=str(tmp_path / "work"))
    assert "PartitionFilters: [isnotnull(rejected" in result.observations._jdf.queryExecution() \
        .executedPlan().toString()
    paths = write_capture(result, str(tmp_path / "out"))
    got = spark.read.parquet(paths["rejects"])
    assert got.columns == ["poll_id", "body"]
    assert sorted(r.poll_id for r in got.collect()) == sorted(rejected)
    assert spark.read.parquet(paths["changes"]).count() == len(expected)
