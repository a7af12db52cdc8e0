"""Landed snapshot documents read back as the snapshot table, in batch and stream form."""

from __future__ import annotations

import pyarrow.parquet as pq

from seismolake.sources.feed import read_landed_documents
from seismolake.streaming.ingest import append_stream, run_until_caught_up


def _land(data_dir, folder):
    """One file per poll, named by its zero-padded poll identifier, holding the body's exact bytes, and an empty one."""
    rows = pq.read_table(f"{data_dir}/feed_snapshots.parquet", columns=["poll_id", "body"]).to_pylist()
    folder.mkdir()
    for r in rows:
        (folder / f"{r['poll_id']:012d}.json").write_bytes(r["body"].encode("utf-8"))
    (folder / "000000000007.json").write_bytes(b"")
    return {(7, ""), *((r["poll_id"], r["body"]) for r in rows)}


def test_landed_documents_read_whole(spark, odd, tmp_path):
    expected = _land(odd, tmp_path / "landed")
    got = read_landed_documents(spark, str(tmp_path / "landed"))
    assert got.columns == ["poll_id", "body"]
    rows = [(r.poll_id, r.body) for r in got.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == expected            # empty files too


def test_landed_documents_as_a_stream(spark, odd, tmp_path):
    expected = _land(odd, tmp_path / "landed")
    out = str(tmp_path / "out")
    for _restart in range(2):
        stream = read_landed_documents(spark, str(tmp_path / "landed"), stream=True,
                                       max_files_per_trigger=3)
        run_until_caught_up(append_stream(stream, out, until_caught_up=True))
    rows = [(r.poll_id, r.body) for r in spark.read.parquet(out).collect()]
    assert sorted(rows) == sorted(expected - {(7, "")})      # a stream passes over empty files
