"""Object-store settings and a table kept under a configured store root."""

from __future__ import annotations

import pytest

from seismolake.plans import jobs
from seismolake.sources.object_store import STORE_ROOT_SETTING, s3a_path, s3a_settings

from compare import normalise, spark_rows


def test_settings_need_every_credential():
    with pytest.raises(ValueError):
        s3a_settings("http://store:9000", "", "secret")
    # made-up credentials for the test
    conf = s3a_settings("http://store:9000", "access", "secret")
    assert conf["spark.hadoop.fs.s3a.endpoint"] == "http://store:9000"
    assert conf["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert conf["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "false"
    assert s3a_settings("https://store", "a", "b")["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "true"


def test_paths_join_without_doubled_slashes():
    assert s3a_path("lake") == "s3a://lake"
    assert s3a_path("lake", "/tables/", "quakes") == "s3a://lake/tables/quakes"


def test_table_and_checkpoint_live_under_the_store_root(spark, sf0001, tmp_path):
    root = tmp_path / "store"
    spark.conf.set(STORE_ROOT_SETTING, f"file://{root}")
    try:
        got = jobs.object_store_job(spark, sf0001)
        rows = normalise(spark_rows(got))
    finally:
        spark.conf.unset(STORE_ROOT_SETTING)
    expected = normalise(spark_rows(
        spark.read.parquet(f"{sf0001}/quake_events.parquet").select(*got.columns)))
    assert rows == expected
    runs = list((root / "seismolake-runs").iterdir())
    assert len(runs) == 1
    assert {p.name for p in runs[0].iterdir()} == {"quake_events", "quake_events_checkpoint"}
