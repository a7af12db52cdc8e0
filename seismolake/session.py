"""Session settings and the shared folder that jobs write their tables and checkpoints to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC so that epoch conversions are exact, AQE for skewed
# keys and coalescing of small shuffle partitions.  JSON expression pruning is off: it
# rewrites one ``from_json`` whose fields are all read into one parse per field, so a
# feature's properties text would be parsed ten times instead of once.  A JSON object that holds
# a key twice is read, not refused.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.optimizer.enableJsonExpressionOptimization": "false",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs need to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "seismolake", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Build or reuse a session with the job settings; ``extra`` adds connector options."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    return jdir.get() if jdir.isDefined() else None


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present, since a machine-local folder is not visible
    to executors that replace lost ones.  Only a local-mode session without the setting
    gets a fresh temporary folder of its own.
    """
    found = _checkpoint_dir(spark)
    if found:
        return found.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder for jobs that write tables"
        )
    local = tempfile.mkdtemp(prefix="seismolake-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder; never reused."""
    return f"{shared_dir(spark)}/seismolake-runs/{job}-{uuid.uuid4().hex[:12]}"
