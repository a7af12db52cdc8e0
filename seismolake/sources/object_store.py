"""Settings that put tables and checkpoints on an S3-compatible object store through ``s3a://``.

The ``hadoop-aws`` connector must be on the class path; credentials are always supplied by
the caller and have no defaults.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from seismolake.session import shared_dir

# Session setting naming where tables and their checkpoints live, e.g. ``s3a://lake/quakes``.
STORE_ROOT_SETTING = "seismolake.store.root"


def s3a_settings(endpoint: str, access_key: str, secret_key: str,
                 path_style: bool = True, ssl: bool | None = None) -> dict[str, str]:
    """Session settings for an S3-compatible endpoint such as a self-hosted object store."""
    if not endpoint or not access_key or not secret_key:
        raise ValueError("endpoint, access key and secret key are all required")
    use_ssl = endpoint.startswith("https://") if ssl is None else ssl
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.access.key": access_key,
        "spark.hadoop.fs.s3a.secret.key": secret_key,
        "spark.hadoop.fs.s3a.path.style.access": "true" if path_style else "false",
        "spark.hadoop.fs.s3a.connection.ssl.enabled": "true" if use_ssl else "false",
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
        "spark.hadoop.fs.s3a.aws.credentials.provider":
            "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider",
    }


def s3a_path(bucket: str, *parts: str) -> str:
    """``s3a://bucket/part/...`` for a table or checkpoint folder."""
    tail = "/".join(p.strip("/") for p in parts if p)
    return f"s3a://{bucket}/{tail}" if tail else f"s3a://{bucket}"


def store_root(spark: SparkSession) -> str:
    """The object-store root set in the session, else the shared folder of the cluster."""
    root = spark.conf.get(STORE_ROOT_SETTING, None)
    return root.rstrip("/") if root else shared_dir(spark)


def store_run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the store root; never reused."""
    return f"{store_root(spark)}/seismolake-runs/{job}-{uuid.uuid4().hex[:12]}"
