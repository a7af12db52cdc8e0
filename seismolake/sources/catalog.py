"""Catalog work: namespaces, registering existing table files, reading tables by name, SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def quote_name(name: str) -> str:
    """Quote each part of a dotted name: ``a.b.c`` becomes ```a`.`b`.`c```."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_namespace(spark: SparkSession, namespace: str, location: str) -> DataFrame:
    """Create ``namespace`` at ``location`` unless it exists; report it as the catalog does.

    An existing namespace is left as it was, location included.
    """
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote_name(namespace)} "
              f"LOCATION {_sql_string(location)}")
    info = spark.sql(f"DESCRIBE NAMESPACE {quote_name(namespace)}").collect()
    found = {row[0]: row[1] for row in info}
    return spark.createDataFrame(
        [(found.get("Namespace Name", namespace), found.get("Location"))],
        "namespace string, location string")


def register_table(spark: SparkSession, name: str, location: str, fmt: str = "parquet") -> DataFrame:
    """Name the table files at ``location`` as ``name`` without copying them; a repeat does nothing.

    The catalog entry is external: dropping it never deletes the files.  Real failures,
    such as a missing namespace, still raise.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote_name(name)} USING {fmt} "
              f"LOCATION {_sql_string(location)}")
    return scan_table(spark, name)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Every row of table ``name`` as of now; cached file listings are refreshed first."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def count_rows(table: DataFrame) -> DataFrame:
    """``n_rows``: every row, repeated and all-null rows included."""
    return table.agg(F.count(F.lit(1)).cast("long").alias("n_rows"))


def sql_query(spark: SparkSession, text: str, args: dict | None = None) -> DataFrame:
    """Run analyst SQL against the catalog, with values bound as named parameters (``:name``)."""
    return spark.sql(text, args=args or None)
