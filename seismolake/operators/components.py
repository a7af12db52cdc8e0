"""Groups of things that links connect over any number of steps."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected(links: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``id`` and ``root``, the smallest id it is connected to, of everything in ``links`` but the roots.

    ``links`` has two columns of ids.  In each round every id passes its smallest neighbour on to its
    larger ones, then to its smaller ones, so chains shorten by a factor instead of by one step.
    ``store`` writes a table and reads it back; each round starts from stored links.
    """
    low, high = F.least("a", "b").alias("root"), F.greatest("a", "b").alias("id")
    links = store(links.toDF("a", "b").where("a != b").select(high, low).distinct())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("id", "root").cast("decimal(38,0)"))).first()
        if state == seen:
            return links
        seen = state
        both = links.select("id", "root").union(links.select("root", "id"))
        least = both.groupBy("id").agg(F.min("root").alias("least")).select("id", F.least("id", "least").alias("least"))
        larger = store(both.where("root > id").join(least, "id").select(F.col("root").alias("id"), F.col("least").alias("root"))
                       .distinct())
        least = larger.groupBy("id").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "id").where("root != least").select(F.col("root").alias("id"), F.col("least").alias("root"))
        links = store(smaller.union(least).distinct())
