"""Rounding and whole-number forms of the headline metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_metric(value: Column, digits: int) -> Column:
    """Round half away from zero on the value's shortest decimal text (1.005 gives 1.01)."""
    return F.round(value, digits)


def zero_if_null(value: Column) -> Column:
    """A count or sum as a whole number, with an empty sum shown as 0."""
    return F.coalesce(value, F.lit(0)).cast("long")


def qualifies(mag: Column, min_mag: Column | float) -> Column:
    """A row counts toward the metrics when its magnitude is a number at or above the threshold."""
    threshold = min_mag if isinstance(min_mag, Column) else F.lit(float(min_mag))
    return mag.isNotNull() & ~F.isnan(mag) & (mag >= threshold)
