"""Epoch-millisecond times as timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def event_time(millis: Column) -> Column:
    """Epoch milliseconds to a timestamp, milliseconds kept exactly."""
    return F.timestamp_millis(millis)


def when_utc(millis: Column) -> Column:
    """Epoch milliseconds to a timestamp in whole seconds, the remainder dropped toward zero.

    ``millis - millis % 1000`` is a whole multiple of 1000 on the same side of zero (the
    remainder takes the dividend's sign), so the division that follows is exact.
    """
    whole = millis - millis % F.lit(1000)
    return F.timestamp_seconds((whole / F.lit(1000)).cast("long"))


def ingest_time(clock: Column | None = None) -> Column:
    """Processing time of the micro-batch; one value for every row the batch appends."""
    return clock if clock is not None else F.current_timestamp()
