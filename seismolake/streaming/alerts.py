"""One alert per earthquake, the first time that the topic reports it at an alarm magnitude.

The streaming engine keeps a mark for every id that has raised its alert.  Marks never expire, so
resends, revisions and a magnitude that falls and rises again stay silent, also after a restart.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from seismolake.functions.metrics import qualifies
from seismolake.operators.messages import decode_records

DETAILS = {"mag": "double", "place": "string", "time": "bigint", "tsunami": "int", "longitude": "double",
           "latitude": "double", "depth_km": "double"}
ORDER = ["micros", "topic", "partition", "offset"]
# Details travel as text, since pandas has no null among whole numbers.
_ALERT = ("id string, micros long, topic string, partition int, offset long, "
          + ", ".join(f"{name} string" for name in DETAILS))


def _first_of_each_id(messages: pd.DataFrame) -> pd.DataFrame:
    return messages.sort_values(ORDER, kind="stable").drop_duplicates("id")


def _thin_out(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep one message of each id per batch of rows, before they are shuffled."""
    return map(_first_of_each_id, frames)


def _alert_once(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    if state.exists:
        return
    first = None
    for frame in frames:
        first = _first_of_each_id(frame if first is None else pd.concat([first, frame]))
    state.update((True,))
    yield first


def strong_event_alerts(messages: DataFrame, min_mag: float = 5.0) -> DataFrame:
    """The first message of each id with a magnitude of ``min_mag`` or more, from a stream of topic records.

    Inside a micro-batch messages count in the order of timestamp, topic, partition and offset.
    Messages without an id or with a magnitude that is null or NaN never qualify.
    """
    strong = decode_records(messages, keep=["timestamp", "topic", "partition", "offset"]).where(
        F.col("id").isNotNull() & qualifies(F.col("mag"), min_mag))
    texts = strong.select("id", F.unix_micros("timestamp").alias("micros"), *ORDER[1:],
                          *[F.col(name).cast("string") for name in DETAILS])
    alerts = (texts.mapInPandas(_thin_out, _ALERT).groupBy("id")
              .applyInPandasWithState(_alert_once, _ALERT, "alerted boolean", "append", GroupStateTimeout.NoTimeout))
    return alerts.select("id", F.timestamp_micros("micros").alias("timestamp"), *ORDER[1:],
                         *[F.col(name).cast(kind).alias(name) for name, kind in DETAILS.items()])
