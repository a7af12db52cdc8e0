"""Publishing captured changes as topic messages and ingesting the topic as a batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from seismolake.operators.messages import encode_messages, event_rows
from seismolake.sources.topic import Topic, write_topic


def publish(changes: DataFrame, topic: Topic) -> None:
    """Send one message per change: every change is sent, none dropped or merged."""
    write_topic(encode_messages(changes), topic)


def round_trip(changes: DataFrame, clock: Column | None = None) -> DataFrame:
    """Encode changes as messages and decode them back into event rows, without a broker."""
    return event_rows(encode_messages(changes), clock)
