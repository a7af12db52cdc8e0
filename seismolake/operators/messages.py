"""Messages to event rows: decode the bytes, parse the flat record, add the timestamps.

Every step is a projection of the message row, so ingest is one stage with no shuffle and
one task per topic partition or input split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from seismolake.functions.codec import (
    decode_utf8,
    encode_key,
    encode_record,
    is_json_object,
    record_fields,
    with_object,
)
from seismolake.functions.times import event_time, ingest_time
from seismolake.schemas import EVENT_COLUMNS, FLAT_COLUMNS, FLAT_RECORD

ENVELOPE_KEY = ["topic", "partition", "offset"]


def decode_text(messages: DataFrame) -> DataFrame:
    """``(topic, partition, offset, key_text, value_text)``: message bytes as UTF-8 text."""
    return messages.select(*ENVELOPE_KEY, decode_utf8(F.col("key")).alias("key_text"),
                           decode_utf8(F.col("value")).alias("value_text"))


def _text_and_parse(messages: DataFrame) -> DataFrame:
    return with_object(messages.withColumn("_text", decode_utf8(F.col("value"))),
                       "_text", ArrayType(FLAT_RECORD), "_rec")


def decode_records(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns, ``parsed`` and the fourteen flat fields of every message, none dropped."""
    parsed = _text_and_parse(messages)
    ok = is_json_object(F.col("_rec"), F.col("_text"))
    return parsed.select(*(keep or []), ok.alias("parsed"),
                         *record_fields(F.col("_rec"), F.col("_text")))


def expand_record(messages: DataFrame) -> DataFrame:
    """The fourteen flat fields only; the envelope is discarded."""
    return decode_records(messages).select(*FLAT_COLUMNS)


def event_rows(messages: DataFrame, clock: Column | None = None) -> DataFrame:
    """Event-table rows: the flat fields, ``event_time`` and ``ingest_time``."""
    return (expand_record(messages)
            .withColumn("event_time", event_time(F.col("time")))
            .withColumn("ingest_time", ingest_time(clock))
            .select(*EVENT_COLUMNS))


def undecodable_messages(messages: DataFrame) -> DataFrame:
    """``(topic, partition, offset, value)`` of messages whose value is not a JSON object."""
    parsed = _text_and_parse(messages)
    ok = is_json_object(F.col("_rec"), F.col("_text"))
    return parsed.where(~ok).select(*ENVELOPE_KEY, "value")


def encode_messages(changes: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Captured changes as ``(key, value)`` messages: id bytes and the JSON flat record."""
    return changes.select(*(keep or []), encode_key(F.col("id")).alias("key"),
                          encode_record().alias("value"))
