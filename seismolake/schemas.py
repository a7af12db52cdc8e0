"""Schemas of the six shapes an event passes through.

The flat record is the shape that capture and ingest share: fourteen fields, all nullable,
with epoch-millisecond times.  The event table adds two timestamps.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Fields of the flat event record, in message and table order.
FLAT_FIELDS = [
    ("id", StringType()),
    ("mag", DoubleType()),
    ("place", StringType()),
    ("time", LongType()),
    ("updated", LongType()),
    ("tsunami", IntegerType()),
    ("sig", IntegerType()),
    ("magType", StringType()),
    ("type", StringType()),
    ("title", StringType()),
    ("url", StringType()),
    ("longitude", DoubleType()),
    ("latitude", DoubleType()),
    ("depth_km", DoubleType()),
]
FLAT_COLUMNS = [name for name, _ in FLAT_FIELDS]
FLAT_RECORD = StructType([StructField(n, t, True) for n, t in FLAT_FIELDS])

# The ten properties a feature contributes to the flat record, read by exact key.
PROPERTY_FIELDS = FLAT_FIELDS[1:11]
PROPERTY_COLUMNS = [name for name, _ in PROPERTY_FIELDS]
PROPERTIES = StructType([StructField(n, t, True) for n, t in PROPERTY_FIELDS])

# A feature as parsed from its JSON text.  properties stays text so that the presence of
# the "updated" key can be told apart from an explicit null.
FEATURE = StructType(
    [
        StructField("id", StringType(), True),
        StructField("properties", StringType(), True),
        StructField(
            "geometry",
            StructType([StructField("coordinates", StringType(), True)]),
            True,
        ),
    ]
)

# Coordinates are parsed on their own so that one bad element cannot null the whole feature.
COORDINATES = "array<double>"

EVENT_TABLE_FIELDS = FLAT_FIELDS + [
    ("event_time", TimestampType()),
    ("ingest_time", TimestampType()),
]
EVENT_COLUMNS = [name for name, _ in EVENT_TABLE_FIELDS]
EVENT_TABLE = StructType([StructField(n, t, True) for n, t in EVENT_TABLE_FIELDS])

SNAPSHOT = StructType(
    [StructField("poll_id", LongType(), True), StructField("body", StringType(), True)]
)

MESSAGE = StructType(
    [StructField("key", BinaryType(), True), StructField("value", BinaryType(), True)]
)

# Envelope columns of a topic record, as a Kafka source exposes them.
TOPIC_COLUMNS = ["topic", "partition", "offset", "key", "value", "timestamp"]

CAPTURE_COLUMNS = ["poll_id", "pos"] + FLAT_COLUMNS
