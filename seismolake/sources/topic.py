"""The event topic: keyed messages, read as a stream or replayed as a batch.

With ``fmt="kafka"`` the standard Kafka source and sink are used (the Kafka connector jar
must be on the class path).  With ``fmt="parquet"`` a folder holding the same envelope
columns, or only ``key`` and ``value``, stands in for the topic, which is how the jobs run without a broker.  The format
is always explicit; nothing falls back silently.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismolake.sources.tables import stream_parquet


@dataclass(frozen=True)
class Topic:
    """Where the topic lives: a Kafka topic on ``servers``, or a Parquet folder at ``path``."""

    fmt: str = "parquet"
    path: str | None = None
    servers: str | None = None
    name: str = "quakes"
    options: dict[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if self.fmt not in ("kafka", "parquet"):
            raise ValueError(f"unsupported topic format {self.fmt!r}")
        if self.fmt == "kafka" and not self.servers:
            raise ValueError("a Kafka topic needs bootstrap servers")
        if self.fmt == "parquet" and not self.path:
            raise ValueError("a Parquet topic needs a folder path")

    def kafka_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


_ENVELOPE_TYPES = {"topic": "string", "partition": "int", "offset": "bigint",
                   "key": "binary", "value": "binary", "timestamp": "timestamp"}


def envelope(records: DataFrame) -> DataFrame:
    """Keep the envelope columns of topic records, bytes and nulls unchanged."""
    present = set(records.columns)
    return records.select(*[
        (F.col(name) if name in present else F.lit(None)).cast(kind).alias(name)
        for name, kind in _ENVELOPE_TYPES.items()
    ])


def replay_topic(spark: SparkSession, topic: Topic) -> DataFrame:
    """Read every message of the topic once, from the earliest offset to the latest, as a batch."""
    if topic.fmt == "kafka":
        raw = (spark.read.format("kafka").options(**topic.kafka_options())
               .option("subscribe", topic.name)
               .option("startingOffsets", "earliest")
               .option("endingOffsets", "latest").load())
    else:
        raw = spark.read.parquet(topic.path)
    return envelope(raw)


def subscribe_topic(spark: SparkSession, topic: Topic,
                    max_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to the topic as a stream, from the earliest offset on first start.

    Later starts continue from the query's checkpoint.  ``max_per_trigger`` bounds a
    micro-batch (offsets for Kafka, files for the Parquet stand-in).
    """
    if topic.fmt == "kafka":
        reader = (spark.readStream.format("kafka").options(**topic.kafka_options())
                  .option("subscribe", topic.name)
                  .option("startingOffsets", "earliest"))
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        raw = reader.load()
    else:
        raw = stream_parquet(spark, topic.path, max_per_trigger)
    return envelope(raw)


def write_topic(messages: DataFrame, topic: Topic, mode: str = "append") -> None:
    """Publish ``(key, value)`` messages in one batch.

    Kafka gets ``acks=all`` and retries as the capture job requires; the Parquet stand-in
    writes the two columns to the folder.
    """
    if topic.fmt == "kafka":
        (messages.select("key", "value").write.format("kafka")
         .options(**topic.kafka_options())
         .option("kafka.acks", "all").option("kafka.retries", "5")
         .option("kafka.linger.ms", "100")
         .option("topic", topic.name).save())
    else:
        messages.select("key", "value").write.mode(mode).parquet(topic.path)
