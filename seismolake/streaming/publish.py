"""The feed watched continuously: each new or revised event goes to the topic in the batch that finds it.

A micro-batch captures its changes, stores them and then sends them.  The topic's Parquet folder
gets one folder for each micro-batch, which appears in one step and is never written twice, so a job
that is stopped anywhere and started again loses no message and repeats none.  A Kafka topic has no
such step: a batch that was cut off while it was being sent is sent again whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from seismolake.operators.messages import encode_messages
from seismolake.sources.topic import Topic, write_topic
from seismolake.sources.versions import is_written, write_once
from seismolake.streaming.capture import batch_changes, capture_batch
from seismolake.streaming.triggers import DEFAULT_INGEST_SECONDS, trigger


def publish_batch(snapshots: DataFrame, batch_id: int, out_dir: str, topic: Topic) -> None:
    """Capture one micro-batch of snapshots under ``out_dir`` and send its changes to ``topic``.

    One event's messages keep the order of its changes: in the folder by sorted files, on Kafka by
    one sender for each event.
    """
    spark = snapshots.sparkSession
    sent = f"{topic.path}/batch={batch_id}" if topic.fmt == "parquet" else f"{out_dir}/sent/batch={batch_id}"
    if is_written(spark, sent):
        return
    capture_batch(snapshots, batch_id, out_dir)
    changes = batch_changes(spark, out_dir, batch_id)
    if topic.fmt == "parquet":
        ordered = changes.repartitionByRange("poll_id", "pos").sortWithinPartitions("poll_id", "pos")
        write_once(encode_messages(ordered), sent)
    else:
        ordered = changes.repartition("id").sortWithinPartitions("poll_id", "pos")
        write_topic(encode_messages(ordered), topic)
        write_once(spark.range(0), sent)


def start_publishing(snapshots: DataFrame, out_dir: str, topic: Topic, seconds: float | None = DEFAULT_INGEST_SECONDS,
                     until_caught_up: bool = False) -> StreamingQuery:
    """Publish the changes of a stream of ``(poll_id, body)`` snapshots, which must arrive in poll order.

    ``out_dir`` holds the checkpoint, the captured changes and the unreadable snapshots.  A restart
    with the same ``out_dir`` and ``topic`` goes on where the last run stopped.
    """
    return (snapshots.writeStream
            .option("checkpointLocation", f"{out_dir}/checkpoint")
            .foreachBatch(lambda batch, batch_id: publish_batch(batch, batch_id, out_dir, topic))
            .trigger(**trigger(seconds, until_caught_up)).start())
