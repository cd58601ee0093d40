"""Streaming producers: each newly landed snapshot becomes keyed feed messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadflow.schemas import INCIDENT_TOPIC, STATUS_TOPIC
from roadflow.sinks import tables
from roadflow.sinks.messages import publish_messages
from roadflow.sources import snapshots as snap

DEFAULT_TRIGGER = "10 seconds"
FEED_MESSAGE_SCHEMA = "file_path string, position int, msg_key string, msg_value string"


def feed_messages(snapshots: DataFrame, feed: str) -> DataFrame:
    """Keyed messages of the ``status`` or ``incident`` feed, numbered from 1 in each document.

    Unchanged records are sent again for every snapshot, as the feed's consumers expect.
    """
    if feed == "status":
        in_document = Window.partitionBy("file_path").orderBy("segment", "position")
        return snap.status_messages_from_snapshots(snapshots).select(
            "file_path", F.row_number().over(in_document).alias("position"), "msg_key", "msg_value")
    if feed == "incident":
        return snap.incident_messages_from_snapshots(snapshots)
    raise ValueError(f"unknown feed {feed!r}")


def start_feed_producer(snapshots: DataFrame, feed: str, checkpoint: str, path: str,
                        kafka_servers: str | None = None, trigger: str = DEFAULT_TRIGGER,
                        available_now: bool = False) -> StreamingQuery:
    """Publish the messages of each new snapshot to the feed's topic.

    With ``kafka_servers`` the messages go to Kafka (connector package needed), at least once;
    otherwise to Parquet files under ``<path>/topic=<topic>``, exactly once. Documents without
    usable content are listed under ``<path>/skipped=<topic>`` with the reason.
    """
    topic = STATUS_TOPIC if feed == "status" else INCIDENT_TOPIC
    classify = snap.classify_status_snapshots if feed == "status" else snap.classify_incident_snapshots

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            skipped = classify(batch).filter("status != 'ok'").select("file_path", "fetched_at", "status")
            tables.replace_partitions(skipped.withColumn("batch_id", F.lit(batch_id)), f"{path}/skipped={topic}",
                                      ["batch_id"], micro_batch=True)
            messages = feed_messages(batch, feed)
            if kafka_servers:
                publish_messages(messages, topic, kafka_servers=kafka_servers)
            else:
                tables.replace_partitions(messages.withColumn("batch_id", F.lit(batch_id)), f"{path}/topic={topic}",
                                          ["batch_id"], micro_batch=True)
        finally:
            batch.unpersist()

    writer = snapshots.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()
