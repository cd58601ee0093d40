"""Publish keyed messages to a topic: Kafka when configured, else topic folders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def publish_messages(messages: DataFrame, topic: str, path: str | None = None,
                     kafka_servers: str | None = None) -> None:
    """Send ``msg_key``/``msg_value`` rows to ``topic``.

    With ``kafka_servers`` the rows go to Kafka through Spark's Kafka sink (the
    ``spark-sql-kafka`` package must be on the classpath). Otherwise they are
    appended as Parquet under ``<path>/topic=<topic>``, a file-based topic that
    the consumers can read as a stream.
    """
    if kafka_servers:
        (messages.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
         .write.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
         .option("topic", topic).save())
        return
    if path is None:
        raise ValueError("give a folder or Kafka servers to publish to")
    messages.write.mode("append").parquet(f"{path.rstrip('/')}/topic={topic}")
