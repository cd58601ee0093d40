"""Streaming sources: message topics and landed snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.schemas import MESSAGE_SCHEMA, SNAPSHOT_SCHEMA


def table_stream(spark: SparkSession, data_dir: str, name: str, schema,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name`` landing in ``data_dir``, as Parquet files or as folders of them."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}*.parquet")


def message_stream(spark: SparkSession, data_dir: str, name: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A message topic landed as Parquet files (same columns as the Kafka source)."""
    return table_stream(spark, data_dir, name, MESSAGE_SCHEMA, max_files_per_trigger)


def kafka_stream(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """A topic read from Kafka, in the same columns as :func:`message_stream`.

    Needs the ``spark-sql-kafka`` package on the classpath.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", "earliest").load())
    return raw.select(F.col("key").cast("string").alias("msg_key"),
                      F.col("value").cast("string").alias("msg_value"), "topic",
                      F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
                      F.col("timestamp").cast("timestamp_ntz").alias("kafka_ts"))


def snapshot_stream(spark: SparkSession, data_dir: str, name: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    return table_stream(spark, data_dir, name, SNAPSHOT_SCHEMA, max_files_per_trigger)
