"""Streaming consumers of the traffic-status topic and of landed snapshots."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadflow.schemas import MESSAGE_KEY
from roadflow.sinks import tables
from roadflow.sources import messages as msgs
from roadflow.sources import snapshots as snap

DEFAULT_TRIGGER = "10 seconds"
SERVED_COLUMNS = ["kafka_partition", "kafka_offset", "point_id", "lat", "lon", "color", "observed_at"]
SERVED_SCHEMA = ("kafka_partition int, kafka_offset bigint, point_id string, lat double, lon double, "
                 "color string, observed_at timestamp_ntz")


@dataclass
class StatusPaths:
    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def archive(self) -> str:
        return f"{self.root}/archive"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def served(self) -> str:
        return f"{self.root}/traffic_points"


def served_rows(decoded: DataFrame) -> DataFrame:
    """One served row per usable message; point_id joins the original texts."""
    ok = decoded.filter(F.col("status") == F.lit("ok"))
    return ok.select(
        "kafka_partition", "kafka_offset",
        F.concat("lat_text", "lon_text", "fecha").alias("point_id"),
        F.col("lat_text").try_cast("double").alias("lat"),
        F.col("lon_text").try_cast("double").alias("lon"),
        "color", "observed_at")


def archive_by_day(decoded: DataFrame, batch_id: int, archive: str, quarantine: str) -> None:
    """Write a micro-batch of decoded messages under their own day, and apart those without usable content."""
    ok = decoded.filter(F.col("status") == F.lit("ok"))
    day = F.try_to_date(F.substring("fecha", 1, 10), "yyyy-MM-dd")
    tables.replace_partitions(
        ok.drop("msg_value").withColumn("day", day).withColumn("batch_id", F.lit(batch_id)),
        archive, ["day", "batch_id"], micro_batch=True)
    tables.replace_partitions(msgs.quarantine(decoded).withColumn("batch_id", F.lit(batch_id)),
                              quarantine, ["batch_id"], micro_batch=True)


def _process(paths: StatusPaths):
    def process(batch: DataFrame, batch_id: int) -> None:
        decoded = msgs.decode_status_messages(batch, keep_raw=True).persist()
        try:
            archive_by_day(decoded, batch_id, paths.archive, paths.quarantine)
            tables.replace_partitions(served_rows(decoded).withColumn("batch_id", F.lit(batch_id)),
                                      paths.served, ["batch_id"], micro_batch=True)
        finally:
            decoded.unpersist()

    return process


def first_deliveries(messages: DataFrame) -> DataFrame:
    """Each message once, however late a copy of it comes.

    Spark's stream state holds the keys of all messages. There is no watermark, which would
    drop the messages of a late backlog.
    """
    return messages.dropDuplicates(MESSAGE_KEY)


def start_status_consumer(messages: DataFrame, paths: StatusPaths, trigger: str = DEFAULT_TRIGGER,
                          available_now: bool = False) -> StreamingQuery:
    """Archive status messages by day and append one served row per coloured point."""
    writer = (first_deliveries(messages).writeStream
              .option("checkpointLocation", paths.checkpoint)
              .foreachBatch(_process(paths)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def start_snapshot_points(snapshots: DataFrame, out_path: str, checkpoint: str,
                          trigger: str = DEFAULT_TRIGGER, available_now: bool = False) -> StreamingQuery:
    """Turn each newly landed status document into point rows (exactly once)."""
    pts = snap.traffic_points(snapshots).select(
        "file_path", "segment", "position", "point_id", "lat", "lon", "color", "observed_at")
    writer = (pts.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start(out_path)


def start_dedup(messages: DataFrame, out_path: str, checkpoint: str, trigger: str = DEFAULT_TRIGGER,
                available_now: bool = False) -> StreamingQuery:
    """Pass each delivered message exactly once despite re-deliveries."""
    writer = (first_deliveries(messages).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start(out_path)
