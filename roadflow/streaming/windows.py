"""Event-time congestion streams: red share per window and congestion sessions.

Event time is the stated minute of a status message; the watermark lets a
message be up to ``delay`` behind the latest minute seen before it. Windows
and sessions are emitted once, in append mode, after the watermark passes
them. For a bounded run (``availableNow``), :func:`pending_windows` and
:func:`pending_sessions` read what the state store still holds, so the final
picture is the emitted rows plus the pending ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadflow.functions.times import instant_to_wall, wall_to_instant
from roadflow.schemas import MESSAGE_KEY
from roadflow.sources import messages as msgs

WATERMARK_DELAY = "12 hours"
WINDOW = "5 minutes"
# Minutes are whole, so a gap of at most ten minutes means less than eleven.
# Spark also joins events exactly one gap apart. Minutes ten apart belong together, eleven don't.
SESSION_GAP = "10 minutes 30 seconds"


def timed_points(messages: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Usable status rows with event time, each delivered message once."""
    pts = (msgs.decode_status_messages(messages)
           .filter((F.col("status") == F.lit("ok")) & F.col("observed_at").isNotNull())
           .withColumn("event_time", wall_to_instant("observed_at"))
           .withWatermark("event_time", delay))
    return pts.dropDuplicatesWithinWatermark(MESSAGE_KEY)


def red_share_windows(points: DataFrame, window: str = WINDOW) -> DataFrame:
    return (points.groupBy(F.window("event_time", window))
            .agg(F.count(F.lit(1)).alias("points"),
                 F.sum(F.when(F.col("is_red"), 1).otherwise(0)).alias("red")))


def _window_rows(df: DataFrame, start: str, end: str) -> DataFrame:
    return df.select(instant_to_wall(start).alias("window_start"), instant_to_wall(end).alias("window_end"),
                     F.col("points").cast("long").alias("points"), F.col("red").cast("long").alias("red"),
                     (F.col("red") / F.col("points")).alias("red_share"))


def start_red_share_windows(messages: DataFrame, out_path: str, checkpoint: str,
                            trigger: str = "10 seconds", available_now: bool = False) -> StreamingQuery:
    agg = red_share_windows(timed_points(messages))
    out = _window_rows(agg, "window.start", "window.end")
    writer = (out.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start(out_path)


def _operator_id(spark: SparkSession, checkpoint: str, name: str) -> int | None:
    from roadflow.sinks.tables import table_exists

    if not table_exists(spark, f"{checkpoint}/state"):
        return None
    meta = spark.read.format("state-metadata").load(checkpoint)
    rows = meta.filter(F.col("operatorName") == name).select("operatorId").collect()
    return rows[0][0] if rows else None


WINDOW_SCHEMA = ("window_start timestamp_ntz, window_end timestamp_ntz, points bigint, red bigint, "
                 "red_share double")
SESSION_SCHEMA = "lat_text string, lon_text string, start timestamp_ntz, end timestamp_ntz, red_minutes bigint"


def pending_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Windows still held in state (not yet passed by the watermark)."""
    op = _operator_id(spark, checkpoint, "stateStoreSave")
    if op is None:
        return spark.createDataFrame([], WINDOW_SCHEMA)
    st = spark.read.format("statestore").option("operatorId", op).load(checkpoint)
    flat = st.select(F.col("key.window.start").alias("s"), F.col("key.window.end").alias("e"),
                     F.col("value.count").alias("points"), F.col("value.sum").alias("red"))
    return _window_rows(flat, "s", "e")


def congestion_sessions(points: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    red = points.filter(F.col("is_red")).dropDuplicates(["lat_text", "lon_text", "event_time"])
    return (red.groupBy("lat_text", "lon_text", F.session_window("event_time", gap))
            .agg(F.min("event_time").alias("start"), F.max("event_time").alias("end"),
                 F.count(F.lit(1)).alias("red_minutes")))


def _session_rows(df: DataFrame) -> DataFrame:
    return df.select("lat_text", "lon_text", instant_to_wall("start").alias("start"),
                     instant_to_wall("end").alias("end"), F.col("red_minutes").cast("long"))


def start_congestion_sessions(messages: DataFrame, out_path: str, checkpoint: str,
                              trigger: str = "10 seconds", available_now: bool = False) -> StreamingQuery:
    out = _session_rows(congestion_sessions(timed_points(messages)))
    writer = (out.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start(out_path)


def pending_sessions(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Sessions still open in state."""
    op = _operator_id(spark, checkpoint, "sessionWindowStateStoreSaveExec")
    if op is None:
        return spark.createDataFrame([], SESSION_SCHEMA)
    st = spark.read.format("statestore").option("operatorId", op).load(checkpoint)
    flat = st.select(F.col("value.lat_text").alias("lat_text"), F.col("value.lon_text").alias("lon_text"),
                     F.col("value.min").alias("start"), F.col("value.max").alias("end"),
                     F.col("value.count").alias("red_minutes"))
    return _session_rows(flat)
