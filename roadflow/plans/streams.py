"""Bounded runs of the streaming consumers over the landed topic tables.

Each run streams the table with ``availableNow`` into a fresh folder under
the shared working folder (checkpoint included) and returns the final
served result, read back from what the stream wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.plans.incidents import INCIDENT_LIFECYCLE_SQL as _LIFECYCLE_SQL
from roadflow.plans.incidents import INCIDENT_OBSERVATIONS_SQL
from roadflow.plans.traffic import RED_EPISODES_SQL as _EPISODES_SQL
from roadflow.plans.traffic import STATUS_POINTS_SQL
from roadflow.schemas import INCIDENT_TOPIC, STATUS_TOPIC
from roadflow.session import read_table, work_dir
from roadflow.sinks import tables
from roadflow.sinks.snapshots import land_snapshots
from roadflow.sources.snapshots import read_landed_snapshots
from roadflow.streaming import incidents as inc_stream
from roadflow.streaming import traffic as traffic_stream
from roadflow.streaming import windows as win_stream
from roadflow.streaming.producers import FEED_MESSAGE_SCHEMA, start_feed_producer
from roadflow.streaming.sources import message_stream, snapshot_stream


def _run_incident_queries(spark: SparkSession, data_dir: str, *starts) -> inc_stream.IncidentPaths:
    paths = inc_stream.IncidentPaths(work_dir(spark, "incident-stream"))
    messages = message_stream(spark, data_dir, "incident_messages")
    for query in [start(messages, paths, available_now=True) for start in starts]:
        query.awaitTermination()
    return paths


def stream_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the incident topic: archive by day and keep the incident table up to date."""
    paths = _run_incident_queries(spark, data_dir, inc_stream.start_incident_archive, inc_stream.start_incident_table)
    return inc_stream.incident_table(spark, paths)


def stream_incident_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closure alerts: each incident once, at its first closing observation."""
    paths = _run_incident_queries(spark, data_dir, inc_stream.start_closure_alerts, inc_stream.start_incident_table)
    return inc_stream.closure_alerts(spark, paths)


def stream_open_incident_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of open and closed incidents after the last micro-batch."""
    return inc_stream.latest_counts(spark, _run_incident_queries(spark, data_dir, inc_stream.start_incident_table))


def stream_traffic_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the status topic: archive by day, one served row per coloured point."""
    paths = traffic_stream.StatusPaths(work_dir(spark, "status-stream"))
    q = traffic_stream.start_status_consumer(message_stream(spark, data_dir, "status_messages"), paths,
                                             available_now=True)
    q.awaitTermination()
    served = tables.read_or_empty(spark, paths.served, traffic_stream.SERVED_SCHEMA)
    return served.select(*traffic_stream.SERVED_COLUMNS)


def stream_snapshot_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed status documents become point rows, each document once."""
    base = work_dir(spark, "snapshot-stream")
    q = traffic_stream.start_snapshot_points(snapshot_stream(spark, data_dir, "status_snapshots"),
                                             f"{base}/points", f"{base}/checkpoint", available_now=True)
    q.awaitTermination()
    return spark.read.parquet(f"{base}/points")


def stream_feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both feeds' producers: land every document as a file, and turn new files into keyed messages."""
    base = work_dir(spark, "feed-producers")
    running = []
    for feed in ("status", "incident"):
        land_snapshots(read_table(spark, data_dir, f"{feed}_snapshots"), f"{base}/landing-{feed}")
        running.append(start_feed_producer(read_landed_snapshots(spark, f"{base}/landing-{feed}"), feed,
                                           f"{base}/checkpoint-{feed}", f"{base}/topics", available_now=True))
    for query in running:
        query.awaitTermination()
    sent = [tables.read_or_empty(spark, f"{base}/topics/topic={topic}", FEED_MESSAGE_SCHEMA).select(
        F.lit(topic).alias("topic"), "file_path", "position", "msg_key", "msg_value") for topic in (STATUS_TOPIC, INCIDENT_TOPIC)]
    return sent[0].union(sent[1])


def stream_dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both topics, each delivered message exactly once."""
    base = work_dir(spark, "dedup-stream")
    both = message_stream(spark, data_dir, "incident_messages").unionByName(
        message_stream(spark, data_dir, "status_messages")).select(
        "topic", "kafka_partition", "kafka_offset", "msg_key", "msg_value", "kafka_ts")
    q = traffic_stream.start_dedup(both, f"{base}/messages", f"{base}/checkpoint", available_now=True)
    q.awaitTermination()
    return tables.read_or_empty(spark, f"{base}/messages", both.schema).select(*both.columns)


def stream_red_share_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Red share per five-minute event-time window: emitted plus still pending."""
    base = work_dir(spark, "red-share-stream")
    ck = f"{base}/checkpoint"
    q = win_stream.start_red_share_windows(message_stream(spark, data_dir, "status_messages"),
                                           f"{base}/windows", ck, available_now=True)
    q.awaitTermination()
    emitted = tables.read_or_empty(spark, f"{base}/windows", win_stream.WINDOW_SCHEMA)
    return emitted.unionByName(win_stream.pending_windows(spark, ck))


def stream_congestion_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Congestion sessions per point: emitted plus still open."""
    base = work_dir(spark, "session-stream")
    ck = f"{base}/checkpoint"
    q = win_stream.start_congestion_sessions(message_stream(spark, data_dir, "status_messages"),
                                             f"{base}/sessions", ck, available_now=True)
    q.awaitTermination()
    emitted = tables.read_or_empty(spark, f"{base}/sessions", win_stream.SESSION_SCHEMA)
    return emitted.unionByName(win_stream.pending_sessions(spark, ck))


# Reference SQL (DuckDB) for the final results of the streams above.

STREAM_INCIDENTS_SQL = _LIFECYCLE_SQL

OPEN_INCIDENT_COUNT_SQL = f"""
SELECT count(*) AS incidents, count(*) FILTER (WHERE NOT is_closed) AS open,
       count(*) FILTER (WHERE is_closed) AS closed
FROM ({_LIFECYCLE_SQL})
"""

INCIDENT_CLOSURE_ALERTS_SQL = f"""
WITH o AS ({INCIDENT_OBSERVATIONS_SQL}),
f AS (SELECT incident_id, fecha AS first_seen FROM o
      QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY kafka_ts, kafka_partition, kafka_offset) = 1),
c AS (SELECT incident_id, fc AS closed_raw, kafka_ts AS alerted_at FROM o WHERE closed
      QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY kafka_ts, kafka_partition, kafka_offset) = 1)
SELECT incident_id, first_seen, closed_raw, alerted_at FROM c JOIN f USING (incident_id)
"""

SERVED_TRAFFIC_POINTS_SQL = f"""
SELECT kafka_partition, kafka_offset, lat_text || lon_text || fecha AS point_id,
       TRY_CAST(lat_text AS DOUBLE) AS lat, TRY_CAST(lon_text AS DOUBLE) AS lon, color, observed_at
FROM ({STATUS_POINTS_SQL})
"""

DEDUPLICATED_MESSAGES_SQL = """
SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_key, msg_value, kafka_ts
FROM (SELECT * FROM incident_messages UNION ALL SELECT * FROM status_messages)
"""

CONGESTION_SESSIONS_SQL = _EPISODES_SQL

RED_SHARE_WINDOWS_SQL = f"""
SELECT make_timestamp(epoch_us(observed_at) - epoch_us(observed_at) % 300000000) AS window_start,
       make_timestamp(epoch_us(observed_at) - epoch_us(observed_at) % 300000000 + 300000000) AS window_end,
       count(*) AS points, count(*) FILTER (WHERE is_red) AS red,
       count(*) FILTER (WHERE is_red) / count(*) AS red_share
FROM ({STATUS_POINTS_SQL}) WHERE observed_at IS NOT NULL GROUP BY 1, 2
"""
