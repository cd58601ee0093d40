"""Feed health: re-deliveries, arrival lag, message keys, load counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.functions.hashing import java_string_hash
from roadflow.functions.times import micros_between, parse_minute
from roadflow.schemas import MESSAGE_KEY
from roadflow.session import read_table
from roadflow.sources import messages as msgs

TOPIC_TABLES = ["incident_messages", "status_messages"]
LATE_AFTER_S = 600.0


def all_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both message tables as one frame (same columns)."""
    frames = [read_table(spark, data_dir, t) for t in TOPIC_TABLES]
    return frames[0].unionByName(frames[1])


def stated_minutes(messages: DataFrame) -> DataFrame:
    """Distinct messages whose value is a JSON object with a parseable Fecha,
    with ``lag_s``: arrival time minus the stated minute, in seconds."""
    schema = T.StructType([T.StructField("Fecha", T.StringType())])
    df = msgs.with_json_object(msgs.distinct_messages(messages), schema, "_j")
    df = df.filter(F.col("_j").isNotNull()).select(*MESSAGE_KEY, "kafka_ts", F.col("_j.Fecha").alias("fecha"))
    df = df.withColumn("fecha_at", parse_minute("fecha")).filter(F.col("fecha_at").isNotNull())
    return (df.withColumn("lag_us", micros_between("fecha_at", "kafka_ts"))
            .withColumn("lag_s", F.col("lag_us") / F.lit(1_000_000.0)))


def duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-delivered messages per topic partition."""
    m = all_messages(spark, data_dir)
    per_offset = m.groupBy(*MESSAGE_KEY).agg(F.count(F.lit(1)).alias("copies"))
    counts = per_offset.groupBy("topic", "kafka_partition").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("messages"))
    values = (m.filter(F.col("msg_value").isNotNull())
              .select("topic", "kafka_partition", "msg_value", "kafka_offset").distinct()
              .groupBy("topic", "kafka_partition", "msg_value").agg(F.count(F.lit(1)).alias("offsets"))
              .filter(F.col("offsets") > 1)
              .groupBy("topic", "kafka_partition").agg(F.count(F.lit(1)).alias("repeated_values")))
    return (counts.join(values, ["topic", "kafka_partition"], "left")
            .select("topic", "kafka_partition", "rows", "messages",
                    (F.col("rows") - F.col("messages")).alias("redelivered"),
                    F.coalesce(F.col("repeated_values"), F.lit(0)).alias("repeated_values")))


def message_lag_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay between a message's stated minute and its arrival, per topic and day."""
    lag = stated_minutes(all_messages(spark, data_dir))
    return (lag.groupBy("topic", F.to_date("fecha_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 (F.avg("lag_us") / F.lit(1_000_000.0)).alias("mean_lag_s"),  # exact integer sum
                 F.max("lag_s").alias("max_lag_s"),
                 F.count(F.when(F.col("lag_s") > LATE_AFTER_S, 1)).alias("late")))


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message that arrived more than ten minutes after its stated minute."""
    lag = stated_minutes(all_messages(spark, data_dir))
    return (lag.filter(F.col("lag_s") > LATE_AFTER_S)
            .select("topic", "kafka_partition", "kafka_offset", "fecha", "kafka_ts", "lag_s"))


def approx_message_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of arrival lag per topic.

    ``percentile_approx`` with accuracy 10,000 keeps a mergeable summary whose
    rank error is at most n / 10,000.
    """
    lag = stated_minutes(all_messages(spark, data_dir))
    q = F.percentile_approx("lag_s", [0.5, 0.9, 0.99], 10000)
    return (lag.groupBy("topic").agg(F.count(F.lit(1)).alias("messages"), q.alias("q"))
            .select("topic", "messages", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def verify_message_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each message key against the sender's hash of the value."""
    m = msgs.distinct_messages(all_messages(spark, data_dir)).filter(F.col("msg_value").isNotNull())
    expected = java_string_hash("msg_value")
    return m.select("topic", "kafka_partition", "kafka_offset", "msg_key",
                    expected.alias("expected_key")).withColumn(
        "matches", F.coalesce(F.col("msg_key") == F.col("expected_key"), F.lit(False)))


def approx_heavy_incidents(spark: SparkSession, data_dir: str, share: float = 0.01,
                           epsilon: float = 0.001, delta: float = 0.001) -> DataFrame:
    """Incidents with at least ``share`` of all incident observations, in bounded memory.

    A count-min sketch of ``e / epsilon`` x ``ln(1 / delta)`` counters (19,033
    by default) is built with a grouped count, so no task holds more counters
    than that. Each observation then looks up its id's estimate in the sketch;
    only rows of ids estimated at ``share`` or more go on to be grouped, and
    each such id keeps its estimate. Estimates never undercount and exceed the
    true count by more than ``epsilon * n`` only with probability ``delta``.
    """
    from roadflow.operators import sketches

    obs = msgs.decode_incident_messages(msgs.distinct_messages(read_table(spark, data_dir, "incident_messages")))
    ids = obs.filter(F.col("status") == F.lit("ok")).select("incident_id")
    width, depth = sketches.dimensions(epsilon, delta)
    sketch = sketches.build(ids, "incident_id", width, depth)
    total = ids.select(F.count(F.lit(1))).scalar()
    est = sketches.estimate(sketch, F.col("incident_id"), width, depth)
    heavy = ids.select("incident_id", est.alias("count_est")).filter(F.col("count_est") >= total * F.lit(share))
    return heavy.groupBy("incident_id").agg(F.max("count_est").alias("count_est"))


# Reference SQL (DuckDB) for the reports above, over both raw message tables.
_ALL = "(SELECT DISTINCT * FROM (SELECT * FROM incident_messages UNION ALL SELECT * FROM status_messages))"
_LAGS = f"""
  SELECT topic, kafka_partition, kafka_offset, kafka_ts, fecha, fecha_at,
         epoch_us(kafka_ts - fecha_at) AS lag_us, epoch_us(kafka_ts - fecha_at) / 1e6 AS lag_s
  FROM (SELECT *, v->>'$.Fecha' AS fecha, try_strptime(v->>'$.Fecha', '%Y-%m-%d %H:%M') AS fecha_at
        FROM (SELECT *, CASE WHEN coalesce(CASE WHEN json_valid(msg_value) THEN json_type(msg_value) = 'OBJECT' END, false)
                             THEN msg_value END AS v FROM {_ALL}))
  WHERE fecha_at IS NOT NULL
"""

DUPLICATE_MESSAGES_SQL = """
WITH m AS (SELECT * FROM incident_messages UNION ALL SELECT * FROM status_messages),
c AS (SELECT topic, kafka_partition, count(*) AS rows, count(DISTINCT kafka_offset) AS messages FROM m GROUP BY ALL),
r AS (SELECT topic, kafka_partition, count(*) AS repeated_values FROM (
        SELECT topic, kafka_partition, msg_value FROM m WHERE msg_value IS NOT NULL
        GROUP BY ALL HAVING count(DISTINCT kafka_offset) > 1) GROUP BY ALL)
SELECT topic, kafka_partition, rows, messages, rows - messages AS redelivered,
       coalesce(repeated_values, 0) AS repeated_values
FROM c LEFT JOIN r USING (topic, kafka_partition)
"""

MESSAGE_LAG_DAILY_SQL = f"""
SELECT topic, fecha_at::DATE AS day, count(*) AS messages, avg(lag_us) / 1e6 AS mean_lag_s, max(lag_s) AS max_lag_s,
       count(*) FILTER (WHERE lag_s > 600) AS late
FROM ({_LAGS}) GROUP BY ALL
"""

LATE_MESSAGES_SQL = f"""
SELECT topic, kafka_partition, kafka_offset, fecha, kafka_ts, lag_s FROM ({_LAGS}) WHERE lag_s > 600
"""
