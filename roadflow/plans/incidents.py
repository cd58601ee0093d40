"""Reports on live incidents, built from the incident message topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.operators import incidents as ops
from roadflow.functions.times import micros_between
from roadflow.session import read_table, work_dir
from roadflow.sources import messages as msgs

# Reference SQL (DuckDB) for the incident table, over the raw message table.
INCIDENT_LIFECYCLE_SQL = """
WITH m AS (
  SELECT * FROM incident_messages
  QUALIFY row_number() OVER (PARTITION BY topic, kafka_partition, kafka_offset ORDER BY kafka_ts) = 1
), o AS (
  SELECT kafka_ts, kafka_partition, kafka_offset,
         msg_value->>'$.Identificador' AS incident_id,
         msg_value->>'$.Latitud' AS lat, msg_value->>'$.Longitud' AS lon,
         msg_value->>'$.Codigo' AS code, msg_value->>'$.Texto' AS text,
         msg_value->>'$.FechaCierre' AS fc, msg_value->>'$.Fecha' AS fecha,
         coalesce(replace(replace(msg_value->>'$.FechaCierre', ' ', ''), chr(10), '') <> 'SINCERRAR', false) AS closed
  FROM (SELECT kafka_ts, kafka_partition, kafka_offset,
               CASE WHEN coalesce(CASE WHEN json_valid(msg_value) THEN json_type(msg_value) = 'OBJECT' END, false)
                    THEN msg_value END AS msg_value FROM m)
  WHERE msg_value IS NOT NULL
), f AS (
  SELECT incident_id, fecha AS first_seen FROM o
  WHERE incident_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY kafka_ts, kafka_partition, kafka_offset) = 1
), c AS (
  SELECT * FROM o WHERE incident_id IS NOT NULL AND closed
  QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY kafka_ts DESC, kafka_partition DESC, kafka_offset DESC) = 1
), e AS (
  SELECT * FROM o WHERE incident_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY kafka_ts, kafka_partition, kafka_offset) = 1
)
SELECT f.incident_id,
       coalesce2.lat, coalesce2.lon, coalesce2.code, coalesce2.text,
       f.first_seen, coalesce2.fc AS closed_raw, c.incident_id IS NOT NULL AS is_closed,
       try_strptime(replace(replace(coalesce2.fc, ' ', ''), chr(10), ''), '%d/%m/%Y%H:%M') AS closed_at
FROM f
LEFT JOIN c USING (incident_id)
JOIN e USING (incident_id)
CROSS JOIN LATERAL (SELECT CASE WHEN c.incident_id IS NOT NULL THEN c.lat ELSE e.lat END AS lat,
                           CASE WHEN c.incident_id IS NOT NULL THEN c.lon ELSE e.lon END AS lon,
                           CASE WHEN c.incident_id IS NOT NULL THEN c.code ELSE e.code END AS code,
                           CASE WHEN c.incident_id IS NOT NULL THEN c.text ELSE e.text END AS text,
                           CASE WHEN c.incident_id IS NOT NULL THEN c.fc ELSE e.fc END AS fc) AS coalesce2
"""


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incident_messages")


def incident_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return msgs.incident_observations(_messages(spark, data_dir))


def lifecycle_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.incident_lifecycle(incident_observations(spark, data_dir))


def incident_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every live incident from all incident messages."""
    return lifecycle_table(spark, data_dir).select(*ops.LIFECYCLE_COLUMNS)


def _distinct_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return incident_observations(spark, data_dir).distinct()


# Reference SQL (DuckDB) for the version history, over the raw message table.
INCIDENT_VERSIONS_SQL = """
WITH o AS (
  SELECT DISTINCT kafka_ts, kafka_partition, kafka_offset, v->>'$.Identificador' AS incident_id,
         v->>'$.Latitud' AS lat, v->>'$.Longitud' AS lon, v->>'$.Codigo' AS code, v->>'$.Texto' AS text,
         v->>'$.FechaCierre' AS closed_raw
  FROM (SELECT *, CASE WHEN CASE WHEN json_valid(msg_value) THEN json_type(msg_value) = 'OBJECT' END
                       THEN msg_value END AS v FROM incident_messages)
  WHERE v->>'$.Identificador' IS NOT NULL
), c AS (
  SELECT *, to_json([lat, lon, code, text, closed_raw]) AS said, lag(said) OVER w IS DISTINCT FROM said AS changed
  FROM o WINDOW w AS (PARTITION BY incident_id ORDER BY kafka_ts, kafka_partition, kafka_offset)
), n AS (
  SELECT *, sum(changed::int) OVER (PARTITION BY incident_id ORDER BY kafka_ts, kafka_partition, kafka_offset) AS version
  FROM c
)
SELECT incident_id, version, any_value(lat), any_value(lon), any_value(code), any_value(text), any_value(closed_raw),
       min(kafka_ts) AS valid_from, lead(min(kafka_ts)) OVER (PARTITION BY incident_id ORDER BY version) AS valid_to,
       count(*) AS observations
FROM n GROUP BY incident_id, version
"""


def incident_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of every live incident, with the time for which each version held."""
    return ops.incident_versions(_distinct_observations(spark, data_dir))


def decode_incident_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct incident message, typed, with the reason it cannot be used.

    The messages are decoded once and written by status: the ``ok`` folder is
    the typed table, the others are the quarantine with the raw values.
    """
    path = work_dir(spark, "incident-decoded")
    decoded = msgs.write_decoded(
        msgs.decode_incident_messages(msgs.distinct_messages(_messages(spark, data_dir)), keep_raw=True), path)
    return decoded.select("kafka_partition", "kafka_offset", "kafka_ts", "status", "incident_id",
                          "lat", "lon", "code", "text", "fecha_cierre", "fecha", "is_closed")


# July 2018 is the batch whose change set the two reports below describe.
CHANGE_BATCH_START = "2018-07-01 00:00:00"
CHANGE_BATCH_END = "2018-08-01 00:00:00"


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.change_sets(incident_observations(spark, data_dir),
                           F.lit(CHANGE_BATCH_START).cast("timestamp_ntz"),
                           F.lit(CHANGE_BATCH_END).cast("timestamp_ntz"))


def new_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents first seen in July 2018, given the table built from earlier messages."""
    return ops.new_incidents(_changes(spark, data_dir))


def incident_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored incidents that July 2018 closes, keeping their stored first sighting."""
    return ops.incident_closures(_changes(spark, data_dir))


def incident_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each closed incident lasted, in minutes."""
    return ops.incident_durations(lifecycle_table(spark, data_dir))


def incident_duration_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident counts and closing times per incident code."""
    return ops.duration_by_code(lifecycle_table(spark, data_dir))


def open_incidents_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of incidents open during each hour of 2018."""
    intervals = ops.open_intervals(lifecycle_table(spark, data_dir))
    return ops.open_per_hour(intervals, "2018-01-01 00:00:00", 365 * 24)


def incidents_opened_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """New incidents per day and code."""
    inc = lifecycle_table(spark, data_dir)
    day = F.try_to_date(F.substring("first_seen", 1, 10), "yyyy-MM-dd")
    return (inc.groupBy(day.alias("day"), "code")
            .agg(F.count(F.lit(1)).alias("incidents"),
                 F.count(F.when(F.col("is_closed"), 1)).alias("closed")))


def stale_open_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open incidents last listed more than a day before the feed's latest poll."""
    state = ops.lifecycle_state(incident_observations(spark, data_dir))
    feed_end = state.select(F.max("last_seen")).scalar()
    hours = micros_between(F.col("last_seen"), feed_end) / F.lit(3_600_000_000.0)
    return (state.filter(F.col("last_closed").isNull() & F.col("last_seen").isNotNull())
            .select("incident_id", F.col("first.fecha").alias("first_seen"), "last_seen",
                    hours.alias("hours_silent"))
            .filter(F.col("hours_silent") > F.lit(24.0)))


def incident_reopen_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents reported open again after their first closing observation."""
    return ops.reopen_attempts(_distinct_observations(spark, data_dir))


def incident_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    from roadflow.sinks.documents import document
    inc = lifecycle_table(spark, data_dir)
    return inc.select("incident_id", document(ops.INCIDENT_DOCUMENT_FIELDS).alias("document"))


def export_incident_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the incident table as serving documents and return what was written."""
    from roadflow.sinks.documents import write_documents
    path = work_dir(spark, "incident-documents")
    write_documents(incident_documents(spark, data_dir), path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB) for the reports above. Each reads the raw message table.
INCIDENT_OBSERVATIONS_SQL = """
  SELECT kafka_ts, kafka_partition, kafka_offset,
         msg_value->>'$.Identificador' AS incident_id, msg_value->>'$.Codigo' AS code,
         msg_value->>'$.Texto' AS text, msg_value->>'$.FechaCierre' AS fc, msg_value->>'$.Fecha' AS fecha,
         coalesce(replace(replace(msg_value->>'$.FechaCierre', ' ', ''), chr(10), '') <> 'SINCERRAR', false) AS closed
  FROM (SELECT kafka_ts, kafka_partition, kafka_offset,
               CASE WHEN coalesce(CASE WHEN json_valid(msg_value) THEN json_type(msg_value) = 'OBJECT' END, false)
                    THEN msg_value END AS msg_value
        FROM (SELECT DISTINCT * FROM incident_messages))
  WHERE msg_value->>'$.Identificador' IS NOT NULL
"""

DECODED_INCIDENT_MESSAGES_SQL = """
SELECT kafka_partition, kafka_offset, kafka_ts,
  CASE WHEN msg_value IS NULL THEN 'null_value' WHEN NOT ok THEN 'bad_json'
       WHEN v->>'$.Identificador' IS NULL THEN 'missing_id' ELSE 'ok' END AS status,
  v->>'$.Identificador' AS incident_id, v->>'$.Latitud' AS lat, v->>'$.Longitud' AS lon,
  v->>'$.Codigo' AS code, v->>'$.Texto' AS text, v->>'$.FechaCierre' AS fecha_cierre,
  v->>'$.Fecha' AS fecha,
  coalesce(replace(replace(v->>'$.FechaCierre', ' ', ''), chr(10), '') <> 'SINCERRAR', false) AS is_closed
FROM (SELECT *, CASE WHEN ok THEN msg_value END AS v
      FROM (SELECT *, coalesce(CASE WHEN json_valid(msg_value) THEN json_type(msg_value) = 'OBJECT' END, false) AS ok
            FROM (SELECT DISTINCT * FROM incident_messages)))
"""

NEW_INCIDENTS_SQL = f"""
WITH o AS ({INCIDENT_OBSERVATIONS_SQL}),
prior AS (SELECT DISTINCT incident_id FROM o WHERE kafka_ts < TIMESTAMP '2018-07-01'),
b AS (SELECT * FROM o WHERE kafka_ts >= TIMESTAMP '2018-07-01' AND kafka_ts < TIMESTAMP '2018-08-01'
      QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY kafka_ts, kafka_partition, kafka_offset) = 1)
SELECT incident_id, fecha AS first_seen, code, fc AS closed_raw, closed AS is_closed
FROM b WHERE incident_id NOT IN (SELECT incident_id FROM prior)
"""

INCIDENT_CLOSURES_SQL = f"""
WITH o AS ({INCIDENT_OBSERVATIONS_SQL}),
prior AS (SELECT * FROM o WHERE kafka_ts < TIMESTAMP '2018-07-01'
          QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY kafka_ts, kafka_partition, kafka_offset) = 1),
b AS (SELECT * FROM o WHERE closed AND kafka_ts >= TIMESTAMP '2018-07-01' AND kafka_ts < TIMESTAMP '2018-08-01'
      QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY kafka_ts DESC, kafka_partition DESC, kafka_offset DESC) = 1)
SELECT b.incident_id, prior.fecha AS first_seen, b.code, b.text, b.fc AS closed_raw
FROM b JOIN prior USING (incident_id)
"""

INCIDENT_DURATIONS_SQL = f"""
WITH lc AS ({INCIDENT_LIFECYCLE_SQL})
SELECT incident_id, code, try_strptime(first_seen, '%Y-%m-%d %H:%M') AS first_seen_at, closed_at,
       epoch(closed_at - try_strptime(first_seen, '%Y-%m-%d %H:%M')) / 60.0 AS minutes
FROM lc WHERE is_closed AND closed_at IS NOT NULL
"""

INCIDENT_DURATION_BY_CODE_SQL = f"""
WITH lc AS ({INCIDENT_LIFECYCLE_SQL}),
d AS (SELECT incident_id, epoch(closed_at - try_strptime(first_seen, '%Y-%m-%d %H:%M')) / 60.0 AS minutes
      FROM lc WHERE is_closed AND closed_at IS NOT NULL)
SELECT code, count(*) AS incidents, count(*) FILTER (WHERE is_closed) AS closed, count(*) FILTER (WHERE is_closed AND closed_at IS NOT NULL) AS timed,
       avg(d.minutes) AS mean_minutes, quantile_disc(d.minutes, 0.5) AS median_minutes, max(d.minutes) AS max_minutes
FROM lc LEFT JOIN d USING (incident_id) GROUP BY code
"""

INCIDENTS_OPENED_PER_DAY_SQL = f"""
WITH lc AS ({INCIDENT_LIFECYCLE_SQL})
SELECT try_strptime(substr(first_seen, 1, 10), '%Y-%m-%d')::DATE AS day, code,
       count(*) AS incidents, count(*) FILTER (WHERE is_closed) AS closed
FROM lc GROUP BY ALL
"""

OPEN_INCIDENTS_HOURLY_SQL = f"""
WITH lc AS ({INCIDENT_LIFECYCLE_SQL}),
iv AS (SELECT try_strptime(first_seen, '%Y-%m-%d %H:%M') AS s, CASE WHEN is_closed THEN closed_at END AS e
       FROM lc WHERE try_strptime(first_seen, '%Y-%m-%d %H:%M') IS NOT NULL AND (NOT is_closed OR closed_at IS NOT NULL)),
h AS (SELECT TIMESTAMP '2018-01-01' + INTERVAL (i) HOUR AS hour_start FROM range(8760) t(i))
SELECT hour_start, count(iv.s) AS open_incidents
FROM h LEFT JOIN iv ON iv.s < h.hour_start + INTERVAL 1 HOUR AND (iv.e IS NULL OR iv.e > h.hour_start)
GROUP BY hour_start
"""

STALE_OPEN_INCIDENTS_SQL = f"""
WITH lc AS ({INCIDENT_LIFECYCLE_SQL}), o AS ({INCIDENT_OBSERVATIONS_SQL}),
ls AS (SELECT incident_id, max(try_strptime(fecha, '%Y-%m-%d %H:%M')) AS last_seen FROM o GROUP BY 1),
fe AS (SELECT max(try_strptime(fecha, '%Y-%m-%d %H:%M')) AS feed_end FROM o)
SELECT lc.incident_id, lc.first_seen, ls.last_seen, epoch(fe.feed_end - ls.last_seen) / 3600.0 AS hours_silent
FROM lc JOIN ls USING (incident_id), fe
WHERE NOT lc.is_closed AND epoch(fe.feed_end - ls.last_seen) / 3600.0 > 24
"""

INCIDENT_REOPEN_ATTEMPTS_SQL = f"""
WITH o AS ({INCIDENT_OBSERVATIONS_SQL}),
fc AS (SELECT incident_id, kafka_ts, kafka_partition, kafka_offset, fc FROM o WHERE closed
       QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY kafka_ts, kafka_partition, kafka_offset) = 1)
SELECT fc.incident_id, fc.fc AS first_closed_raw, count(*) AS open_after_close
FROM fc JOIN o ON o.incident_id = fc.incident_id AND NOT o.closed
  AND (o.kafka_ts, o.kafka_partition, o.kafka_offset) > (fc.kafka_ts, fc.kafka_partition, fc.kafka_offset)
GROUP BY ALL
"""
