"""Reports that combine several datasets: usage, incidents, accidents, congestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.functions.text import bare_letters
from roadflow.functions.times import floor_to_seconds, parse_minute, parse_ntz, whole_minutes_between
from roadflow.operators import accidents as acc_ops
from roadflow.operators import archive as archive_ops
from roadflow.plans import accidents as acc_plans
from roadflow.plans import incidents as inc_plans
from roadflow.plans import monitoring as mon_plans
from roadflow.plans import snapshots as snap_plans
from roadflow.plans import totals as tot_plans
from roadflow.plans import traffic as traffic_plans
from roadflow.operators import totals as tot_ops
from roadflow.session import read_table, work_dir
from roadflow.sinks import tables
from roadflow.sinks.documents import document, write_documents
from roadflow.sources import messages as msgs

YEAR_2018 = ("2018-01-01", "2018-12-31")


def _days(spark: SparkSession, first: str, last: str) -> DataFrame:
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("day"))


def _accidents_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    served = acc_plans.served(spark, data_dir)
    return (served.select(acc_ops.accident_date("date_text").alias("day"))
            .filter(F.col("day").isNotNull()).groupBy("day").agg(F.count(F.lit(1)).alias("accidents")))


def _incidents_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    inc = inc_plans.lifecycle_table(spark, data_dir)
    day = F.try_to_date(F.substring("first_seen", 1, 10), "yyyy-MM-dd")
    return inc.select(day.alias("day")).filter(F.col("day").isNotNull()).groupBy("day").agg(
        F.count(F.lit(1)).alias("incidents"))


def accident_rate_per_vehicle_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly accidents per million vehicle-kilometres."""
    served = acc_plans.served(spark, data_dir)
    acc = (served.select(F.trunc(acc_ops.accident_date("date_text"), "month").alias("month"))
           .filter(F.col("month").isNotNull()).groupBy("month").agg(F.count(F.lit(1)).alias("accidents")))
    exposure = (tot_plans.latest(spark, data_dir)
                .groupBy(F.trunc("day", "month").alias("month"))
                .agg(F.sum("total_vehicle_km").alias("vehicle_km"))
                .filter(F.col("month").isNotNull()))
    rate = F.when(F.col("vehicle_km") != 0, F.col("accidents") / F.col("vehicle_km") * F.lit(1_000_000.0))
    return acc.join(exposure, "month").select("month", "accidents", "vehicle_km", rate.alias("rate"))


def incidents_vs_accidents_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live incidents opened and accidents recorded per day of 2018."""
    days = _days(spark, *YEAR_2018)
    return (days.join(_incidents_per_day(spark, data_dir), "day", "left")
            .join(_accidents_per_day(spark, data_dir), "day", "left")
            .select("day", F.coalesce("incidents", F.lit(0)).alias("incidents"),
                    F.coalesce("accidents", F.lit(0)).alias("accidents")))


def daily_kpi_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per day of 2018: usage, incidents, accidents and congestion."""
    days = _days(spark, *YEAR_2018)
    usage = tot_plans.latest(spark, data_dir).select("day", "users", "mean_speed")
    pts = (traffic_plans.points(spark, data_dir).filter(F.col("observed_at").isNotNull())
           .groupBy(F.to_date("observed_at").alias("day"))
           .agg(F.count(F.lit(1)).alias("status_points"), F.count(F.when(F.col("is_red"), 1)).alias("_red")))
    return (days.join(usage, "day", "left")
            .join(_incidents_per_day(spark, data_dir), "day", "left")
            .join(_accidents_per_day(spark, data_dir), "day", "left")
            .join(pts, "day", "left")
            .select("day", "users", "mean_speed",
                    F.coalesce("incidents", F.lit(0)).alias("incidents_opened"),
                    F.coalesce("accidents", F.lit(0)).alias("accidents"),
                    F.coalesce("status_points", F.lit(0)).alias("status_points"),
                    F.when(F.col("status_points") > 0, F.col("_red") / F.col("status_points")).alias("red_share")))


def link_accidents_to_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each accident, the live incident that reported it and how many minutes that took.

    A candidate is first seen within an hour after the accident and names its junction. Accidents of
    one junction and minute are looked up together.
    """
    at = parse_ntz(F.concat_ws(" ", "date_text", "time_text"), "d/M/yyyy H:mm")
    accidents = acc_plans.served(spark, data_dir).select(
        "file_path", "record_no", at.alias("accident_at"), bare_letters("junction").alias("place")
    ).filter(F.col("accident_at").isNotNull())
    asked = accidents.filter("place != ''").select("accident_at", "place").distinct().withColumn(
        "hour", floor_to_seconds("accident_at", 3600))
    seen = inc_plans.lifecycle_table(spark, data_dir).select(
        "incident_id", parse_minute("first_seen").alias("seen_at"), bare_letters("text").alias("said")
    ).filter(F.col("seen_at").isNotNull() & F.col("said").isNotNull())
    started = floor_to_seconds("seen_at", 3600)
    nearby = seen.withColumn("hour", F.explode(F.array(started, F.timestamp_add("HOUR", F.lit(-1), started))))
    minutes = whole_minutes_between("accident_at", "seen_at")
    found = (asked.join(nearby, "hour").filter(minutes.between(0, 60) & F.contains("said", "place"))
             .groupBy("accident_at", "place")
             .agg(F.count(F.lit(1)).alias("candidates"), F.min(F.struct("seen_at", "incident_id")).alias("first")))
    return accidents.join(found, ["accident_at", "place"], "left").select(
        "file_path", "record_no", "accident_at", F.coalesce("candidates", F.lit(0)).alias("candidates"),
        "first.incident_id", whole_minutes_between("accident_at", "first.seen_at").cast("int").alias("minutes"))


# Reference SQL (DuckDB) for the links between served accidents (a view) and incidents.
ACCIDENT_LINKS_SQL = f"""
WITH i AS (
  SELECT incident_id, try_strptime(first_seen, '%Y-%m-%d %H:%M') AS seen,
         regexp_replace(strip_accents(nfc_normalize(lower(text))), '\\s+', '', 'g') AS said
  FROM ({inc_plans.INCIDENT_LIFECYCLE_SQL})
), a AS (
  SELECT file_path, record_no, try_strptime(date_text || ' ' || time_text, '%d/%m/%Y %H:%M') AS accident_at,
         regexp_replace(strip_accents(nfc_normalize(lower(junction))), '\\s+', '', 'g') AS place
  FROM served_accidents
)
SELECT file_path, record_no, accident_at, count(incident_id) AS candidates, arg_min(incident_id, (seen, incident_id)),
       datediff('minute', accident_at, min(seen)) AS minutes
FROM a LEFT JOIN i ON seen BETWEEN accident_at AND accident_at + INTERVAL 60 MINUTE AND place <> '' AND contains(said, place)
WHERE accident_at IS NOT NULL GROUP BY file_path, record_no, accident_at
"""


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, accepted and rejected by each ingest job."""
    def message_counts(table: str, decode) -> DataFrame:
        raw = read_table(spark, data_dir, table)
        rows_in = raw.select(F.count(F.lit(1))).scalar()
        dec = decode(msgs.distinct_messages(raw)).agg(
            F.count(F.when(F.col("status") == "ok", 1)).alias("accepted"),
            F.count(F.when(F.col("status") != "ok", 1)).alias("rejected"))
        return dec.select(F.lit(table).alias("source"), rows_in.alias("rows_in"), "accepted", "rejected")

    frames = [message_counts("incident_messages", msgs.decode_incident_messages),
              message_counts("status_messages", msgs.decode_status_messages)]
    cls = snap_plans.classified(spark, data_dir)
    for feed, table in [("status", "status_snapshots"), ("incident", "incident_snapshots")]:
        frames.append(cls.filter(F.col("feed") == feed).agg(
            F.count(F.lit(1)).alias("rows_in"),
            F.count(F.when(F.col("status") == "ok", 1)).alias("accepted"),
            F.count(F.when(F.col("status") != "ok", 1)).alias("rejected")).select(
            F.lit(table).alias("source"), "*"))
    clean = tot_ops.clean_daily_totals(read_table(spark, data_dir, "usage_history"))
    frames.append(clean.agg(F.count(F.lit(1)).alias("rows_in"),
                            F.count("day").alias("accepted"),
                            F.count(F.when(F.col("day").isNull(), 1)).alias("rejected"))
                  .select(F.lit("usage_history").alias("source"), "*"))
    records = read_table(spark, data_dir, "accident_records")
    widths = records.select("record_no", acc_ops.field_count(F.col("record")).alias("w"))
    frames.append(widths.agg(F.count(F.lit(1)).alias("rows_in"),
                             F.count(F.when((F.col("record_no") > 0) & (F.col("w") == 40), 1)).alias("accepted"),
                             F.count(F.when((F.col("record_no") > 0) & (F.col("w") != 40), 1)).alias("rejected"))
                  .select(F.lit("accident_records").alias("source"), "*"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def archive_messages_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive both topics by each message's own stated day; report what was written."""
    path = work_dir(spark, "message-archive")
    archive_ops.append_new(mon_plans.all_messages(spark, data_dir), path)
    archived = tables.read_or_empty(spark, path, "topic string, day date")
    return (archived.groupBy("topic", "day")
            .agg(F.count(F.lit(1)).alias("messages")))


# Serving document field names of a traffic point, with their columns.
TRAFFIC_DOCUMENT_FIELDS = [
    ("idEstadoTrafico", "point_id"), ("latitud", "lat_text"), ("longitud", "lon_text"),
    ("colorEstado", "color"), ("fechaEstado", "fecha"),
]


def served_traffic_points(points: DataFrame) -> DataFrame:
    """Served traffic rows from decoded status messages: one per message."""
    return points.select(
        "kafka_partition", "kafka_offset",
        F.concat("lat_text", "lon_text", "fecha").alias("point_id"),
        F.col("lat_text").try_cast("double").alias("lat"),
        F.col("lon_text").try_cast("double").alias("lon"),
        "color", "observed_at", "lat_text", "lon_text", "fecha")


def export_traffic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render served traffic points as documents and return what was written."""
    rows = served_traffic_points(traffic_plans.points(spark, data_dir))
    docs = rows.select("kafka_partition", "kafka_offset",
                       document(TRAFFIC_DOCUMENT_FIELDS).alias("document"))
    out = work_dir(spark, "traffic-documents")
    write_documents(docs, out)
    return spark.read.parquet(out)


# Reference SQL (DuckDB): archived messages per topic and stated day.
ARCHIVED_MESSAGES_BY_DAY_SQL = """
SELECT topic, TRY_CAST(substr(v->>'$.Fecha', 1, 10) AS DATE) AS day, count(*) AS messages
FROM (SELECT topic, CASE WHEN coalesce(CASE WHEN json_valid(msg_value) THEN json_type(msg_value) = 'OBJECT' END, false)
                         THEN msg_value END AS v
      FROM (SELECT DISTINCT * FROM (SELECT * FROM incident_messages UNION ALL SELECT * FROM status_messages)))
WHERE v IS NOT NULL GROUP BY ALL
"""
