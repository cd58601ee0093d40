"""Jobs over landed XML snapshots of the live feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadflow.schemas import INCIDENT_TOPIC, STATUS_TOPIC
from roadflow.session import read_table, work_dir
from roadflow.sinks.messages import publish_messages
from roadflow.sources import snapshots as snap


def classified(spark: SparkSession, data_dir: str) -> DataFrame:
    status = snap.classify_status_snapshots(read_table(spark, data_dir, "status_snapshots"))
    incident = snap.classify_incident_snapshots(read_table(spark, data_dir, "incident_snapshots"))
    cols = ["feed", "file_path", "fetched_at", "status", "records"]
    return status.select(*cols).unionByName(incident.select(*cols))


def classify_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation status of every landed snapshot of both feeds, with the records it yields."""
    return classified(spark, data_dir).select("feed", "file_path", "status", "records")


def snapshot_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily count of landed snapshots by feed and validation status."""
    return (classified(spark, data_dir)
            .groupBy("feed", F.to_date("fetched_at").alias("day"), "status")
            .agg(F.count(F.lit(1)).alias("snapshots"), F.sum("records").cast("long").alias("records")))


def parse_traffic_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served point rows from landed traffic-status snapshots, stamped with the fetch minute."""
    pts = snap.traffic_points(read_table(spark, data_dir, "status_snapshots"))
    return pts.select("file_path", "segment", "position", "point_id", "lat", "lon", "color",
                      "observed_at")


def parse_snapshot_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One observation row per incident listed in a landed incident snapshot."""
    return snap.snapshot_incidents(read_table(spark, data_dir, "incident_snapshots"))


def publish_incident_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one keyed JSON message per listed incident and return what was sent."""
    out = work_dir(spark, "published")
    m = snap.incident_messages_from_snapshots(read_table(spark, data_dir, "incident_snapshots"))
    publish_messages(m, INCIDENT_TOPIC, out)
    return spark.read.parquet(f"{out}/topic={INCIDENT_TOPIC}")


def publish_status_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one keyed JSON message per coloured point and return what was sent."""
    out = work_dir(spark, "published")
    m = snap.status_messages_from_snapshots(read_table(spark, data_dir, "status_snapshots"))
    publish_messages(m, STATUS_TOPIC, out)
    return spark.read.parquet(f"{out}/topic={STATUS_TOPIC}")


def red_road_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kilometres of road reported red in each landed status snapshot.

    A segment's length is the sum of great-circle distances between its
    consecutive positions (those with both coordinates, in document order).
    Per snapshot: segments, total and red kilometres (colour compared
    case-insensitively to #FF0000) and the red share of the length.
    """
    from roadflow.functions.geo import haversine_m

    pts = snap.traffic_points(read_table(spark, data_dir, "status_snapshots"))
    w = Window.partitionBy("file_path", "segment").orderBy("position")
    step = haversine_m(F.lag("lat").over(w), F.lag("lon").over(w), F.col("lat"), F.col("lon"))
    segs = (pts.select("file_path", "observed_at", "segment", "color", step.alias("step_m"))
            .groupBy("file_path", "observed_at", "segment")
            .agg(F.first("color").alias("color"), F.coalesce(F.sum("step_m"), F.lit(0.0)).alias("m")))
    red = F.upper(F.col("color")) == F.lit("#FF0000")
    return (segs.groupBy("file_path", "observed_at")
            .agg(F.count(F.lit(1)).alias("segments"), (F.sum("m") / 1000.0).alias("road_km"),
                 (F.sum(F.when(red, F.col("m")).otherwise(0.0)) / 1000.0).alias("red_km"))
            .withColumn("red_share", F.when(F.col("road_km") > 0, F.col("red_km") / F.col("road_km"))))


def segment_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each road segment, as the whole line that the feed draws, is reported red."""
    reports = snap.segment_reports(read_table(spark, data_dir, "status_snapshots"))
    is_red = F.upper(F.col("color")) == F.lit("#FF0000")
    return reports.groupBy("segment", "points").agg(
        F.count(F.lit(1)).alias("reports"), F.count(F.when(is_red, 1)).alias("red"),
        F.count(F.when(F.col("color").isNull(), 1)).alias("uncoloured"),
    ).withColumn("red_share", F.col("red") / F.col("reports"))


def unchanged_feed_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which a feed delivered the same document again and again, as failed downloads do.

    Runs of equal documents are found within each day first. Only a day's first and last run can go on
    in another day, so no more than these meet in one task.
    """
    periods = None
    for feed, classify in (("status", snap.classify_status_snapshots), ("incident", snap.classify_incident_snapshots)):
        snapshots = read_table(spark, data_dir, f"{feed}_snapshots")
        order = Window.partitionBy("day").orderBy("seq")
        rows = snapshots.select(F.to_date("fetched_at").alias("day"), F.struct("fetched_at", "file_path").alias("seq"),
                                F.sha2("xml", 256).alias("digest"))
        new = (~F.col("digest").eqNullSafe(F.lag("digest").over(order))).cast("int")
        runs = rows.withColumn("new", new).withColumn("run", F.sum("new").over(order)).groupBy("day", "run", "digest").agg(
            F.min("seq").alias("first"), F.max("seq").alias("last"), F.count("*").alias("documents"))
        runs = runs.withColumn("inner", (F.col("run") > 1) & (F.col("run") < F.max("run").over(Window.partitionBy("day"))))

        order = Window.orderBy("first")
        going_on = F.col("digest").eqNullSafe(F.lag("digest").over(order)) & (F.col("day") != F.lag("day").over(order))
        edges = runs.filter("not inner").withColumn("new", F.when(going_on, 0).otherwise(1)).withColumn(
            "run", F.sum("new").over(order)).groupBy("run").agg(
            F.min("first").alias("first"), F.max("last").alias("last"), F.sum("documents").alias("documents"))
        columns = ["first", "last", "documents"]
        found = runs.filter("inner").select(columns).union(edges.select(columns)).filter("documents > 1")
        found = found.select(F.col("first.file_path").alias("first_file"), F.col("first.fetched_at").alias("start"),
                             F.col("last.fetched_at").alias("end"), "documents")
        asked = snapshots.join(found, F.col("file_path") == F.col("first_file"), "left_semi")
        status = classify(asked).select("feed", F.col("file_path").alias("first_file"), "status")
        found = found.join(status, "first_file").select("feed", "first_file", "start", "end", "documents", "status")
        periods = found if periods is None else periods.union(found)
    return periods
