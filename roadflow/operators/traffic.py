"""Congestion reports over decoded traffic-status points.

A point row is one distinct status message: ``lat_text``, ``lon_text`` (the
coordinate texts, compared exactly), ``color``, ``is_red`` and ``observed_at``
(the stated minute).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.times import micros_between, weekday_iso, whole_minutes_between

POINT = ["lat_text", "lon_text"]


def _share(num: str, den: str):
    return F.when(F.col(den) > 0, F.col(num) / F.col(den))


def congestion_by_observation(points: DataFrame) -> DataFrame:
    return (points.filter(F.col("observed_at").isNotNull())
            .groupBy("observed_at")
            .agg(F.count(F.lit(1)).alias("points"),
                 F.count(F.when(F.col("is_red"), 1)).alias("red"),
                 F.count(F.when(F.col("color").isNull(), 1)).alias("uncoloured"))
            .withColumn("red_share", _share("red", "points")))


def congestion_by_weekday_hour(points: DataFrame) -> DataFrame:
    rows = points.filter(F.col("observed_at").isNotNull() & F.col("color").isNotNull())
    return (rows.groupBy(weekday_iso("observed_at").alias("weekday"),
                         F.hour("observed_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("points"),
                 F.count(F.when(F.col("is_red"), 1)).alias("red"))
            .withColumn("red_share", _share("red", "points")))


def point_minutes(points: DataFrame) -> DataFrame:
    """One row per point and stated minute: messages and whether any was red."""
    return points.groupBy(*POINT, "observed_at").agg(
        F.count(F.lit(1)).alias("messages"),
        F.max(F.coalesce(F.col("is_red"), F.lit(False))).alias("any_red"))


def point_red_frequency(points: DataFrame) -> DataFrame:
    """Per coordinate: messages, distinct minutes and distinct red minutes."""
    pm = point_minutes(points)
    return (pm.groupBy(*POINT)
            .agg(F.sum("messages").alias("messages"),
                 F.count("observed_at").alias("minutes"),
                 F.count(F.when(F.col("any_red") & F.col("observed_at").isNotNull(), 1)).alias("red_minutes"))
            .withColumn("red_share", _share("red_minutes", "minutes")))


def top_congested_points(frequency: DataFrame, n: int = 20) -> DataFrame:
    order = [F.col("red_minutes").desc(), F.col("lat_text").asc(), F.col("lon_text").asc()]
    top = frequency.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      *POINT, "red_minutes", "minutes")


def red_episodes(points: DataFrame, max_gap_minutes: int = 10) -> DataFrame:
    """Runs of red minutes per point in which consecutive minutes are at most
    ``max_gap_minutes`` apart."""
    red = (points.filter(F.col("is_red") & F.col("observed_at").isNotNull())
           .select(*POINT, "observed_at").distinct())
    w = Window.partitionBy(*POINT).orderBy("observed_at")
    gap = whole_minutes_between(F.lag("observed_at").over(w), F.col("observed_at"))
    starts = red.withColumn("_new", F.when(gap.isNull() | (gap > max_gap_minutes), 1).otherwise(0))
    numbered = starts.withColumn("_ep", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy(*POINT, "_ep")
            .agg(F.min("observed_at").alias("start"), F.max("observed_at").alias("end"),
                 F.count(F.lit(1)).alias("red_minutes"))
            .drop("_ep"))


def feed_gaps(minutes: DataFrame, min_gap_minutes: int = 60) -> DataFrame:
    """Consecutive observed minutes more than ``min_gap_minutes`` apart.

    Gaps inside a day come from a window partitioned by day; gaps between days
    from a window over one summary row per day, so no task sorts all minutes.
    """
    m = minutes.select(F.col("observed_at").alias("t")).filter(F.col("t").isNotNull()).distinct()
    m = m.withColumn("d", F.to_date("t"))
    wd = Window.partitionBy("d").orderBy("t")
    inside = m.select(F.lag("t").over(wd).alias("gap_start"), F.col("t").alias("gap_end"))
    days = m.groupBy("d").agg(F.min("t").alias("first"), F.max("t").alias("last"))
    across = days.select(F.lag("last").over(Window.orderBy("d")).alias("gap_start"),
                         F.col("first").alias("gap_end"))
    pairs = inside.unionByName(across).filter(F.col("gap_start").isNotNull())
    return (pairs.withColumn("minutes", whole_minutes_between("gap_start", "gap_end"))
            .filter(micros_between("gap_start", "gap_end")
                    > F.lit(min_gap_minutes * 60_000_000))
            .select("gap_start", "gap_end", "minutes"))
