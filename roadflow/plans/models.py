"""Models learnt from the feeds: hotspots, forecasts and risk scores.

All training runs on Spark: MLlib estimators (distributed gradient steps and
k-means iterations) or grouped aggregations; nothing is pulled to the driver.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadflow.functions.geo import EARTH_RADIUS_M, haversine_m
from roadflow.functions.times import minutes_between, parse_minute, weekday_iso
from roadflow.operators import accidents as acc_ops
from roadflow.operators import incidents as inc_ops
from roadflow.plans import accidents as acc_plans
from roadflow.plans import incidents as inc_plans
from roadflow.plans import totals as tot_plans
from roadflow.session import read_table, work_dir
from roadflow.sources.messages import incident_observations

_M_PER_DEG = math.pi * EARTH_RADIUS_M / 180.0
SEED = 7


def incident_hotspots(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Group incident positions into ``k`` hotspot areas with k-means.

    Positions are projected to metres around the mean latitude so that the
    clustering distance is a ground distance. Each hotspot reports its centre,
    how many incidents it holds, how many closed, and its mean radius.
    """
    inc = inc_plans.lifecycle_table(spark, data_dir).select(
        "incident_id", "is_closed", F.col("lat").try_cast("double").alias("lat"),
        F.col("lon").try_cast("double").alias("lon"))
    inc = inc.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~F.isnan("lat") & ~F.isnan("lon"))
    lat0 = inc.select(F.avg("lat")).scalar()
    proj = inc.select(
        "*", (F.col("lat") * F.lit(_M_PER_DEG)).alias("y"),
        (F.col("lon") * F.lit(_M_PER_DEG) * F.cos(F.radians(lat0))).alias("x"))
    feats = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(proj).persist()
    model = KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="hotspot").fit(feats)
    # the assignments are written out, so the summary below reads them instead of
    # recomputing the incident table, and the cache can go
    path = work_dir(spark, "incident-hotspots")
    model.transform(feats).select("incident_id", "is_closed", "lat", "lon", "hotspot").write.parquet(path)
    feats.unpersist()
    assigned = spark.read.parquet(path)
    stats = assigned.groupBy("hotspot").agg(
        F.avg("lat").alias("lat"), F.avg("lon").alias("lon"),
        F.count(F.lit(1)).alias("incidents"), F.count(F.when(F.col("is_closed"), 1)).alias("closed"))
    radius = (assigned.join(stats.select("hotspot", F.col("lat").alias("clat"), F.col("lon").alias("clon")),
                            "hotspot")
              .groupBy("hotspot")
              .agg(F.avg(haversine_m(F.col("lat"), F.col("lon"), F.col("clat"), F.col("clon"))).alias("mean_radius_m")))
    return stats.join(radius, "hotspot").select(F.col("hotspot").cast("int"), "lat", "lon", "incidents",
                                                "closed", "mean_radius_m")


def forecast_daily_users(spark: SparkSession, data_dir: str, weeks: int = 4,
                         horizon: int = 7) -> DataFrame:
    """Forecast users for the ``horizon`` days after the last known day.

    The forecast for a day is the mean of the same weekday over the last
    ``weeks`` weeks before the last known day (a seasonal average), scaled by
    the ratio of the last ``weeks`` weeks to the ``weeks`` weeks before them
    (the recent trend). ``basis_days`` counts the days behind each value.
    """
    latest = tot_plans.latest(spark, data_dir).filter(F.col("users").isNotNull()).select("day", "users")
    last_day = latest.select(F.max("day")).scalar()
    span = weeks * 7
    rows = latest.withColumn("age", F.datediff(last_day, F.col("day")))
    recent = rows.filter(F.col("age") < span)
    now = rows.select(F.avg(F.when(F.col("age") < span, F.col("users")))).scalar()
    before = rows.select(F.avg(F.when((F.col("age") >= span) & (F.col("age") < 2 * span),
                                      F.col("users")))).scalar()
    profile = recent.groupBy(weekday_iso("day").alias("weekday")).agg(
        F.avg("users").alias("base"), F.count(F.lit(1)).alias("basis_days"))
    days = spark.range(1, horizon + 1).select(F.date_add(last_day, F.col("id").cast("int")).alias("day"))
    factor = F.coalesce(now / before, F.lit(1.0))
    return (days.withColumn("weekday", weekday_iso("day"))
            .join(profile, "weekday", "left")
            .select("day", "weekday", (F.col("base") * factor).alias("users_forecast"),
                    F.coalesce("basis_days", F.lit(0)).alias("basis_days")))


def _encoded(cats: list[str], nums: list[str]) -> list:
    stages = []
    for c in cats:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep"))
    stages.append(OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats],
                                handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[f"{c}_v" for c in cats] + nums, outputCol="features",
                                  handleInvalid="keep"))
    return stages


def _classifier(cats: list[str], nums: list[str]) -> Pipeline:
    """Logistic regression of ``label`` on text features and numbers."""
    return Pipeline(stages=_encoded(cats, nums) + [
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50)])


def _closure_examples(messages: DataFrame) -> DataFrame:
    """One row per incident with what its first observation tells, and whether it closed within an hour.

    Incidents without a usable first minute, or closed without a stated time, are left out.
    """
    state = inc_ops.lifecycle_state(incident_observations(messages))
    rows = inc_ops.finalize_state(state, keep_state=True)
    seen = parse_minute("first_seen")
    soon = F.col("is_closed") & (minutes_between(seen, F.col("closed_at")) <= 60)
    return rows.filter(seen.isNotNull() & (~F.col("is_closed") | F.col("closed_at").isNotNull())).select(
        "incident_id", "first_seen", seen.alias("seen_at"), F.coalesce("first.code", F.lit("?")).alias("code"),
        F.hour(seen).cast("string").alias("hour"), weekday_iso(seen).cast("string").alias("weekday"),
        soon.cast("double").alias("label"))


def closure_predictions(messages: DataFrame, split: str) -> tuple[DataFrame, DataFrame]:
    """Incidents first seen before ``split``, and the later ones with the ``probability`` learnt from those.

    Without earlier incidents the probability is null.
    """
    spark, path = messages.sparkSession, work_dir(messages.sparkSession, "closure-examples")
    _closure_examples(messages).write.parquet(path)
    rows = spark.read.parquet(path)
    earlier = F.col("seen_at") < F.lit(split).cast("timestamp_ntz")
    train, test = rows.filter(earlier), rows.filter(~earlier)
    if train.isEmpty():
        return train, test.withColumn("probability", F.lit(None).cast("double"))
    model = _classifier(["code", "hour", "weekday"], []).fit(train)
    return train, model.transform(test).withColumn("probability", vector_to_array("probability")[1])


def predict_incident_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance, at first sighting, that an incident closes within one hour.

    Learnt from the code, hour and weekday of incidents first seen before October 2018. The later
    ones are returned with their actual outcome.
    """
    _, test = closure_predictions(read_table(spark, data_dir, "incident_messages"), "2018-10-01 00:00:00")
    return test.select("incident_id", "first_seen", "probability", F.col("label").cast("boolean").alias("closed_within_hour"))


def prediction_quality(train: DataFrame, test: DataFrame) -> DataFrame:
    """One row that compares ``probability`` in ``test`` with always predicting the share of ``train``.

    Undefined values are null: losses without rows, the AUC without both outcomes.
    """
    # Equal predictions share a row, so few rows are ranked: one for each combination of features at most.
    groups = test.groupBy("probability").agg(F.sum("label").alias("yes"), F.sum(1 - F.col("label")).alias("no"))
    lower = Window.orderBy("probability").rowsBetween(Window.unboundedPreceding, -1)
    won = F.col("yes") * (F.coalesce(F.sum("no").over(lower), F.lit(0.0)) + F.col("no") / 2)
    yes, no = (F.coalesce(F.sum(c), F.lit(0.0)) for c in ("yes", "no"))

    def log_loss(probability: Column) -> Column:
        p = F.when(probability.isNotNull(), F.least(F.greatest(probability, F.lit(0.001)), F.lit(0.999)))
        return F.try_divide(-F.sum(F.col("yes") * F.log(p) + F.col("no") * F.log(1 - p)), yes + no)

    base_rate = train.select(F.avg("label")).scalar()
    return groups.withColumns({"won": won, "base_rate": base_rate}).agg(
        (yes + no).cast("long").alias("test"), yes.cast("long").alias("positives"),
        log_loss(F.col("base_rate")).alias("base_log_loss"), log_loss(F.col("probability")).alias("log_loss"),
        F.when(F.count("probability") > 0, F.try_divide(F.sum("won"), yes * no)).alias("auc"),
    ).select(train.select(F.count(F.lit(1))).scalar().alias("train"), "test", "positives", base_rate.alias("base_rate"),
             "base_log_loss", "log_loss", "auc")


def incident_closure_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well closing within an hour is predicted for the last quarter of each feed's year."""
    rows = None
    for feed, year in (("incident_messages", 2018), ("incident_feed_2019", 2019)):
        judged = prediction_quality(*closure_predictions(read_table(spark, data_dir, feed), f"{year}-10-01 00:00:00"))
        judged = judged.select(F.lit(feed).alias("feed"), "*")
        rows = judged if rows is None else rows.union(judged)
    return rows


def _slot_names(field, size: int) -> list[str]:
    """Names of the slots of an assembled feature vector, from its ML metadata."""
    names = [f"feature_{i}" for i in range(size)]
    attrs = field.metadata.get("ml_attr", {}).get("attrs", {})
    for group in attrs.values():
        for a in group:
            if a["idx"] < size:
                names[a["idx"]] = a.get("name", names[a["idx"]])
    return names


_ACCIDENT_TEXTS = ["accident_type", "collision_type", "carriageway", "surface_state", "traffic_state",
                   "hour_band", "weekday"]
_ACCIDENT_NUMBERS = ["vehicles", "cars", "motorcycles", "heavy_vehicles"]


def _severity_examples(served: DataFrame) -> DataFrame:
    """Served accidents as features and ``severe``: a serious injury or a death, null where a count is."""
    t = F.col("time_text")
    hour = F.when(t.rlike(r"^[0-9]{1,2}:[0-9]{2}$"), F.split(t, ":")[0].cast("int"))
    harmed, died = F.col("serious_injuries"), F.col("fatalities")
    return served.select(
        "file_path", "record_no", "year",
        *[F.coalesce(F.col(c), F.lit("?")).alias(c) for c in _ACCIDENT_TEXTS[:5]],
        F.coalesce((hour / 3).cast("int").cast("string"), F.lit("?")).alias("hour_band"),
        F.coalesce(weekday_iso(acc_ops.accident_date("date_text")).cast("string"), F.lit("?")).alias("weekday"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in _ACCIDENT_NUMBERS],
        ((harmed > 0) | (died > 0)).alias("severe"))


def accident_severity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which accident features go with serious injuries or fatalities.

    A logistic regression over the served accidents (type, collision,
    carriageway, surface, traffic state, hour band, weekday and vehicle
    counts) predicts whether an accident had a serious injury or a death.
    One row per feature value with its weight and odds ratio, strongest first.
    """
    rows = _severity_examples(acc_plans.served(spark, data_dir)).withColumn(
        "label", F.coalesce("severe", F.lit(False)).cast("double")).persist()
    model = _classifier(_ACCIDENT_TEXTS, _ACCIDENT_NUMBERS).fit(rows)
    lr = model.stages[-1]
    weights = [float(w) for w in lr.coefficients.toArray()]
    names = _slot_names(model.transform(rows).schema["features"], len(weights))
    rows.unpersist()
    out = spark.createDataFrame(list(zip(names, [float(w) for w in weights])), "feature string, weight double")
    return (out.withColumn("odds_ratio", F.exp("weight"))
            .withColumn("rank", F.row_number().over(Window.orderBy(F.abs(F.col("weight")).desc(), "feature")))
            .select("rank", "feature", "weight", "odds_ratio"))


def accident_severity_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of a serious injury or a death for the last year's accidents, learnt from the years before."""
    records = read_table(spark, data_dir, "recent_accident_records")
    path = work_dir(spark, "severity-examples")
    _severity_examples(acc_ops.serve(acc_ops.raw_accidents(records))).filter("severe is not null").withColumn(
        "label", F.col("severe").cast("double")).write.parquet(path)
    rows = spark.read.parquet(path)
    last = rows.agg(F.max("year")).first()[0]
    train, test = rows.filter(F.col("year") < last), rows.filter(F.col("year") == last)
    if train.isEmpty():
        return rows.limit(0).select("file_path", "record_no", "severe", F.lit(0.0).alias("probability"))
    model = _classifier(_ACCIDENT_TEXTS, _ACCIDENT_NUMBERS).fit(train)
    return model.transform(test).select(
        "file_path", "record_no", "severe", vector_to_array("probability")[1].alias("probability"))
