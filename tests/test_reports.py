"""Reports without reference SQL: brute force, bounds, round trips and quality checks."""

import json
import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from roadflow.operators import accidents as acc_ops
from roadflow.operators import archive as archive_ops
from roadflow.plans import (accidents, combined, incidents, models, monitoring
                            )
from roadflow.schemas import ACCIDENT_STANDARD_LAYOUT
from tests.helpers import duck, rows_equal

R = 6371008.8


def hav(a, b, c, d):
    p1, p2 = np.radians(a), np.radians(c)
    x = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin((np.radians(d) - np.radians(b)) / 2) ** 2
    return 2 * R * np.arcsin(np.sqrt(np.clip(x, 0, 1)))


def test_models_run(spark, sf_dir):
    hot = models.incident_hotspots(spark, sf_dir, k=4).collect()
    inc = incidents.lifecycle_table(spark, sf_dir).count()
    assert sum(r.incidents for r in hot) <= inc and len(hot) <= 4
    fc = models.forecast_daily_users(spark, sf_dir).collect()
    assert len(fc) == 7 and all(r.users_forecast is None or r.users_forecast > 0 for r in fc)
    pred = models.predict_incident_closure(spark, sf_dir).collect()
    assert all(0.0 <= r.probability <= 1.0 for r in pred)
    sev = models.accident_severity_model(spark, sf_dir).collect()
    assert sev and all(math.isfinite(r.weight) for r in sev)


def test_closure_predictions_beat_the_base_rate(spark, sf_dir):
    """The 2019 feed has something to learn; the other one may not."""
    judged = {r.feed: r for r in models.incident_closure_accuracy(spark, sf_dir).collect()}
    r = judged["incident_feed_2019"]
    assert r.train >= 500 and r.test >= 150 and 0 < r.positives < r.test
    assert r.log_loss <= 0.75 * r.base_log_loss and r.auc >= 0.8
    assert judged["incident_messages"].test > 0


def test_prediction_quality_by_hand(spark):
    rows = spark.createDataFrame([(1.0, 0.9), (0.0, 0.9), (0.0, 0.1), (1.0, 0.5)], "label double, probability double")
    r = models.prediction_quality(rows, rows).first()
    assert (r.train, r.test, r.positives, r.base_rate, r.auc) == (4, 4, 2, 0.5, 0.625)
    assert math.isclose(r.base_log_loss, math.log(2))
    assert math.isclose(r.log_loss, -(math.log(0.9) + math.log(0.1) + math.log(0.9) + math.log(0.5)) / 4)
    nothing = models.prediction_quality(rows.limit(0), rows.limit(0)).first()
    assert tuple(nothing) == (0, 0, 0, None, None, None, None)


def test_severity_predictions_beat_the_base_rate(spark, sf_dir):
    rows = models.accident_severity_holdout(spark, sf_dir).toPandas()
    records = spark.read.parquet(f"{sf_dir}/recent_accident_records.parquet")
    served = acc_ops.serve(acc_ops.raw_accidents(records)).withColumn(
        "severe", F.expr("serious_injuries > 0 or fatalities > 0")).filter("severe is not null")
    last = served.agg(F.max("year")).first()[0]
    assert len(rows) == served.filter(F.col("year") == last).count()
    base = served.filter(F.col("year") < last).agg(
        F.avg(F.col("severe").cast("double"))).first()[0]

    def loss(p):
        p = np.clip(p, 0.001, 0.999)
        return float(-np.where(rows.severe, np.log(p), np.log(1 - p)).mean())

    assert loss(rows.probability.to_numpy()) <= 0.9 * loss(np.full(len(rows), base))


def test_accident_links_match_reference_sql(spark, sf_dir):
    con = duck(sf_dir)
    served = accidents.served(spark, sf_dir).select("file_path", "record_no", "date_text", "time_text", "junction").toPandas()
    con.register("served_accidents", served)
    got = [tuple(r) for r in combined.link_accidents_to_incidents(spark, sf_dir).collect()]
    ok, why = rows_equal(got, con.sql(combined.ACCIDENT_LINKS_SQL).fetchall())
    assert ok, why


def test_accidents_find_their_incident(spark, scratch_dir):
    """Made-up accidents and messages: accents, white space and the limits of the hour."""
    def accident(day, time, junction):
        return ";".join({"Fecha": day, "Hora": time, "Enlace": junction}.get(c, "") for c in ACCIDENT_STANDARD_LAYOUT)

    records = [accident("4/6/2018", "8:30", "Túnel  B"), accident("04/06/2018", "08:30", "Norte"),
               accident("04/06/2018", "23:45", "TUNEL B"), accident("04/06/2018", "8:30", " "), accident("31/02/2018", "8:30", "Norte")]
    path = "RAW/2018/1/Listado_accidentes_2018.csv"
    spark.createDataFrame([(path, i, r) for i, r in enumerate(records, 1)], "file_path string, record_no int, record string"
                          ).write.parquet(f"{scratch_dir}/accident_records.parquet")
    seen = [("a", "2018-06-04 09:30", "ALCANCETU\u0301NELB"), ("b", "2018-06-04 08:30", "ObjetoTúnelB"), ("c", "2018-06-04 08:29", "TUNELB"),
            ("d", "2018-06-04 09:31", "TUNELB"), ("e", "2018-06-05 00:10", "tunelb"), ("f", "2018-06-04 08:40", None)]
    messages = [(json.dumps({"Identificador": i, "Fecha": at, "Texto": text, "FechaCierre": "SINCERRAR"}), n)
                for n, (i, at, text) in enumerate(seen)]
    spark.createDataFrame(messages, "msg_value string, kafka_offset long").select(
        F.lit("1").alias("msg_key"), "msg_value", F.lit("IncidenciasTR").alias("topic"), F.lit(0).alias("kafka_partition"),
        "kafka_offset", F.lit("2018-06-05 00:00:00").cast("timestamp_ntz").alias("kafka_ts"),
    ).write.parquet(f"{scratch_dir}/incident_messages.parquet")
    got = {r.record_no: (r.candidates, r.incident_id, r.minutes)
           for r in combined.link_accidents_to_incidents(spark, scratch_dir).collect()}
    assert got == {1: (2, "b", 0), 2: (0, None, None), 3: (1, "e", 25), 4: (0, None, None)}


def test_archive_replay_writes_nothing(spark, sf_dir, scratch_dir):
    messages = monitoring.all_messages(spark, sf_dir)
    first = archive_ops.append_new(messages, f"{scratch_dir}/archive")
    again = archive_ops.append_new(messages, f"{scratch_dir}/archive")
    assert first > 0 and again == 0
    by_day = {(r.topic, r.day): r.messages for r in combined.archive_messages_by_day(spark, sf_dir).collect()}
    assert sum(by_day.values()) == first
