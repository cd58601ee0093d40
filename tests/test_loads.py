"""Incremental daily-totals load and yearly accident reloads."""

import datetime as dt

from pyspark.sql import functions as F

from roadflow.operators import accidents as acc_ops
from roadflow.plans.accidents import run_accident_load
from roadflow.schemas import ACCIDENT_RECORD_SCHEMA, HISTORY_SCHEMA

D1 = dt.datetime(2018, 2, 1, 3, 0)
D2 = dt.datetime(2018, 2, 2, 3, 0)


def history(spark, rows):
    """Made-up history rows: (file, fetched_at, day_text, users_text)."""
    full = [(f, t, d, u, "6200 metros", "12 min 30 seg", "10 veh x km", "20 veh x km", "64 km/h")
            for f, t, d, u in rows]
    return spark.createDataFrame(full, HISTORY_SCHEMA).withColumn("position", F.monotonically_increasing_id())


def served(spark, path):
    return sorted((r.source_file, r.day, r.users) for r in spark.read.parquet(path).collect())


HEADER = ";".join(f"h{i}" for i in range(40))


def record(date, counts, description="Alcance", collision=""):
    """A made-up 40-field accident record; ``counts`` fills positions 13 to 20."""
    f = [""] * 40
    f[0], f[1], f[3], f[9], f[10], f[11] = date, "9:05", "77", "ENLACE NORTE", "ALCANCE", collision
    for i, c in enumerate(counts):
        f[12 + i] = c
    f[36] = description
    return ";".join(f)


def records(spark, rows):
    return spark.createDataFrame(rows, ACCIDENT_RECORD_SCHEMA)


def test_layouts_and_defaults(spark):
    path16 = "RAW/2016/d/Listado_accidentes_2016.csv"
    path17 = "RAW/2017/d/Listado_accidentes_2017.csv"
    counts = ["2", "1", "", "x", "9", "2", "1", "0"]
    rows = [(path16, 0, HEADER), (path16, 1, record("1/2/2016", counts)),
            (path17, 0, HEADER), (path17, 1, record("01/02/2017", counts)),
            (path17, 2, record("01/02/2017", [""] * 8, '"texto; con\nsalto y acentuación"')),
            (path17, 3, "1;2;3")]
    served = {(r.year, r.record_no): r for r in acc_ops.serve(acc_ops.raw_accidents(records(spark, rows))).collect()}
    a16, a17, empty = served[(2016, 1)], served[(2017, 1)], served[(2017, 2)]
    assert (a16.minor_injuries, a16.serious_injuries, a16.fatalities) == (2, 1, 0)
    assert (a17.minor_injuries, a17.serious_injuries, a17.fatalities) == (9, 2, 1)
    assert a17.heavy_vehicles is None  # the odd 'x'
    assert (empty.vehicles, empty.cars, empty.minor_injuries, empty.collision_type,
            empty.lane_closure, empty.street_furniture_damage) == (0, 0, 0, "NR", "NR", "NR")
    assert empty.description == "texto; con\nsalto y acentuación"
    assert (2017, 3) not in served
    q = {(r.file_path, r.record_no): (r.reason, r.fields) for r in acc_ops.quarantine(records(spark, rows)).collect()}
    assert q == {(path16, 1): ("bad_count", 40), (path17, 1): ("bad_count", 40), (path17, 3): ("width", 3)}


def test_reload_replaces_only_present_years(spark, scratch_dir):
    p16 = "RAW/2016/d/Listado_accidentes_2016.csv"
    p17 = "RAW/2017/d/Listado_accidentes_2017.csv"
    p17b = "RAW/2017/e/Listado_accidentes_2017_anexo.csv"
    out, arch = f"{scratch_dir}/served", f"{scratch_dir}/archive"
    first = [(p16, 0, HEADER), (p16, 1, record("1/1/2016", ["1"] * 8)), (p17, 0, HEADER)] + [
        (p17, i, record("2/1/2017", ["1"] * 8)) for i in range(1, 4)]
    run_accident_load(records(spark, first), out, arch)

    def per_year():
        return {r.year: r.n for r in spark.read.parquet(out).groupBy("year").agg(F.count("*").alias("n")).collect()}

    assert per_year() == {2016: 1, 2017: 3}
    second = [(p17, 0, HEADER), (p17, 1, record("2/1/2017", ["1"] * 8)), (p17b, 0, HEADER),
              (p17b, 1, record("3/1/2017", ["1"] * 8))]
    run_accident_load(records(spark, second), out, arch)
    assert per_year() == {2016: 1, 2017: 2}  # both files of 2017 load together; 2016 untouched
    run_accident_load(records(spark, [(p16, 0, HEADER)]), out, arch)  # header-only file
    assert per_year() == {2016: 1, 2017: 2}
    assert spark.read.parquet(arch).count() == 3
