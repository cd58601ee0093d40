import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from roadflow.functions import (default_count, default_label, distance_metres, duration_seconds,
                                epoch_micros, floor_to_seconds, parse_closing, parse_day, parse_minute, strip_unit,
                                strip_unit_long)
from roadflow.functions.hashing import java_hash_values


def java_hash(s: str) -> str:
    h = 0
    b = s.encode("utf-16-be")
    for i in range(0, len(b), 2):
        h = (h * 31 + int.from_bytes(b[i:i + 2], "big")) & 0xFFFFFFFF
    return str(h - (1 << 32) if h >= 1 << 31 else h)


def one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_measures(spark):
    cases = [
        (strip_unit, "64 km/h", 64.0), (strip_unit, "Indeterminate km/h", None),
        (strip_unit, "70,5 km/h", None), (strip_unit, "1.234.567 veh x km", None),
        (strip_unit, None, None), (strip_unit_long, "1234567 usuarios", 1234567),
        (distance_metres, "6200 metros", 6200.0), (distance_metres, "Indeterminate metros", 0.0),
        (duration_seconds, "12 min 30 seg", 750.0), (duration_seconds, "Indeterminate min", 0.0),
        (duration_seconds, "5 min", None), (duration_seconds, "x min 3 seg", None),
    ]
    for fn, value, expected in cases:
        assert one(spark, value, fn("v")) == expected, (fn.__name__, value)
    # sources that write decimal commas and dotted thousands
    assert one(spark, "70,5 km/h", strip_unit("v", decimal=",")) == 70.5
    assert one(spark, "1.234.567 veh x km", strip_unit("v", decimal=",", thousands=".")) == 1234567.0


def test_days_and_minutes(spark):
    assert one(spark, "01/02/2018", parse_day("v")) == dt.date(2018, 2, 1)
    assert one(spark, "1/2/2018 0:00", parse_day("v")) == dt.date(2018, 2, 1)
    assert one(spark, "31/02/2018", parse_day("v")) is None
    assert one(spark, None, parse_day("v")) is None
    # a minute inside a daylight-saving gap keeps its digits in any session zone
    spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
    try:
        assert one(spark, "2018-03-25 02:30", parse_minute("v")) == dt.datetime(2018, 3, 25, 2, 30)
        # flooring stays on the wall clock too (02:30 does not exist in Madrid that night)
        t = F.lit("2018-03-25 02:30:59").cast("timestamp_ntz")
        row = spark.range(1).select(floor_to_seconds(t, 3600).alias("h"), floor_to_seconds(t, 60).alias("m")).first()
        assert (row.h, row.m) == (dt.datetime(2018, 3, 25, 2, 0), dt.datetime(2018, 3, 25, 2, 30))
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    assert one(spark, "2018-13-01 00:00", parse_minute("v")) is None
    assert one(spark, "04/06/2018 19:23", parse_closing("v")) == dt.datetime(2018, 6, 4, 19, 23)
    assert one(spark, "SIN CERRAR", parse_closing("v")) is None


def test_epoch_micros_ignores_session_zone(spark):
    import calendar
    values = ["2018-06-01 12:00:00", "2018-03-25 02:30:59.25", "2018-10-28 02:30:00", "1969-12-31 23:59:59"]
    expected = [int((calendar.timegm(dt.datetime.fromisoformat(v).timetuple())
                     + dt.datetime.fromisoformat(v).microsecond / 1e6) * 1_000_000) for v in values]
    for zone in ["UTC", "Europe/Madrid", "America/New_York"]:
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            got = list(spark.range(1).select(*[epoch_micros(F.lit(v).cast("timestamp_ntz")) for v in values]).first())
        finally:
            spark.conf.unset("spark.sql.session.timeZone")
        assert got == expected, zone


def test_csv_defaults(spark):
    assert one(spark, "", default_label("v")) == "NR"
    assert one(spark, None, default_label("v")) == "NR"
    assert one(spark, "ALCANCE", default_label("v")) == "ALCANCE"
    assert one(spark, "", default_count("v")) == 0
    assert one(spark, "3", default_count("v")) == 3
    assert one(spark, "x", default_count("v")) is None


def test_java_hash_matches_java_definition(spark):
    # made-up strings covering ASCII, accents (both Unicode forms) and a surrogate pair
    values = ["", "a", "abc", "A\u00f1o \u00f1", "\u00e9", "e\u0301", "\U0001F600x",
              '{"Latitud":"40.1","Fecha":"2018-01-01 00:00"}']
    got = java_hash_values(pd.Series(values + [None])).tolist()
    assert got == [java_hash(v) for v in values] + [None]
    from roadflow.functions import java_string_hash
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r[0] for r in df.select(java_string_hash("v")).collect()] == [java_hash(v) for v in values]
