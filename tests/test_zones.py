"""Reports built on wall-clock times give the same rows in any session time zone."""

import pytest

from roadflow.plans import incidents, monitoring

QUERIES = [incidents.incident_lifecycle, incidents.incident_durations, incidents.open_incidents_hourly,
           incidents.stale_open_incidents,
           monitoring.message_lag_daily]


@pytest.mark.parametrize("fn", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_same_rows_in_any_zone(spark, sf_dir, fn):
    utc = sorted(map(tuple, fn(spark, sf_dir).collect()), key=repr)
    spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
    try:
        madrid = sorted(map(tuple, fn(spark, sf_dir).collect()), key=repr)
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    assert utc == madrid
