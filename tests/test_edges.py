"""Odd inputs: late backlogs, folder tables, strict formats and empty tables. All rows are made up."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from roadflow.functions.measures import default_count, plain_number
from roadflow.functions.times import minute_stamp
from roadflow.operators import accidents as accident_ops
from roadflow.operators import incidents as incident_ops
from roadflow.plans import accidents, incidents, streams
from roadflow.plans import snapshots as snapshot_plans
from roadflow.schemas import MESSAGE_SCHEMA
from roadflow.sources import messages, snapshots
from roadflow.streaming import incidents as incident_stream
from roadflow.streaming import traffic as traffic_stream
from roadflow.streaming.sources import message_stream

TABLES = ["incident_messages", "status_messages", "status_snapshots", "incident_snapshots", "usage_history",
          "accident_records"]


def status(offset, when, color="#FF0000"):
    value = json.dumps({"Latitud": "40.1", "Longitud": "-3.1", "Color": color, "Fecha": when.strftime("%Y-%m-%d %H:%M")})
    return "1", value, "EstadoTrafico", 0, offset, when


def incident(offset, when, closed="SINCERRAR"):
    fields = {"Latitud": "40.1", "Longitud": "-3.1", "Identificador": f"I{offset // 2}", "Codigo": "A", "Texto": "x",
              "FechaCierre": closed, "Fecha": when.strftime("%Y-%m-%d %H:%M")}
    return "1", json.dumps(fields), "IncidenciasTR", 0, offset, when


def land(spark, rows, path):
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(path)


@pytest.fixture()
def backlog(spark, scratch_dir):
    """Messages months apart, landed newest first and one day twice."""
    days = [dt.datetime(2018, m, 5, 8, 0) for m in (9, 6, 3, 9)]
    for i, day in enumerate(days):
        start = 10 * (i % 3)
        land(spark, [status(start + k, day + dt.timedelta(minutes=k)) for k in range(6)],
             f"{scratch_dir}/status_messages-{i}.parquet")
        land(spark, [incident(start + k, day + dt.timedelta(minutes=k), "05/09/201809:00" if k % 4 == 3 else "SINCERRAR")
                     for k in range(6)], f"{scratch_dir}/incident_messages-{i}.parquet")
    return scratch_dir


def test_late_backlog_is_kept(spark, backlog):
    status_rows, incident_rows = (spark.read.parquet(f"{backlog}/{x}_messages*.parquet") for x in ("status", "incident"))
    paths = traffic_stream.StatusPaths(f"{backlog}/out-status")
    traffic_stream.start_status_consumer(message_stream(spark, backlog, "status_messages", 1), paths,
                                         available_now=True).awaitTermination()
    served = spark.read.parquet(paths.served)
    assert served.count() == messages.status_points(status_rows).count() == 18
    assert spark.read.parquet(paths.archive).count() == 18

    paths = incident_stream.IncidentPaths(f"{backlog}/out-incidents")
    for query in incident_stream.start_incident_consumer(message_stream(spark, backlog, "incident_messages", 1), paths,
                                                         available_now=True):
        query.awaitTermination()
    batch = incident_ops.incident_lifecycle(messages.incident_observations(incident_rows))
    assert sorted(map(str, incident_stream.incident_table(spark, paths).collect())) == sorted(
        map(str, batch.select(*incident_ops.LIFECYCLE_COLUMNS).collect()))

    traffic_stream.start_dedup(message_stream(spark, backlog, "status_messages", 1), f"{backlog}/once", f"{backlog}/ck",
                               available_now=True).awaitTermination()
    assert spark.read.parquet(f"{backlog}/once").count() == 18


def test_streams_read_tables_stored_as_folders(spark, scratch_dir):
    land(spark, [status(k, dt.datetime(2018, 3, 5, 8, k)) for k in range(9)], f"{scratch_dir}/status_messages.parquet")
    assert streams.stream_traffic_status(spark, scratch_dir).count() == 9


@pytest.mark.parametrize("value,good", [
    ('{"Identificador": "I1"}', True), (' {"Identificador": "I1"}\n', True), ('{"Identificador": "I1"} x', False),
    ('{"Identificador": "I1"}{"a": 1}', False), ('{"Identificador": "I1"},{"a": 1}', False), ("{'Identificador': 'I1'}", False),
    ('{"Identificador": NaN}', False), ('["I1"]', False), ("7", False), ("", False), ('{"Identificador": "I1"', False),
])
def test_only_one_json_object_is_a_message(spark, value, good):
    row = spark.createDataFrame([("1", value, "t", 0, 0, dt.datetime(2018, 1, 1))], MESSAGE_SCHEMA)
    assert (messages.decode_incident_messages(row).first().status == "ok") == good


@pytest.mark.parametrize("xml,expected", [
    ("<Incidencias/><Incidencias/>", "malformed"), ("<Incidencias></Incidencias>text<Incidencias></Incidencias>", "malformed"),
    ("<?xml version='1.0'?><?style x?><Incidencias><Incidencia/></Incidencias>", "ok"), ("<a></a>", "wrong_root"), (" ", "empty"),
])
def test_documents_have_one_root(spark, xml, expected):
    row = spark.createDataFrame([("f", dt.datetime(2018, 1, 1), xml)], "file_path string, fetched_at timestamp_ntz, xml string")
    assert snapshots.classify_incident_snapshots(row).first().status == expected


def test_numbers_and_minutes(spark):
    row = spark.createDataFrame([("3\n", dt.datetime(2018, 3, 25, 2, 30))], "n string, t timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
    try:
        assert tuple(row.select(default_count("n"), plain_number("n"), minute_stamp("t")).first()) == (
            None, None, "2018-03-25 02:30")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_fields_in_quotes(spark):
    record = 'ENL "N;S" x;"a;b";"say ""hi""";;end'
    row = spark.createDataFrame([(record,)], "r string").select(accident_ops.split_fields(F.col("r"))).first()[0]
    assert row == ['ENL "N;S" x', "a;b", 'say "hi"', "", "end"]


def test_timed_counts_incidents_without_a_first_minute(spark):
    rows = [("A", "2018-01-01 00:00", True, dt.datetime(2018, 1, 1, 1)), ("A", "odd", True, dt.datetime(2018, 1, 1, 1))]
    table = spark.createDataFrame(rows, "code string, first_seen string, is_closed boolean, closed_at timestamp_ntz")
    assert incident_ops.duration_by_code(table).first().timed == 2


def test_segments_are_whole_lines(spark, scratch_dir):
    def position(lat, lon="-3 "):
        return f"<Posicion><Latitud>{lat}</Latitud>" + (f"<Longitud>{lon}</Longitud>" if lon else "") + "</Posicion>"

    def segment(color, *positions):
        return f"<Estado_trafico>{''.join(positions)}{color}</Estado_trafico>"

    xml = "<Estados_trafico>" + "".join([
        segment("<Color>#ff0000</Color>", position("40.10"), position("41")), segment("", position("40.10"), position("41")),
        segment("<Color>#000000</Color>", position("41"), position("40.10"), position("42", None)),
        segment("<Color>#FF0000</Color>", position("42", None)),
    ]) + "</Estados_trafico>"
    spark.createDataFrame([("f", dt.datetime(2018, 1, 1), xml)], "file_path string, fetched_at timestamp_ntz, xml string"
                          ).write.parquet(f"{scratch_dir}/status_snapshots.parquet")
    assert sorted(map(tuple, snapshot_plans.segment_congestion(spark, scratch_dir).collect())) == [
        ("40.10,-3;41,-3", 2, 2, 1, 1, 0.5), ("41,-3;40.10,-3", 2, 1, 0, 0, 0.0)]
