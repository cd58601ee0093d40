"""Landed XML snapshots: validation, flattening and published messages."""

import datetime as dt
import json

from roadflow.schemas import SNAPSHOT_SCHEMA
from roadflow.sources import snapshots as snap
from tests.test_functions import java_hash

AT = dt.datetime(2024, 3, 1, 8, 0, 42)


def pos(lat, lon):
    return f"<Posicion><Latitud>{lat}</Latitud><Longitud>{lon}</Longitud></Posicion>"


# Made-up feed documents, including broken ones.
STATUS_DOCS = {
    "two_segments": ('<?xml version="1.0" encoding="utf-8"?>\n<Estados_trafico>'
                     f'<Estado_trafico>{pos("1.10", "-2.5")}{pos("1.2", "-2.6")}<Color>#FF0000</Color></Estado_trafico>'
                     f'<Estado_trafico>\n  {pos(" 1.10", "-2.5 ")}<Color>#000000</Color></Estado_trafico>'
                     '</Estados_trafico>'),
    "text_only_position": "<Estados_trafico><Estado_trafico><Posicion>sin datos</Posicion>"
                          f"{pos('3', '4')}</Estado_trafico></Estados_trafico>",
    "empty": "   \n",
    "wrong_root": "<html><body>Error 500</body></html>",
    "truncated": f"<Estados_trafico><Estado_trafico>{pos('1', '2')}<Color>#FF",
    "no_segments": "<Estados_trafico></Estados_trafico>",
}


def status_frame(spark):
    return spark.createDataFrame([(k, AT, v) for k, v in STATUS_DOCS.items()], SNAPSHOT_SCHEMA)


def test_classify_status(spark):
    got = {r.file_path: (r.status, r.records) for r in snap.classify_status_snapshots(status_frame(spark)).collect()}
    assert got == {"two_segments": ("ok", 3), "text_only_position": ("ok", 1), "empty": ("empty", 0),
                   "wrong_root": ("wrong_root", 0), "truncated": ("malformed", 0), "no_segments": ("ok", 0)}


def test_traffic_points(spark):
    rows = {(r.file_path, r.segment, r.position): r for r in snap.traffic_points(status_frame(spark)).collect()}
    assert set(rows) == {("two_segments", 1, 1), ("two_segments", 1, 2), ("two_segments", 2, 1),
                         ("text_only_position", 1, 2)}
    a, c = rows[("two_segments", 1, 1)], rows[("two_segments", 2, 1)]
    assert a.point_id == "1.10-2.52024-03-01 08:00" == c.point_id  # same coordinate, two segments
    assert (a.color, c.color) == ("#FF0000", "#000000")
    assert a.lat == 1.1 and a.observed_at == dt.datetime(2024, 3, 1, 8, 0)
    assert rows[("text_only_position", 1, 2)].color is None


INCIDENT_DOC = ("<Incidencias><Incidencia><Posicion><Latitud>40.1</Latitud><Longitud>-3.6</Longitud></Posicion>"
                "<Identificador>I20180604-1</Identificador><Codigo>08KT41</Codigo>"
                "<Texto>OBRAS &amp; CORTE Latitud 3</Texto><FechaCierre>04/06/2018 19:23</FechaCierre></Incidencia>"
                "<Incidencia><Texto>SIN ID</Texto><Identificador>x</Identificador></Incidencia>"
                "<Incidencia><Codigo>C</Codigo><FechaCierre>SIN CERRAR</FechaCierre></Incidencia></Incidencias>")


def test_snapshot_incidents_and_messages(spark):
    df = spark.createDataFrame([("f1", AT, INCIDENT_DOC), ("f2", AT, "<Incidencias/>"), ("f3", AT, "")],
                               SNAPSHOT_SCHEMA)
    cls = {r.file_path: (r.status, r.records) for r in snap.classify_incident_snapshots(df).collect()}
    assert cls == {"f1": ("ok", 3), "f2": ("ok", 0), "f3": ("empty", 0)}
    rows = {r.position: r for r in snap.snapshot_incidents(df).collect()}
    assert rows[1].text == "OBRAS&CORTELatitud3" and rows[1].is_closed
    assert rows[1].closed_at == dt.datetime(2018, 6, 4, 19, 23)
    assert rows[3].incident_id is None and rows[3].is_closed is False
    assert rows[2].closed_raw is None and rows[2].lat is None
    msgs = {r.position: r for r in snap.incident_messages_from_snapshots(df).collect()}
    v = json.loads(msgs[1].msg_value)
    assert list(v) == ["Latitud", "Longitud", "Identificador", "Codigo", "Texto", "FechaCierre", "Fecha"]
    assert v["Fecha"] == "2024-03-01 08:00" and v["FechaCierre"] == "04/06/201819:23"
    assert json.loads(msgs[3].msg_value)["Identificador"] is None
    assert all(m.msg_key == java_hash(m.msg_value) for m in msgs.values())
