"""Queries against independent reference SQL (DuckDB) and brute force on the sf0.01 tables."""

import csv
import xml.etree.ElementTree as ET

import pytest

from roadflow.plans import accidents, incidents, monitoring, snapshots
from roadflow.schemas import ACCIDENT_2016_LAYOUT, ACCIDENT_RAW_COLUMNS, ACCIDENT_STANDARD_LAYOUT
from tests.helpers import duck
from tests.test_functions import java_hash


def test_accident_binding_matches_csv_module(spark, sf_dir):
    expected = {}
    for fp, no, rec in duck(sf_dir).sql("SELECT file_path, record_no, record FROM accident_records "
                                        "WHERE record_no > 0").fetchall():
        fields = next(csv.reader([rec], delimiter=";", quotechar='"'))
        if len(fields) != 40:
            continue
        year = fp.rsplit("/", 1)[-1][19:23]
        layout = ACCIDENT_2016_LAYOUT if year == "2016" else ACCIDENT_STANDARD_LAYOUT
        bound = {n: (v if v != "" else None) for n, v in zip(layout, fields)}
        expected[(fp, no)] = tuple(bound.get(c) for c in ACCIDENT_RAW_COLUMNS)
    got = {(r.file_path, r.record_no): tuple(r[c] for c in ACCIDENT_RAW_COLUMNS)
           for r in accidents.parse_accident_records(spark, sf_dir).collect()}
    assert got == expected


def test_snapshot_classification_matches_xml_parser(spark, data_root):
    sf = f"{data_root}/sf0.1"
    expected = {}
    for table, root, feed in [("status_snapshots", "Estados_trafico", "status"),
                              ("incident_snapshots", "Incidencias", "incident")]:
        for fp, xml in duck(sf).sql(f"SELECT file_path, xml FROM {table}").fetchall():
            if not xml.strip():
                expected[(feed, fp)] = ("empty", 0)
                continue
            try:
                doc = ET.fromstring(xml)
            except ET.ParseError:
                expected[(feed, fp)] = ("malformed", 0)
                continue
            if doc.tag != root:
                expected[(feed, fp)] = ("wrong_root", 0)
            elif feed == "status":
                n = sum(1 for seg in doc.findall("Estado_trafico") for p in seg.findall("Posicion")
                        if p.find("Latitud") is not None and p.find("Longitud") is not None)
                expected[(feed, fp)] = ("ok", n)
            else:
                expected[(feed, fp)] = ("ok", len(doc.findall("Incidencia")))
    got = {(r.feed, r.file_path): (r.status, r.records) for r in snapshots.classify_snapshots(spark, sf).collect()}
    assert got == expected


def test_message_keys_match_java_hash(spark, sf_dir):
    rows = monitoring.verify_message_keys(spark, sf_dir).collect()
    values = dict(((t, p, o), v) for t, p, o, v in duck(sf_dir).sql(
        "SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_value FROM "
        "(SELECT * FROM incident_messages UNION ALL SELECT * FROM status_messages) WHERE msg_value IS NOT NULL"
    ).fetchall())
    assert len(rows) == len(values)
    for r in rows:
        assert r.expected_key == java_hash(values[(r.topic, r.kafka_partition, r.kafka_offset)])
        assert r.matches == (r.msg_key == r.expected_key)


def _text(el):
    return None if el is None or el.text is None else el.text.replace(" ", "").replace("\n", "")


def test_traffic_points_match_xml_parser(spark, data_root):
    sf = f"{data_root}/sf0.1"
    expected = {}
    for fp, fetched, xml in duck(sf).sql("SELECT file_path, fetched_at, xml FROM status_snapshots").fetchall():
        try:
            doc = ET.fromstring(xml)
        except ET.ParseError:
            continue
        if doc.tag != "Estados_trafico":
            continue
        stamp = fetched.strftime("%Y-%m-%d %H:%M")
        for s, seg in enumerate(doc.findall("Estado_trafico"), 1):
            color = _text(seg.find("Color"))
            for p, pos in enumerate(seg.findall("Posicion"), 1):
                lat, lon = pos.find("Latitud"), pos.find("Longitud")
                if lat is None or lon is None:
                    continue
                la, lo = _text(lat), _text(lon)
                expected[(fp, s, p)] = (la + lo + stamp, float(la), float(lo), color,
                                        fetched.replace(second=0, microsecond=0))
    got = {(r.file_path, r.segment, r.position): (r.point_id, r.lat, r.lon, r.color, r.observed_at)
           for r in snapshots.parse_traffic_points(spark, sf).collect()}
    assert got == expected


def test_snapshot_incidents_match_xml_parser(spark, data_root):
    sf = f"{data_root}/sf0.1"
    expected = {}
    for fp, fetched, xml in duck(sf).sql("SELECT file_path, fetched_at, xml FROM incident_snapshots").fetchall():
        try:
            doc = ET.fromstring(xml)
        except ET.ParseError:
            continue
        if doc.tag != "Incidencias":
            continue
        for i, inc in enumerate(doc.findall("Incidencia"), 1):
            pos = inc.find("Posicion")
            closed = _text(inc.find("FechaCierre"))
            expected[(fp, i)] = (_text(inc.find("Identificador")),
                                 _text(pos.find("Latitud")) if pos is not None else None,
                                 _text(inc.find("Codigo")), _text(inc.find("Texto")), closed,
                                 closed is not None and closed != "SINCERRAR",
                                 fetched.strftime("%Y-%m-%d %H:%M"))
    got = {(r.file_path, r.position): (r.incident_id, r.lat, r.code, r.text, r.closed_raw, r.is_closed, r.seen_at)
           for r in snapshots.parse_snapshot_incidents(spark, sf).collect()}
    assert got == expected


def test_red_road_length_matches_xml_parser(spark, data_root):
    import math

    def dist(a, b):
        p1, p2 = math.radians(a[0]), math.radians(b[0])
        x = (math.sin((p2 - p1) / 2) ** 2
             + math.cos(p1) * math.cos(p2) * math.sin((math.radians(b[1]) - math.radians(a[1])) / 2) ** 2)
        return 2 * 6371008.8 * math.asin(math.sqrt(min(max(x, 0.0), 1.0)))

    sf = f"{data_root}/sf0.1"
    expected = {}
    for fp, xml in duck(sf).sql("SELECT file_path, xml FROM status_snapshots").fetchall():
        try:
            doc = ET.fromstring(xml)
        except ET.ParseError:
            continue
        if doc.tag != "Estados_trafico":
            continue
        total = red = 0.0
        n = 0
        for seg in doc.findall("Estado_trafico"):
            pts = [(float(_text(p.find("Latitud"))), float(_text(p.find("Longitud"))))
                   for p in seg.findall("Posicion")
                   if p.find("Latitud") is not None and p.find("Longitud") is not None]
            if not pts:
                continue
            n += 1
            m = sum(dist(a, b) for a, b in zip(pts, pts[1:]))
            total += m
            color = _text(seg.find("Color"))
            red += m if color is not None and color.upper() == "#FF0000" else 0.0
        if n:
            expected[fp] = (n, total / 1000, red / 1000)
    got = {r.file_path: (r.segments, r.road_km, r.red_km) for r in snapshots.red_road_length(spark, sf).collect()}
    assert set(got) == set(expected)
    for k, (n, t, r) in expected.items():
        assert got[k][0] == n and abs(got[k][1] - t) < 1e-6 and abs(got[k][2] - r) < 1e-6
