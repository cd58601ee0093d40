"""Accident reports against a plain-Python reading of the same records."""

import collections
import csv
import datetime as dt
import re

import pytest

from roadflow.plans import accidents
from roadflow.schemas import ACCIDENT_2016_LAYOUT, ACCIDENT_STANDARD_LAYOUT
from tests.helpers import duck, rows_equal

COUNTS = {"vehicles": "NVehiculos", "cars": "NTurismos", "motorcycles": "NMotocicletas",
          "heavy_vehicles": "NVehiculosPesados", "minor": "HL", "serious": "HG", "fatal": "VM"}


def count(v):
    if v in (None, ""):
        return 0
    return int(v) if re.fullmatch(r"[+-]?[0-9]+", v) else None


def day(text):
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", text or "")
    if not m:
        return None
    try:
        return dt.date(int(m[3]), int(m[2]), int(m[1]))
    except ValueError:
        return None


@pytest.fixture(scope="module")
def served_rows(sf_dir):
    rows, widths, files = [], [], collections.defaultdict(list)
    for fp, no, rec in duck(sf_dir).sql("SELECT file_path, record_no, record FROM accident_records").fetchall():
        files[fp].append((no, rec))
        if no == 0:
            continue
        fields = next(csv.reader([rec], delimiter=";", quotechar='"'))
        name = fp.rsplit("/", 1)[-1]
        year = int(name[19:23]) if name[19:23].isdigit() else None
        widths.append((fp, no, len(fields), year))
        if len(fields) != 40:
            continue
        layout = ACCIDENT_2016_LAYOUT if year == 2016 else ACCIDENT_STANDARD_LAYOUT
        f = {n: (v if v != "" else None) for n, v in zip(layout, fields)}
        r = {"file_path": fp, "record_no": no, "year": year, "id": f["Incidencia"], "date": f["Fecha"],
             "time": f["Hora"], "junction": f["Enlace"], "collision": f["TipoColision"] or "NR"}
        r.update({k: count(f[src]) for k, src in COUNTS.items()})
        rows.append(r)
    return rows, widths, files


def test_per_year_and_junctions(spark, sf_dir, served_rows):
    rows, _, _ = served_rows
    exp = collections.defaultdict(lambda: [0, set(), 0, 0, 0, 0])
    for r in rows:
        e = exp[r["year"]]
        e[0] += 1
        if r["id"] is not None:
            e[1].add(r["id"])
        for i, k in enumerate(["vehicles", "minor", "serious", "fatal"]):
            e[2 + i] += r[k] or 0
    expected = [(y, e[0], len(e[1]), e[2], e[3], e[4], e[5]) for y, e in exp.items()]
    ok, why = rows_equal([tuple(r) for r in accidents.accidents_per_year(spark, sf_dir).collect()], expected)
    assert ok, why
    per = collections.defaultdict(set)
    for r in rows:
        if r["junction"] is not None and r["id"] is not None:
            per[(r["year"], r["junction"])].add(r["id"])
    expected = []
    for y in {k[0] for k in per}:
        ranked = sorted(((j, len(ids)) for (yy, j), ids in per.items() if yy == y), key=lambda t: (-t[1], t[0]))
        expected += [(y, i + 1, j, n) for i, (j, n) in enumerate(ranked[:5])]
    assert sorted(tuple(r) for r in accidents.accidents_top_junctions(spark, sf_dir).collect()) == sorted(expected)


def test_hour_severity_and_misfiled(spark, sf_dir, served_rows):
    rows, _, _ = served_rows
    hours = collections.Counter()
    for r in rows:
        m = re.fullmatch(r"([0-9]{1,2}):[0-9]{2}", r["time"] or "")
        hours[int(m[1]) if m and int(m[1]) <= 23 else None] += 1
    got = {r.hour: (r.accidents, r.share) for r in accidents.accident_hour_profile(spark, sf_dir).collect()}
    assert got == {h: (n, n / len(rows)) for h, n in hours.items()}
    sev = collections.defaultdict(lambda: [0, 0, 0])
    for r in rows:
        s = sev[r["collision"]]
        s[0] += 1
        s[1] += (r["minor"] or 0) + (r["serious"] or 0) + (r["fatal"] or 0)
        s[2] += 1 if (r["fatal"] or 0) > 0 else 0
    got = {r.collision_type: (r.rows, r.casualties, r.fatal_rows)
           for r in accidents.accident_severity_by_collision(spark, sf_dir).collect()}
    assert got == {k: tuple(v) for k, v in sev.items()}
    mis = {(r["file_path"], r["record_no"]) for r in rows
           if r["date"] is None or str(r["year"]) not in r["date"]}
    assert {(r.file_path, r.record_no) for r in accidents.misfiled_accidents(spark, sf_dir).collect()} == mis


def test_quarantine_layout_and_archive(spark, sf_dir, served_rows):
    rows, widths, files = served_rows
    bad = {(fp, no): ("width", w) for fp, no, w, _ in widths if w != 40}
    for r in rows:
        if any(r[k] is None for k in COUNTS):
            bad[(r["file_path"], r["record_no"])] = ("bad_count", 40)
    got = {(r.file_path, r.record_no): (r.reason, r.fields)
           for r in accidents.accident_record_quarantine(spark, sf_dir).collect()}
    assert got == bad
    checks = {r.file_path: r for r in accidents.accident_layout_check(spark, sf_dir).collect()}
    for fp, recs in files.items():
        header = dict(recs).get(0)
        c = checks[fp]
        if header is not None:
            parts = header.split(";")
            assert c.header_fields == len(parts) and c.header_17 == parts[16].strip()
            assert c.consistent == (len(parts) == 40 and (parts[16].strip().lower() == "hlbis") == (c.layout == "2016"))
    archive = {r.year: (r.files, r.records) for r in accidents.archive_accidents_by_year(spark, sf_dir).collect()}
    exp = collections.defaultdict(lambda: [set(), 0])
    for r in rows:
        exp[r["year"]][0].add(r["file_path"])
        exp[r["year"]][1] += 1
    assert archive == {y: (len(f), n) for y, (f, n) in exp.items()}


def test_weekday_hour_profile(spark, sf_dir, served_rows):
    rows, _, _ = served_rows
    exp = collections.defaultdict(lambda: [0, 0, 0])
    for r in rows:
        d = day(r["date"])
        m = re.fullmatch(r"([0-9]{1,2}):[0-9]{2}", r["time"] or "")
        if d is None or not m or int(m[1]) > 23:
            continue
        e = exp[(d.isoweekday(), int(m[1]))]
        e[0] += 1
        e[1] += r["minor"] or 0
        e[2] += (r["serious"] or 0) + (r["fatal"] or 0)
    got = {(r.weekday, r.hour): [r.accidents, r.minor_injuries, r.serious_or_fatal]
           for r in accidents.accidents_by_weekday_hour(spark, sf_dir).collect()}
    assert got == dict(exp)
