"""Readers of landed files and the streaming producer."""

import datetime as dt
import json
import os

from roadflow.plans import snapshots as snap_plans
from roadflow.sources import accidents as acc_src
from roadflow.operators import accidents as acc_ops
from roadflow.streaming import producers
from roadflow.streaming.sources import snapshot_stream
from tests.test_loads import HEADER, record


def test_landed_accident_files(spark, scratch_dir):
    root = f"{scratch_dir}/RAW"
    os.makedirs(f"{root}/2016/d00")
    os.makedirs(f"{root}/2017/d00")
    with open(f"{root}/2016/d00/Listado_accidentes_2016.csv", "w", encoding="utf-8") as fh:
        fh.write(HEADER + "\n" + record("1/2/2016", ["1"] * 8) + "\n")
    with open(f"{root}/2017/d00/Listado_accidentes_2017.csv", "w", encoding="utf-8") as fh:
        fh.write(HEADER + "\r\n" + record("2/2/2017", ["2"] * 8, '"una; dos\nlineas"') + "\r\n"
                 + record("3/2/2017", ["3"] * 8) + "\r\n")
    files = {r.year: r.layout for r in acc_src.list_accident_files(spark, root).collect()}
    assert files == {2016: "2016", 2017: "standard"}
    recs = acc_src.read_accident_records(spark, root)
    raw = acc_ops.raw_accidents(recs)
    got = sorted((r.year, r.record_no, r.DescripcionAccidente) for r in raw.collect())
    assert got == [(2016, 1, "Alcance"), (2017, 1, "una; dos\nlineas"), (2017, 2, "Alcance")]
    assert acc_ops.filter_year(acc_ops.serve(raw), 2017).count() == 2


def test_stream_producer_equals_batch(spark, sf_dir, scratch_dir):
    q = producers.start_feed_producer(snapshot_stream(spark, sf_dir, "incident_snapshots"), "incident",
                                      f"{scratch_dir}/ck", path=f"{scratch_dir}/topics", available_now=True)
    q.awaitTermination()
    got = sorted((r.file_path, r.position, r.msg_key, json.loads(r.msg_value)["Identificador"])
                 for r in spark.read.parquet(f"{scratch_dir}/topics/topic=IncidenciasTR").collect())
    batch = snap_plans.publish_incident_messages(spark, sf_dir)
    expected = sorted((r.file_path, r.position, r.msg_key, json.loads(r.msg_value)["Identificador"])
                      for r in batch.collect())
    assert got == expected


def test_landed_snapshots_read_whole(spark, scratch_dir):
    from roadflow.sources import snapshots as snap
    root = f"{scratch_dir}/landing"
    os.makedirs(root)
    # made-up snapshot documents spread over several lines
    with open(f"{root}/a.xml", "w") as fh:
        fh.write("<Estados_trafico>\n <Estado_trafico>\n  <Posicion><Latitud>1</Latitud>"
                 "<Longitud>2</Longitud></Posicion>\n  <Color>#FF0000</Color>\n </Estado_trafico>\n"
                 "</Estados_trafico>\n")
    with open(f"{root}/b.xml", "w") as fh:
        fh.write("<html>\n<body>503</body>\n</html>\n")
    docs = snap.read_snapshots(spark, root)
    assert docs.count() == 2
    got = {r.file_path.rsplit("/", 1)[-1]: (r.status, r.records)
           for r in snap.classify_status_snapshots(docs).collect()}
    assert got == {"a.xml": ("ok", 1), "b.xml": ("wrong_root", 0)}


def test_snapshot_fetch_times_in_a_given_zone(spark, scratch_dir):
    from roadflow.sources import snapshots as snap
    root = f"{scratch_dir}/landing"
    os.makedirs(root)
    path = f"{root}/a.xml"
    with open(path, "w") as fh:
        fh.write("<Estados_trafico/>")
    stamp = 1530439200  # 2018-07-01 10:00:00 UTC
    os.utime(path, (stamp, stamp))
    utc = snap.read_snapshots(spark, root).first().fetched_at
    madrid = snap.read_snapshots(spark, root, zone="Europe/Madrid").first().fetched_at
    assert utc == dt.datetime(2018, 7, 1, 10, 0) and madrid == dt.datetime(2018, 7, 1, 12, 0)
