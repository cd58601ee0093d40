"""Streaming consumers: stream equals batch, also across a stop and restart."""

import datetime as dt
import os
import shutil
from itertools import groupby

import duckdb
from roadflow.plans import incidents, snapshots, streams
from roadflow.schemas import SNAPSHOT_SCHEMA
from roadflow.sinks.snapshots import land_snapshots
from roadflow.sources.snapshots import read_landed_snapshots
from roadflow.streaming import incidents as inc_stream
from roadflow.streaming import traffic as traffic_stream
from roadflow.streaming.producers import start_feed_producer
from roadflow.streaming.sources import message_stream
from tests.helpers import rows_equal


def split_table(src: str, name: str, dest: str, parts: int) -> None:
    """Land a table as ``parts`` files in arrival order, as a topic would deliver it."""
    os.makedirs(dest, exist_ok=True)
    con = duckdb.connect()
    n = con.sql(f"SELECT count(*) FROM '{src}/{name}.parquet'").fetchall()[0][0]
    step = n // parts + 1
    for i in range(parts):
        con.execute(f"COPY (SELECT * FROM '{src}/{name}.parquet' LIMIT {step} OFFSET {i * step}) "
                    f"TO '{dest}/{name}-{i:03d}.parquet' (FORMAT PARQUET)")


def consume(spark, landing, paths):
    """Run the incident queries over what has landed, one file per micro-batch."""
    for query in inc_stream.start_incident_consumer(message_stream(spark, landing, "incident_messages", 1), paths,
                                                    available_now=True):
        query.awaitTermination()


def forget_last_commit(checkpoint):
    """Leave a checkpoint as a failure right before the end of its last micro-batch does."""
    commits = f"{checkpoint}/commits"
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")


def test_incident_stream_equals_batch_after_restart(spark, sf_dir, scratch_dir):
    staged, landing = f"{scratch_dir}/staged", f"{scratch_dir}/landing"
    split_table(sf_dir, "incident_messages", staged, 4)
    os.makedirs(landing)
    files = sorted(os.listdir(staged))
    paths = inc_stream.IncidentPaths(f"{scratch_dir}/out")
    # the first run sees two landed files, one per micro-batch, and stops; the other two
    # land while it is down, and the restart resumes from the checkpoint
    for f in files[:2]:
        shutil.copy(f"{staged}/{f}", landing)
    consume(spark, landing, paths)
    cached = len(spark.sparkContext._jsc.getPersistentRDDs())
    for f in files[2:]:
        shutil.copy(f"{staged}/{f}", landing)
    consume(spark, landing, paths)
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) == cached  # batches release what they cache
    assert len(os.listdir(f"{paths.checkpoint('table')}/commits")) >= 4
    got = [tuple(r) for r in inc_stream.incident_table(spark, paths).collect()]
    expected = [tuple(r) for r in incidents.incident_lifecycle(spark, sf_dir).collect()]
    ok, why = rows_equal(got, expected)
    assert ok, why
    counts = inc_stream.latest_counts(spark, paths).first()
    assert counts.incidents == len(expected)
    assert counts.closed == sum(1 for r in expected if r[7])
    alerts = spark.read.parquet(paths.alerts)
    assert alerts.count() == alerts.distinct().count() == counts.closed  # never twice
    assert inc_stream.closure_alerts(spark, paths).count() == counts.closed
    changes = spark.read.parquet(paths.changes)
    assert changes.select("incident_id").distinct().count() == counts.incidents
    archived = spark.read.parquet(paths.archive)
    decoded = incidents.decode_incident_messages(spark, sf_dir)
    assert archived.count() == decoded.filter("status = 'ok'").count()


def test_snapshot_and_dedup_streams(spark, sf_dir):
    got = sorted(tuple(r) for r in streams.stream_snapshot_points(spark, sf_dir).collect())
    expected = sorted(tuple(r) for r in snapshots.parse_traffic_points(spark, sf_dir).collect())
    assert got == expected
    dedup = streams.stream_dedup_messages(spark, sf_dir)
    keys = dedup.select("topic", "kafka_partition", "kafka_offset")
    assert dedup.count() == keys.distinct().count()
    distinct = duckdb.sql(
        f"SELECT count(*) FROM (SELECT DISTINCT topic, kafka_partition, kafka_offset FROM "
        f"(SELECT * FROM '{sf_dir}/incident_messages.parquet' UNION ALL "
        f"SELECT * FROM '{sf_dir}/status_messages.parquet'))").fetchall()[0][0]
    assert dedup.count() == distinct


def test_consumers_on_an_empty_topic(spark, scratch_dir):
    import os

    from roadflow.schemas import MESSAGE_SCHEMA
    landing = f"{scratch_dir}/empty"
    os.makedirs(landing)
    spark.createDataFrame([], MESSAGE_SCHEMA).write.parquet(f"{landing}/incident_messages-000.parquet")
    paths = inc_stream.IncidentPaths(f"{scratch_dir}/out")
    consume(spark, landing, paths)
    assert inc_stream.incident_table(spark, paths).count() == 0
    assert tuple(inc_stream.latest_counts(spark, paths).first()) == (0, 0, 0)


def test_snapshot_stream_processes_each_document_once_across_restart(spark, sf_dir, scratch_dir):
    staged, landing = f"{scratch_dir}/staged", f"{scratch_dir}/landing"
    split_table(sf_dir, "status_snapshots", staged, 3)
    os.makedirs(landing)
    files = sorted(os.listdir(staged))
    out, ck = f"{scratch_dir}/points", f"{scratch_dir}/ck"
    from roadflow.streaming.sources import snapshot_stream
    for batch in (files[:1], files[1:]):
        for f in batch:
            shutil.copy(f"{staged}/{f}", landing)
        q = traffic_stream.start_snapshot_points(snapshot_stream(spark, landing, "status_snapshots", 1), out, ck,
                                                 available_now=True)
        q.awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    expected = sorted(tuple(r) for r in snapshots.parse_traffic_points(spark, sf_dir).collect())
    assert got == expected


def test_landed_documents_become_messages(spark, sf_dir, scratch_dir):
    sent = {t: sorted((r.file_path, r.position, r.msg_key, r.msg_value) for r in rows) for t, rows in groupby(
        sorted(streams.stream_feed_messages(spark, sf_dir).collect()), lambda r: r.topic)}
    incident_rows = snapshots.publish_incident_messages(spark, sf_dir)
    assert sent["IncidenciasTR"] == sorted((r.file_path, r.position, r.msg_key, r.msg_value) for r in incident_rows.collect())
    status_rows = sorted(snapshots.publish_status_messages(spark, sf_dir).collect(), key=lambda r: (r.file_path, r.segment, r.position))
    expected = [(path, i, r.msg_key, r.msg_value) for path, rows in groupby(status_rows, lambda r: r.file_path)
                for i, r in enumerate(rows, 1)]
    assert sent["EstadoTrafico"] == expected


def test_small_documents_land_from_many_tasks(spark, scratch_dir):
    # Documents made up for the test, small enough for adaptive execution to give them all to one task.
    rows = [(f"{i}.xml", dt.datetime(2018, 3, 1), "<Incidencias/>") for i in range(100)]
    land_snapshots(spark.createDataFrame(rows, SNAPSHOT_SCHEMA), f"{scratch_dir}/landing")
    files = [name for _, _, names in os.walk(f"{scratch_dir}/landing") for name in names if name.startswith("part-")]
    assert len(files) == 100 and len({name.split("-")[1] for name in files}) > 4


def test_documents_landing_late_are_sent_once_and_bad_ones_listed(spark, scratch_dir):
    # Documents made up for the test.
    good = "<Incidencias><Incidencia><Identificador>I1</Identificador></Incidencia></Incidencias>"
    start = dt.datetime(2018, 3, 1, 8, 0, 1, 5)

    def land_and_run(names_and_texts):
        rows = [(name, start, text) for name, text in names_and_texts]
        land_snapshots(spark.createDataFrame(rows, SNAPSHOT_SCHEMA), f"{scratch_dir}/landing")
        start_feed_producer(read_landed_snapshots(spark, f"{scratch_dir}/landing", 1), "incident", f"{scratch_dir}/ck",
                            f"{scratch_dir}/topics", available_now=True).awaitTermination()

    land_and_run([("a/1: x.xml", good), ("a/2.xml", ""), ("a/3.xml", "<html>")])
    land_and_run([("a/4.xml", good + "\n")])
    sent = spark.read.parquet(f"{scratch_dir}/topics/topic=IncidenciasTR").collect()
    assert sorted((r.file_path, r.position) for r in sent) == [("a/1: x.xml", 1), ("a/4.xml", 1)]
    assert all('"Fecha":"2018-03-01 08:00"' in r.msg_value for r in sent)
    skipped = spark.read.parquet(f"{scratch_dir}/topics/skipped=IncidenciasTR").collect()
    assert sorted((r.file_path, r.status, r.fetched_at) for r in skipped) == [
        ("a/2.xml", "empty", start), ("a/3.xml", "malformed", start)]
