"""The road map, chains of incidents and unchanged documents against plain-Python readings of the same tables."""

import datetime as dt
from itertools import groupby, pairwise
from roadflow.plans import incidents, snapshots


def _root(parents, node):
    while parents.get(node, node) != node:
        node = parents[node]
    return node


def test_unchanged_periods_reach_over_days(spark, scratch_dir):
    good, other = "<Estados_trafico/>", "<Estados_trafico></Estados_trafico>"
    # Made up: one letter a document, four documents a day; "." is an empty document.
    documents = "aaba" "aaaa" "abab" "b..." "...a" "a"
    texts = {"a": good, "b": other, ".": ""}
    rows = [(f"f{i:02}", dt.datetime(2018, 1, 1) + dt.timedelta(hours=6 * i), texts[d]) for i, d in enumerate(documents)]
    schema = "file_path string, fetched_at timestamp_ntz, xml string"
    spark.createDataFrame(rows[::-1], schema).write.parquet(f"{scratch_dir}/status_snapshots.parquet")
    spark.createDataFrame([], schema).write.parquet(f"{scratch_dir}/incident_snapshots.parquet")
    expected = []
    for xml, run in groupby(rows, lambda r: r[2]):
        run = list(run)
        if len(run) > 1:
            expected.append(("status", run[0][0], run[0][1], run[-1][1], len(run), "ok" if xml else "empty"))
    assert sorted(map(tuple, snapshots.unchanged_feed_periods(spark, scratch_dir).collect())) == expected
