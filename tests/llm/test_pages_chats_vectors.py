"""Archives, chat formatting and vector search against plain Python."""

import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadflow.llm import chat, nearest, warc


def test_archives_round_trip(spark, scratch_dir):
    rows = [(i, f"http://h/{i}\r\n é", "same payload " * 20 if i % 3 == 0 else f"<p>{i}</p>\r\n\r\n" * (i % 7)) for i in range(60)]
    rows += [(100, None, None), (101, "u", ""), (102, "u", "short"), (103, "u", "short"), (None, "u", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("shard", F.lit("x"))
    warc.write_warc(pages, f"{scratch_dir}/a", file_bytes=1000, shard_bytes=2000)
    found = {r.page_id: r for r in warc.read_warc(spark, f"{scratch_dir}/a").collect()}
    first: dict[str, int] = {}
    for i, _, html in rows[:-1]:
        payload = (html or "").encode()
        original = first.setdefault(html, i) if len(payload) >= 100 else i
        r = found.pop(i)
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("response", None) if original == i else ("revisit", original))
        assert r.html == ((html or "") if original == i else None)
    assert not found
    again = warc.write_warc(pages.repartition(5), f"{scratch_dir}/b", file_bytes=1000, shard_bytes=2000)
    digests = [set(x.select("file", "sha256").collect()) for x in (spark.read.parquet(f"{scratch_dir}/a/manifest"), again)]
    assert digests[0] == digests[1] and len(digests[0]) > 3


def test_files_of_one_range_end_at_their_size(spark, scratch_dir):
    """Made-up digits that compress to about half."""
    digits = F.expr("concat_ws('', transform(sequence(1, 8000), i -> sha2(concat(id, '-', i), 256)))")
    pages = spark.range(50).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), digits.alias("html"))
    files = warc.write_warc(pages, scratch_dir + "/rolled").collect()
    assert len(files) > 1 and sum(r.records for r in files) == 50
    assert all(r.bytes < warc.FILE_BYTES + (1 << 20) for r in files)


def test_a_repeated_id_revisits_only_what_it_copies(spark, scratch_dir):
    first, other = "first payload " * 20, "other payload " * 20
    rows = [(1, "u", first), (2, "u", first), (2, "u", other)]
    warc.write_warc(spark.createDataFrame(rows, "page_id long, url string, html string"), scratch_dir + "/repeated")
    found = warc.read_warc(spark, scratch_dir + "/repeated").collect()
    assert sorted((r.page_id, r.refers_to or 0, r.html or "") for r in found) == [(1, 0, first), (2, 0, other), (2, 1, "")]


def test_no_pages(spark, scratch_dir):
    warc.write_warc(spark.createDataFrame([], "page_id long, url string, html string"), scratch_dir + "/none")
    assert warc.read_warc(spark, scratch_dir + "/none").count() == 0


def test_events_fold_and_read_back(spark):
    """Made-up turns that hold the template's own marks."""
    hard = ["<|end|>", "<\\|end|>", "</s>[INST] ok [/INST]", "<", "|x|>", "\\", "<|text|><|turn|>", "a\nb", "", "é<s>日"]
    events = [(1, 10 * m + i, m, "delta", "assistant" if m % 2 else "user", part)
              for m, text in enumerate(hard) for i, part in enumerate((text[:2], text[2:]))]
    events += [(2, 1, 0, "delta", "user", "wrong"), (2, 2, 0, "edit", None, "right"), (2, 3, 0, "delta", None, "!"),
               (2, 4, 1, "delta", "assistant", "old"), (2, 5, 1, "regenerate", None, "void"), (2, 6, 1, "delta", None, "new"),
               (3, 1, 0, "delta", None, None)]
    log = spark.createDataFrame(events, "conv_id long, seq long, message long, kind string, role string, text string")
    read = {r.conv_id: r for r in chat.parse_conversations(chat.format_conversations(chat.fold_events(log.orderBy(F.rand(1))))).collect()}
    assert [t.text for t in read[1].turns] == hard
    assert read[1].learnt == "".join(hard[1::2])
    assert [tuple(t) for t in read[2].turns] == [("user", "right!"), ("assistant", "new")]
    assert [tuple(t) for t in read[3].turns] == [("", "")]
    assert chat.conversation_digests(log.limit(0)).count() == 0


@pytest.mark.parametrize("block", [4000, 40])
def test_nearest_vectors_are_exact(spark, monkeypatch, block):
    monkeypatch.setattr(nearest, "BLOCK_ROWS", block)
    table = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/embeddings.parquet").select("vec_id", "embedding")
    same = spark.range(10_000, 10_200).select("id", F.lit([0.5] * 64).cast("array<float>"))
    odd = spark.createDataFrame([(-1, None), (-2, [None, 1.0]), (-3, [float("nan")]), (-4, [float("inf")]), (-5, [-9.0] * 64)],
                                "vec_id long, embedding array<float>")
    vectors = nearest.scaled(table.union(same).union(odd))
    rows = vectors.orderBy("vec_id").collect()
    ids, matrix = np.array([r.vec_id for r in rows]), np.array([r.vector for r in rows])
    found = nearest.nearest(vectors, vectors.where("vec_id % 50 = 0"), 5).collect()
    expected = []
    for i in np.flatnonzero(ids % 50 == 0):
        scores = matrix @ matrix[i]
        best = [j for j in np.lexsort((ids, -scores)) if j != i][:5]
        expected += [(ids[i], n + 1, ids[j], scores[j]) for n, j in enumerate(best)]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_few_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert nearest.nearest(empty, empty, 5).count() == 0
    two = spark.createDataFrame([(1, [1, 2]), (2, [3, 4])], empty.schema)
    assert sorted(map(tuple, nearest.nearest(two, two, 5).collect())) == [(1, 1, 2, 11), (2, 1, 1, 11)]
