"""Removal of long word sequences that an earlier document already has.

The words of all documents form a De Bruijn graph: each run of 50 consecutive words is an edge,
from its first 49 words to its last 49. A passage that several documents share is a path of
repeated edges. Three steps keep the graph small:

1. Equal texts are found by one hash each; only the first of them enters the graph.
2. Every edge contains the short run of words with the smallest hash among those inside it. Few
   of these anchors exist, and edges enter the graph only where other documents have their
   anchor too.
3. Each repeated edge is given its source, the first document and position that has it. Edges
   that follow one another both in a document and in the source form an unbranched path and
   compact into one span.

A second, independent hash of the 50 words at the source's coordinates verifies each edge.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadflow.llm.words import hash_windows, hash_words, mix
from roadflow.session import stored

EDGE_WORDS = 50
ANCHOR_WORDS = 20


def _anchors(hashes: np.ndarray, edge: int, anchor: int) -> np.ndarray:
    """The smallest anchor hash inside each edge."""
    low, width, span = hash_windows(hashes, anchor), 1, edge - anchor + 1
    while 2 * width <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    return np.minimum(low[: len(low) - (span - width)], low[span - width :]) if len(low) > span - width else low[:0]


def _profiles(docs: DataFrame, edge: int, anchor: int) -> DataFrame:
    """Per row: number of words, two hashes of the whole word sequence, and its anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words in hash_words(batch.column(1)):
                parts = [words.hashes[a:b] for a, b in zip(words.starts[:-1], words.starts[1:], strict=True)]
                whole = [[hash_windows(h, len(h))[0] if len(h) else 0 for h in (x, mix(x ^ np.uint64(1)))] for x in parts]
                whole = np.array(whole, np.uint64).view(np.int64).reshape(-1, 2)
                anchors = [np.unique(_anchors(x, edge, anchor)).view(np.int64) for x in parts]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).slice(first, len(parts)),
                    "n_words": pa.array([len(x) for x in parts], pa.int64()),
                    "sum1": pa.array(np.ascontiguousarray(whole[:, 0])),
                    "sum2": pa.array(np.ascontiguousarray(whole[:, 1])),
                    "anchors": pa.array(anchors, pa.list_(pa.int64())),
                })

    return docs.mapInArrow(run, "doc_id long, n_words long, sum1 long, sum2 long, anchors array<long>")


def _edges(docs: DataFrame, edge: int, anchor: int) -> DataFrame:
    """The edges of ``docs`` (doc_id, text, anchors) that contain one of the row's ``anchors``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words in hash_words(batch.column(1)):
                found: list[tuple[np.ndarray, ...]] = []
                for i, (a, b) in enumerate(zip(words.starts[:-1], words.starts[1:], strict=True), first):
                    hashes = words.hashes[a:b]
                    wanted = batch.column(2)[i].values.to_numpy().view(np.uint64)
                    at = np.flatnonzero(np.isin(_anchors(hashes, edge, anchor), wanted))
                    proofs = hash_windows(mix(hashes ^ np.uint64(1)), edge)
                    doc_id = np.full(len(at), batch.column(0)[i].as_py(), np.int64)
                    found.append((hash_windows(hashes, edge)[at].view(np.int64), proofs[at].view(np.int64), doc_id,
                                  at.astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(x)) for x in zip(*found, strict=True)],
                    names=["edge", "proof", "doc_id", "position"],
                )

    return docs.mapInArrow(run, "edge long, proof long, doc_id long, position int")


def repeated_spans(docs: DataFrame, edge: int = EDGE_WORDS, anchor: int = ANCHOR_WORDS) -> tuple[DataFrame, DataFrame]:
    """Profiles of all rows, and the spans of words to remove from the first of equal texts.

    Spans are (doc_id, start, words, source_id, source_start), counted in words from 0.
    """
    profiles = stored(_profiles(docs, edge, anchor), "profiles")
    same = profiles.groupBy("n_words", "sum1", "sum2").agg(F.min("doc_id").alias("first_id"))
    profiles = stored(profiles.join(same, ["n_words", "sum1", "sum2"]).drop("sum1", "sum2"), "profiles")

    anchors = profiles.where("doc_id = first_id").select("doc_id", F.explode("anchors").alias("anchor"))
    shared = anchors.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    wanted = anchors.join(shared, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
    edges = stored(_edges(docs.join(wanted, "doc_id").select("doc_id", "text", "anchors"), edge, anchor), "edges")

    sources = edges.groupBy("edge").agg(
        F.min(F.struct("doc_id", "position", "proof")).alias("source"), F.max("doc_id").alias("high")
    ).where("source.doc_id < high")
    repeated = edges.join(sources, "edge").where(
        (F.col("source.doc_id") < F.col("doc_id")) & (F.col("source.proof") == F.col("proof"))
    ).select(
        "doc_id", "position", F.col("source.doc_id").alias("source_id"), F.col("source.position").alias("source_position"),
        (F.col("position") - F.col("source.position")).alias("shift"),
    )
    path = Window.partitionBy("doc_id", "source_id", "shift").orderBy("position")
    spans = repeated.withColumn("path", F.col("position") - F.dense_rank().over(path)).groupBy(
        "doc_id", "source_id", "shift", "path"
    ).agg(F.min("position").alias("start"), (F.max("position") - F.min("position") + edge).alias("words"),
          F.min("source_position").alias("source_start"))
    return profiles, spans.select("doc_id", "start", "words", "source_id", "source_start")


def without_repeats(docs: DataFrame, edge: int = EDGE_WORDS, anchor: int = ANCHOR_WORDS,
                    others: Sequence[str] = ()) -> DataFrame:
    """(doc_id, n_words, n_removed, text) and the columns ``others`` for every row of ``docs`` with an id.

    A word goes if some run of ``edge`` words around it also occurs in a document with a smaller
    id, be that run removed there or not. The text keeps its own white space, unless words go:
    then the remaining ones are joined by single spaces. A null text stays null and has no
    words. Rows without an id are left out; rows that repeat an id must repeat its text.
    """
    docs = docs.select("doc_id", "text", *others).where("doc_id is not null")
    profiles, spans = repeated_spans(docs.select("doc_id", "text"), edge, anchor)
    profiles = profiles.dropDuplicates(["doc_id"])
    removed = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "words")).alias("spans"))
    decided = profiles.select("doc_id", "n_words", (F.col("first_id") < F.col("doc_id")).alias("copy")).join(
        removed, "doc_id", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = part.select(range(5)).to_pydict()
                gone = []
                for i, (text, n, copy, spans) in enumerate(
                    zip(rows["text"], rows["n_words"], rows["copy"], rows["spans"], strict=True)
                ):
                    if copy and n >= edge:
                        gone.append(n)
                        rows["text"][i] = ""
                    elif spans:
                        keep = np.ones(n, bool)
                        for span in spans:
                            keep[span["start"] : span["start"] + span["words"]] = False
                        words = np.array(text.encode().split(), object)
                        rows["text"][i] = b" ".join(words[keep]).decode()
                        gone.append(int(n - keep.sum()))
                    else:
                        gone.append(0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows["doc_id"], pa.int64()), pa.array(rows["n_words"], pa.int64()),
                     pa.array(gone, pa.int64()), pa.array(rows["text"], pa.string()), *part.columns[5:]],
                    names=["doc_id", "n_words", "n_removed", "text", *others],
                )

    joined = docs.join(decided, "doc_id").select("doc_id", "text", "n_words", "copy", "spans", *others)
    schema = StructType.fromDDL("doc_id long, n_words long, n_removed long, text string")
    return joined.mapInArrow(run, StructType([*schema.fields, *(docs.schema[c] for c in others)]))


def kept_words_digest(cleaned: DataFrame) -> DataFrame:
    """Add ``kept_sha256``: the SHA-256 of each text's words joined by one space."""
    plain = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cleaned.withColumn("kept_sha256", F.sha2(plain, 256))
