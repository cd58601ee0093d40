"""Near-duplicate documents from bottom-k sketches of their word shingles.

One hash function orders all shingles, and the ``SKETCH`` smallest of a document are its
sketch. Two documents with a Jaccard similarity of 0.75 share at least ``SHARED`` of the values
they keep, up to a chance below one in a million. So it is enough to list each document under
its rarest values, all but ``SHARED - 1`` of them: similar documents then meet in a list, and
passages that very many documents share are never listed.

Documents of a list are compared where their whole shingle sets are at hand. An estimate from
the union of both sketches drops most pairs, and the full sets confirm the rest. Only links
that connect something new are kept, one row per document at most, so that a group of many
copies gives no square number of rows. Groups too large for one task are compared block by
block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.words import hash_windows, hash_words
from roadflow.operators.graphs import components
from roadflow.session import stored

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
SKETCH = 64
SHARED = 0.44  # of a sketch; 5.8 standard deviations below the 0.75 expected
ESTIMATE = 0.48  # of the union's sketch; 5 standard deviations below 0.75
BLOCK_DOCS = 4000


def shingles(hashes: np.ndarray) -> np.ndarray:
    """The distinct five-word shingles of a text, as sorted hashes; a shorter text is one shingle."""
    return np.unique(hash_windows(hashes, min(SHINGLE_WORDS, len(hashes)))) if len(hashes) else hashes


def _sketches(docs: DataFrame) -> DataFrame:
    """Per row: size, two sums that name the shingle set, and the sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words in hash_words(batch.column(1), lower=True):
                sets = [shingles(words.hashes[a:b]) for a, b in zip(words.starts[:-1], words.starts[1:], strict=True)]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).slice(first, len(sets)),
                    "n_shingles": pa.array([len(x) for x in sets], pa.int64()),
                    "sum1": pa.array(np.array([x.sum(dtype=np.uint64) for x in sets], np.uint64).view(np.int64)),
                    "sum2": pa.array(np.array([(x * (x >> np.uint64(7))).sum(dtype=np.uint64) for x in sets],
                                              np.uint64).view(np.int64)),
                    "sketch": pa.array([x[:SKETCH].view(np.int64) for x in sets], pa.list_(pa.int64())),
                })

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, sum1 long, sum2 long, sketch array<long>"
    )


def _groups(distinct: DataFrame) -> DataFrame:
    """(hub, doc_id): documents listed under the same rare value share that list's smallest id."""
    values = distinct.select("doc_id", F.size("sketch").alias("kept"), F.explode("sketch").alias("value"))
    often = values.groupBy("value").agg(F.count("*").alias("docs"), F.min("doc_id").alias("hub")).where("docs > 1")
    repeated = values.join(often, "value").groupBy("doc_id").agg(
        F.first("kept").alias("kept"), F.sort_array(F.collect_list(F.struct("docs", "value", "hub"))).alias("found")
    )
    # Values of one document only come first in the order of rarity and need no list.
    listed = F.col("kept") - F.greatest(F.lit(1), F.floor(F.col("kept") * SHARED)) + 1 \
        - (F.col("kept") - F.size("found"))
    rare = repeated.where(listed > 0).select("doc_id", F.explode(F.slice("found", 1, listed.cast("int"))).alias("x"))
    return rare.select("doc_id", "x.hub", "x.value")


def _links(docs: pd.DataFrame) -> Iterator[tuple[int, int]]:
    """Links that connect the documents of one group, or of two blocks of it, as far as they are similar."""
    ids = docs["doc_id"].to_numpy()
    sets = [np.frombuffer(x, np.uint64) for x in docs["shingles"]]
    sizes = np.array([len(x) for x in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)])[:-1]
    names, flat = np.unique(np.concatenate(sets), return_inverse=True)
    sketches = np.minimum(sizes, SKETCH)
    sketch_starts = np.concatenate([[0], np.cumsum(sketches)])
    sketch_flat = np.concatenate([flat[s : s + k] for s, k in zip(starts, sketches, strict=True)])
    ends = np.array([x[-1] for x in np.split(sketch_flat, sketch_starts[1:-1])])
    full = sketches == SKETCH
    limits = np.where(full, ends, len(names))  # up to here a sketch holds the whole set
    label, marks = np.arange(len(ids)), np.zeros(len(names), bool)
    blocks = docs["block"].to_numpy()
    pairs_within = blocks[0] == blocks[-1]
    for i in range(len(ids) - 1):
        others = np.flatnonzero(label[i + 1 :] != label[i]) + i + 1
        others = others[(100 * np.minimum(sizes[i], sizes[others]) >= SIMILARITY_PERCENT * np.maximum(sizes[i], sizes[others]))]
        if not pairs_within:
            others = others[blocks[others] != blocks[i]]
        if not len(others):
            continue
        own = flat[starts[i] : starts[i] + sizes[i]]
        marks[own] = True
        limit = np.minimum(limits[i], limits)
        inside = sketch_flat <= np.repeat(limit, sketches)
        count = np.add.reduceat(inside, sketch_starts[:-1])
        shared = np.add.reduceat(inside & marks[sketch_flat], sketch_starts[:-1])
        union = np.searchsorted(own, limit, "right") + count - shared
        for j in others[shared[others] >= ESTIMATE * union[others]]:
            if label[j] == label[i]:
                continue
            both = int(marks[flat[starts[j] : starts[j] + sizes[j]]].sum())
            if 100 * both >= SIMILARITY_PERCENT * (sizes[i] + sizes[j] - both):
                low, high = sorted((label[i], label[j]))
                label[label == high] = low
                yield int(ids[i]), int(ids[j])
        marks[own] = False


def _verified(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Links between documents of the same group, confirmed on their whole shingle sets."""
    groups = stored(groups.select("hub", "doc_id").distinct(), "near-groups")
    sizes = groups.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK_DOCS).cast("int").alias("blocks")).where(
        F.count("*") > 1)
    dealt = groups.join(sizes, "hub").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    # Each pair of blocks is a task of its own.
    tasks = dealt.select(
        "doc_id", "hub", "block",
        F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                              lambda x: F.struct(F.least("block", x).alias("a"), F.greatest("block", x).alias("b")))
                  ).alias("pair"),
    )
    wanted = tasks.groupBy("doc_id").agg(F.collect_list(F.struct("hub", "block", "pair")).alias("tasks"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words in hash_words(batch.column(1), lower=True):
                found = [shingles(words.hashes[a:b]).tobytes()
                         for a, b in zip(words.starts[:-1], words.starts[1:], strict=True)]
                part = batch.slice(first, len(found))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array(found, pa.binary())], names=["doc_id", "tasks", "shingles"]
                )

    kind = wanted.schema["tasks"].dataType.simpleString()
    # Both sides grow with the corpus, so neither is ever broadcast.
    whole = docs.join(wanted.hint("merge"), "doc_id").select("doc_id", "text", "tasks").mapInArrow(
        sets, f"doc_id long, tasks {kind}, shingles binary"
    )

    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["block", "doc_id"], ignore_index=True)
        return pd.DataFrame(list(_links(group)), columns=["a", "b"], dtype="int64")

    return (
        whole.select("doc_id", "shingles", F.explode("tasks").alias("task"))
        .select("doc_id", "shingles", "task.hub", "task.block", "task.pair")
        .groupBy("hub", "pair").applyInPandas(link, "a long, b long")
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` with an id.

    ``component_id`` is the smallest id that a chain of similar documents leads to, and ``kept``
    marks that document. A text without words has no shingles and is linked with nothing. Rows
    without an id are left out; repeated rows get equal results.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    all_sketches = stored(_sketches(docs), "sketches")
    same = all_sketches.where("n_shingles > 0").groupBy("n_shingles", "sum1", "sum2").agg(
        F.min("doc_id").alias("first_id")
    )
    firsts = same.select(F.col("first_id").alias("doc_id")).distinct()
    distinct = all_sketches.join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    groups = _groups(distinct)
    found = components(_verified(docs, groups))
    classes = same.join(found, same.first_id == found.node, "left").select(
        "n_shingles", "sum1", "sum2", F.coalesce("component", "first_id").alias("component_id")
    )
    keys = ["n_shingles", "sum1", "sum2"]
    return all_sketches.drop("sketch").join(classes, keys, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    ).withColumn("kept", F.col("doc_id") == F.col("component_id"))
