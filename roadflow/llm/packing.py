"""Packing tokenized documents into training sequences with the minimum-bin-slack method.

A sequence is filled with the combination of available lengths that leaves least room, which a
subset-sum table finds: bit ``s`` of a large integer says whether some combination has sum
``s``. The combination is then removed and the next sequence filled. Only the number of pieces
of each length matters for this, so the plan works on a histogram of at most ``capacity``
entries however many documents there are, and uses each combination as often as the counts
allow. Spark numbers the pieces of each length and looks up their places in the plan.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from roadflow.llm.bpe import byte_alphabet
from roadflow.llm.tables import widened
from roadflow.session import stored

CAPACITY = 2048
END_ID = 0

_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PIECES = "piece int, start long, length long, ids_crc32 long, ids array<int>"
_OFF_PATTERN = regex.compile(r"[^\t\n\r\x20-\x7e¡-ɏ–-…]")


class Place(NamedTuple):
    """Where the pieces of one length numbered ``first`` to ``last`` go.

    ``per_sequence`` of them lie side by side from ``offset`` in each sequence from ``sequence``.
    """

    length: int
    first: int
    last: int
    sequence: int
    per_sequence: int
    offset: int


def fullest(lengths: list[tuple[int, int]], room: int) -> dict[int, int]:
    """How many of each length to take for the largest sum within ``room``.

    ``lengths`` has (length, available) pairs, longest first; long pieces are preferred.
    """
    mask = (1 << (room + 1)) - 1
    reached, used = [1], []
    for length, available in lengths:
        if length > room:
            continue
        sums, left, step = reached[-1], min(available, room // length), 1
        while left:
            step = min(step, left)
            sums |= (sums << (step * length)) & mask
            left -= step
            step *= 2
        reached.append(sums)
        used.append(length)
        if sums >> room & 1:
            break
    total, taken = reached[-1].bit_length() - 1, {}
    for i in range(len(used) - 1, -1, -1):
        count = 0
        while not reached[i] >> total & 1:
            total -= used[i]
            count += 1
        if count:
            taken[used[i]] = count
    return taken


def plan(histogram: dict[int, int], capacity: int = CAPACITY) -> list[Place]:
    """Places for all pieces, given how many there are of each length."""
    left = dict(sorted(((k, n) for k, n in histogram.items() if k and n), reverse=True))
    numbered, places, sequence = dict.fromkeys(left, 0), [], 0
    while left:
        longest = next(iter(left))
        rest = [(k, n - (k == longest)) for k, n in left.items() if n > (k == longest)]
        taken = fullest(rest, capacity - longest)
        taken[longest] = taken.get(longest, 0) + 1
        times, offset = min(left[k] // n for k, n in taken.items()), 0
        for length, count in taken.items():
            first = numbered[length]
            numbered[length] += times * count
            places.append(Place(length, first, numbered[length] - 1, sequence, count, offset))
            offset += length * count
            left[length] -= times * count
            if not left[length]:
                del left[length]
        sequence += times
    return places


class Tokens:
    """Ids as the ``tokenizers`` library gives them for a byte-level file, computed faster."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        byte = {c: b for b, c in enumerate(byte_alphabet())}
        special = {t["content"]: t["id"] for t in model["added_tokens"]}
        ranks = {bytes(map(byte.__getitem__, t)): i for t, i in model["model"]["vocab"].items() if t not in special}
        self.fast = tiktoken.Encoding(
            os.path.basename(path), pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=special
        )
        self.library = Tokenizer.from_file(path)

    def __call__(self, text: str) -> np.ndarray:
        if _OFF_PATTERN.search(text):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.fast.encode_to_numpy(text, allowed_special="all")


@lru_cache(2)
def tokens(path: str) -> Tokens:
    return Tokens(path)


def cut(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, keep_ids: bool = True) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every row's ``text``: its ids and an end id.

    A null text is empty and gives one piece with the end id alone. A document that is too long
    gives full pieces, but for the first one, which takes what is left over. Columns of
    ``docs`` other than ``text`` stay, unless a column of the pieces has the same name.
    """
    added = StructType.fromDDL(_PIECES).names
    docs = docs.drop(*added)
    schema = widened(docs.drop("text").schema, _PIECES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokens(tokenizer_file)
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            others = batch.drop_columns(["text"])
            for at in range(0, len(texts), 256):
                rows: list[tuple] = []
                for i, text in enumerate(texts.slice(at, 256)):
                    ids = np.append(encode(text.as_py() or ""), np.uint32(END_ID)).astype("<u4")
                    bounds = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                    for k, (a, b) in enumerate(zip(bounds, bounds[1:])):
                        piece = ids[a:b]
                        rows.append((at + i, k, a, b - a, crc32(piece), piece.view("<i4") if keep_ids else None))
                owner, *columns = zip(*rows, strict=True)
                kinds = pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*others.take(pa.array(owner)).columns, *map(pa.array, columns, kinds)],
                    names=[*others.schema.names, *added],
                )

    return docs.mapInArrow(run, schema)


def pack(pieces: DataFrame, capacity: int = CAPACITY, groups: int = 64) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in as few sequences as the method finds.

    Pieces of one length are numbered in ``groups`` random groups side by side, so that a
    length which a large share of the documents has is no task of its own.
    """
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    pieces = stored(pieces.select(*names, F.floor(F.rand(0) * groups).cast("int").alias("_group")), "pieces")
    counts = stored(pieces.groupBy("length", "_group").agg(F.count("*").alias("n")), "lengths")
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "_group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    order = [c for c in names if pieces.schema[c].dataType.typeName() != "array"]
    number = F.row_number().over(Window.partitionBy("length", "_group").orderBy(*order)) - 1
    numbered = (
        pieces.withColumn("_number", number)
        .join(F.broadcast(starts), ["length", "_group"])  # at most capacity x groups rows
        .withColumn("_number", F.col("_number") + F.col("_before"))
    )
    places = pieces.sparkSession.createDataFrame(
        plan(histogram, capacity),
        "_length long, _first long, _last long, _sequence long, _per_sequence long, _offset long",
    )
    within = (F.col("length") == F.col("_length")) & F.col("_number").between(F.col("_first"), F.col("_last"))
    at = F.col("_number") - F.col("_first")
    return numbered.join(F.broadcast(places), within).select(  # bounded by the number of lengths
        *names,
        (F.col("_sequence") + F.floor(at / F.col("_per_sequence"))).cast("long").alias("sequence_id"),
        (F.col("_offset") + at % F.col("_per_sequence") * F.col("length")).cast("long").alias("offset"),
    )
