"""Contiguous shards of nearly equal size in bytes.

Rows are dealt into ranges of the key. Each range's total gives the number of bytes before it,
a running sum inside the range does the rest, and every row knows its place among all bytes of
the table. Cutting that line at equal distances gives the shards. Only the totals, one row per
range, are brought together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.session import stored


def byte_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` with ``size``, ``text_crc32``, ``shard`` and ``slot`` for every row of ``docs``.

    A row's size is the UTF-8 length of its text plus one, so a null text has size 1. Rows are
    in order of ``key`` (nulls first) over all shards, and ``slot`` numbers each shard's rows from 0. A row
    belongs to the shard in which its middle byte falls: shards differ from an equal share by
    less than one row at each end.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key),
        (F.octet_length(content) + 1).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
    )
    # The random last column splits a key that fills more than one range.
    ranged = rows.repartitionByRange(key, "size", "text_crc32", F.rand(0))
    placed = stored(ranged.withColumn("range", F.spark_partition_id()), "byte-shards")

    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    starts = totals.select(
        "range",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy(F.lit(1))).alias("all_bytes"),
    )
    inside = Window.partitionBy("range").orderBy(key, "size", "text_crc32")
    middle = F.col("bytes_before") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) \
        - F.ceil(F.col("size") / 2)
    cut = placed.join(F.broadcast(starts), "range").select(
        key, "size", "text_crc32",
        F.floor(middle * shards / F.col("all_bytes")).cast("int").alias("shard"),
        (F.col("rows_before") + F.row_number().over(inside) - 1).alias("position"),
    )
    cut = stored(cut, "byte-shards")
    firsts = cut.groupBy("shard").agg(F.min("position").alias("first"))
    return cut.join(F.broadcast(firsts), "shard").select(
        key, "size", "text_crc32", "shard", (F.col("position") - F.col("first")).alias("slot")
    )
