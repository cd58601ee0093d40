"""Count-min sketch built and queried with Spark SQL expressions.

The sketch has ``depth`` rows of ``width`` counters. Each item adds 1 to one
counter per row, chosen by a seeded hash; its estimate is the smallest of its
``depth`` counters. Estimates never undercount, and each exceeds the true
count by more than ``e * n / width`` with probability at most ``exp(-depth)``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dimensions(epsilon: float, delta: float) -> tuple[int, int]:
    """Width and depth for an error of at most ``epsilon * n`` with probability ``1 - delta``."""
    return math.ceil(math.e / epsilon), math.ceil(math.log(1.0 / delta))


def _bucket(item: Column, row: int, width: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(row), item), F.lit(width))


def build(items: DataFrame, key: str, width: int, depth: int) -> Column:
    """The sketch as one array column (row-major counters), usable as a scalar.

    Counting is a grouped count on (row, bucket), so every task's aggregation
    buffer holds at most ``width * depth`` entries whatever the input size.
    """
    spark = items.sparkSession
    hits = items.select(F.explode(F.array(*[
        F.struct(F.lit(r).alias("r"), _bucket(F.col(key), r, width).alias("b")) for r in range(depth)
    ])).alias("h")).select("h.r", "h.b")
    counts = hits.groupBy("r", "b").agg(F.count(F.lit(1)).alias("c"))
    slots = spark.range(width * depth).select(
        (F.col("id") / width).cast("int").alias("r"), (F.col("id") % width).alias("b"), "id")
    dense = slots.join(counts, ["r", "b"], "left").select("id", F.coalesce("c", F.lit(0)).alias("c"))
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("id", "c"))), lambda s: s["c"])
    return dense.select(ordered).scalar()


def estimate(sketch: Column, item: Column, width: int, depth: int) -> Column:
    """Smallest counter of ``item`` over the sketch rows."""
    cells = [F.element_at(sketch, (F.lit(r * width) + _bucket(item, r, width) + 1).cast("int"))
             for r in range(depth)]
    return F.least(*cells) if depth > 1 else cells[0]
