"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SALT_BUCKETS = 32


def salted_join(big: DataFrame, small: DataFrame, on: list[str], spread_by: Column,
                how: str = "inner", buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """Equi-join a large table to a per-key table, splitting hot keys.

    Rows of ``big`` are spread over ``buckets`` salt values by a deterministic
    hash of ``spread_by`` (so a retried task rebuilds the same split), and each
    row of ``small`` is repeated once per salt value. A key holding a third of
    ``big`` then spreads over ``buckets`` tasks instead of one. ``small`` must
    have at most one row per key for the result to equal a plain join. Spark judges
    the repeated rows by the size of one copy, so they are never broadcast.
    """
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(buckets)))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return salted_big.join(salted_small.hint("merge"), on + ["_salt"], how).drop("_salt")
