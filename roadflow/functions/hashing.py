"""The message key the feed producers attach: Java ``String.hashCode``."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def java_hash_values(values: pd.Series) -> pd.Series:
    """Java ``String.hashCode`` of each string, as signed decimal text.

    The hash is ``sum(unit[i] * 31^(n-1-i))`` over the UTF-16 code units, with
    32-bit wrap-around. Multiplying and adding ``uint32`` arrays wraps the same
    way, so one vectorised pass covers a whole batch of strings.
    """
    mask = values.notna().to_numpy()
    out = pd.Series([None] * len(values), index=values.index, dtype=object)
    if not mask.any():
        return out
    encoded = [s.encode("utf-16-be") for s in values[mask]]
    lengths = np.fromiter((len(b) // 2 for b in encoded), dtype=np.int64, count=len(encoded))
    units = np.frombuffer(b"".join(encoded), dtype=">u2").astype(np.uint32)
    total = int(lengths.sum())
    hashes = np.zeros(len(encoded), dtype=np.uint32)
    if total:
        maxlen = int(lengths.max())
        # 31^e for e = 0 .. maxlen-1; array products wrap modulo 2^32
        pow31 = np.full(maxlen, 31, dtype=np.uint32)
        pow31[0] = 1
        pow31 = np.cumprod(pow31, dtype=np.uint32)
        ends = np.cumsum(lengths)
        starts = ends - lengths
        owner = np.repeat(np.arange(len(encoded)), lengths)
        exponent = ends[owner] - 1 - np.arange(total)
        terms = units * pow31[exponent]
        nonempty = lengths > 0
        sums = np.add.reduceat(terms, starts[nonempty]).astype(np.uint32)
        hashes[nonempty] = sums
    signed = hashes.astype(np.int64)
    signed[signed >= 2**31] -= 2**32
    out[mask] = signed.astype(str)
    return out


@F.pandas_udf(T.StringType())
def _java_hash_udf(values: pd.Series) -> pd.Series:
    return java_hash_values(values)


def java_string_hash(c: Column | str) -> Column:
    """Java ``String.hashCode`` of a string column, as signed decimal text; null stays null."""
    return _java_hash_udf(F.col(c) if isinstance(c, str) else c)
