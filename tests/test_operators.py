"""Skew-safe join and the count-min sketch."""

import collections
import random

from pyspark.sql import functions as F

from roadflow.operators import sketches
from roadflow.operators.joins import salted_join


def test_salted_join_equals_plain_join(spark):
    rnd = random.Random(3)
    # made-up rows where one key holds a third of the big side
    big = [(("hot" if i % 3 == 0 else f"k{rnd.randrange(50)}"), i) for i in range(3000)]
    small = [(f"k{i}", i * 10) for i in range(40)] + [("hot", -1)]
    b = spark.createDataFrame(big, "key string, v long")
    s = spark.createDataFrame(small, "key string, w long")
    for how in ["inner", "left"]:
        got = sorted(map(tuple, salted_join(b, s, ["key"], F.col("v"), how, buckets=8).select("key", "v", "w").collect()),
                     key=repr)
        exp = sorted(map(tuple, b.join(s, ["key"], how).select("key", "v", "w").collect()), key=repr)
        assert got == exp


def test_count_min_sketch_never_undercounts(spark):
    rnd = random.Random(5)
    items = [("heavy",) if rnd.random() < 0.3 else (f"id{rnd.randrange(400)}",) for _ in range(5000)]
    df = spark.createDataFrame(items, "item string")
    width, depth = sketches.dimensions(0.01, 0.01)
    sketch = sketches.build(df, "item", width, depth)
    est = {r.item: r.e for r in df.select("item", sketches.estimate(sketch, F.col("item"), width, depth).alias("e"))
           .distinct().collect()}
    true = collections.Counter(i for (i,) in items)
    assert all(est[k] >= v for k, v in true.items())
    assert max(est[k] - v for k, v in true.items()) <= 0.01 * len(items) * 3
