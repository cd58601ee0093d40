"""Graphs held in tables: connected components and the roots of trees.

Every round writes its table to the shared folder, so that lineage stays short and finished
rounds survive the loss of an executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.operators.joins import salted_join
from roadflow.session import stored


def _towards_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node among them and itself.

    ``edges`` has (a, b) with a > b. With ``larger_only`` each node moves its larger neighbours,
    otherwise its smaller ones and itself; taken in turns the two never lose a connection.
    """
    both = edges if not larger_only else edges.union(edges.select(F.col("b"), F.col("a"))).toDF("a", "b")
    smallest = both.groupBy("a").agg(F.min("b").alias("low"))
    if larger_only:
        smallest = smallest.select("a", F.least("a", "low").alias("low"))
        moved = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = both.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(smallest)
    return moved.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (two columns of ids); named by its smallest node.

    The number of rounds grows with the logarithm of the longest chain.
    """
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    edges, before = stored(edges, "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
        if state == before:
            break
        before = state
        edges = stored(_towards_smallest(_towards_smallest(edges, True), False), "links")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.toDF("node", "component").union(roots)


def roots(nodes: DataFrame) -> DataFrame:
    """(node, root, depth) for ``nodes`` (node, parent) that form trees; a root has no parent.

    Each round doubles how far up every node has looked, so a chain of any length takes few rounds.
    """
    found, before = stored(nodes.select("node", F.coalesce("parent", "node").alias("root"),
                                        F.col("parent").isNotNull().cast("int").alias("depth")), "ancestors"), None
    while True:
        steps = found.agg(F.sum("depth")).first()
        if steps == before:
            return found
        before = steps
        above = found.select(F.col("node").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"))
        found = stored(salted_join(found, above, ["root"], F.col("node")).select(
            "node", F.col("next").alias("root"), (F.col("depth") + F.col("more")).alias("depth")), "ancestors")
