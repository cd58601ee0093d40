"""Exact nearest vectors by inner product, as a join over Voronoi cells.

Pivots divide the vectors into cells. A short summary of each cell, its radius and the distances
of a few members from the pivot, tells for every query which score its k-th neighbour reaches at
least and which score a cell can offer at most. A query only meets the cells that may improve its
result. Cells and queries are dealt in blocks of limited size, each pair of blocks is solved in
a task of its own, and the best of these partial results make the answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.session import stored

#: Pivots, and vectors in one block of a cell or of the queries, about.
PIVOTS, BLOCK_ROWS = 32, 4000
#: Members of each cell whose distance from the pivot the summary holds, at most.
_WITNESSES = 32
_EXACT = 2.0**53


def scaled(vectors: DataFrame, factor: int = 256) -> DataFrame:
    """(vec_id, vector) with components as integers, for vectors whose components are all finite."""
    usable = F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where("vec_id is not null").where(usable).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * factor)).alias("vector"))


def _matrix(vectors: list | pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for i, x in enumerate(vectors):
        out[i, : len(x)] = x
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products; through floating point, which is faster, where that is exact too."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < _EXACT:
        return np.rint(a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


def _dealt(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Each vector's cell and its distance from the pivot."""
    points = pivots.astype(float)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _matrix(batch.column(1).to_pylist(), points.shape[1]).astype(float)
            squares = (own**2).sum(1)[:, None] - 2 * own @ points.T + (points**2).sum(1)
            cell = squares.argmin(1)
            distance = np.sqrt(((own - points[cell]) ** 2).sum(1))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cell.astype(np.int32)), pa.array(distance)],
                names=["vec_id", "vector", "cell", "distance"])

    return vectors.mapInArrow(run, "vec_id long, vector array<long>, cell int, distance double")


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors with the largest inner product for each query.

    Both tables have (vec_id, vector) with integer components; a shorter vector counts as filled
    up with zeros. A vector is no neighbour of a query with the same id. Ties go to the smaller
    id. With fewer than ``k`` candidates all are returned.
    """
    vectors = stored(vectors.select("vec_id", "vector"), "vectors")
    sizes = vectors.agg(F.max(F.size("vector")).alias("width")).first()
    width = max(sizes.width or 0, 1)
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    pivots = _matrix([r.vector for r in chosen], width) if chosen else np.zeros((1, width), np.int64)
    data = stored(_dealt(vectors, pivots), "cells")

    witnesses = data.groupBy("cell", F.pmod(F.xxhash64("vec_id"), F.lit(_WITNESSES)).alias("part")).agg(
        F.min("distance").alias("near"), F.max("distance").alias("far"), F.count("*").alias("n")).collect()
    radius, counts = np.full(len(pivots), -1.0), np.zeros(len(pivots), np.int64)
    for w in witnesses:
        radius[w.cell] = max(radius[w.cell], w.far)
        counts[w.cell] += w.n
    near_cell, near = np.array([w.cell for w in witnesses], int), np.array([w.near for w in witnesses])
    blocks = -(-counts // BLOCK_ROWS)

    def routes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for every block of every cell that may hold one of the query's best."""
        for batch in batches:
            own = _matrix(batch.column(1).to_pylist(), width).astype(float)
            length, centre = np.sqrt((own**2).sum(1))[:, None], own @ pivots.T.astype(float)
            least = np.sort(centre[:, near_cell] - length * near, axis=1)
            # One of the witnesses may be the query itself.
            least = least[:, -(k + 1)] if least.shape[1] > k else np.full(len(own), -np.inf)
            slack = 1e-6 * (1 + np.abs(centre) + length * np.abs(radius))
            row, cell = np.nonzero((centre + length * radius + slack >= least[:, None]) & (counts > 0))
            again = np.repeat(np.arange(len(row)), blocks[cell])
            block = np.concatenate([np.arange(n) for n in blocks[cell]]) if len(row) else np.zeros(0, int)
            yield pa.RecordBatch.from_arrays(
                [*batch.take(pa.array(row[again])).columns, pa.array(cell[again].astype(np.int32)),
                 pa.array(block.astype(np.int32))],
                names=["vec_id", "vector", "query_block", "cell", "block"])

    query_blocks = -(-queries.count() // BLOCK_ROWS) or 1
    asked = queries.select(
        "vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int").alias("query_block")
    ).mapInArrow(routes, "vec_id long, vector array<long>, query_block int, cell int, block int")
    per_cell = F.element_at(F.array(*[F.lit(int(max(n, 1))) for n in blocks]), F.col("cell") + 1)
    held = data.select(
        "vec_id", "vector", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"), "cell",
        F.pmod(F.xxhash64("vec_id"), per_cell).cast("int").alias("block"))

    def solve(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if not len(own) or not len(others):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        others = others.sort_values("vec_id")
        ids, query_ids = others["vec_id"].to_numpy(), own["vec_id"].to_numpy()
        candidates = _matrix(others["vector"], width)
        found = []
        for at in range(0, len(own), 256):
            scores = _products(_matrix(own["vector"].iloc[at : at + 256], width), candidates)
            for query, row in zip(query_ids[at : at + 256], scores, strict=True):
                free = np.flatnonzero(ids != query)
                best = free[np.argsort(-row[free], kind="stable")[:k]]
                found.append((np.full(len(best), query), ids[best], row[best]))
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    key = ["query_block", "cell", "block"]
    partial = asked.groupBy(key).cogroup(held.groupBy(key)).applyInPandas(
        solve, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
