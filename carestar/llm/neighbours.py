"""Approximate nearest neighbours by counting collisions on sorted projections.

A shard's vectors are projected on random directions, and each projection is kept as one sorted array.
A query opens a window around its own value in each array and widens all windows step by step, which
stands in for hashing anew with wider buckets. A vector that lies in enough of the windows is compared
exactly. The search ends when the windows are so wide that any nearer vector would very likely have
been in enough of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carestar.llm.vectors import matrix, search_shards, usable

# A vector at distance d is within d of the query on a random direction with probability 0.68, so in
# 33 of 48 windows of that width on average, and in 27 or more with probability 0.97.
PROJECTIONS, COLLISIONS = 48, 27
WIDEN = 1.4
SHARD_ROWS, QUERY_ROWS = 16384, 65536


class CollisionIndex:
    """Sorted projections of the rows of a matrix."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.directions = np.random.default_rng(7).standard_normal((vectors.shape[1], PROJECTIONS))
        projected = vectors @ self.directions
        self.order = np.argsort(projected, axis=0).T
        # All arrays lie in one, each shifted beyond the one before, so that one search covers them.
        reach = float(np.linalg.norm(vectors, axis=1).max()) * float(np.linalg.norm(self.directions, axis=0).max())
        self.shift = np.arange(PROJECTIONS) * 16 * reach
        self.reach = 4 * reach
        self.flat = (np.take_along_axis(projected.T, self.order, axis=1) + self.shift[:, None]).ravel()
        self.places = self.order.ravel()

    def nearest(self, query: np.ndarray, own: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and distances of the ``count`` nearest found, ties to smaller ids; rows in ``own`` are left out."""
        centre = np.clip(query @ self.directions, -self.reach, self.reach) + self.shift
        low = high = np.searchsorted(self.flat, centre)
        hits, rows, distances = np.zeros(len(ids), np.int64), np.zeros(0, np.int64), np.zeros(0)
        open_rows = ~own
        width = self.reach / 256
        while True:
            new_low, new_high = np.searchsorted(self.flat, centre - width), np.searchsorted(self.flat, centre + width, "right")
            if width >= 2 * self.reach:
                new_low, new_high = np.arange(PROJECTIONS) * len(ids), np.arange(1, PROJECTIONS + 1) * len(ids)
            entered = [self.places[a:b] for a, b in (*zip(new_low, low), *zip(high, new_high)) if a < b]
            if entered:
                hits += np.bincount(np.concatenate(entered), minlength=len(ids))
            low, high = new_low, new_high
            new = np.flatnonzero((hits >= COLLISIONS) & open_rows)
            if len(new):
                open_rows[new] = False
                gaps = self.vectors[new] - query
                rows = np.concatenate([rows, new])
                distances = np.concatenate([distances, np.sqrt((gaps * gaps).sum(axis=1))])
                best = np.lexsort((ids[rows], distances))[:count]
                rows, distances = rows[best], distances[best]
            if width >= 2 * self.reach or len(rows) == count and width >= distances[-1]:
                return rows, distances
            # Once enough are found, the last one's distance is the width that is needed.
            width *= WIDEN
            if len(rows) == count:
                width = max(width / WIDEN * 1.0001, min(width, distances[-1]))


def nearest_neighbours(items: DataFrame, queries: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` nearest items found for each query by Euclidean distance, nearest first.

    Both tables have ``item`` (an integer id) and ``vector``; only vectors of the same length are compared. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the exact distance. Rows with the query's
    own id aren't its neighbours. Ties go to the smaller id. Vectors that are null, zero or hold null
    or non-finite components take no part; a query without any candidate has no rows.
    """

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        found = []
        if len(shard) and len(block):
            ids, index = shard["item"].to_numpy(), CollisionIndex(matrix(shard["vector"]))
            for query, vector in zip(block["item"].to_numpy(), matrix(block["vector"]), strict=True):
                rows, distances = index.nearest(vector, ids == query, ids, count)
                found.append((np.full(len(rows), query), ids[rows], distances))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    kept = [t.where(usable("vector")).select(F.col("item").cast("long"), "vector") for t in (items, queries)]
    found = search_shards(*kept, search, "query_id long, vec_id long, score double", SHARD_ROWS, QUERY_ROWS)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")


def neighbours_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest of all ``embeddings`` under ``folder`` for every hundredth of them."""
    items = spark.read.parquet(f"{folder}/embeddings.parquet").select(
        F.col("vec_id").alias("item"), F.col("embedding").alias("vector")
    )
    return nearest_neighbours(items, items.where(F.col("item") % 100 == 0))
