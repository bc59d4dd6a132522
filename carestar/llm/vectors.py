"""Comparing vectors with every shard of a table, one shard and one block of queries to a task."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str | Column) -> Column:
    """Whether a vector has only finite components and one other than zero."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix in double precision."""
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(vectors), -1)


def part_of(salt: str, parts: int) -> Column:
    """The part that a row belongs to by its ``item`` id; ``salt`` is "shard" or "block"."""
    return F.pmod(F.xxhash64("item", F.lit(salt)), F.lit(parts)).cast("int")


def parts_for(table: DataFrame, rows: int) -> int:
    """How many parts of about ``rows`` rows ``table`` has."""
    return max(1, -(-table.count() // rows))


def search_shards(
    items: DataFrame,
    queries: DataFrame,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    shard_rows: int,
    query_rows: int,
) -> DataFrame:
    """Apply ``search`` to each shard of ``items`` together with each block of ``queries``.

    Both tables have an ``item`` id that spreads their rows, and a ``vector``. ``search`` gets the rows of a
    shard and of a block, and builds whatever index it needs: a block is large enough to be worth one. Vectors of
    different lengths never meet. Tasks get more as the tables grow, but none gets larger.
    """
    shards, blocks = parts_for(items, shard_rows), parts_for(queries, query_rows)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    stored = items.select(part_of("shard", shards).alias("shard"), every(blocks).alias("block"), *items.columns)
    asked = queries.select(every(shards).alias("shard"), part_of("block", blocks).alias("block"), *queries.columns)
    key = ["shard", "block", F.size("vector")]
    pairs = stored.groupBy(*key).cogroup(asked.groupBy(*key))
    return pairs.applyInArrow(lambda shard, block: search(shard, block), schema)
