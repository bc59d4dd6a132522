"""Groups of linked items: within one task by numpy, across a cluster by joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.llm.storage import checkpointed


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (smallest item of a group, other item) that connect what the given links connect.

    There are fewer of them than items, however many links a group has.
    """
    items, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = places[: len(a)], places[len(a) :]
    root = np.arange(len(items))
    while True:
        low = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        root = root[root]
        if (root == before).all():
            break
    other = np.flatnonzero(root != np.arange(len(items)))
    return items[root[other]], items[other]


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest item that each linked item reaches: columns ``item`` and ``component``.

    ``links`` has the columns ``a`` and ``b``. Rounds alternate between tying each item's larger and
    its smaller neighbours to the smallest one, until nothing changes and every group is a star. The
    number of rounds grows with the logarithm of the number of items. Neighbours are never gathered:
    a round is an aggregate and a join, so an item with any number of links is no burden.
    """

    def tied(links: DataFrame, larger: bool) -> DataFrame:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links
        least = both.groupBy(F.col("a").alias("centre")).agg(F.least(F.min("b"), F.first("a")).alias("least"))
        joined = both.join(least, F.col("a") == F.col("centre"))
        if larger:
            return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        to_self = joined.where("a <> least").select("a", F.col("least").alias("b"))
        return joined.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(to_self).distinct()

    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs, before = checkpointed(pairs), None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return pairs.select(F.col("a").alias("item"), F.col("b").alias("component")).union(
                pairs.select("b", "b").distinct()
            )
        pairs, before = checkpointed(tied(tied(pairs, True), False)), state
