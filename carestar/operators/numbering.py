"""Dense, repeatable row numbering (1..N in a given order) without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task. Here a sample of the
order columns gives fixed bounds, which cut the order into parts of about equal size. Counting the
rows of each part gives the number before its first row, and a window within each part the rest.
Only the last step moves whole rows, once. The bounds are constants of the plan, so a task that is
repeated after a lost executor puts every row where it was.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows that one task sorts and numbers, as far as the order columns tell them apart.
PART_ROWS = 1_000_000
# Sampled rows per part; more make the parts more even.
SAMPLED = 50


def partition_offset(sizes: dict[int, int], part: Column) -> Column | None:
    """Rows held by all partitions before ``part``, from rows per partition (None when empty).

    ``sizes`` has one entry per non-empty partition, so only one number per partition reaches
    the driver; the offsets become one constant array that Catalyst folds.
    """
    offsets, running = [], 0
    for index in range(max(sizes, default=-1) + 1):
        offsets.append(running)
        running += sizes.get(index, 0)
    if not offsets:
        return None
    return F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), (part + 1).cast("int"))


def _sortable(order: Sequence[str]) -> Column:
    """The order columns as one value that compares as they do, nulls last."""
    return F.struct(*[x for i, c in enumerate(order) for x in (F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(f"v{i}"))])


def _with_part(df: DataFrame, order: Column, bounds: list[Column]) -> DataFrame:
    """``df`` with ``_part``: how many of the ascending ``bounds`` lie at or below ``order``, found by halving.

    Each step is a column that the next one builds on, so ``order`` is computed once for a row, in compiled code.
    """
    placed = df.withColumns({"_order": order, "_part": F.lit(0)})
    for step in (1 << k for k in reversed(range(len(bounds).bit_length()))):
        below = F.get(F.array(*bounds), F.col("_part") + F.lit(step - 1)) <= F.col("_order")
        placed = placed.withColumn("_part", F.when(below, F.col("_part") + F.lit(step)).otherwise(F.col("_part")))
    return placed.drop("_order")


def _bounds(placed: DataFrame, parts: int, count: int) -> list[Column]:
    """Values of ``_order`` that cut ``placed`` into ``parts`` of about equal size, from a sample."""
    bounds: list[Column] = []
    if parts > 1 and count:
        # Sorted in one task, as a sort over several would first read everything once more to share it out.
        sample = placed.sample(min(1.0, SAMPLED * parts / count), seed=7).repartition(1).sort("_order").collect()
        types = [f.dataType for f in placed.schema["_order"].dataType.fields]
        for place in range(1, parts):
            if place * len(sample) // parts:
                values = sample[place * len(sample) // parts]["_order"]
                names = placed.schema["_order"].dataType.names
                bounds.append(F.struct(*[F.lit(v).cast(t).alias(n) for v, t, n in zip(values, types, names)]))
    return bounds


def _parts(placed: DataFrame, count: int) -> int:
    at_least = min(placed.sparkSession.sparkContext.defaultParallelism, -(-count // 1000))
    return max(1, at_least, -(-count // PART_ROWS))


def _parted(df: DataFrame, order: Sequence[str], bounds: list[Column]) -> DataFrame:
    return _with_part(df, _sortable(order), bounds).repartitionById(len(bounds) + 1, F.col("_part"))


def number_values(
    df: DataFrame, order: Sequence[str], key: str, written: Callable[[DataFrame], DataFrame], keys: DataFrame | None = None
) -> DataFrame:
    """The distinct values of the columns ``order``, numbered as ``number_rows`` would number them.

    For columns whose values seldom repeat: they move once, both to find repeats and to be put in order.
    ``written`` stores the values of each part before their numbers are known. ``keys`` is a cheaper table
    with about the same values, to find the parts from.
    """
    placed = (keys or df).select(_sortable(order).alias("_order"))
    count = placed.count()
    bounds = _bounds(placed, _parts(placed, count), count)
    within = F.row_number().over(Window.partitionBy("_part").orderBy(*[F.asc_nulls_last(c) for c in order]))
    values = written(_parted(df.select(*order), order, bounds).distinct().withColumn("_within", within))
    sizes = {r["_part"]: r["count"] for r in values.groupBy("_part").count().collect()}
    offset = partition_offset(sizes, F.col("_part"))
    number = F.lit(None) if offset is None else offset + F.col("_within")
    return values.select(*order, number.cast("bigint").alias(key))


def number_rows(
    df: DataFrame, order: Sequence[str], key: str, partitions: int | None = None, keys: DataFrame | None = None
) -> DataFrame:
    """Add ``key`` numbering the rows 1..N by the columns ``order``, ascending with nulls last.

    The order should tell all rows apart; rows that it doesn't are numbered in any order among
    themselves. Its columns are read three times, the other columns once. Where ``df`` is costly to
    compute, ``keys`` names a cheaper table that holds the same order columns for the same rows.
    """
    placed = (keys or df).select(_sortable(order).alias("_order"))
    count = placed.count()
    bounds = _bounds(placed, partitions or _parts(placed, count), count)
    sizes = {0: count} if count else {}
    if bounds:
        counted = _with_part(placed, F.col("_order"), bounds).groupBy("_part").count().collect()
        sizes = {r["_part"]: r["count"] for r in counted}
    offset = partition_offset(sizes, F.col("_part"))
    if offset is None:
        return df.withColumn(key, F.lit(None).cast("bigint"))
    within = F.row_number().over(Window.partitionBy("_part").orderBy(*[F.asc_nulls_last(c) for c in order]))
    return _parted(df, order, bounds).withColumn(key, (offset + within).cast("bigint")).drop("_part")
