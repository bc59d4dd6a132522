"""Ranks, shares and look-backs over already-aggregated rows.

These windows run after a grouping step, on a handful of rows per group, so a window with no
partition (one task) only ever sees a small aggregated result, never raw admissions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestar.functions.measures import percent
from carestar.operators.numbering import partition_offset
from carestar.session import checkpoint_dir


def rank_desc(metric: str | Column, partition: Sequence[str] = ()) -> Column:
    """1 plus the number of rows in the partition with a strictly larger metric.

    A null metric sorts above every number, so null metrics rank first and tie with each other.
    """
    m = F.col(metric) if isinstance(metric, str) else metric
    w = Window.partitionBy(*partition).orderBy(m.desc_nulls_first())
    return F.rank().over(w).cast("bigint")


def rank_desc_overall(df: DataFrame, metric: str, name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name``, the same rank as ``rank_desc(metric)`` over the whole frame, without one task.

    A window with no partition moves every row into one task, which only suits small results.
    Here rows collapse to (metric value, rows holding it) in a partial aggregate, so a value held
    by a third of all rows is one row. The distinct values are range-partitioned in rank order
    and checkpointed reliably, so the sampled bounds cannot move between passes; the rows per
    partition (one number per partition reaches the driver) give each partition's offset, and a
    running sum inside each partition gives the rows ranked above each value. The ranks then
    join back on the value; a null metric ranks first, as in ``rank_desc``.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    order = F.col("_value").desc_nulls_first()
    values = df.groupBy(F.col(metric).alias("_value")).agg(F.count(F.lit(1)).alias("_holders"))
    placed = (
        values.repartitionByRange(n, order)
        .sortWithinPartitions(order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    sizes = {r["_part"]: r["_rows"] for r in placed.groupBy("_part").agg(F.sum("_holders").alias("_rows")).collect()}
    offset = partition_offset(sizes, F.col("_part"))
    if offset is None:
        return df.withColumn(name, F.lit(None).cast("bigint"))
    above = F.sum("_holders").over(
        Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = placed.select("_value", (offset + F.coalesce(above, F.lit(0)) + 1).cast("bigint").alias(name))
    joined = df.join(ranks, F.col(metric).eqNullSafe(F.col("_value")), "inner")
    return joined.drop("_value")


def share_of(count: str, partition: Sequence[str] = (), places: int = 2) -> Column:
    """``count * 100 / sum(count)`` over the partition (the whole result when empty)."""
    total = F.sum(F.col(count)).over(Window.partitionBy(*partition))
    return percent(F.col(count), total, places)


def previous_in_order(value: str, partition: Sequence[str], order: str) -> Column:
    """The value of the previous row in ``order`` within the partition; null for the first row."""
    return F.lag(F.col(value)).over(Window.partitionBy(*partition).orderBy(F.col(order).asc_nulls_first()))


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], carry: Sequence[str]) -> DataFrame:
    """The first row of each key group in ``order``, keeping the ``carry`` columns.

    Built as a minimum over a struct, so it runs as a partial aggregate before the shuffle and a
    hot key costs no more than any other: no group is ever sorted or buffered in one task.
    ``order`` entries must already express null placement (e.g. an ``isNull`` flag first).
    """
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)] + [F.col(c).alias(c) for c in carry]
    picked = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_first"))
    return picked.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in carry])
