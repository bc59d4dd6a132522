"""The admission fact stored so that a filter on any one of several columns skips most of it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.operators.numbering import number_rows
from carestar.schema import FACT_COLUMNS
from carestar.session import location_for
from carestar.sources import publish
from carestar.sources.tables import read_fact

CLUSTERED_BY = ("admission_date", "hospital_id", "condition_id", "insurance_id")
# Each column is cut into 2 ** BITS ranges with about as many rows each.
BITS = 4
BLOCK_ROWS, LEAST_BLOCKS = 1_000_000, 256
# Blocks that one task writes.
BLOCKS_TOGETHER = 16


def _sortable(c: str) -> Column:
    return F.unix_date(c).cast("long") if c.endswith("_date") else F.col(c)


def curve_place(fact: DataFrame) -> Column:
    """A number by which rows that are near each other in all of ``CLUSTERED_BY`` are near each other in order.

    Each column's range is written in bits, and the columns take turns: the first bit of each, then the
    second of each. So every block covers a small part of each column's values.
    """
    shares = [i / 2**BITS for i in range(1, 2**BITS)]
    splits = fact.agg(*[F.percentile_approx(_sortable(c), shares, 10_000).alias(c) for c in CLUSTERED_BY]).first()
    ranges = [
        reduce(lambda a, b: a + b, [(_sortable(c) > limit).cast("int") for limit in splits[c] or []], F.lit(0)) for c in CLUSTERED_BY
    ]
    place = F.lit(0)
    for bit in reversed(range(BITS)):
        for of_column in ranges:
            place = place * 2 + F.coalesce(F.shiftright(of_column, bit).bitwiseAND(F.lit(1)), F.lit(0))
    return place


def write_clustered_fact(spark: SparkSession, fact: DataFrame, root: str, block_rows: int | None = None) -> publish.Release:
    """Publish the fact in blocks of ``block_rows`` rows, and the range of values that each block holds.

    A block is a file of its own, whose statistics let readers pass over it. Small facts get smaller
    blocks, so that there are at least ``LEAST_BLOCKS``.
    """
    count = fact.count()
    rows = block_rows or max(1, min(BLOCK_ROWS, count // LEAST_BLOCKS))
    placed = fact.select(*FACT_COLUMNS).withColumn("_place", curve_place(fact))
    numbered = number_rows(placed, ["_place", *CLUSTERED_BY, "admission_id"], "_row")
    blocks = numbered.withColumn("block", F.expr(f"(_row - 1) div {rows}"))
    last = max(0, count - 1) // rows
    together = F.expr(f"cast(block div {BLOCKS_TOGETHER} as int)")
    stored = blocks.repartitionById(last // BLOCKS_TOGETHER + 1, together).sortWithinPartitions("_row").drop("_place", "_row")
    release = publish.new_release_id()
    path = publish.write_segment(stored, root, release, "fact_admissions", maxRecordsPerFile=str(rows))
    limits = [f(c).alias(f"{n}_{c}") for c in CLUSTERED_BY for f, n in ((F.min, "min"), (F.max, "max"))]
    ranges = spark.read.parquet(path).groupBy("block").agg(F.count("*").alias("rows"), *limits)
    tables = {"fact_admissions": [path], "blocks": [publish.write_segment(ranges, root, release, "blocks")]}
    return publish.commit(spark, root, publish.Release(root, release, tables))


def fact_clustered_write_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the fact of ``source_dir`` in blocks and return it read back, with each row's block."""
    root = location_for(spark, "clustered_fact", source_dir)
    write_clustered_fact(spark, read_fact(spark, source_dir), root)
    return publish.read_published(spark, root, "fact_admissions")
