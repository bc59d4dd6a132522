"""Summary figures for any range of months, from one stored summary per month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carestar.functions.measures import rounded
from carestar.session import location_for
from carestar.sources import publish
from carestar.sources.tables import read_fact

# Distinct values are counted by sketches of 2 ** SKETCH_BITS cells: off by 1.2 % usually, hardly ever by 4 %.
SKETCH_BITS = 13
COUNTED = {"unique_patients": "patient_id", "hospitals": "hospital_id", "doctors": "doctor_id"}
_TOTALS = ("admissions", "billed", "bills", "days", "stays")


def monthly_summaries(fact: DataFrame) -> DataFrame:
    """What a month adds to any range that holds it: sums, counts, and sketches of its distinct keys.

    Sketches of several months merge into the one of all their keys, which numbers of distinct keys don't.
    """
    bill, stay = F.col("billing_amount"), F.col("length_of_stay")
    months = fact.where("admission_date IS NOT NULL").groupBy(F.trunc("admission_date", "month").alias("month"))
    return months.agg(
        F.count("*").alias("admissions"),
        F.sum(bill).alias("billed"),
        F.count(bill).alias("bills"),
        F.sum(stay).alias("days"),
        F.count(stay).alias("stays"),
        *[F.hll_sketch_agg(c, SKETCH_BITS).alias(name) for name, c in COUNTED.items()],
    )


def range_totals(summaries: DataFrame) -> DataFrame:
    """The figures of every range of months that begins and ends with a month that has a summary.

    Ranges with one beginning grow month by month, so each adds a single summary to the one before.
    """
    months = summaries.select(F.col("month").alias("from_month"))
    growing = Window.partitionBy("from_month").orderBy("month")
    grown = months.join(summaries, F.col("from_month") <= F.col("month")).select(
        "from_month",
        F.col("month").alias("to_month"),
        *[F.sum(c).over(growing).alias(c) for c in _TOTALS],
        *[F.hll_sketch_estimate(F.hll_union_agg(c).over(growing)).alias(c) for c in COUNTED],
    )
    mean = lambda total, count: F.try_divide(total, F.col(count).cast("decimal(20,0)"))
    return grown.select(
        "from_month",
        "to_month",
        F.col("admissions").alias("total_admissions"),
        *COUNTED,
        rounded(mean(F.col("billed").cast("decimal(22,2)"), "bills"), 2).alias("avg_billing"),
        rounded(mean(F.col("days").cast("decimal(20,0)"), "stays"), 1).alias("avg_length_of_stay"),
    )


def date_range_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the monthly summaries of the fact in ``source_dir`` and answer every range from them."""
    root = location_for(spark, "monthly_summaries", source_dir)
    publish.publish_tables(spark, root, {"monthly_summaries": monthly_summaries(read_fact(spark, source_dir))})
    return range_totals(publish.read_published(spark, root, "monthly_summaries"))
