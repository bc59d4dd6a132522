"""Adapters that run DataFrame-level reports over tables stored in a folder.

Each report is a plain function from DataFrames to a DataFrame. A job is the same report bound to
a folder of Parquet tables: ``job(spark, source_dir) -> DataFrame``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from carestar.sources.tables import Star, read_records, read_star

Job = Callable[[SparkSession, str], DataFrame]


def on_stored_star(report: Callable[[Star], DataFrame]) -> Job:
    """Bind a report over the star schema to the star stored in a folder."""

    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return report(read_star(spark, source_dir))

    job.__name__ = f"{report.__name__}_job"
    job.__doc__ = report.__doc__
    return job


def on_records(report: Callable[[DataFrame], DataFrame]) -> Job:
    """Bind a report over the raw admission extract to the extract stored in a folder."""

    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return report(read_records(spark, source_dir))

    job.__name__ = f"{report.__name__}_job"
    job.__doc__ = report.__doc__
    return job


# Fragments for DuckDB reference SQL: exact integer rounding, half away from zero.
def sql_ratio(num: str, den: str, scale: int, places: int) -> str:
    """SQL for ``round(num * scale / den, places)`` on integers, as a double; null if den is 0."""
    f = 10**places
    n = f"CAST({num} AS HUGEINT) * {scale * f}"
    d = f"CAST(NULLIF({den}, 0) AS HUGEINT)"
    return (
        f"(CAST(sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))) AS DOUBLE) / {f})"
    )


def sql_cents(col: str) -> str:
    return f"CAST({col} * 100 AS HUGEINT)"


def sql_money_mean(col: str) -> str:
    """Mean of a money column rounded to cents in SQL, exact via integer cents."""
    return sql_ratio(f"sum({sql_cents(col)})", f"100 * count({col})", 1, 2)


def sql_int_mean(col: str, places: int = 1) -> str:
    return sql_ratio(f"sum({col})", f"count({col})", 1, places)


def sql_age_band(col: str) -> str:
    return (
        f"CASE WHEN {col} BETWEEN 0 AND 17 THEN 'Pediatric (0-17)' "
        f"WHEN {col} BETWEEN 18 AND 34 THEN 'Young Adult (18-34)' "
        f"WHEN {col} BETWEEN 35 AND 49 THEN 'Middle Age (35-49)' "
        f"WHEN {col} BETWEEN 50 AND 65 THEN 'Older Adult (50-65)' "
        f"WHEN {col} >= 66 THEN 'Senior (66+)' END"
    )
