"""Readers for the raw admission extract and the stored star schema."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from carestar.schema import DIMENSION_BY_TABLE, FACT_SCHEMA, RECORDS_SCHEMA, STAR_TABLES


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one stored Parquet table ``name`` from ``source_dir``."""
    return spark.read.parquet(table_path(source_dir, name))


def read_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw admission extract with its declared schema (no inference)."""
    return spark.read.schema(RECORDS_SCHEMA).parquet(table_path(source_dir, "admission_records"))


_FIELD_NAMES = {
    "fact": "fact_admissions",
    "patients": "dim_patients",
    "doctors": "dim_doctors",
    "hospitals": "dim_hospitals",
    "insurers": "dim_insurance",
    "conditions": "dim_conditions",
    "medications": "dim_medications",
}


def dimension_schema(table: str) -> T.StructType:
    d = DIMENSION_BY_TABLE[table]
    return T.StructType(
        [T.StructField(d.key, T.LongType())] + [T.StructField(c, T.StringType()) for c in d.columns]
    )


class Star:
    """The admission fact and its six dimensions, each opened only when a report first uses it."""

    def __init__(self, loader: Callable[[str], DataFrame] | None = None, **tables: DataFrame):
        self._loader = loader
        self._tables = {_FIELD_NAMES.get(k, k): v for k, v in tables.items()}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self._loader is None:
                raise KeyError(name)
            self._tables[name] = self._loader(name)
        return self._tables[name]

    def replace(self, **tables: DataFrame) -> Star:
        """A star with some tables swapped for other DataFrames."""
        merged = {name: self.table(name) for name in STAR_TABLES}
        merged.update({_FIELD_NAMES.get(k, k): v for k, v in tables.items()})
        return Star(**merged)

    fact = property(lambda self: self.table("fact_admissions"))
    patients = property(lambda self: self.table("dim_patients"))
    doctors = property(lambda self: self.table("dim_doctors"))
    hospitals = property(lambda self: self.table("dim_hospitals"))
    insurers = property(lambda self: self.table("dim_insurance"))
    conditions = property(lambda self: self.table("dim_conditions"))
    medications = property(lambda self: self.table("dim_medications"))

    def dimension(self, table: str) -> DataFrame:
        return self.table(table)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in STAR_TABLES}


def read_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.schema(FACT_SCHEMA).parquet(table_path(source_dir, "fact_admissions"))


def read_star(spark: SparkSession, source_dir: str) -> Star:
    """The seven star tables stored under ``source_dir``, read lazily with declared schemas."""

    def load(name: str) -> DataFrame:
        if name == "fact_admissions":
            return read_fact(spark, source_dir)
        return spark.read.schema(dimension_schema(name)).parquet(table_path(source_dir, name))

    return Star(loader=load)
