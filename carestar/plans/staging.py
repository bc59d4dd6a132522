"""Profiling, cleaning and load checks over the raw admission extract (typed staging).

Reports here read the extract once each; aggregates are partial before any shuffle, and row-level
outputs (previews, quarantines, duplicates) never pass whole tables through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carestar.functions.measures import days_between
from carestar.functions.text import clean_text
from carestar.plans.common import on_records
from carestar.schema import (
    ADMISSION_TYPES,
    BLOOD_TYPES,
    KEY_COLUMNS,
    STAGING_COLUMNS,
    TEST_RESULTS,
)
from carestar.session import location_for
from carestar.sources import publish
from carestar.sources.tables import read_records

STAGING_WITH_ID: tuple[str, ...] = ("source_row_id",) + STAGING_COLUMNS


def typed_staging(records: DataFrame) -> DataFrame:
    """The line identifier and the fifteen data columns, unchanged."""
    return records.select(*STAGING_WITH_ID)


def _unpivot(totals: DataFrame, label: str, value: str, items: list[tuple[str, str]]) -> DataFrame:
    """Turn one row of named totals into rows of (label, value); ``items`` are (label, column)."""
    rows = F.explode(
        F.array(*[F.struct(F.lit(name).alias(label), F.col(c).cast("bigint").alias(value)) for name, c in items])
    )
    return totals.select(rows.alias("r")).select("r.*")


def staging_row_count(records: DataFrame) -> DataFrame:
    """Rows received, repeated lines included."""
    return records.agg(F.count(F.lit(1)).alias("total_rows"))


STAGING_ROW_COUNT_SQL = "SELECT count(*) AS total_rows FROM admission_records"


def staging_preview(records: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` received lines by line number (a top-n, not a sort of the whole extract)."""
    return typed_staging(records).orderBy("source_row_id").limit(n)


STAGING_PREVIEW_SQL = f"SELECT {', '.join(STAGING_WITH_ID)} FROM admission_records ORDER BY source_row_id LIMIT 10"


def staging_completeness(records: DataFrame) -> DataFrame:
    """Total rows beside rows with a name, an age and a bill."""
    return records.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count("name").alias("rows_with_name"),
        F.count("age").alias("rows_with_age"),
        F.count("billing_amount").alias("rows_with_billing"),
    )


STAGING_COMPLETENESS_SQL = """
SELECT count(*) AS total_rows, count(name) AS rows_with_name, count(age) AS rows_with_age,
       count(billing_amount) AS rows_with_billing
FROM admission_records
"""

CATEGORY_COLUMNS: tuple[str, ...] = ("medical_condition", "insurance_provider", "admission_type", "test_results")


def category_values(records: DataFrame, columns: tuple[str, ...] = CATEGORY_COLUMNS) -> DataFrame:
    """Distinct exact values of each categorical column, null included, in one pass."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    )
    return (
        records.select(pairs.alias("p"))
        .select("p.*")
        .distinct()
        .orderBy("column_name", F.asc_nulls_last("value"))
    )


def staging_drift(records: DataFrame, columns: tuple[str, ...] = CATEGORY_COLUMNS) -> DataFrame:
    """How each month's received lines differ from the month before in their categorical columns.

    ``shift`` is half the sum of the changes in the values' shares: 0 for equal shares, 1 without a common value.
    The lines are counted by month and value first; all else works on those counts.
    """
    day = F.date_from_unix_date(F.expr("cast(floor(unix_micros(ingested_at) / 86400000000) as int)"))
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    counts = records.select(F.trunc(day, "month").alias("month"), pairs.alias("p")).groupBy("month", "p.column_name", "p.value").count()
    of_column = Window.partitionBy("column_name").orderBy("month")
    lines = F.sum("count").over(Window.partitionBy("column_name", "month"))
    first = F.min("month").over(Window.partitionBy("column_name", "value"))
    known = counts.select("*", lines.alias("lines"), F.dense_rank().over(of_column).alias("place"), first.alias("first"))
    share = F.col("count") / F.col("lines")
    changes = known.select("column_name", "place", "value", share.alias("share"))
    changes = changes.union(known.select("column_name", F.col("place") + 1, "value", -share))
    moved = changes.groupBy("column_name", "place", "value").agg(F.abs(F.sum("share")).alias("by"))
    shifts = moved.groupBy("column_name", "place").agg((F.sum("by") / 2).alias("shift"))
    new = F.count_if(F.col("value").isNotNull() & (F.col("month") == F.col("first")))
    nulls = F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("count"))), F.lit(0))
    months = known.groupBy("month", "column_name", "place", "lines").agg(nulls.alias("null_lines"), new.alias("new_values"))
    shift = F.when(F.col("place") > 1, F.col("shift")).alias("shift")
    return months.join(shifts, ["column_name", "place"]).select("month", "column_name", "lines", "null_lines", "new_values", shift)


CATEGORY_VALUES_SQL = " UNION ".join(
    f"SELECT DISTINCT '{c}' AS column_name, {c} AS value FROM admission_records" for c in CATEGORY_COLUMNS
)


def dimension_row_counts(records: DataFrame) -> DataFrame:
    """Members each dimension build would create from these lines (one shuffle for all six)."""
    specs = [
        ("dim_patients", "name", "gender", "blood_type"),
        ("dim_doctors", "doctor", None, None),
        ("dim_hospitals", "hospital", None, None),
        ("dim_insurance", "insurance_provider", None, None),
        ("dim_conditions", "medical_condition", None, None),
        ("dim_medications", "medication", None, None),
    ]
    members = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(t).alias("table_name"),
                    F.col(a).alias("k1"),
                    (F.col(b) if b else F.lit(None).cast("string")).alias("k2"),
                    (F.col(c) if c else F.lit(None).cast("string")).alias("k3"),
                )
                for t, a, b, c in specs
            ]
        )
    )
    distinct = records.select(members.alias("m")).select("m.*").where(F.col("k1").isNotNull()).distinct()
    # One global aggregate, so a dimension without members still has its row.
    counts = distinct.agg(*[F.count_if(F.col("table_name") == t).alias(t) for t, *_ in specs])
    rows = F.array(*[F.struct(F.lit(t).alias("table_name"), F.col(t).alias("row_count")) for t, *_ in specs])
    return counts.select(F.inline(rows))


DIMENSION_ROW_COUNTS_SQL = """
SELECT 'dim_patients' AS table_name, count(*) AS row_count
  FROM (SELECT DISTINCT name, gender, blood_type FROM admission_records WHERE name IS NOT NULL)
UNION ALL SELECT 'dim_doctors', count(DISTINCT doctor) FROM admission_records
UNION ALL SELECT 'dim_hospitals', count(DISTINCT hospital) FROM admission_records
UNION ALL SELECT 'dim_insurance', count(DISTINCT insurance_provider) FROM admission_records
UNION ALL SELECT 'dim_conditions', count(DISTINCT medical_condition) FROM admission_records
UNION ALL SELECT 'dim_medications', count(DISTINCT medication) FROM admission_records
"""


def all_keys_present() -> Column:
    """True when all eight natural-key columns of a line are non-null."""
    cond = None
    for c in KEY_COLUMNS:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return cond


def fact_row_count(records: DataFrame) -> DataFrame:
    """Lines that the fact build keeps: all eight natural-key columns present."""
    return records.agg(F.count_if(all_keys_present()).alias("fact_table_rows"))


_KEYS_PRESENT_SQL = " AND ".join(f"{c} IS NOT NULL" for c in KEY_COLUMNS)
FACT_ROW_COUNT_SQL = f"SELECT count(*) FILTER (WHERE {_KEYS_PRESENT_SQL}) AS fact_table_rows FROM admission_records"


def length_of_stay(records: DataFrame) -> DataFrame:
    """Signed calendar days from admission to discharge per line; null if a date is missing."""
    return records.select(
        "source_row_id", days_between("discharge_date", "date_of_admission").alias("length_of_stay")
    )


LENGTH_OF_STAY_SQL = """
SELECT source_row_id, CAST(discharge_date - date_of_admission AS INTEGER) AS length_of_stay
FROM admission_records
"""

IMPLAUSIBLE_RULES: tuple[tuple[str, str], ...] = (
    ("negative_age", "age < 0"),
    ("age_over_120", "age > 120"),
    ("negative_bill", "billing_amount < 0"),
    ("zero_bill", "billing_amount = 0"),
    ("discharge_before_admission", "discharge_date < date_of_admission"),
    ("admission_before_1950", "date_of_admission < DATE'1950-01-01'"),
)


def implausible_values(records: DataFrame) -> DataFrame:
    """Lines the load accepts although a value is implausible, counted per rule (all rules listed)."""
    totals = records.agg(*[F.count_if(F.expr(cond)).alias(rule) for rule, cond in IMPLAUSIBLE_RULES])
    return _unpivot(totals, "rule", "row_count", [(rule, rule) for rule, _ in IMPLAUSIBLE_RULES])


IMPLAUSIBLE_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{rule}' AS rule, count(*) FILTER (WHERE {cond}) AS row_count FROM admission_records"
    for rule, cond in IMPLAUSIBLE_RULES
)


def _utc_day(ts: str) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def late_arrivals(records: DataFrame, threshold_days: int = 30) -> DataFrame:
    """Lines received more than ``threshold_days`` after the stay ended (or began, if undischarged)."""
    reference = F.coalesce(F.col("discharge_date"), F.col("date_of_admission"))
    dated = records.select(
        "source_row_id",
        "source_file",
        reference.alias("reference_date"),
        F.datediff(_utc_day("ingested_at"), reference).alias("days_late"),
    )
    return dated.where(F.col("days_late") > threshold_days).orderBy("source_row_id")


LATE_ARRIVALS_SQL = """
WITH d AS (
  SELECT source_row_id, source_file, coalesce(discharge_date, date_of_admission) AS reference_date,
         CAST(CAST(timezone('UTC', ingested_at) AS DATE) - coalesce(discharge_date, date_of_admission) AS INTEGER)
           AS days_late
  FROM admission_records)
SELECT * FROM d WHERE days_late > 30 ORDER BY source_row_id
"""


def load_reconciliation(records: DataFrame) -> DataFrame:
    """Lines received, kept and dropped by the fact build, with null counts per key column."""
    totals = records.agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(all_keys_present()).alias("kept"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in KEY_COLUMNS],
    ).withColumn("dropped", F.col("received") - F.col("kept"))
    names = ["received", "kept", "dropped"] + [
        f"null_{c}"
        for c in (
            "name",
            "gender",
            "blood_type",
            "doctor",
            "hospital",
            "insurance_provider",
            "medical_condition",
            "medication",
        )
    ]
    return _unpivot(totals, "measure", "row_count", [(n, n) for n in names])


LOAD_RECONCILIATION_SQL = (
    "SELECT 'received' AS measure, count(*) AS row_count FROM admission_records"
    f" UNION ALL SELECT 'kept', count(*) FILTER (WHERE {_KEYS_PRESENT_SQL}) FROM admission_records"
    f" UNION ALL SELECT 'dropped', count(*) FILTER (WHERE NOT ({_KEYS_PRESENT_SQL})) FROM admission_records"
    + "".join(
        f" UNION ALL SELECT 'null_{c}', count(*) FILTER (WHERE {c} IS NULL) FROM admission_records"
        for c in KEY_COLUMNS
    )
)


def missing_key_columns() -> Column:
    """Names of the null natural-key columns of a line, in key order (empty when none)."""
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in KEY_COLUMNS]))


def quarantined_rows(records: DataFrame) -> DataFrame:
    """Lines the fact build drops: every staging column plus the missing key columns."""
    return typed_staging(records).where(~all_keys_present()).withColumn("missing_columns", missing_key_columns())


def dropped_staging_rows(records: DataFrame) -> DataFrame:
    """Line numbers of dropped lines with the key columns that were missing."""
    return quarantined_rows(records).select("source_row_id", "missing_columns").orderBy("source_row_id")


def write_quarantine(spark: SparkSession, records: DataFrame, root: str) -> publish.Release:
    """Publish the dropped lines, all columns and reasons, as table ``quarantine`` under ``root``."""
    release = publish.new_release_id()
    path = publish.write_segment(quarantined_rows(records), root, release, "quarantine")
    return publish.commit(spark, root, publish.Release(root, release, {"quarantine": [path]}))


def dropped_staging_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the quarantine table for the extract in ``source_dir`` and return its summary."""
    root = location_for(spark, "quarantine", source_dir)
    write_quarantine(spark, read_records(spark, source_dir), root)
    stored = publish.read_published(spark, root, "quarantine")
    return stored.select("source_row_id", "missing_columns").orderBy("source_row_id")


_DATA_COLUMNS_SQL = ", ".join(STAGING_COLUMNS)


def line_digest() -> Column:
    """A line's fifteen data columns as 32 bytes, the same for equal lines only (nulls equal each other)."""
    return F.unhex(F.sha2(F.to_json(F.struct(*STAGING_COLUMNS)), 256))


def staging_duplicate_rows(records: DataFrame) -> DataFrame:
    """Lines whose fifteen data columns repeat another line's exactly, with their group's first line.

    Groups are counted by a partial aggregate first (a group of copies holding a large share of
    all lines collapses map-side), and only groups with copies are joined back to the lines. Lines are
    compared by their digests, so their texts never move.
    """
    lines = records.select("source_row_id", line_digest().alias("digest"))
    groups = (
        lines.groupBy("digest")
        .agg(F.min("source_row_id").alias("first_row_id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )
    return lines.join(groups, "digest").select("source_row_id", "first_row_id", "copies").orderBy("source_row_id")


STAGING_DUPLICATE_ROWS_SQL = f"""
WITH g AS (
  SELECT source_row_id,
         min(source_row_id) OVER (PARTITION BY {_DATA_COLUMNS_SQL}) AS first_row_id,
         count(*) OVER (PARTITION BY {_DATA_COLUMNS_SQL}) AS copies
  FROM admission_records)
SELECT * FROM g WHERE copies >= 2 ORDER BY source_row_id
"""


def staging_dedup(records: DataFrame) -> DataFrame:
    """One line per distinct fifteen-column value: the first received copy, plus the copy count."""
    first = F.min(F.struct("source_row_id", "source_file", "ingested_at")).alias("_first")
    grouped = records.groupBy(*STAGING_COLUMNS).agg(first, F.count(F.lit(1)).alias("copies"))
    return grouped.select(
        "_first.source_row_id", "_first.source_file", "_first.ingested_at", *STAGING_COLUMNS, "copies"
    )


STAGING_DEDUP_SQL = f"""
SELECT source_row_id, source_file, ingested_at, {_DATA_COLUMNS_SQL}, copies FROM (
  SELECT *, row_number() OVER (PARTITION BY {_DATA_COLUMNS_SQL} ORDER BY source_row_id) AS rn,
         count(*) OVER (PARTITION BY {_DATA_COLUMNS_SQL}) AS copies
  FROM admission_records) WHERE rn = 1 ORDER BY source_row_id
"""


def staging_dedup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the deduplicated staging table for the extract in ``source_dir`` and read it back."""
    root = location_for(spark, "staging_dedup", source_dir)
    release = publish.new_release_id()
    path = publish.write_segment(staging_dedup(read_records(spark, source_dir)), root, release, "staging_dedup")
    publish.commit(spark, root, publish.Release(root, release, {"staging_dedup": [path]}))
    return publish.read_published(spark, root, "staging_dedup").orderBy("source_row_id")


def _pick(value: Column, allowed: tuple[str, ...], fold=F.lower) -> Column:
    """The allowed value equal to ``value`` ignoring case; null otherwise."""
    expr = None
    for a in allowed:
        cond = fold(value) == fold(F.lit(a))
        expr = F.when(cond, F.lit(a)) if expr is None else expr.when(cond, F.lit(a))
    return expr


def standardise(records: DataFrame) -> DataFrame:
    """Collapse typing variants: clean text, canonical categories, impossible values to null.

    Text is NFC with outer white space removed and inner runs made one blank (empty becomes null).
    Gender, blood group, admission type and test result map to their canonical spelling or null;
    diagnosis, medication and insurer get each word capitalised; names keep their case. Ages
    outside 0-120 and dates before 1950 become null. Applying it twice equals applying it once.
    """
    # Cleaned in a step of its own, as some texts are compared with several values below.
    text = {c: F.col(c) for c in STAGING_COLUMNS if dict(records.dtypes)[c] == "string"}
    cleaned = records.withColumns({c: clean_text(c) for c in text})
    g = F.lower(text["gender"])
    gender = (
        F.when(g.isin("male", "m"), F.lit("Male"))
        .when(g.isin("female", "f"), F.lit("Female"))
        .when(g == "other", F.lit("Other"))
    )
    blood = F.upper(text["blood_type"])
    floor_date = F.lit("1950-01-01").cast("date")
    out = {
        "source_row_id": F.col("source_row_id"),
        "name": text["name"],
        "age": F.when(F.col("age").between(0, 120), F.col("age")),
        "gender": gender,
        "blood_type": F.when(blood.isin(*BLOOD_TYPES), blood),
        "medical_condition": F.initcap(text["medical_condition"]),
        "date_of_admission": F.when(F.col("date_of_admission") >= floor_date, F.col("date_of_admission")),
        "doctor": text["doctor"],
        "hospital": text["hospital"],
        "insurance_provider": F.initcap(text["insurance_provider"]),
        "billing_amount": F.col("billing_amount"),
        "room_number": F.col("room_number"),
        "admission_type": _pick(text["admission_type"], ADMISSION_TYPES),
        "discharge_date": F.when(F.col("discharge_date") >= floor_date, F.col("discharge_date")),
        "medication": F.initcap(text["medication"]),
        "test_results": _pick(text["test_results"], TEST_RESULTS),
    }
    extra = [c for c in records.columns if c not in out]
    return cleaned.select(*[v.alias(k) for k, v in out.items()], *extra)


def standardise_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the standardised staging table beside the raw extract's outputs and read it back."""
    root = location_for(spark, "staging_standardised", source_dir)
    release = publish.new_release_id()
    cleaned = standardise(typed_staging(read_records(spark, source_dir)))
    path = publish.write_segment(cleaned, root, release, "staging_standardised")
    publish.commit(spark, root, publish.Release(root, release, {"staging_standardised": [path]}))
    return publish.read_published(spark, root, "staging_standardised").orderBy("source_row_id")


staging_row_count_job = on_records(staging_row_count)
staging_preview_job = on_records(staging_preview)
staging_completeness_job = on_records(staging_completeness)
category_values_job = on_records(category_values)
staging_drift_job = on_records(staging_drift)
dimension_row_counts_job = on_records(dimension_row_counts)
fact_row_count_job = on_records(fact_row_count)
length_of_stay_job = on_records(length_of_stay)
implausible_values_job = on_records(implausible_values)
late_arrivals_job = on_records(late_arrivals)
load_reconciliation_job = on_records(load_reconciliation)
staging_duplicate_rows_job = on_records(staging_duplicate_rows)


_MISSING_SQL = "list_filter([" + ", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in KEY_COLUMNS) + "], lambda x: x IS NOT NULL)"

DROPPED_STAGING_ROWS_SQL = f"""
SELECT source_row_id, {_MISSING_SQL} AS missing_columns FROM admission_records
WHERE NOT ({_KEYS_PRESENT_SQL}) ORDER BY source_row_id
"""
