"""Standardisation of typed staging text and categories."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from carestar.plans.build import clean_staging
from carestar.plans.staging import standardise
from carestar.schema import STAGING_SCHEMA

# Invented lines for the test: typing variants of one admission plus impossible values.
LINES = [
    (1, "  Zoë   Smith ", 40, " female", "ab+", "  heart   failure", dt.date(2020, 1, 1), "Dr  X", "H", "blue cross",
     Decimal("1.00"), 1, "URGENT", dt.date(2020, 1, 2), "aspirin", "normal"),
    (2, "Zoë Smith", 40, "F", "AB+", "Heart Failure", dt.date(2020, 1, 1), "Dr X", "H", "Blue Cross",
     Decimal("1.00"), 1, "Urgent", dt.date(2020, 1, 2), "Aspirin", "Normal"),
    (3, "   ", 999, "unknown", "Z+", "", dt.date(1900, 1, 1), None, "H", None,
     None, None, "Pending", dt.date(1899, 12, 31), None, "Pending"),
]


def test_variants_collapse_and_impossible_values_become_null(spark):
    df = spark.createDataFrame(LINES, STAGING_SCHEMA)
    rows = {r["source_row_id"]: r for r in standardise(df).collect()}
    one, two, bad = rows[1], rows[2], rows[3]
    assert tuple(one)[1:] == tuple(two)[1:]
    assert one["name"] == "Zoë Smith" and one["gender"] == "Female" and one["blood_type"] == "AB+"
    assert one["medical_condition"] == "Heart Failure" and one["admission_type"] == "Urgent"
    assert (bad["name"], bad["age"], bad["gender"], bad["blood_type"]) == (None, None, None, None)
    assert (bad["medical_condition"], bad["date_of_admission"], bad["discharge_date"]) == (None, None, None)
    assert (bad["admission_type"], bad["test_results"]) == (None, None)


def test_standardise_twice_equals_once(spark):
    df = spark.createDataFrame(LINES, STAGING_SCHEMA)
    once = standardise(df)
    assert sorted(map(tuple, standardise(once).collect())) == sorted(map(tuple, once.collect()))


def test_clean_staging_keeps_first_of_standardised_copies(spark):
    df = spark.createDataFrame(LINES, STAGING_SCHEMA)
    ids = sorted(r["source_row_id"] for r in clean_staging(df).collect())
    assert ids == [1, 3]
