"""Declared schemas, column limits and report labels for admission data.

Every reader in the package uses these schemas; nothing is ever inferred.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The fifteen data columns of one received admission line, in file order.
STAGING_COLUMNS: tuple[str, ...] = (
    "name",
    "age",
    "gender",
    "blood_type",
    "medical_condition",
    "date_of_admission",
    "doctor",
    "hospital",
    "insurance_provider",
    "billing_amount",
    "room_number",
    "admission_type",
    "discharge_date",
    "medication",
    "test_results",
)

MONEY = T.DecimalType(12, 2)

STAGING_FIELDS: tuple[T.StructField, ...] = (
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("blood_type", T.StringType()),
    T.StructField("medical_condition", T.StringType()),
    T.StructField("date_of_admission", T.DateType()),
    T.StructField("doctor", T.StringType()),
    T.StructField("hospital", T.StringType()),
    T.StructField("insurance_provider", T.StringType()),
    T.StructField("billing_amount", MONEY),
    T.StructField("room_number", T.IntegerType()),
    T.StructField("admission_type", T.StringType()),
    T.StructField("discharge_date", T.DateType()),
    T.StructField("medication", T.StringType()),
    T.StructField("test_results", T.StringType()),
)

# Typed staging: a line identifier followed by the fifteen data columns.
STAGING_SCHEMA = T.StructType([T.StructField("source_row_id", T.LongType())] + list(STAGING_FIELDS))

# The raw extract as received: line identifier, file, receipt time, then the data columns.
RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("source_row_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
    + list(STAGING_FIELDS)
)

# Text columns of staging and their declared maximum lengths in characters.
STAGING_TEXT_LIMITS: dict[str, int] = {
    "name": 100,
    "gender": 20,
    "blood_type": 10,
    "medical_condition": 100,
    "doctor": 100,
    "hospital": 200,
    "insurance_provider": 100,
    "admission_type": 50,
    "medication": 100,
    "test_results": 50,
}

# The eight natural-key columns an admission needs to enter the fact table, in report order.
KEY_COLUMNS: tuple[str, ...] = (
    "name",
    "gender",
    "blood_type",
    "medical_condition",
    "doctor",
    "hospital",
    "insurance_provider",
    "medication",
)

FACT_COLUMNS: tuple[str, ...] = (
    "admission_id",
    "patient_id",
    "doctor_id",
    "hospital_id",
    "insurance_id",
    "condition_id",
    "medication_id",
    "patient_age",
    "admission_date",
    "discharge_date",
    "admission_type",
    "room_number",
    "billing_amount",
    "test_results",
    "length_of_stay",
)

FACT_SCHEMA = T.StructType(
    [
        T.StructField("admission_id", T.LongType()),
        T.StructField("patient_id", T.LongType()),
        T.StructField("doctor_id", T.LongType()),
        T.StructField("hospital_id", T.LongType()),
        T.StructField("insurance_id", T.LongType()),
        T.StructField("condition_id", T.LongType()),
        T.StructField("medication_id", T.LongType()),
        T.StructField("patient_age", T.IntegerType()),
        T.StructField("admission_date", T.DateType()),
        T.StructField("discharge_date", T.DateType()),
        T.StructField("admission_type", T.StringType()),
        T.StructField("room_number", T.IntegerType()),
        T.StructField("billing_amount", MONEY),
        T.StructField("test_results", T.StringType()),
        T.StructField("length_of_stay", T.IntegerType()),
    ]
)


@dataclass(frozen=True)
class Dimension:
    """One dimension of the star: its table, key, stored columns and staging source columns."""

    table: str
    key: str
    # Stored natural-key columns, paired with the staging columns they come from.
    columns: tuple[str, ...]
    sources: tuple[str, ...]
    # Stored name column that must be present, and its length limit.
    name_column: str
    name_limit: int
    # Further text columns with limits (patients only).
    extra_limits: tuple[tuple[str, int], ...] = ()

    @property
    def required_sources(self) -> tuple[str, ...]:
        """Staging columns that must be non-null for a member to exist."""
        return (self.sources[0],)


PATIENTS = Dimension(
    "dim_patients",
    "patient_id",
    ("name", "gender", "blood_type"),
    ("name", "gender", "blood_type"),
    "name",
    100,
    (("gender", 20), ("blood_type", 10)),
)
DOCTORS = Dimension("dim_doctors", "doctor_id", ("doctor_name",), ("doctor",), "doctor_name", 100)
HOSPITALS = Dimension("dim_hospitals", "hospital_id", ("hospital_name",), ("hospital",), "hospital_name", 200)
INSURERS = Dimension(
    "dim_insurance", "insurance_id", ("provider_name",), ("insurance_provider",), "provider_name", 100
)
CONDITIONS = Dimension(
    "dim_conditions", "condition_id", ("condition_name",), ("medical_condition",), "condition_name", 100
)
MEDICATIONS = Dimension(
    "dim_medications", "medication_id", ("medication_name",), ("medication",), "medication_name", 100
)

DIMENSIONS: tuple[Dimension, ...] = (PATIENTS, DOCTORS, HOSPITALS, INSURERS, CONDITIONS, MEDICATIONS)
DIMENSION_BY_TABLE: dict[str, Dimension] = {d.table: d for d in DIMENSIONS}

STAR_TABLES: tuple[str, ...] = ("fact_admissions",) + tuple(d.table for d in DIMENSIONS)

# Text columns of the fact table and their limits.
FACT_TEXT_LIMITS: dict[str, int] = {"admission_type": 50, "test_results": 50}

# Age band labels, youngest first; a null or negative age has no band.
AGE_BANDS: tuple[tuple[int, int | None, str], ...] = (
    (0, 17, "Pediatric (0-17)"),
    (18, 34, "Young Adult (18-34)"),
    (35, 49, "Middle Age (35-49)"),
    (50, 65, "Older Adult (50-65)"),
    (66, None, "Senior (66+)"),
)

# Test result values counted by the outcome reports.
TEST_RESULTS: tuple[str, ...] = ("Normal", "Abnormal", "Inconclusive")

# Admission types recognised by standardisation.
ADMISSION_TYPES: tuple[str, ...] = ("Emergency", "Urgent", "Elective")

# Blood groups recognised by standardisation.
BLOOD_TYPES: tuple[str, ...] = ("O+", "O-", "A+", "A-", "B+", "B-", "AB+", "AB-")

# Outlier flags of the billing z-score report.
HIGH_OUTLIER = "High Outlier"
LOW_OUTLIER = "Low Outlier"

# Visitor types by number of admissions.
VISITOR_TYPES: tuple[str, ...] = ("One-time", "2 visits", "3+ visits")

# Columns of a star admission decoded back to text.
DECODED_COLUMNS: tuple[str, ...] = (
    "source_row_id",
    "admission_id",
    "patient_name",
    "gender",
    "blood_type",
    "doctor_name",
    "hospital_name",
    "provider_name",
    "condition_name",
    "medication_name",
    "patient_age",
    "admission_date",
    "discharge_date",
    "admission_type",
    "room_number",
    "billing_amount",
    "test_results",
    "length_of_stay",
)
