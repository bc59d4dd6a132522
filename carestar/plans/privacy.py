"""Extracts of admissions that identify nobody."""

from __future__ import annotations

import hashlib
import hmac
import secrets
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.functions.measures import age_band
from carestar.plans.quality import fact_dedup
from carestar.session import location_for
from carestar.sources import publish
from carestar.sources.tables import Star, read_star

# Groups with fewer patients are withheld, as their members could be recognised.
MIN_PATIENTS = 11
# Session setting with the secret behind the patient codes; Spark blanks settings of this name in its logs.
SECRET_SETTING = "carestar.pseudonym.secret"
# What a patient could be recognised by.
TELLING = ("age_group", "gender", "admission_year")


def pseudonym(secret: bytes) -> Callable[[str], Column]:
    """A function that turns a key into a code which can't be worked out, or undone, without ``secret``.

    A UDF, as a plan of built-in functions would show the secret to everyone who can read plans.
    """

    @F.pandas_udf("string")
    def code(keys: pd.Series) -> pd.Series:
        return keys.map(lambda k: hmac.digest(secret, k.encode(), hashlib.sha256).hex(), na_action="ignore").astype(object)

    return lambda key: code(F.col(key).cast("string"))


def described_admissions(star: Star) -> DataFrame:
    """Each admission once, with what an extract says of it and its patient_id."""
    return (
        fact_dedup(star.fact)
        .join(star.patients.select("patient_id", "gender"), "patient_id", "left")
        .join(star.conditions.select("condition_id", "condition_name"), "condition_id", "left")
        .join(star.medications.select("medication_id", "medication_name"), "medication_id", "left")
        .withColumn("age_group", age_band("patient_age"))
        .withColumn("admission_year", F.year("admission_date"))
    )


def deidentified_extract(star: Star, secret: bytes, min_patients: int = MIN_PATIENTS) -> DataFrame:
    """Admissions without names, keys or dates, but with a column ``withheld`` for those of small groups.

    A group is the admissions with one age band, gender and admission year, unknown ones included. It has to
    have ``min_patients`` different patients. Only the groups' counts meet the admissions, so the size of a
    group doesn't matter.
    """
    admissions = described_admissions(star)
    groups = admissions.groupBy(*[F.col(c).alias(f"of_{c}") for c in TELLING]).agg(F.count_distinct("patient_id").alias("patients"))
    small = groups.where(F.col("patients") < min_patients).select(*[f"of_{c}" for c in TELLING], F.lit(True).alias("withheld"))
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in TELLING]
    return admissions.join(small, same, "left").select(
        pseudonym(secret)("patient_id").alias("patient_code"),
        *TELLING,
        "condition_name",
        "medication_name",
        "admission_type",
        "length_of_stay",
        "billing_amount",
        "test_results",
        F.coalesce("withheld", F.lit(False)).alias("withheld"),
    )


EXTRACT_COLUMNS = (
    "patient_code age_group gender admission_year condition_name medication_name admission_type length_of_stay "
    "billing_amount test_results"
).split()


def write_extract(spark: SparkSession, star: Star, root: str, secret: bytes, min_patients: int = MIN_PATIENTS) -> publish.Release:
    """Publish the extract, and a table with how many admissions it holds and how many were withheld."""
    found = deidentified_extract(star, secret, min_patients)
    counts = described_admissions(star).groupBy(*TELLING).agg(F.count("*").alias("rows"), F.count_distinct("patient_id").alias("patients"))
    small = F.col("patients") < min_patients
    report = counts.agg(
        *[F.coalesce(F.sum(F.when(c, F.col("rows"))), F.lit(0)).alias(n) for n, c in (("extracted", ~small), ("withheld", small))]
    )
    tables = {"extract": found.where("NOT withheld").select(*EXTRACT_COLUMNS), "extract_report": report}
    return publish.publish_tables(spark, root, tables)


def deidentified_extract_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the extract of the star in ``source_dir`` and return it.

    The secret comes from the session setting ``carestar.pseudonym.secret``. Without it, a random one serves this run
    only, so that codes of different extracts can't be matched.
    """
    given = spark.conf.get(SECRET_SETTING, None)
    root = location_for(spark, "deidentified_extract", source_dir)
    write_extract(spark, read_star(spark, source_dir), root, given.encode() if given else secrets.token_bytes(32))
    return publish.read_published(spark, root, "extract")
