"""Removing patients from a star once their records may no longer be kept."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.plans.identity import patient_identity_clusters
from carestar.schema import DIMENSIONS, FACT_COLUMNS
from carestar.session import checkpoint_dir, location_for
from carestar.sources import publish
from carestar.sources.tables import Star, read_star, table_path

RETENTION_YEARS = 5


def retention_cutoff(fact: DataFrame, years: int = RETENTION_YEARS) -> dt.date | None:
    """The latest admission date less ``years``; 29 February becomes 28 February. None without any date."""
    return fact.agg(F.add_months(F.max("admission_date"), -12 * years)).first()[0]


def expired_patients(star: Star, cutoff: dt.date | None) -> DataFrame:
    """Ids of the patients whose person was last seen before ``cutoff``, in one column ``patient_id``.

    A person's last contact is the latest date of any of their members' admissions, so a recent stay under one
    spelling of a name keeps the others. Ids without a member are persons of their own. Nobody without a date expires.
    """
    seen = star.fact.where("patient_id IS NOT NULL").groupBy("patient_id")
    seen = seen.agg(F.max(F.greatest("admission_date", "discharge_date")).alias("last_seen"))
    persons = patient_identity_clusters(star.patients).select("patient_id", "person_id")
    # An id of the fact that no member has can't be another person's id, which is always a member's.
    members = persons.join(seen, "patient_id", "full").withColumn("person_id", F.coalesce("person_id", "patient_id"))
    expired = members.groupBy("person_id").agg(F.max("last_seen").alias("last_seen")).where(F.col("last_seen") < F.lit(cutoff))
    return members.join(expired.select("person_id"), "person_id", "left_semi").select("patient_id").distinct()


def purge_expired(
    spark: SparkSession, star: Star, root: str, cutoff: dt.date | None = None, kept: dict[str, list[str]] | None = None
) -> publish.Release:
    """Publish ``star`` under ``root`` without the patients last seen before ``cutoff``, and without their admissions.

    The default is ``retention_cutoff`` of the fact. Both tables appear at once, beside the other dimensions, whose
    folders are ``kept``. Admissions without a patient stay. The notes say how many members and admissions went.

    Files of earlier runs still hold the removed patients. This job deletes nothing that it didn't write; the notes'
    ``to_delete`` name the folders that ``root`` published before, to be deleted once no reader has them open.
    """
    cutoff = cutoff or retention_cutoff(star.fact)
    checkpoint_dir(spark)
    gone = expired_patients(star, cutoff).checkpoint()
    before = publish.current(spark, root)
    release = publish.new_release_id()
    tables = {
        "dim_patients": star.patients.join(gone, "patient_id", "left_anti").select(*star.patients.columns),
        "fact_admissions": star.fact.join(gone, "patient_id", "left_anti").select(*FACT_COLUMNS),
    }
    paths = {name: [path] for name, path in publish.write_segments(tables, root, release).items()}
    removed = lambda table, rows: rows.count() - spark.read.parquet(*paths[table]).count()
    notes = {
        "cutoff": cutoff,
        "removed_members": removed("dim_patients", star.patients),
        "removed_admissions": removed("fact_admissions", star.fact),
        "to_delete": [*(before.notes.get("to_delete", []) if before else []), *(p for t in tables if before for p in before.tables.get(t, []))],
    }
    return publish.commit(spark, root, publish.Release(root, release, {**(kept or {}), **paths}, notes))


def star_retention_purge_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove patients not seen for five years from the star in ``source_dir``; returns the remaining fact."""
    root = location_for(spark, "retention", source_dir)
    others = {d.table: [table_path(source_dir, d.table)] for d in DIMENSIONS if d.table != "dim_patients"}
    purge_expired(spark, read_star(spark, source_dir), root, kept=others)
    return publish.read_published(spark, root, "fact_admissions")
