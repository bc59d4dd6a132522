"""Corrected lines and the removal of patients not seen for long, against full builds and plain loops."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from carestar.plans import build, corrections, retention
from carestar.plans.staging import typed_staging
from carestar.schema import FACT_SCHEMA, STAGING_COLUMNS
from carestar.sources import publish
from carestar.sources.tables import Star, read_records


def decoded(spark, root):
    rows = build.decode(build.star_from_release(spark, publish.current(spark, root))).collect()
    return {r.source_row_id: r.admission_id for r in rows}, Counter(tuple(v for k, v in r.asDict().items() if k != "admission_id") for r in rows)


def test_corrected_lines_equal_a_build_over_them(spark, data_root, scratch):
    lines = typed_staging(read_records(spark, f"{data_root}/sf0.001")).select("source_row_id", *STAGING_COLUMNS)
    keys = build.all_keys_present()
    ids = [r[0] for r in lines.where(keys).select("source_row_id").orderBy("source_row_id").collect()]
    dropped = [r[0] for r in lines.where(~keys).select("source_row_id").orderBy("source_row_id").limit(2).collect()]
    half = ids[len(ids) // 2]
    late = ids[-5:]
    root = f"{scratch}/corrected"
    build.build_star(spark, lines.where(F.col("source_row_id") < half), root)
    base = build.append_batch(spark, root, lines.where(F.col("source_row_id") >= half))
    before, _ = decoded(spark, root)

    # Made up for the test: a closed stay, a new doctor, a lost hospital, and a line that now has all its keys.
    at = F.col("source_row_id")
    changes = {
        "discharge_date": F.when(at == late[0], F.lit(dt.date(2030, 1, 2))),
        "doctor": F.when(at == late[1], F.lit("Dr. New Here")),
        **{c: F.when(at == dropped[0], F.coalesce(c, F.lit("Known now"))) for c in ("name", "gender", "blood_type")},
        **{c: F.when(at == dropped[0], F.coalesce(c, F.lit("Known now"))) for c in ("medical_condition", "insurance_provider", "medication")},
    }
    fixed = lines.withColumns({c: F.coalesce(v, F.col(c)) for c, v in changes.items()})
    fixed = fixed.withColumn("doctor", F.when(at == dropped[0], F.coalesce("doctor", F.lit("Known now"))).otherwise(F.col("doctor")))
    fixed = fixed.withColumn("hospital", F.when(at == late[2], None).when(at == dropped[0], F.coalesce("hospital", F.lit("Known now"))).otherwise(F.col("hospital")))
    sent = fixed.where(at.isin(*late[:4], dropped[0]))
    unknown = sent.limit(1).withColumn("source_row_id", F.lit(10**12))
    done = corrections.apply_corrections(spark, root, sent.unionByName(unknown).unionByName(sent))
    assert done.notes["corrections"] == {"updated": 2, "added": 1, "removed": 1}
    after, rows = decoded(spark, root)
    build.build_star(spark, fixed, f"{scratch}/corrected-full")
    assert rows == decoded(spark, f"{scratch}/corrected-full")[1]
    assert after == {k: v for k, v in before.items() if k != late[2]} | {dropped[0]: max(before.values()) + 1}

    # Folders without a corrected line stay as they are; a rerun publishes nothing.
    if dropped[0] >= half:
        assert base.tables["staging"][0] in done.tables["staging"]
    assert base.tables["fact_admissions"][0] in done.tables["fact_admissions"]
    assert corrections.apply_corrections(spark, root, sent).number == done.number
    with pytest.raises(build.StarCheckError):
        corrections.apply_corrections(spark, root, sent.unionByName(lines.where(at == late[0])))
    assert publish.current(spark, root).number == done.number
    # The corrected star takes appends and further corrections.
    more = lines.where(at == late[4]).withColumn("source_row_id", F.lit(10**9))
    assert build.append_batch(spark, root, more).notes["max_keys"]["fact_admissions"] == max(after.values()) + 1


def test_retention_counts_back_whole_years(spark, scratch):
    names = [f.name for f in FACT_SCHEMA.fields]
    row = lambda patient, day, out=None: tuple({"patient_id": patient, "admission_date": day, "discharge_date": out}.get(n) for n in names)
    leap, edge = dt.date(2024, 2, 29), dt.date(2019, 2, 28)
    before = edge - dt.timedelta(1)
    # Made-up patients: 1 and 2 are two spellings of one person, 9 has no member, 5 no admission, 6 no date.
    fact = [row(None, before), row(1, before), row(2, leap), row(3, before, edge), row(4, before), row(9, before), row(6, None)]
    patients = [(1, "Ann Lee", "F", "A+"), (2, "ANN  LEE", "F", None), (3, "Bo", "M", "A+"), (4, "Cy", "M", "A+"), (5, "Di", "F", "A+"), (6, "Ed", "M", "A+")]
    star = Star(fact=spark.createDataFrame(fact, FACT_SCHEMA), patients=spark.createDataFrame(patients, "patient_id long, name string, gender string, blood_type string"))
    assert retention.retention_cutoff(star.fact) == edge
    assert {r.patient_id for r in retention.expired_patients(star, edge).collect()} == {4, 9}
    empty = Star(fact=star.fact.limit(0), patients=star.patients)
    assert retention.purge_expired(spark, empty, f"{scratch}/purged-empty").notes["removed_members"] == 0
