"""Delimited round trips, failing loads, and the build, append and rerun life cycle."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestar.plans import build
from carestar.plans.staging import dimension_row_counts, typed_staging
from carestar.schema import RECORDS_SCHEMA, STAGING_COLUMNS
from carestar.sources import publish
from carestar.sources.tables import Star, read_records


def test_other_column_order_fails_the_load(spark, scratch):
    names = [f.name for f in RECORDS_SCHEMA.fields]
    doctor, hospital = names.index("doctor"), names.index("hospital")
    names[doctor], names[hospital] = names[hospital], names[doctor]
    with open(f"{scratch}/swapped.csv", "w", encoding="utf-8") as fh:
        fh.write(",".join(names) + "\n")
        fh.write("1,f.csv,2020-01-01T00:00:00.000000Z,Ann,3,F,A+,Flu,2020-01-01,H,D,I,1.00,1,Urgent,2020-01-02,M,Normal\n")
    with pytest.raises(Exception):
        build.load_staging(spark, f"{scratch}/swapped.csv", f"{scratch}/swapped-load")
    assert publish.current(spark, f"{scratch}/swapped-load") is None


def test_plain_files_match_columns_by_name_and_number_lines(spark, scratch):
    names = [*reversed(STAGING_COLUMNS)]
    line = dict.fromkeys(names, "")
    os.mkdir(f"{scratch}/plain")
    for file, patients in (("a", ["Zoe", '""', "\\N"]), ("b", ["Ann", "Ann"])):
        # Each file has its columns in another order.
        names.append(names.pop(0))
        with open(f"{scratch}/plain/{file}.csv", "w", encoding="utf-8") as fh:
            fh.write(",".join(names) + "\n")
            fh.writelines(",".join((line | {"name": p, "age": "7"})[n] for n in names) + "\n" for p in patients)
    build.load_plain_files(spark, f"{scratch}/plain/*.csv", f"{scratch}/plain-load")
    rows = publish.read_published(spark, f"{scratch}/plain-load", "staging").orderBy("line_number").collect()
    assert [(r.line_number, r.name, r.age, r.doctor) for r in rows] == [
        (1, "Zoe", 7, None), (2, "", 7, None), (3, "\\N", 7, None), (4, "Ann", 7, None), (5, "Ann", 7, None)
    ]
    with open(f"{scratch}/short.csv", "w", encoding="utf-8") as fh:
        fh.write(",".join(names[1:]) + "\n")
    with pytest.raises(ValueError):
        build.load_plain_files(spark, f"{scratch}/short.csv", f"{scratch}/short-load")


def test_every_dimension_has_a_row_count(spark, records):
    counts = dimension_row_counts(records.where("false")).collect()
    assert len(counts) == 6 and all(r.row_count == 0 for r in counts)


def test_malformed_value_fails_the_load(spark, scratch):
    path = f"{scratch}/bad-lines.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(",".join(f.name for f in RECORDS_SCHEMA.fields) + "\n")
        fh.write("1,f.csv,2020-01-01T00:00:00.000000Z,Ann,abc,F,A+,Flu,2020-01-01,D,H,I,1.00,1,Urgent,2020-01-02,M,Normal\n")
    root = f"{scratch}/bad-load"
    with pytest.raises(Exception):
        build.load_staging(spark, path, root)
    assert publish.current(spark, root) is None


def _decoded_without_keys(df):
    return sorted(tuple(r[c] for c in df.columns if c not in ("admission_id",)) for r in df.collect())


@pytest.fixture(scope="module")
def records(spark, data_root):
    return read_records(spark, f"{data_root}/odd")


def test_append_equals_full_build_and_is_idempotent(spark, scratch, records):
    cutoff = build.default_cutoff(records)
    full_root, part_root = f"{scratch}/full-star", f"{scratch}/part-star"
    full = build.build_star(spark, typed_staging(records), full_root)
    base = build.build_star(spark, typed_staging(records.where(build.received_before(cutoff))), part_root)
    batch = typed_staging(records.where(~build.received_before(cutoff)))
    before = {r["source_row_id"]: r["admission_id"] for r in build.star_from_release(spark, base).fact.collect()}
    appended = build.append_batch(spark, part_root, batch)
    again = build.append_batch(spark, part_root, batch)
    assert again.release == appended.release
    star = build.star_from_release(spark, appended)
    after = {r["source_row_id"]: r["admission_id"] for r in star.fact.collect()}
    assert all(after[k] == v for k, v in before.items())
    assert sorted(after.values()) == list(range(1, len(after) + 1))
    assert _decoded_without_keys(build.decode(star)) == _decoded_without_keys(
        build.decode(build.star_from_release(spark, full))
    )
    for d in ("dim_patients", "dim_doctors", "dim_hospitals"):
        assert star.dimension(d).count() == build.star_from_release(spark, full).dimension(d).count()


def test_appends_add_up_and_a_stopped_one_stays_unseen(spark, scratch, records):
    root = f"{scratch}/three-parts"
    part = F.col("source_row_id") % 3
    base = build.build_star(spark, typed_staging(records.where(part == 0)), root)
    first = build.append_batch(spark, root, typed_staging(records.where(part == 1)))
    publish.write_segment(typed_staging(records), root, publish.new_release_id(), "staging")
    last = build.append_batch(spark, root, typed_staging(records.where(part == 2)))
    assert (base.number, first.number, last.number) == (1, 2, 3)
    assert publish.current(spark, root) == last
    star = build.star_from_release(spark, last)
    assert publish.read_published(spark, root, "staging").count() == records.count()
    assert star.fact.count() == last.notes["row_counts"]["fact_admissions"]
    assert star.fact.select("admission_id").distinct().count() == last.notes["max_keys"]["fact_admissions"]


def test_append_check_refuses_used_keys_and_orphans(spark, scratch, records):
    base = build.build_star(spark, typed_staging(records), f"{scratch}/append-check")
    star, staging = build.star_from_release(spark, base), typed_staging(records)
    none = {d: star.dimension(d).where("false") for d in star.tables() if d != "fact_admissions"}
    above = F.col("admission_id") + base.notes["max_keys"]["fact_admissions"]
    new = star.fact.withColumn("admission_id", above)
    build.validate_star(Star(fact=new, **none), staging, star, base.notes)
    for broken in (star.fact, new.withColumn("doctor_id", F.lit(10**9).cast("long"))):
        with pytest.raises(build.StarCheckError):
            build.validate_star(Star(fact=broken, **none), staging, star, base.notes)


def test_rerun_after_stop_publishes_one_clean_build(spark, scratch, records):
    root = f"{scratch}/rerun-star"
    staging = typed_staging(records)
    stopped = publish.new_release_id()
    publish.write_segment(staging, root, stopped, "staging")
    assert publish.current(spark, root) is None
    first = build.build_star(spark, staging, root)
    second = build.build_star(spark, staging, root)
    one = build.star_from_release(spark, first)
    two = build.star_from_release(spark, second)
    assert sorted(map(tuple, one.fact.collect())) == sorted(map(tuple, two.fact.collect()))
    assert publish.current(spark, root).release == second.release


def test_empty_input_builds_an_empty_star(spark, scratch):
    schema = typed_staging(spark.createDataFrame([], RECORDS_SCHEMA)).schema
    root = f"{scratch}/empty-star"
    release = build.build_star(spark, spark.createDataFrame([], schema), root)
    assert release.notes["row_counts"]["fact_admissions"] == 0
    assert publish.current(spark, root).release == release.release


def test_validation_refuses_to_publish_a_broken_star(spark, scratch, records):
    root = f"{scratch}/broken-star"
    release = build.build_star(spark, typed_staging(records), root)
    star = build.star_from_release(spark, release)
    broken = star.replace(fact=star.fact.unionByName(star.fact.limit(1)))
    with pytest.raises(build.StarCheckError):
        build.validate_star(broken, typed_staging(records))
