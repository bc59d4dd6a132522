"""Merged patients, extracts, forecasts, layouts and stays over time, against plain loops. Small rows are made up."""

from __future__ import annotations

import datetime as dt
import glob
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from carestar.plans import adjusted, clustered, privacy, ranges
from carestar.plans.staging import CATEGORY_COLUMNS, staging_drift
from carestar.schema import FACT_SCHEMA
from carestar.sources import publish
from carestar.sources.tables import Star, read_records, read_star
from tests.conftest import duck_over

DAY = dt.date(2021, 3, 1)


def made_up_fact(spark, rows):
    """Admissions from dicts; what they leave out is null."""
    names = [f.name for f in FACT_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], FACT_SCHEMA)


@pytest.fixture(scope="module")
def star(spark, data_root):
    return read_star(spark, f"{data_root}/odd")


def test_extract_withholds_small_groups_and_hides_patients(spark, scratch):
    # Ten women and eleven men, one of them twice, and as many admissions of one unknown patient.
    rows = [{"admission_id": i, "patient_id": i, "patient_age": 40, "admission_date": DAY} for i in range(21)]
    rows += [{"admission_id": 30 + i, "patient_id": i, "patient_age": 40, "admission_date": DAY} for i in (3, 15, 15)]
    rows += [rows[0], *({"admission_id": 50 + i, "admission_date": DAY} for i in range(12))]
    patients = spark.createDataFrame([(i, f"P{i}", "Female" if i < 10 else "Male", None) for i in range(21)], "patient_id long, name string, gender string, blood_type string")
    named = lambda kind: spark.createDataFrame([], f"{kind}_id long, {kind}_name string")
    made_up = Star(fact=made_up_fact(spark, rows), patients=patients, conditions=named("condition"), medications=named("medication"))
    codes = []
    for secret in (b"one", b"one", b"two"):
        root = f"{scratch}/extract"
        privacy.write_extract(spark, made_up, root, secret)
        found = publish.read_published(spark, root, "extract").collect()
        assert len(found) == 12 and {r.gender for r in found} == {"Male"}
        assert tuple(publish.read_published(spark, root, "extract_report").first()) == (12, 23)
        codes.append({r.patient_code for r in found})
    assert len(codes[0]) == 11 and codes[0] == codes[1] and not codes[0] & codes[2]


def test_any_filter_skips_most_blocks(spark, scratch, data_root):
    fact = read_star(spark, f"{data_root}/sf0.01").fact
    release = clustered.write_clustered_fact(spark, fact, f"{scratch}/clustered")
    stored = publish.read_published(spark, release.root, "fact_admissions")
    assert Counter(map(tuple, stored.drop("block").collect())) == Counter(map(tuple, fact.select(stored.columns[:-1]).collect()))
    groups = []
    for path in glob.glob(f"{release.paths('fact_admissions')[0]}/*.parquet"):
        file = pq.ParquetFile(path)
        for i in range(file.metadata.num_row_groups):
            columns = [file.metadata.row_group(i).column(j) for j in range(file.metadata.num_columns)]
            groups.append({c.path_in_schema: c.statistics for c in columns} | {"rows": file.metadata.row_group(i).num_rows})
    assert len(groups) == stored.select("block").distinct().count() >= 256
    assert max(g["rows"] for g in groups) <= 2 * fact.count() / len(groups)
    for c in clustered.CLUSTERED_BY:
        values = [r[0] for r in fact.select(c).where(f"{c} IS NOT NULL").distinct().collect()]
        read = sum(g[c].min <= v <= g[c].max for v in values for g in groups if g[c].has_min_max)
        assert read <= 0.6 * len(values) * len(groups)


def test_ranges_come_from_monthly_summaries(spark, data_root):
    fact = read_star(spark, f"{data_root}/odd").fact
    found = ranges.range_totals(ranges.monthly_summaries(fact)).toPandas()
    exact = duck_over(f"{data_root}/odd").sql("""
        WITH m AS (SELECT DISTINCT date_trunc('month', admission_date)::DATE AS m FROM fact_admissions WHERE admission_date IS NOT NULL)
        SELECT a.m AS from_month, b.m AS to_month, count(*) AS n, count(DISTINCT patient_id) AS p, count(DISTINCT hospital_id) AS h,
               count(DISTINCT doctor_id) AS d, avg(billing_amount) AS bill, avg(length_of_stay) AS stay
        FROM m a JOIN m b ON a.m <= b.m JOIN fact_admissions f ON date_trunc('month', f.admission_date) BETWEEN a.m AND b.m
        GROUP BY ALL""").df()
    exact[["from_month", "to_month"]] = exact[["from_month", "to_month"]].apply(lambda c: c.dt.date)
    both = found.merge(exact, on=["from_month", "to_month"])
    assert len(both) == len(found) == len(exact) and (both.total_admissions == both.n).all()
    for mine, theirs in (("unique_patients", "p"), ("hospitals", "h"), ("doctors", "d")):
        assert ((both[mine] - both[theirs]).abs() <= np.maximum(1, 0.05 * both[theirs])).all()
    assert np.allclose(both.avg_billing, both.bill, atol=0.0051) and np.allclose(both.avg_length_of_stay, both.stay, atol=0.051)


def test_expected_results_add_up_within_every_factor(spark, star):
    # All results of one type are normal, so its effect has no bound.
    fact = star.fact.withColumn("admission_type", F.when(F.col("admission_id") % 50 == 0, "Transfer").otherwise(F.col("admission_type")))
    fact = fact.withColumn("test_results", F.when(F.col("admission_type") == "Transfer", "Normal").otherwise(F.col("test_results")))
    cells = adjusted.hospital_cells(fact)
    chances, effects = adjusted.outcome_model(spark, cells)
    joined = cells.join(chances, [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in adjusted.FACTORS]).toPandas()
    joined["expected"] = joined.admissions * joined.chance
    for c in adjusted.FACTORS:
        sums = joined.groupby(c, dropna=False)[["normal", "expected"]].sum()
        assert np.allclose(sums.normal, sums.expected, atol=1e-4)
    assert joined[joined.admission_type == "Transfer"].chance.min() > 1 - 1e-6
    # With all three sums right, effects without interactions are the best fit there is.
    of = {(r.factor, r.value): r.effect for r in effects.collect()}
    text = lambda v: None if v is None or v != v else str(int(v)) if isinstance(v, float) else str(v)
    for r in joined.sample(50, random_state=1).itertuples():
        total = of["intercept", None] + sum(of[c, text(getattr(r, c))] for c in adjusted.FACTORS)
        assert r.chance == pytest.approx(1 / (1 + np.exp(-total)), abs=1e-9)
    report = adjusted.adjusted_outcomes(cells, chances, star.hospitals).toPandas()
    assert report.observed_normal.sum() == joined.normal.sum() and abs(report.expected_normal.sum() - joined.normal.sum()) < 1


def test_drift_between_months_equals_a_plain_one(spark, data_root):
    records = read_records(spark, f"{data_root}/odd")
    lines = defaultdict(list)
    for r in records.select(F.trunc("ingested_at", "month").alias("month"), *CATEGORY_COLUMNS).collect():
        lines[r.month].append(r)
    expected = {}
    for c in CATEGORY_COLUMNS:
        seen, before = {None}, None
        for month in sorted(lines):
            counts = Counter(r[c] for r in lines[month])
            shares = {v: n / counts.total() for v, n in counts.items()}
            shift = before and sum(abs(shares.get(v, 0) - before.get(v, 0)) for v in shares | before) / 2
            expected[month, c] = (counts.total(), counts[None], len(counts.keys() - seen), shift)
            seen, before = seen | counts.keys(), shares
    found = {(r.month, r.column_name): tuple(r)[2:] for r in staging_drift(records).collect()}
    assert found.keys() == expected.keys() and all(found[k] == pytest.approx(expected[k]) for k in found)
