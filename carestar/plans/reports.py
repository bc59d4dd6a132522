"""The report suite: build the star once, then profile, check and analyse it, writing every report."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from carestar.plans import clinical, demographics, finance, forecast, hospitals, identity, master, quality, staging, stays, visits
from carestar.plans.build import build_star, star_from_release
from carestar.session import location_for
from carestar.sources import publish
from carestar.sources.tables import Star, read_records

# Profile checks over the received lines.
STAGING_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "staging_row_count": staging.staging_row_count,
    "staging_preview": staging.staging_preview,
    "staging_completeness": staging.staging_completeness,
    "category_values": staging.category_values,
    "dimension_row_counts": staging.dimension_row_counts,
    "fact_row_count": staging.fact_row_count,
    "load_reconciliation": staging.load_reconciliation,
    "implausible_values": staging.implausible_values,
    "late_arrivals": staging.late_arrivals,
    "staging_duplicate_rows": staging.staging_duplicate_rows,
    "stay_curve_by_condition": stays.stay_curve_by_condition,
}

# Checks and analyses over the built star.
STAR_REPORTS: dict[str, Callable[[Star], DataFrame]] = {
    "star_preview": quality.star_preview,
    "summary_stats": quality.summary_stats,
    "unused_dimension_members": quality.unused_dimension_members,
    "admissions_by_age_group": demographics.admissions_by_age_group,
    "patients_by_first_visit_age": demographics.patients_by_first_visit_age,
    "blood_type_by_gender": demographics.blood_type_by_gender,
    "overall_blood_type_distribution": demographics.overall_blood_type_distribution,
    "billing_by_condition": finance.billing_by_condition,
    "insurer_rank_by_condition": finance.insurer_rank_by_condition,
    "overall_insurer_rank": finance.overall_insurer_rank,
    "monthly_revenue_yoy": finance.monthly_revenue_yoy,
    "quarterly_admissions": finance.quarterly_admissions,
    "billing_dispersion": finance.billing_dispersion,
    "billing_outliers": finance.billing_outliers,
    "outlier_summary": finance.outlier_summary,
    "condition_yearly_trend": finance.condition_yearly_trend,
    "medication_outcomes": clinical.medication_outcomes,
    "stay_by_condition_and_type": clinical.stay_by_condition_and_type,
    "admission_mix_by_age": clinical.admission_mix_by_age,
    "monthly_seasonality": clinical.monthly_seasonality,
    "outcomes_by_admission_type": clinical.outcomes_by_admission_type,
    "repeat_visitors": visits.repeat_visitors,
    "visit_frequency": visits.visit_frequency,
    "repeat_rate_by_condition": visits.repeat_rate_by_condition,
    "same_condition_repeat_rate": visits.same_condition_repeat_rate,
    "readmissions_30d": visits.readmissions,
    "readmission_rate_by_condition": visits.readmission_rate_by_condition,
    "hospital_admission_summary": hospitals.hospital_admission_summary,
    "doctor_caseload_rank": hospitals.doctor_caseload_rank,
    "hospital_monthly_volume": hospitals.hospital_monthly_volume,
    "primary_key_check": quality.primary_key_check,
    "foreign_key_check": quality.foreign_key_check,
    "stay_outliers_by_condition": clinical.stay_outliers_by_condition,
    "length_of_stay_distribution": clinical.length_of_stay_distribution,
    "doctor_outcome_rates": clinical.doctor_outcome_rates,
    "patient_age_consistency": demographics.patient_age_consistency,
    "insurer_mix_by_hospital": hospitals.insurer_mix_by_hospital,
    "room_occupancy_by_month": hospitals.room_occupancy_by_month,
    "readmission_rate_by_hospital": visits.readmission_rate_by_hospital,
    "doctor_continuity": visits.doctor_continuity,
    "return_conditions": visits.return_conditions,
    "care_episodes": visits.care_episodes,
    "patient_name_variants": quality.patient_name_variants,
    "patient_identity_clusters": lambda star: identity.patient_identity_clusters(star.patients),
    "dashboard_totals": master.dashboard_totals,
    "approx_summary_stats": quality.approx_summary_stats,
    "approx_billing_quantiles": finance.approx_billing_quantiles,
    "approx_distinct_patients_by_hospital": hospitals.approx_distinct_patients_by_hospital,
    "admission_forecast": lambda star: forecast.admission_forecast(star.fact),
    "patient_insurer_periods": stays.insurer_periods,
    "hospital_peak_beds": lambda star: stays.peak_beds(stays.beds_in_use(star.fact), star.hospitals),
    "column_rule_check": lambda star: reduce(DataFrame.unionByName, quality.star_column_rules(star)),
}

_SUITE_SCHEMA = T.StructType(
    [T.StructField("report", T.StringType()), T.StructField("row_count", T.LongType()), T.StructField("path", T.StringType())]
)


def run_report_suite(spark: SparkSession, records: DataFrame, star_root: str, report_root: str) -> DataFrame:
    """Build and publish the star, write every report (several at a time) as one release, list them."""
    star = star_from_release(spark, build_star(spark, records, star_root))
    release = publish.new_release_id()
    frames = {name: report(records) for name, report in STAGING_REPORTS.items()}
    frames.update({name: report(star) for name, report in STAR_REPORTS.items()})
    tables = {name: [path] for name, path in publish.write_segments(frames, report_root, release).items()}
    published = publish.commit(spark, report_root, publish.Release(report_root, release, tables))
    rows = [
        (name, spark.read.parquet(*paths).count(), paths[0]) for name, paths in sorted(published.tables.items())
    ]
    return spark.createDataFrame(rows, _SUITE_SCHEMA)


def report_suite_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the whole suite over the extract in ``source_dir``; one row per written report."""
    records = read_records(spark, source_dir)
    return run_report_suite(
        spark,
        records,
        location_for(spark, "suite_star", source_dir),
        location_for(spark, "suite_reports", source_dir),
    )
