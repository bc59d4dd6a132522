"""Test results per hospital, compared with what its patients would lead to expect."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.functions.measures import age_band
from carestar.plans.quality import fact_dedup
from carestar.session import location_for
from carestar.sources import publish
from carestar.sources.tables import Star, read_star

FACTORS = ("age_group", "condition_id", "admission_type")


def fitted_chances(levels: list[np.ndarray], normal: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Logistic regression on counted cells by Newton's method: effects (intercept first) and each cell's chance.

    ``levels`` gives each cell's level of every factor. Where all results of a level are alike its effect grows
    without bound; steps go on until its chance is 0 or 1 to within rounding.
    """
    columns = [np.ones((len(total), 1)), *[np.eye(level.max() + 1)[level] for level in levels]]
    design = np.hstack(columns)
    effects = np.zeros(design.shape[1])
    loss = lambda e: (total * np.logaddexp(0, design @ e) - normal * (design @ e)).sum()
    for _ in range(200):
        chance = 1 / (1 + np.exp(-design @ effects))
        missing = design.T @ (normal - total * chance)
        if np.abs(missing).max() < 1e-7:
            break
        # One effect of each factor is redundant, so of all equal steps the shortest is taken.
        curve = design.T @ (design * (total * chance * (1 - chance))[:, None])
        step = np.linalg.lstsq(curve, missing, rcond=1e-13)[0]
        while loss(effects + step) > loss(effects) + 1e-9 * total.sum() and np.abs(step).max() > 1e-12:
            step /= 2
        effects += step
    return effects, 1 / (1 + np.exp(-design @ effects))


def outcome_model(spark: SparkSession, cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each cell's chance of a normal result, and the effects of the factors behind it.

    ``cells`` has a row for each combination of ``FACTORS`` that occurs. Their number depends on how many
    conditions and admission types there are, not on the admissions, so the fit takes place on the driver.
    """
    order = [F.asc_nulls_first(c) for c in FACTORS]
    rows = cells.groupBy(*FACTORS).agg(F.sum("normal").alias("normal"), F.sum("admissions").alias("admissions")).orderBy(*order).collect()
    values = [sorted({r[c] for r in rows}, key=lambda v: (v is not None, v)) for c in FACTORS]
    effects_schema = "factor string, value string, effect double"
    chances_schema = ", ".join(f"of_{c} {cells.schema[c].dataType.simpleString()}" for c in FACTORS) + ", chance double"
    if not rows:
        return spark.createDataFrame([], chances_schema), spark.createDataFrame([], effects_schema)
    levels = [np.array([of.index(r[c]) for r in rows]) for c, of in zip(FACTORS, values)]
    counts = [np.array([r[c] for r in rows], float) for c in ("normal", "admissions")]
    effects, chances = fitted_chances(levels, *counts)
    names = [("intercept", None), *[(c, None if v is None else str(v)) for c, of in zip(FACTORS, values) for v in of]]
    found = [(*[r[c] for c in FACTORS], float(p)) for r, p in zip(rows, chances)]
    effect_rows = [(factor, value, float(e)) for (factor, value), e in zip(names, effects)]
    return spark.createDataFrame(found, chances_schema), spark.createDataFrame(effect_rows, effects_schema)


def hospital_cells(fact: DataFrame) -> DataFrame:
    """Admissions, and those with a normal result, per hospital and combination of ``FACTORS``."""
    admissions = fact_dedup(fact).withColumn("age_group", age_band("patient_age"))
    normal = F.count_if(F.col("test_results") == "Normal").alias("normal")
    return admissions.groupBy("hospital_id", *FACTORS).agg(F.count("*").alias("admissions"), normal)


def adjusted_outcomes(cells: DataFrame, chances: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Normal results of each hospital beside those expected from its patients' ages, conditions and admission types."""
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in FACTORS]
    found = cells.join(chances, same).groupBy("hospital_id").agg(
        F.sum("admissions").alias("admissions"),
        F.sum("normal").alias("observed_normal"),
        F.round(F.sum(F.col("admissions") * F.col("chance")), 3).alias("expected_normal"),
    )
    ratio = F.try_divide(F.col("observed_normal").cast("double"), F.col("expected_normal")).alias("ratio")
    named = found.join(hospitals.select("hospital_id", "hospital_name"), "hospital_id", "left")
    return named.select("hospital_id", "hospital_name", "admissions", "observed_normal", "expected_normal", ratio)


def hospital_outcomes_adjusted_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the fitted effects and the comparison of hospitals for the star in ``source_dir``; returns the comparison."""
    root, star = location_for(spark, "adjusted_outcomes", source_dir), read_star(spark, source_dir)
    release = publish.new_release_id()
    cells = spark.read.parquet(publish.write_segment(hospital_cells(star.fact), root, release, "hospital_cells"))
    chances, effects = outcome_model(spark, cells)
    tables = {"outcome_effects": effects, "hospital_outcomes": adjusted_outcomes(cells, chances, star.hospitals)}
    paths = {name: [path] for name, path in publish.write_segments(tables, root, release).items()}
    publish.commit(spark, root, publish.Release(root, release, paths))
    return publish.read_published(spark, root, "hospital_outcomes")
