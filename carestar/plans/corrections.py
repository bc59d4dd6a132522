"""Correcting admission lines that a published star already holds.

A hospital sends a line again once a stay is closed or a missing value is known. The corrected line
replaces the one with its number: its admission keeps its key and takes the new values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.plans.build import (
    STAR_FACT_COLUMNS,
    StarCheckError,
    add_members,
    build_fact,
    computed,
    fact_rows,
    star_from_release,
    validate_star,
)
from carestar.schema import STAGING_COLUMNS
from carestar.session import checkpoint_dir
from carestar.sources import publish
from carestar.sources.tables import Star


def _changed(given: DataFrame, stored: DataFrame) -> DataFrame:
    """The given lines whose number is stored with other values.

    Stored lines are first reduced to those numbers, so that few of them move.
    """
    new = given.select("source_row_id", F.struct(*STAGING_COLUMNS).alias("new"))
    met = stored.join(given.select("source_row_id"), "source_row_id", "left_semi")
    old = met.select("source_row_id", F.struct(*STAGING_COLUMNS).alias("old"))
    return new.join(old, "source_row_id").where(~F.col("new").eqNullSafe(F.col("old"))).select("source_row_id", "new.*")


def _other_rows(spark: SparkSession, folders: list[str], lines: DataFrame) -> tuple[list[str], DataFrame | None]:
    """The folders without any of ``lines``, which can stay, and the rows of the others that aren't in ``lines``."""
    numbers = lines.select("source_row_id")
    place = F.regexp_extract("_metadata.file_path", "([^/]+/[^/]+)/[^/]+$", 1).alias("place")
    found = spark.read.parquet(*folders).select("source_row_id", place).join(numbers, "source_row_id", "left_semi")
    places = tuple(r["place"] for r in found.select("place").distinct().collect())
    hit = [f for f in folders if f.endswith(places)]
    rest = spark.read.parquet(*hit).join(numbers, "source_row_id", "left_anti") if hit else None
    return [f for f in folders if f not in hit], rest


def apply_corrections(spark: SparkSession, root: str, corrections: DataFrame) -> publish.Release:
    """Replace lines of the star published under ``root`` by ``corrections``, which hold whole staging lines.

    An admission keeps its key. A line that was left out for a missing natural key becomes an admission once
    all are known, numbered after the others; an admission whose line loses one goes. New values become new
    dimension members. Corrections of unknown lines, and those that change nothing, have no effect, so a rerun
    has none either. Two different corrections of one line are an error, and nothing is published.

    Only folders that hold a corrected line are written anew, so late corrections leave most of a star that
    grew by appends alone. All tables appear together. The notes' ``corrections`` count the admissions that
    were updated, added and removed.
    """
    base = publish.current(spark, root)
    if base is None:
        raise FileNotFoundError(f"no published star under {root}")
    given = computed(corrections.select("source_row_id", *STAGING_COLUMNS).distinct())
    if not given.groupBy("source_row_id").count().where("count > 1").isEmpty():
        raise StarCheckError("different corrections of one line")
    star, release = star_from_release(spark, base), publish.new_release_id()
    changed = _changed(given, publish.read_published(spark, root, "staging", base))
    tables = {"staging": [publish.write_segment(changed, root, release, "staging_corrected")]}
    lines = spark.read.parquet(*tables["staging"])
    if lines.isEmpty():
        return base

    written, dims = add_members(spark, base, release, lines)
    tables |= {table: [*base.tables[table], path] for table, path in written.items()}
    checkpoint_dir(spark)
    known = star.fact.select("source_row_id", "admission_id").join(lines.select("source_row_id"), "source_row_id", "left_semi").checkpoint()
    last = base.notes["max_keys"].get("fact_admissions") or 0
    updated = fact_rows(lines, dims).join(known, "source_row_id").select(*STAR_FACT_COLUMNS)
    added = build_fact(lines.join(known, "source_row_id", "left_anti"), dims, offset=last)
    tables["fact_admissions"] = [publish.write_segment(updated.unionByName(added), root, release, "fact_corrected")]

    fact = spark.read.parquet(*tables["fact_admissions"])
    new = Star(fact=fact, **{table: spark.read.parquet(path) for table, path in written.items()})
    replaced, counts = known.count(), base.notes["row_counts"]
    others = {
        **base.notes,
        "row_counts": {**counts, "fact_admissions": counts["fact_admissions"] - replaced},
        # Corrected admissions keep keys below the largest one.
        "max_keys": {**base.notes["max_keys"], "fact_admissions": None},
    }
    notes = validate_star(new, lines, star, others)
    notes["max_keys"]["fact_admissions"] = max(last, notes["max_keys"]["fact_admissions"] or 0)
    additions = fact.where(F.col("admission_id") > last).count()
    kept = fact.count() - additions
    notes["corrections"] = {"updated": kept, "added": additions, "removed": replaced - kept}

    rewritten = {}
    for table in ("staging", "fact_admissions"):
        untouched, rest = _other_rows(spark, base.tables[table], lines)
        tables[table] += untouched
        if rest is not None:
            rewritten[table] = rest
    for table, path in publish.write_segments(rewritten, root, release).items():
        tables[table].append(path)
    return publish.commit(spark, root, publish.Release(root, release, tables, notes))
