"""Building the star schema from staging lines: full refresh, append, and a cleaned variant.

A build writes typed staging, six dimensions and the fact into a fresh release folder, checks
keys, references and required columns over the written tables, and only then commits the release
(see ``carestar.sources.publish``). A build that fails its checks, or stops, publishes nothing.

Surrogate keys are dense (1..N) and follow the natural-key order for dimensions and the line order
(source_row_id) for admissions, so one input always gets the same keys. The fact keeps
``source_row_id`` beside the fifteen star columns: it records which lines an append has taken.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestar.functions.measures import days_between
from carestar.operators.checks import column_rules
from carestar.operators.numbering import number_rows, number_values
from carestar.plans.quality import foreign_key_check, star_column_rules
from carestar.plans.staging import all_keys_present, standardise, typed_staging
from carestar.schema import (
    DECODED_COLUMNS,
    DIMENSIONS,
    DOCTORS,
    FACT_COLUMNS,
    PATIENTS,
    RECORDS_SCHEMA,
    STAGING_COLUMNS,
    STAGING_FIELDS,
    STAGING_TEXT_LIMITS,
    Dimension,
)
from carestar.session import location_for, work_root
from carestar.sources import publish
from carestar.sources.files import read_delimited, read_plain
from carestar.sources.tables import Star, read_records

STAR_FACT_COLUMNS: tuple[str, ...] = ("source_row_id",) + FACT_COLUMNS


class StarCheckError(RuntimeError):
    """A built table broke a key, reference or required-column rule; nothing was published."""


def computed(keys: DataFrame) -> DataFrame:
    """``keys`` written once to the shared folder, for steps that read them repeatedly or plan by their size."""
    path = f"{work_root(keys.sparkSession)}/keys/{publish.new_release_id()}"
    keys.write.parquet(path)
    return keys.sparkSession.read.schema(keys.schema).parquet(path)


def dimension_values(staging: DataFrame, dim: Dimension) -> DataFrame:
    """Exact natural-key values of ``dim`` in the staging lines, one for each line that has any."""
    renamed = staging.select(*[F.col(s).alias(c) for s, c in zip(dim.sources, dim.columns)])
    return renamed.where(F.col(dim.columns[0]).isNotNull())


def build_dimension(staging: DataFrame, dim: Dimension, offset: int = 0, stored: DataFrame | None = None) -> DataFrame:
    """One member per distinct natural key (nulls equal each other), numbered offset+1.. in natural-key order.

    With ``stored``, only the members that it lacks.
    """
    values = members = dimension_values(staging, dim)
    # Few patients come twice, so that removing repeats first would only move them once more.
    if dim is not PATIENTS:
        members = members.distinct()
    if stored is not None:
        known = stored.select(*[F.col(c).alias(f"_{c}") for c in dim.columns])
        same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in dim.columns])
        members = members.join(known, same, "left_anti")
    if dim is PATIENTS:
        numbered = number_values(members, dim.columns, dim.key, computed, keys=values)
    else:
        numbered = number_rows(computed(members), dim.columns, dim.key)
    if offset:
        numbered = numbered.withColumn(dim.key, F.col(dim.key) + F.lit(offset))
    return numbered.select(dim.key, *dim.columns)


def build_dimensions(staging: DataFrame, base: Star | None = None, after: Mapping[str, int] | None = None) -> dict[str, DataFrame]:
    """All six dimensions, keyed as ``build_dimension`` keys; each reads its own columns of the lines.

    With ``base``, only the members that it lacks, with keys above those in ``after``.
    """

    def build(dim: Dimension) -> DataFrame:
        return build_dimension(staging, dim, (after or {}).get(dim.table) or 0, base.dimension(dim.table) if base else None)

    with ThreadPoolExecutor(max_workers=len(DIMENSIONS)) as pool:
        return dict(zip([d.table for d in DIMENSIONS], pool.map(build, DIMENSIONS)))


# Dimensions that grow with the admissions; the others stay small.
GROWING = (PATIENTS, DOCTORS)


def _resolve_keys(lines: DataFrame, dims: Mapping[str, DataFrame], wanted: Sequence[Dimension] = DIMENSIONS) -> DataFrame:
    """Swap natural keys of lines for the keys of the ``wanted`` dimensions; a line without a member drops out.

    Small dimensions are broadcast by the planner from their stored sizes and come first; patients and
    doctors join by shuffle when they are large, with adaptive execution splitting a skewed key. Patients
    go before doctors, as their key replaces more text.
    """
    joined = lines
    for d in sorted(wanted, key=lambda d: d in GROWING):
        members = dims[d.table].select(d.key, *[F.col(c).alias(s) for c, s in zip(d.columns, d.sources)])
        joined = joined.join(members, list(d.sources), "inner")
    return joined


def _measures() -> list[Column]:
    """The fact's columns besides its keys, from those of a line."""
    return [
        F.col("age").alias("patient_age"),
        F.col("date_of_admission").alias("admission_date"),
        F.col("discharge_date"),
        F.col("admission_type"),
        F.col("room_number"),
        F.col("billing_amount"),
        F.col("test_results"),
        days_between("discharge_date", "date_of_admission").alias("length_of_stay"),
    ]


def fact_rows(lines: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Fact columns (without admission_id) for lines whose eight natural keys are present."""
    resolved = _resolve_keys(lines.where(all_keys_present()), dims)
    return resolved.select("source_row_id", *[d.key for d in DIMENSIONS], *_measures())


def build_fact(lines: DataFrame, dims: Mapping[str, DataFrame], offset: int = 0) -> DataFrame:
    """Admissions numbered offset+1.. in line order, with the fifteen star columns.

    ``dims`` hold a member for every line with all natural keys, so the lines whose patient was found are all
    that get a number. Numbering, and finding patients and doctors, moves only what each needs. The rest of a
    line moves once, to meet the results by its ``source_row_id``, which no two lines share.
    """
    kept = lines.where(all_keys_present())
    small = [d for d in DIMENSIONS if d not in GROWING]
    fact = _resolve_keys(kept.select("source_row_id", *_measures(), *[s for d in small for s in d.sources]), dims, small)
    found = {d: _resolve_keys(kept.select("source_row_id", *d.sources), dims, [d]).select("source_row_id", d.key) for d in GROWING}
    numbered = number_rows(computed(found[PATIENTS]), ["source_row_id"], "admission_id")
    if offset:
        numbered = numbered.withColumn("admission_id", F.col("admission_id") + F.lit(offset))
    fact = fact.join(numbered, "source_row_id").join(found[DOCTORS], "source_row_id")
    return fact.select(*STAR_FACT_COLUMNS)


def decode(star: Star) -> DataFrame:
    """The fact with every key replaced by its member's stored text, one row per admission.

    Patients come last, as their text is the longest that would move with an admission.
    """
    joined = star.fact
    for d in (DOCTORS, PATIENTS, *(d for d in DIMENSIONS if d not in GROWING)):
        joined = joined.join(star.dimension(d.table), d.key, "inner")
    return joined.select(
        "source_row_id",
        "admission_id",
        F.col("name").alias("patient_name"),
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
    ).select(*DECODED_COLUMNS)


def star_from_release(spark: SparkSession, release: publish.Release) -> Star:
    """The seven tables of a published release, opened lazily."""
    return Star(loader=lambda t: publish.read_published(spark, release.root, t, release))


def key_profile(star: Star) -> DataFrame:
    """Per star table: rows, rows with a null key, key values held by more than one row, key range."""
    frames = []
    for name, key in [("fact_admissions", "admission_id")] + [(d.table, d.key) for d in DIMENSIONS]:
        counts = star.table(name).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        frames.append(
            counts.agg(
                F.lit(name).alias("table_name"),
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
                F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
                F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1)).alias("repeated_keys"),
                F.min(key).cast("bigint").alias("min_key"),
                F.max(key).cast("bigint").alias("max_key"),
            )
        )
    return reduce(DataFrame.unionByName, frames)


def possible_orphans(fact: DataFrame, profile: Sequence[Mapping]) -> DataFrame:
    """The admissions with a key that may have no member, judged by the dimensions' ``key_profile``.

    Keys are numbered without gaps, so those between a dimension's smallest and largest key have their member.
    Parquet passes over blocks that hold no others. Of a dimension with gaps, every key has to be looked up.
    """
    of_table = {r["table_name"]: r for r in profile}
    doubtful = []
    for d in DIMENSIONS:
        r, key = of_table[d.table], F.col(d.key)
        whole = r["rows"] and not r["null_keys"] and not r["repeated_keys"] and r["rows"] == r["max_key"] - r["min_key"] + 1
        doubtful.append((key < r["min_key"]) | (key > r["max_key"]) if whole else key.isNotNull())
    return fact.where(reduce(lambda a, b: a | b, doubtful))


def validate_star(star: Star, staging: DataFrame, before: Star | None = None, notes: dict | None = None) -> dict:
    """Check keys, references and required columns; return row counts and over-long values.

    Key profile of all seven tables and column rules (staging included) run side by side, then orphan
    references. Raises ``StarCheckError`` on a repeated or null key, an orphan reference or a null
    required value; over-long text is reported, not fatal, since values are kept as received.

    For an append, ``star`` holds only the new rows, ``before`` the star they join and ``notes`` what its
    own check returned. New keys have to lie above the old ones, so the old rows needn't be read again.
    """
    staging_rules = column_rules(staging, "staging", list(STAGING_TEXT_LIMITS), limits=STAGING_TEXT_LIMITS)
    checks = {"profile": key_profile(star), "rules": reduce(DataFrame.unionByName, [staging_rules, *star_column_rules(star)])}
    with ThreadPoolExecutor(max_workers=len(checks)) as pool:
        results = {k: pool.submit(lambda df: [r.asDict() for r in df.collect()], df) for k, df in checks.items()}
        profile, rules = (results[k].result() for k in ("profile", "rules"))
    members, fact = {d.table: star.dimension(d.table) for d in DIMENSIONS}, star.fact
    if before:
        members = {t: new.unionByName(before.dimension(t)) for t, new in members.items()}
    else:
        fact = possible_orphans(fact, profile)
    orphans = foreign_key_check(Star(fact=fact, **members)).groupBy("key_column")
    orphans = orphans.agg(F.count(F.lit(1)).alias("violations"), F.min("admission_id").alias("first_admission_id"))
    fk = [r.asDict() for r in orphans.collect()]
    counts, maxima = (dict((notes or {}).get(k, {})) for k in ("row_counts", "max_keys"))
    broken_keys = [
        r for r in profile if r["null_keys"] or r["repeated_keys"] or (r["rows"] and r["min_key"] <= (maxima.get(r["table_name"]) or 0))
    ]
    missing = [r for r in rules if r["null_violations"]]
    if broken_keys or fk or missing:
        raise StarCheckError(f"star checks failed: keys={broken_keys} references={fk} required={missing}")
    for r in profile:
        counts[r["table_name"]] = counts.get(r["table_name"], 0) + r["rows"]
        maxima[r["table_name"]] = r["max_key"] or maxima.get(r["table_name"])
    over_long = [*(notes or {}).get("over_long_text", []), *(r for r in rules if r["length_violations"])]
    return {"row_counts": counts, "max_keys": maxima, "over_long_text": over_long}


def build_star(spark: SparkSession, staging: DataFrame, root: str) -> publish.Release:
    """Full refresh: publish staging, six dimensions and the fact under ``root`` as one release."""
    release = publish.new_release_id()
    tables: dict[str, list[str]] = {}
    staged_path = publish.write_segment(staging.select("source_row_id", *STAGING_COLUMNS), root, release, "staging")
    tables["staging"] = [staged_path]
    staged = spark.read.parquet(staged_path)
    written = publish.write_segments(build_dimensions(staged), root, release)
    tables.update({table: [path] for table, path in written.items()})
    dims = {table: spark.read.parquet(path) for table, path in written.items()}
    tables["fact_admissions"] = [publish.write_segment(build_fact(staged, dims), root, release, "fact_admissions")]
    candidate = publish.Release(root, release, tables)
    candidate.notes = validate_star(star_from_release(spark, candidate), staged)
    return publish.commit(spark, root, candidate)


def add_members(
    spark: SparkSession, base: publish.Release, release: str, lines: DataFrame
) -> tuple[dict[str, str], dict[str, DataFrame]]:
    """Write the members that ``lines`` need beyond those of ``base``, numbered after them.

    Returns the new folder of each dimension, and each dimension with old and new members.
    """
    fresh = build_dimensions(lines, star_from_release(spark, base), base.notes["max_keys"])
    written = publish.write_segments(fresh, base.root, release)
    return written, {table: spark.read.parquet(*base.tables[table], path) for table, path in written.items()}


def lines_not_in(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """The lines of ``batch`` whose number isn't in ``stored``.

    The numbers alone are compared first. Mostly none is stored already, and then no line has to move.
    """
    taken = computed(batch.select("source_row_id").join(stored.select("source_row_id"), "source_row_id", "left_semi"))
    return batch.join(taken, "source_row_id", "left_anti")


def append_batch(spark: SparkSession, root: str, batch: DataFrame) -> publish.Release:
    """Append staging lines to the star published under ``root`` without renumbering anything.

    Lines already in the published staging table are skipped, so a rerun after a stop or after
    success adds nothing twice. New natural-key values are found by an anti-join against the stored
    members of each dimension and numbered after its largest key; known values reuse their key; admissions are numbered after the largest admission_id.
    Everything is written as new segments, checked and published together.
    """
    base = publish.current(spark, root)
    if base is None:
        return build_star(spark, batch, root)
    star = star_from_release(spark, base)
    staged_before = publish.read_published(spark, root, "staging", base)
    lines = lines_not_in(batch.select("source_row_id", *STAGING_COLUMNS), staged_before)
    if lines.isEmpty():
        return base
    release = publish.new_release_id()
    new_path = publish.write_segment(lines, root, release, "staging")
    new_lines = spark.read.parquet(new_path)
    written, dims = add_members(spark, base, release, new_lines)
    fact = build_fact(new_lines, dims, offset=base.notes["max_keys"].get("fact_admissions") or 0)
    written["fact_admissions"] = publish.write_segment(fact, root, release, "fact_admissions")
    added = Star(**{table: spark.read.parquet(path) for table, path in written.items()})
    notes = validate_star(added, new_lines, star, base.notes)
    tables = {table: [path] for table, path in {"staging": new_path, **written}.items()}
    return publish.commit(spark, root, publish.Release(root, release, tables, notes), adds=True)


def clean_staging(records: DataFrame) -> DataFrame:
    """Standardised lines, with lines whose fifteen standardised values agree kept once (first line)."""
    cleaned = standardise(typed_staging(records))
    grouped = cleaned.groupBy(*STAGING_COLUMNS).agg(F.min("source_row_id").alias("source_row_id"))
    return grouped.select("source_row_id", *STAGING_COLUMNS)


def load_staging(spark: SparkSession, path: str, root: str, **csv_options: str) -> publish.Release:
    """Load delimited admission files into a published typed staging table under ``root``.

    Files carry the extract's columns with a header; every value is parsed against the declared
    schema while the table is written, so one malformed value fails the load and nothing is
    published.
    """
    raw = read_delimited(spark, path, RECORDS_SCHEMA, **csv_options)
    release = publish.new_release_id()
    written = publish.write_segment(typed_staging(raw), root, release, "staging")
    return publish.commit(spark, root, publish.Release(root, release, {"staging": [written]}))


def load_plain_files(spark: SparkSession, path: str, root: str, **csv_options: str) -> publish.Release:
    """Load files of the fifteen staging columns, which carry no line numbers, under ``root``.

    Columns are matched by name. ``line_number`` counts the lines from 1 in the order of the files' names.
    """
    lines = read_plain(spark, path, T.StructType(list(STAGING_FIELDS)), **csv_options)
    placed = lines.withColumn("_place", F.monotonically_increasing_id())
    numbered = number_rows(computed(placed), ["_file", "_block", "_place"], "line_number").select("line_number", *STAGING_COLUMNS)
    release = publish.new_release_id()
    written = publish.write_segment(numbered, root, release, "staging")
    return publish.commit(spark, root, publish.Release(root, release, {"staging": [written]}))


# Jobs over an extract stored in a folder.


def _decoded_current(spark: SparkSession, root: str) -> DataFrame:
    release = publish.current(spark, root)
    return decode(star_from_release(spark, release))


def star_build_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh of the star from the extract in ``source_dir``; returns the decoded fact."""
    root = location_for(spark, "star", source_dir)
    build_star(spark, typed_staging(read_records(spark, source_dir)), root)
    return _decoded_current(spark, root)


def clean_star_build_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Star built from standardised, deduplicated lines; returns the decoded fact."""
    root = location_for(spark, "clean_star", source_dir)
    build_star(spark, clean_staging(read_records(spark, source_dir)), root)
    return _decoded_current(spark, root)


def default_cutoff(records: DataFrame) -> int:
    """A receipt time (microseconds since the epoch) splitting the extract roughly in half."""
    return records.agg(F.percentile_approx(F.unix_micros("ingested_at"), 0.5, 1000)).first()[0]


def received_before(cutoff_micros: int) -> Column:
    """Lines received strictly before the cutoff, given in microseconds since the epoch (UTC)."""
    return F.unix_micros("ingested_at") < F.lit(cutoff_micros)


def star_append_batch_job(spark: SparkSession, source_dir: str, cutoff_micros: int | None = None) -> DataFrame:
    """Build the star from lines received before the cutoff and append the rest; decoded fact."""
    records = read_records(spark, source_dir)
    when = cutoff_micros if cutoff_micros is not None else default_cutoff(records)
    root = f"{location_for(spark, 'star_append', source_dir)}/{publish.new_release_id()}"
    build_star(spark, typed_staging(records.where(received_before(when))), root)
    append_batch(spark, root, typed_staging(records.where(~received_before(when))))
    return _decoded_current(spark, root)


def _dimension_build(dim: Dimension):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        root = location_for(spark, dim.table, source_dir)
        release = publish.new_release_id()
        built = build_dimension(typed_staging(read_records(spark, source_dir)), dim)
        path = publish.write_segment(built, root, release, dim.table)
        publish.commit(spark, root, publish.Release(root, release, {dim.table: [path]}))
        return publish.read_published(spark, root, dim.table).orderBy(dim.key)

    job.__name__ = f"{dim.table}_build_job"
    job.__doc__ = f"Build and publish {dim.table} from the extract in a folder; returns the members."
    return job


dim_patients_build_job = _dimension_build(DIMENSIONS[0])
dim_doctors_build_job = _dimension_build(DIMENSIONS[1])
dim_hospitals_build_job = _dimension_build(DIMENSIONS[2])
dim_insurance_build_job = _dimension_build(DIMENSIONS[3])
dim_conditions_build_job = _dimension_build(DIMENSIONS[4])
dim_medications_build_job = _dimension_build(DIMENSIONS[5])


def fact_admissions_build_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the dimensions and publish the fact for the extract in ``source_dir``; returns the fact."""
    staging = typed_staging(read_records(spark, source_dir))
    dims = build_dimensions(staging)
    root = location_for(spark, "fact_admissions", source_dir)
    release = publish.new_release_id()
    path = publish.write_segment(build_fact(staging, dims), root, release, "fact_admissions")
    publish.commit(spark, root, publish.Release(root, release, {"fact_admissions": [path]}))
    return publish.read_published(spark, root, "fact_admissions")


def surrogate_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number every line of the extract 1..N in line order."""
    lines = read_records(spark, source_dir).select("source_row_id")
    return number_rows(lines, ["source_row_id"], "row_key").select("source_row_id", "row_key")


def staging_load_from_files(spark: SparkSession, path: str, root: str) -> DataFrame:
    """Load delimited files at ``path`` into typed staging under ``root`` and return the table."""
    load_staging(spark, path, root)
    return publish.read_published(spark, root, "staging")


_KEPT_SQL = " AND ".join(
    f"{c} IS NOT NULL"
    for c in ("name", "gender", "blood_type", "medical_condition", "doctor", "hospital", "insurance_provider", "medication")
)

SURROGATE_KEYS_SQL = "SELECT source_row_id, row_number() OVER (ORDER BY source_row_id) AS row_key FROM admission_records"

STAR_BUILD_SQL = f"""
SELECT source_row_id, row_number() OVER (ORDER BY source_row_id) AS admission_id, name AS patient_name, gender,
       blood_type, doctor AS doctor_name, hospital AS hospital_name, insurance_provider AS provider_name,
       medical_condition AS condition_name, medication AS medication_name, age AS patient_age,
       date_of_admission AS admission_date, discharge_date, admission_type, room_number, billing_amount,
       test_results, CAST(discharge_date - date_of_admission AS INTEGER) AS length_of_stay
FROM admission_records WHERE {_KEPT_SQL}
"""


def _dimension_sql(dim: Dimension) -> str:
    cols = ", ".join(f"{s} AS {c}" for s, c in zip(dim.sources, dim.columns))
    order = ", ".join(f"{c} NULLS LAST" for c in dim.columns)
    return (
        f"SELECT row_number() OVER (ORDER BY {order}) AS {dim.key}, {', '.join(dim.columns)} "
        f"FROM (SELECT DISTINCT {cols} FROM admission_records WHERE {dim.sources[0]} IS NOT NULL)"
    )


DIM_PATIENTS_BUILD_SQL = _dimension_sql(DIMENSIONS[0])
DIM_DOCTORS_BUILD_SQL = _dimension_sql(DIMENSIONS[1])
DIM_HOSPITALS_BUILD_SQL = _dimension_sql(DIMENSIONS[2])
DIM_INSURANCE_BUILD_SQL = _dimension_sql(DIMENSIONS[3])
DIM_CONDITIONS_BUILD_SQL = _dimension_sql(DIMENSIONS[4])
DIM_MEDICATIONS_BUILD_SQL = _dimension_sql(DIMENSIONS[5])

FACT_ADMISSIONS_BUILD_SQL = f"""
WITH p AS ({DIM_PATIENTS_BUILD_SQL}), d AS ({DIM_DOCTORS_BUILD_SQL}), h AS ({DIM_HOSPITALS_BUILD_SQL}),
     i AS ({DIM_INSURANCE_BUILD_SQL}), c AS ({DIM_CONDITIONS_BUILD_SQL}), m AS ({DIM_MEDICATIONS_BUILD_SQL})
SELECT r.source_row_id, row_number() OVER (ORDER BY r.source_row_id) AS admission_id, p.patient_id,
       d.doctor_id, h.hospital_id, i.insurance_id, c.condition_id, m.medication_id, r.age AS patient_age,
       r.date_of_admission AS admission_date, r.discharge_date, r.admission_type, r.room_number,
       r.billing_amount, r.test_results, CAST(r.discharge_date - r.date_of_admission AS INTEGER) AS length_of_stay
FROM admission_records r
JOIN p ON r.name = p.name AND r.gender = p.gender AND r.blood_type = p.blood_type
JOIN d ON r.doctor = d.doctor_name JOIN h ON r.hospital = h.hospital_name
JOIN i ON r.insurance_provider = i.provider_name JOIN c ON r.medical_condition = c.condition_name
JOIN m ON r.medication = m.medication_name
"""
