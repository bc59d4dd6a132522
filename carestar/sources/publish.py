"""Publishing groups of Parquet tables together.

Layout under ``root``::

    data/<release>/<table>/      Parquet written by one run
    finished/                    a small table with a row for each finished run, written last

A run writes its tables into a fresh ``data/<release>`` folder, checks them, and only then adds its row to
``finished``. Readers open what that table names, so they always see the tables of finished runs, all of one
run together. A run that stops part way leaves only a folder that no reader opens. A run either replaces
what is there or adds to it, as an append does, without rewriting anything.

One job at a time may write to a ``root``; any number may read.
"""

from __future__ import annotations

import json
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FINISHED_SCHEMA = "number long, release string, adds boolean, tables map<string, array<string>>, notes string"


@dataclass
class Release:
    """Tables of one published run: table name to the folders that hold its rows."""

    root: str
    release: str
    tables: dict[str, list[str]] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)
    number: int = 0

    def paths(self, table: str) -> list[str]:
        return self.tables[table]


def new_release_id() -> str:
    return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:12]}"


def data_path(root: str, release: str, table: str) -> str:
    return f"{root.rstrip('/')}/data/{release}/{table}"


def write_segment(df: DataFrame, root: str, release: str, table: str, **options: str) -> str:
    """Write ``df`` as a new segment of ``table`` in ``release``; never overwrites anything."""
    path = data_path(root, release, table)
    writer = df.write.mode("errorifexists")
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.parquet(path)
    return path


def write_segments(tables: dict[str, DataFrame], root: str, release: str) -> dict[str, str]:
    """Write several independent tables of one release at the same time, one Spark job each."""
    if not tables:
        return {}
    with ThreadPoolExecutor(max_workers=min(len(tables), 8)) as pool:
        futures = {name: pool.submit(write_segment, df, root, release, name) for name, df in tables.items()}
        return {name: f.result() for name, f in futures.items()}


def commit(spark: SparkSession, root: str, release: Release, adds: bool = False) -> Release:
    """Make ``release`` the current state of ``root``, or with ``adds`` a part of it. Returns the whole state."""
    base = current(spark, root)
    release.number = base.number + 1 if base else 1
    row = (release.number, release.release, adds, release.tables, json.dumps(release.notes, sort_keys=True, default=str))
    spark.createDataFrame([row], FINISHED_SCHEMA).coalesce(1).write.mode("append").json(f"{root.rstrip('/')}/finished")
    return _joined(base, release) if adds else release


def _joined(base: Release | None, added: Release) -> Release:
    """What readers see once ``added`` joins ``base``; the notes are the later ones."""
    tables = {t: list(paths) for t, paths in base.tables.items()} if base else {}
    for table, paths in added.tables.items():
        tables[table] = [*tables.get(table, []), *paths]
    return Release(added.root, added.release, tables, added.notes, added.number)


def finished_runs(spark: SparkSession, root: str) -> DataFrame:
    """One row for each finished run under ``root``; fails if there is none."""
    return spark.read.schema(FINISHED_SCHEMA).json(f"{root.rstrip('/')}/finished")


def current(spark: SparkSession, root: str) -> Release | None:
    """What the finished runs under ``root`` have published, or None when there is none."""
    try:
        finished = finished_runs(spark, root)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    last_whole = finished.where("NOT adds").agg(F.coalesce(F.max("number"), F.lit(0))).first()[0]
    state = None
    for row in finished.where(F.col("number") >= last_whole).orderBy("number").collect():
        release = Release(root, row["release"], row["tables"], json.loads(row["notes"]), row["number"])
        state = _joined(state, release) if row["adds"] else release
    return state


def read_published(spark: SparkSession, root: str, table: str, release: Release | None = None) -> DataFrame:
    """Read ``table`` as of ``release`` (default: the current one)."""
    rel = release or current(spark, root)
    if rel is None or table not in rel.tables:
        raise FileNotFoundError(f"no published table {table!r} under {root}")
    return spark.read.parquet(*rel.paths(table))


def has_batch(base: Release | None, batch: int) -> bool:
    """Whether a micro-batch is already published, as when it is replayed after a restart."""
    return base is not None and base.notes["batch"] >= batch


def publish_tables(
    spark: SparkSession, root: str, tables: dict[str, DataFrame], notes: dict | None = None, kept: dict[str, list[str]] | None = None
) -> Release:
    """Write ``tables`` and publish them together, in place of what is there; ``kept`` names folders that go on as they are."""
    release = new_release_id()
    paths = {name: [path] for name, path in write_segments(tables, root, release).items()}
    return commit(spark, root, Release(root, release, {**(kept or {}), **paths}, notes or {}))
