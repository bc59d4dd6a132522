"""Shared fixtures: one local Spark session, the test-data folder and a scratch folder per run."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from carestar.session import build_session

STAR_TABLES = (
    "admission_records fact_admissions dim_patients dim_doctors dim_hospitals dim_insurance dim_conditions "
    "dim_medications"
).split()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; taken from TEST_DATA_DIR, no default."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="carestar-tests-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session(
        "local[4]",
        app_name="carestar-tests",
        **{
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "carestar.work.dir": f"{scratch}/work",
            "spark.driver.memory": "4g",
        },
    )
    yield session
    session.stop()


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the admission tables of ``folder`` as views."""
    con = duckdb.connect()
    for t in STAR_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con
