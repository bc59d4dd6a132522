"""Spark session settings and shared storage locations.

Jobs that cut lineage or publish tables need a folder every executor can reach. On a cluster that
is the folder named by ``spark.checkpoint.dir``; it is only ever invented here when Spark runs in
local mode and the setting is absent.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Session settings the jobs are written for: adaptive execution re-plans joins and coalesces
# shuffle partitions from runtime sizes, splits skewed join partitions, and all dates are UTC.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "carestar", **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings plus any overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set from ``spark.checkpoint.dir`` if needed.

    Only a local-mode session without any setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="carestar-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables the jobs write when the caller names no location.

    ``carestar.work.dir`` wins; otherwise a ``carestar`` folder beside the checkpoints.
    """
    configured = spark.conf.get("carestar.work.dir", None)
    if configured:
        return configured.rstrip("/")
    base = checkpoint_dir(spark)
    # The checkpoint folder of a context ends in a per-application id; use its parent.
    parent = base.rstrip("/").rsplit("/", 1)[0] if "/" in base.rstrip("/") else base
    return f"{parent}/carestar"


def location_for(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for ``job``'s output over the input at ``source``."""
    place = source if "://" in source else os.path.abspath(source)
    digest = hashlib.sha1(place.encode()).hexdigest()[:12]
    return f"{work_root(spark)}/{job}/{digest}"
