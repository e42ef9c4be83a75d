"""Spark session settings the analyses are designed for, and shared folders."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings that matter for the plans in this library:
# * AQE re-plans joins from runtime sizes, coalesces small shuffle
#   partitions and splits skewed join partitions (one customer can hold a
#   large share of all order lines);
# * dates carry no time of day, so the session time zone is pinned to UTC;
# * the Spark web UI stays off.
RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "starlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir``: it must be readable and
    writable by every executor, which a machine-local temporary folder is not.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return os.path.join(root, *parts) if parts else root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the session's ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = shared_dir(spark)
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir()
