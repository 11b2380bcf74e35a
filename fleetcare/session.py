"""Session helpers: a local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "fleetcare") -> SparkSession:
    """A local session with the settings the jobs are tuned for (AQE on, UTC, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


#: Settings the jobs are written for on a large cluster (tens of TB of readings). AQE sizes the
#: shuffle partitions at run time from ``advisoryPartitionSizeInBytes``; the initial count only
#: needs to be large enough for the biggest shuffle; skewed joins are split by AQE, and the
#: per-component windows split hot components by time bucket themselves.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
}


def apply_cluster_settings(spark: SparkSession, overrides: dict[str, str] | None = None) -> SparkSession:
    """Set :data:`CLUSTER_SETTINGS` (plus ``overrides``) on a running session."""
    for k, v in {**CLUSTER_SETTINGS, **(overrides or {})}.items():
        spark.conf.set(k, v)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint directory (see :func:`work_dir`); ``checkpoint()`` writes there."""
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if base and not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetcare-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A folder under the cluster's shared checkpoint directory for tables, models and stream state.

    The directory comes from the session (``spark.checkpoint.dir`` / ``SparkContext.getCheckpointDir``).
    Only a local session without one gets a fresh temporary directory; a cluster session
    without a shared directory is an error, since machine-local folders are not shared.
    """
    return os.path.join(shared_dir(spark), "fleetcare", name)
