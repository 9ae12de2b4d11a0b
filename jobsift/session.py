"""Spark session defaults and the shared work folder for written snapshots."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on.  Timestamps are compared and rendered in UTC;
# AQE coalesces the many small shuffle partitions of the report queries and
# splits skewed join partitions (one company or one failing URL can hold a
# tenth of a table).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "jobsift",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Set the runtime SQL settings the operators assume on an existing session."""
    for key, value in DEFAULT_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def _conf_checkpoint_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    found = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if found:
        return found
    return sc.getConf().get("spark.checkpoint.dir", None) or None


def work_dir(spark: SparkSession) -> str:
    """Shared folder for snapshots and stream checkpoints.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting (a test or a laptop run) gets a fresh private folder.
    """
    found = _conf_checkpoint_dir(spark)
    if found:
        return found.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) visible to every executor")
    path = tempfile.mkdtemp(prefix="jobsift-")
    spark.sparkContext.setCheckpointDir(path)
    return _conf_checkpoint_dir(spark).rstrip("/")


def new_location(spark: SparkSession, table: str) -> str:
    """A path that has never been written, for the next snapshot of ``table``."""
    return f"{work_dir(spark)}/jobsift/{table}/{uuid.uuid4().hex}"
