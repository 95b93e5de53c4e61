"""Session settings the loads rely on, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this library assumes: UTC wall clock, ANSI arithmetic (overflowing decimals
# fail instead of turning NULL) and adaptive execution, which sizes shuffle partitions at run time,
# turns sort-merge joins into broadcast joins when a side proves small, and splits skewed partitions.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **extra: str) -> SparkSession:
    """Create (or reuse) a session with the settings above; meant for local runs and tests."""
    builder = SparkSession.builder.master(master).appName("gridvault")
    for key, value in {**SESSION_SETTINGS, "spark.sql.shuffle.partitions": str(shuffle_partitions),
                       "spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false", **extra}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (``spark.checkpoint.dir``).

    A local session without the setting gets a private folder under the system's temporary
    directory; a cluster session without it is an error, because machine-local folders are not
    shared between executors.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
        base = tempfile.mkdtemp(prefix="gridvault-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base


def work_dir(spark: SparkSession, name: str | None = None) -> str:
    """A fresh folder under the shared checkpoint folder for one run's state and staged tables."""
    return os.path.join(checkpoint_root(spark), "gridvault", name or "run", uuid.uuid4().hex)
