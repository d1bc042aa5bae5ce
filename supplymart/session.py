"""Spark session settings for the jobs and the shared folders they write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC business time, ANSI casts that fail loudly,
# adaptive execution to size shuffles and split skewed partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Settings that only take effect when the session is created.  Call-site capture
# for DataFrame error messages costs a JVM round trip per column function, which
# dominates the planning of wide plans; it is switched off.
LAUNCH_CONF = {"spark.ui.showConsoleProgress": "false", "spark.python.sql.dataFrameDebugging.enabled": "false"}


def build_session(master: str | None = None, app_name: str = "supplymart", **conf: str) -> SparkSession:
    """Create or get a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**LAUNCH_CONF, **RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; the jobs need a shared folder for their state")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared checkpoint folder, unique to this run."""
    return f"{checkpoint_root(spark)}/supplymart-{label}-{uuid.uuid4().hex[:12]}"
