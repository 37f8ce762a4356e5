"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "ledgerlens",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the operators assume.

    Adaptive execution is on so that shuffle partitions coalesce and skewed
    joins split at run time; the session time zone is pinned to UTC so that
    the naive event timestamps never shift.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir``; jobs that write tables without
    an explicit location put them below it.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not configured:
        jdir = spark.sparkContext.getCheckpointDir()
        configured = jdir or None
    if not configured:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_CONF} is not set; set it to a folder every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A location below the shared folder, e.g. ``work_path(spark, "reports", "daily_revenue")``."""
    return "/".join([shared_dir(spark), "ledgerlens", *parts])


def run_scoped_path(spark: SparkSession, *parts: str) -> str:
    """A fresh location below the shared folder, unique to this call."""
    return work_path(spark, *parts, uuid.uuid4().hex[:12])


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared folder and return it read back.

    Used for an intermediate that several branches of one job consume, so the
    input is scanned once and each branch reads only the columns it needs;
    lineage is cut at the table. Spark removes the files once the frame is no
    longer used, if ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()
