"""Session settings shared by jobs, tests and the benchmark."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: instants are compared in UTC, AQE re-plans
# shuffles at runtime (partition coalescing, skew splitting, broadcast of
# small sides whose size is measured at runtime).
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

BATCH_BYTES = 8 << 20


def use_utc(spark: SparkSession) -> SparkSession:
    """Compare and render instants in UTC: day, hour and minute buckets and ISO text depend on it."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")  # the last of a repeated JSON key counts
    return spark


def bound_batches(spark: SparkSession) -> None:
    """Hand rows to Python tasks in batches of about ``BATCH_BYTES``, unless the session has a limit of its own.

    Spark and the task each hold a whole batch outside the heap, in buffers that double while they are filled.
    """
    if spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the library depends on to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def local_session(app: str = "eventide", cores: int | str = "*", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A local session for tests and single-machine runs (UI off, no ports beyond Spark's own)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", os.environ.get("EVENTIDE_DRIVER_MEMORY", "8g"))
    )
    for key, value in {**REQUIRED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the cluster in ``spark.checkpoint.dir``, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return value or None


def ensure_checkpoint_root(spark: SparkSession, fallback: str) -> str:
    """Return the configured checkpoint folder, setting ``fallback`` only when none is set."""
    root = checkpoint_root(spark)
    if root is None:
        spark.conf.set("spark.checkpoint.dir", fallback)
        spark.sparkContext.setCheckpointDir(fallback)
        root = fallback
    return root


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A new path for what one run writes, on the storage that the cluster shares; local sessions may use a temporary folder."""
    root = checkpoint_root(spark)
    if root is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"{job}: set spark.checkpoint.dir to a folder that all executors share")
        root = ensure_checkpoint_root(spark, tempfile.mkdtemp(prefix="checkpoints-"))
    return f"{root.rstrip('/')}/{job}-{uuid.uuid4().hex}"
