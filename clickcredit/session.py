"""Spark session settings the jobs rely on."""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

# All event times in the shop's data are UTC; day, hour and minute buckets are
# UTC buckets.  Jobs pin the session zone so results do not depend on the host.
UTC = "UTC"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": UTC,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    # Remove checkpoint files (as-of lookups, watermark replay) once unused.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "clickcredit", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or return) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def pin_utc(spark: SparkSession) -> None:
    """Make date and time bucketing use UTC in this session."""
    spark.conf.set("spark.sql.session.timeZone", UTC)


@contextlib.contextmanager
def bounded_times(spark: SparkSession) -> Iterator[None]:
    """Write Parquet timestamps in a form that has bounds, so that readers of a time range skip the rest.

    Spark's default form (INT96) has none, and every reader scans the whole table.
    The session's own setting is restored afterwards.
    """
    key = "spark.sql.parquet.outputTimestampType"
    before = spark.conf.get(key)
    spark.conf.set(key, "TIMESTAMP_MICROS")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared scratch folder, as named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables, sinks and streaming checkpoints below it
    when the caller does not pass explicit paths.  Without it, the session's
    table warehouse is used; a machine-local temporary folder would not
    survive the loss of an executor, so it is never chosen here.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        # The table warehouse is the other location a cluster shares by design.
        path = spark.conf.get("spark.sql.warehouse.dir")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> None:
    """Use ``fallback`` as the checkpoint folder only when the session names none."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(fallback)


def ensure_checkpointing(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: keep the session's checkpoint folder,
    or, when none is set, use one below the table warehouse (shared storage on a
    cluster, never a machine-local temporary folder)."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/_checkpoints")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/clickcredit/{job}/run-{uuid.uuid4().hex}"
