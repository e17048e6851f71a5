"""Session settings the jobs rely on, and the shared work folder.

All timestamps in the landed tables are UTC instants, and every date the jobs
derive from them (observed day, bar minute, article day) is a UTC date, so the
jobs pin ``spark.sql.session.timeZone`` to UTC.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def build_session(master: str | None = None, app_name: str = "marketlens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution stays on so shuffles are coalesced and skewed join
    partitions are split at run time; the web UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": UTC,
        "spark.sql.variant.allowDuplicateKeys": "true",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Make the session read and derive dates and minutes in UTC, and accept JSON objects that repeat a name."""
    spark.conf.set("spark.sql.session.timeZone", UTC)
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def shared_work_dir(spark: SparkSession) -> str:
    """Folder for checkpoints, stream state and intermediate tables.

    On a cluster this is the shared folder named by ``spark.checkpoint.dir``.
    Only when the session names none (a local run or a test) is a fresh local
    folder created and registered as the checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not configured:
        configured = tempfile.mkdtemp(prefix="marketlens-")
        spark.conf.set("spark.checkpoint.dir", configured)
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused sub-folder of the shared work folder."""
    return f"{shared_work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut a long lineage by checkpointing into the shared work folder.

    Used where several model steps read one derived table, so it is computed
    once and a lost executor recomputes from the checkpoint, not the sources.
    """
    shared_work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
