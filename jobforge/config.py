"""Session settings the jobs rely on, and where they keep their working files."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Time zone of the curated store; calendar days are counted in it.
STORE_TIME_ZONE = "Asia/Shanghai"

_STORE_CONF = "jobforge.store.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the extractors need.

    JSON objects may repeat a key; like most JSON readers we keep the last
    value instead of failing the task.
    """
    spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, as the cluster names it.

    On a cluster ``spark.checkpoint.dir`` must point to shared storage.  Only a
    local session without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="jobforge-ckpt-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run's outputs (store versions, stream state).

    It lies under ``jobforge.store.dir`` when set, else under the checkpoint
    folder, so it is shared storage whenever the checkpoint folder is.
    """
    root = spark.conf.get(_STORE_CONF, None) or os.path.join(checkpoint_dir(spark), "jobforge")
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def store_dir(spark: SparkSession) -> str:
    """The folder of the jobs store: one lasting store under ``jobforge.store.dir``, else a new one for this run."""
    root = spark.conf.get(_STORE_CONF, None)
    return os.path.join(root, "jobs-store") if root else work_dir(spark, "jobs-store")


def session_time_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone")


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings used in tests and examples."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("jobforge")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.mapKeyDedupPolicy", "LAST_WIN")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)
