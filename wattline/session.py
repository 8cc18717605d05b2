"""Session settings and shared storage locations.

Every job in this package reads and writes UTC instants, so the session time
zone is pinned to UTC before any timestamp is parsed or formatted.  Jobs that
persist something (checkpoints, archives, quarantine tables) place it under a
shared folder taken from the session: ``spark.wattline.warehouse`` when set,
otherwise a ``wattline`` folder under ``spark.checkpoint.dir``.  Only when the
session names no checkpoint folder at all (a local run or a test) is a fresh
private folder created and registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.wattline.warehouse"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "wattline",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE on, UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; all event and broker times are UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str):
    """A setting for the jobs that run inside the block."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, creating a private one if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} (or {WAREHOUSE_CONF}) to a folder shared by the cluster")
    private = tempfile.mkdtemp(prefix="wattline-checkpoint-")
    sc.setCheckpointDir(private)
    spark.conf.set(CHECKPOINT_CONF, private)
    return (sc.getCheckpointDir() or private).rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for the tables the jobs write (shared storage on a cluster)."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark) + "/wattline"


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of the job ``name``."""
    return f"{warehouse_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"
