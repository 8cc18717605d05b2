"""Tables that are replaced atomically by writing a new version.

A write goes to a hidden staging folder first; once Spark has committed it
(all files in place and ``_SUCCESS`` written), the folder is renamed to the
next ``version=<n>``.  Readers take the greatest committed version, so they
see either the old table or the new one, never a half-written one.  Earlier
versions stay in place for readers that are still using them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from wattline.sinks import fs

VERSION_PREFIX = "version="


def _versions(spark: SparkSession, root: str) -> list[int]:
    out = []
    for name in fs.list_names(spark, root):
        if name.startswith(VERSION_PREFIX) and fs.exists(spark, f"{root}/{name}/_SUCCESS"):
            try:
                out.append(int(name[len(VERSION_PREFIX):]))
            except ValueError:
                continue
    return sorted(out)


def replace_table(frame: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``frame`` as the new current version of the table at ``root``; returns its folder."""
    spark = frame.sparkSession
    staging = f"{root}/_staging-{uuid.uuid4().hex}"
    writer = frame.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staging)
    while True:
        taken = [int(name[len(VERSION_PREFIX):]) for name in fs.list_names(spark, root)
                 if name.startswith(VERSION_PREFIX) and name[len(VERSION_PREFIX):].isdigit()]
        target = f"{root}/{VERSION_PREFIX}{max(taken, default=0) + 1}"
        if fs.rename(spark, staging, target):
            return target
        if not fs.exists(spark, target):  # not another writer, so trying again would not help
            raise OSError(f"cannot move {staging} to {target}")


def current_version(spark: SparkSession, root: str) -> str | None:
    known = _versions(spark, root)
    return f"{root}/{VERSION_PREFIX}{known[-1]}" if known else None


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The current version of a versioned table."""
    folder = current_version(spark, root)
    if folder is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(folder)
