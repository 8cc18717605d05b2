"""Reading the stored Parquet tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """A pattern that matches a stored table alone, be it one file or a folder of files, which a file stream can read."""
    return f"{folder.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table, ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def spread(frame: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A table stored as a few large row groups is read by a few tasks, and the
    JSON parse after it would run on those alone.  Inputs that already split
    into enough partitions (many files or row groups) are left untouched, so a
    large table is never shuffled here.
    """
    cores = frame.sparkSession.sparkContext.defaultParallelism
    if frame.rdd.getNumPartitions() < cores:
        return frame.repartition(cores)
    return frame


def meter_records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw topic records: topic, kafka_partition, kafka_offset, broker_time, record_key, value."""
    return spread(read_table(spark, folder, "meter_records"))


def meter_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings waiting to be published."""
    return spread(read_table(spark, folder, "meter_samples"))


def feed_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archived feed lines: run_id, batch_id, value."""
    return spread(read_table(spark, folder, "feed_archive"))


def city_zones(spark: SparkSession, folder: str) -> DataFrame:
    """The fixed reference of cities, their topics and bounding boxes."""
    return read_table(spark, folder, "city_zones")
