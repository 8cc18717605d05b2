"""Topic records as one input: the union of the subscribed topics.

On a cluster the records come from Kafka (``read_kafka``); offline they come
from stored records with the same columns (``read_record_files``).  Both
yield the columns of ``RECORD_SCHEMA``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.schema import DEFAULT_TOPICS, RECORD_SCHEMA


def subscribed_records(records: DataFrame, topics: Sequence[str] = DEFAULT_TOPICS) -> DataFrame:
    """Records of the listed topics (exact names), every copy kept.

    The filter is a plain ``IN`` on ``topic``, so it reaches the Parquet scan as
    a pushed filter and, for a topic-partitioned layout, prunes partitions.
    """
    return records.where(F.col("topic").isin(list(topics)))


def read_kafka(spark: SparkSession, servers: str, topics: Sequence[str] = DEFAULT_TOPICS,
               starting: str = "earliest", fail_on_data_loss: bool = False,
               max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to the topics as one stream, from ``starting``, tolerating lost offsets.

    Needs the Spark Kafka connector on the class path.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting)
        .option("failOnDataLoss", str(fail_on_data_loss).lower())
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    raw = reader.load()
    return raw.select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("broker_time"),
        F.col("key").alias("record_key"),
        "value",
    )


def read_record_files(spark: SparkSession, path: str, topics: Sequence[str] = DEFAULT_TOPICS,
                      streaming: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored topic records (Parquet) as a batch or a file stream.

    A file stream reads a folder or a pattern of paths.  Files are taken in
    modification-time order, oldest first, which stands in for the earliest
    offset of a topic.
    """
    if streaming:
        reader = spark.readStream.schema(RECORD_SCHEMA).option("latestFirst", "false")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        frame = reader.parquet(path)
    else:
        frame = spark.read.schema(RECORD_SCHEMA).parquet(path)
    return subscribed_records(frame, topics)
