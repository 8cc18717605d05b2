"""Publishing typed meter samples as JSON readings on their city's topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.codec import encode_reading, topic_for, topic_problem
from wattline.schema import TOPIC_PREFIX


def route_samples(samples: DataFrame, prefix: str = TOPIC_PREFIX) -> DataFrame:
    """Samples with their topic and, when they cannot be published, the reason."""
    topic = topic_for(F.col("city"), prefix)
    return samples.withColumn("topic", topic).withColumn("reason", topic_problem(F.col("topic"), F.col("city")))


def encode_samples(routed: DataFrame) -> DataFrame:
    """Topic records (topic, key, value) of the routable samples; the key is NULL."""
    ok = routed.where(F.col("reason").isNull())
    return ok.select(
        "topic", F.lit(None).cast("binary").alias("key"),
        encode_reading(F.col("reading_time"), F.col("consumption_kwh"), F.col("meter_id"),
                       F.col("location"), F.col("city")).alias("value"),
    )


def publish_quarantine(routed: DataFrame) -> DataFrame:
    """Samples that cannot be routed to a legal topic, with the reason."""
    return routed.where(F.col("reason").isNotNull()).select("meter_id", "reading_time", "city", "topic", "reason")


def publish_to_folder(records: DataFrame, path: str) -> None:
    """Offline stand-in for the topics: one sub-folder per topic (``topic=<name>``)."""
    records.write.mode("errorifexists").partitionBy("topic").parquet(path)


def publish_to_kafka(records: DataFrame, servers: str) -> None:
    """Write the records to their topics (needs the Spark Kafka connector)."""
    (records.select("topic", "key", F.col("value").cast("binary").alias("value"))
     .write.format("kafka").option("kafka.bootstrap.servers", servers).save())
