"""Publishing meter samples to their topics, and monitoring what was published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators import publish as PB
from wattline.operators.readings import parse_payloads
from wattline.operators.windows import window_averages
from wattline.schema import DEFAULT_TOPICS
from wattline.session import fresh_location, use_utc
from wattline.sinks.tables import read_current, replace_table
from wattline.sources import tables


def _routed(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return PB.route_samples(tables.meter_samples(spark, folder))


def publish_readings(spark: SparkSession, folder: str, target: str | None = None,
                     quarantine_target: str | None = None) -> DataFrame:
    """Encode samples as JSON readings per city topic, written to a topic-partitioned folder.

    Unroutable samples go to a quarantine table with the reason.
    """
    routed = _routed(spark, folder)
    replace_table(PB.publish_quarantine(routed), quarantine_target or fresh_location(spark, "publish_quarantine"))
    root = target or fresh_location(spark, "published_records")
    replace_table(PB.encode_samples(routed), root, partition_by=["topic"])
    return read_current(spark, root).select("topic", "key", "value")


def publish_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Samples the publisher cannot route to a legal topic."""
    return PB.publish_quarantine(_routed(spark, folder))


def samples_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the samples, then average what the monitor's topics received per minute."""
    published = publish_readings(spark, folder)
    on_topics = published.where(F.col("topic").isin(list(DEFAULT_TOPICS))).withColumn(
        "value", F.col("value").cast("binary"))
    return window_averages(parse_payloads(on_topics))
