"""Jobs over the subscribed topic records: decoding, parsing and window averages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wattline.operators import readings as R
from wattline.operators import windows as W
from wattline.schema import DEFAULT_TOPICS, SPIKE_THRESHOLD
from wattline.session import use_utc
from wattline.sources import tables
from wattline.sources.topics import subscribed_records as _subscribed


def subscribed(spark: SparkSession, folder: str, topics: Sequence[str] = DEFAULT_TOPICS) -> DataFrame:
    use_utc(spark)
    return _subscribed(tables.meter_records(spark, folder), topics)


def readings(spark: SparkSession, folder: str, topics: Sequence[str] = DEFAULT_TOPICS,
             keep: tuple[str, ...] = ()) -> DataFrame:
    """Parsed readings of the subscribed topics, one per record."""
    return R.parse_payloads(subscribed(spark, folder, topics), keep=keep)


def subscribed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the subscribed topics, all columns unchanged, copies kept."""
    return subscribed(spark, folder)


def decode_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Each subscribed record's value as text, with the record's position."""
    return R.decode_payloads(subscribed(spark, folder))


def parse_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, flat readings with a corrupt flag, one per subscribed record."""
    return readings(spark, folder).select(*R.READING_COLUMNS)


def window_averages_1m(spark: SparkSession, folder: str) -> DataFrame:
    """Mean consumption and centroid per city and 1-minute event-time window."""
    return W.window_averages(readings(spark, folder), "1 minute")


def window_averages_1h(spark: SparkSession, folder: str) -> DataFrame:
    """The same averages over 1-hour windows."""
    return W.window_averages(readings(spark, folder), "1 hour")


def window_spikes(spark: SparkSession, folder: str, threshold: float = SPIKE_THRESHOLD) -> DataFrame:
    """1-minute windows whose mean consumption is strictly above the threshold."""
    return W.spikes(window_averages_1m(spark, folder), threshold)


def feed_lines(spark: SparkSession, folder: str, threshold: float = SPIKE_THRESHOLD) -> DataFrame:
    """Spike windows as the feed's text lines."""
    return W.feed_lines(window_averages_1m(spark, folder), threshold)
