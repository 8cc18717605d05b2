"""Jobs over the archived spike feed: parsing, quarantine, compaction and the
dashboard's views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators import feed as FD
from wattline.operators import windows as W
from wattline.operators import retention as RT
from wattline.operators.audit import disagreements
from wattline.plans.readings import window_spikes
from wattline.schema import ALERT_THRESHOLD, SPIKE_THRESHOLD
from wattline.session import fresh_location, use_utc
from wattline.sinks.tables import read_current, replace_table
from wattline.sources import tables


def _archive(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return tables.feed_archive(spark, folder)


def _feed(spark: SparkSession, folder: str, threshold: float = SPIKE_THRESHOLD) -> DataFrame:
    return FD.read_feed(_archive(spark, folder), threshold)


def feed_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Archived lines split back into typed fields, as the dashboard reads them."""
    return FD.parse_feed(_archive(spark, folder)).drop("value")


def read_feed(spark: SparkSession, folder: str, threshold: float = SPIKE_THRESHOLD) -> DataFrame:
    """The dashboard's message stream: parsed values strictly above the threshold."""
    return _feed(spark, folder, threshold)


def feed_quarantine(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Lines that cannot be read as five well-formed fields, written to their own table."""
    rows = FD.feed_quarantine(_archive(spark, folder))
    root = target or fresh_location(spark, "feed_quarantine")
    replace_table(rows, root)
    return read_current(spark, root)


def latest_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """The latest archived revision of each window and city."""
    return FD.latest_revisions(_feed(spark, folder))


def archive_compaction(spark: SparkSession, folder: str, target: str | None = None,
                       quarantine: str | None = None) -> DataFrame:
    """Rewrite the archive as a typed table of each window's latest revision.

    Rejected lines go to the feed quarantine; the compacted table replaces its
    previous version atomically.
    """
    archive = _archive(spark, folder)
    replace_table(FD.feed_quarantine(archive), quarantine or fresh_location(spark, "feed_quarantine"))
    root = target or fresh_location(spark, "archive_compaction")
    usable = FD.parse_feed(archive).where(FD.feed_problem().isNull())
    compacted = FD.latest_revisions(FD.read_feed_rows(usable, SPIKE_THRESHOLD))
    replace_table(compacted, root)
    return read_current(spark, root)


def window_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """How often each archived window was revised and how far its value moved."""
    return FD.revision_history(_feed(spark, folder))


def city_series(spark: SparkSession, folder: str) -> DataFrame:
    """Per dashboard city, its feed values with their position in arrival order."""
    return FD.city_series(_feed(spark, folder), tables.city_zones(spark, folder))


def city_average(spark: SparkSession, folder: str) -> DataFrame:
    """Average of all feed values of each dashboard city, with its label."""
    return FD.city_average(_feed(spark, folder), tables.city_zones(spark, folder))


def city_running_average(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative mean of each dashboard city after each received value."""
    return FD.city_running_average(_feed(spark, folder), tables.city_zones(spark, folder))


def city_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Chart table: one row per window start, one column per dashboard city."""
    return FD.city_chart(_feed(spark, folder), tables.city_zones(spark, folder))


def map_points(spark: SparkSession, folder: str) -> DataFrame:
    """One map point per received feed value."""
    return FD.map_points(_feed(spark, folder))


def consumption_alerts(spark: SparkSession, folder: str, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Feed values above the alert threshold, with the alert text."""
    return FD.consumption_alerts(_feed(spark, folder), threshold)


def alert_digest(spark: SparkSession, folder: str, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Hourly count and peak of alerts per city."""
    return FD.alert_digest(FD.consumption_alerts(_feed(spark, folder), threshold))


def dashboard_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per dashboard city, as the dashboard shows it."""
    return FD.dashboard_snapshot(_feed(spark, folder), tables.city_zones(spark, folder))


def feed_batch_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per archived micro-batch: lines, windows revised and how far back they reach."""
    return FD.feed_batch_lag(_archive(spark, folder))


def archive_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Spike windows that the archive lacks, should not hold, or holds with another mean than the records give."""
    expected = W.with_feed_line(window_spikes(spark, folder)).where("value IS NOT NULL").select(
        "window_start", "city", F.col("avg_consumption").alias("value"))
    archived = latest_revisions(spark, folder).select("window_start", "city", F.col("consumption").alias("value"))
    return disagreements(expected, archived, ["window_start", "city"])


def archive_retention(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The archive's windows, older ones rolled up by hour and by day; the stored table is replaced in one step."""
    root = target or fresh_location(spark, "archive_retention")
    replace_table(RT.roll_up(RT.single_windows(latest_revisions(spark, folder))), root)
    return read_current(spark, root)
