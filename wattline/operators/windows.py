"""Event-time window averages, spikes and the formatted feed.

``window_averages`` is the heart of the monitor: per tumbling window and exact
city string, the reading count and the means of consumption, latitude and
longitude.  It is one hash aggregate with a partial (map-side) step, so a hot
city or meter is combined inside each task before the shuffle on
``(window, city)``.  The same function serves batch and streaming input; a
streaming caller adds a watermark first (``with_watermark``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.feed_text import format_feed_line
from wattline.schema import SPIKE_THRESHOLD, WATERMARK, WINDOW, WINDOW_COLUMNS
from wattline.functions.exact import exact_mean


def with_watermark(readings: DataFrame, lateness: str = WATERMARK, column: str = "event_time") -> DataFrame:
    """One watermark for all cities: the greatest event time seen, less ``lateness``."""
    return readings.withWatermark(column, lateness)


def window_averages(readings: DataFrame, duration: str = WINDOW, keys: tuple[str, ...] = ("city",),
                    time_column: str = "event_time", value: str = "consumption_kwh") -> DataFrame:
    """Mean consumption and centroid per epoch-aligned tumbling window and key.

    Rows with a NULL event time belong to no window.  NULL keys form their own
    group; each mean skips its own NULLs and is NULL when nothing is left.
    """
    grouped = readings.where(F.col(time_column).isNotNull()).groupBy(
        F.window(time_column, duration).alias("window"), *keys)
    out = grouped.agg(
        F.count(F.lit(1)).alias("n_readings"),
        exact_mean(F.col(value)).alias("avg_consumption"),
        exact_mean(F.col("lat")).alias("avg_lat"),
        exact_mean(F.col("lon")).alias("avg_lon"),
    )
    return out.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *keys, "n_readings", "avg_consumption", "avg_lat", "avg_lon",
    )


def spikes(windows: DataFrame, threshold: float = SPIKE_THRESHOLD) -> DataFrame:
    """Windows whose mean is strictly above ``threshold``; a NULL mean is no spike."""
    return windows.where(F.col("avg_consumption") > F.lit(threshold))


def with_feed_line(windows: DataFrame) -> DataFrame:
    """Adds ``value``, the feed line of each window (NULL when any part is NULL)."""
    return windows.withColumn("value", format_feed_line(
        F.col("window_start"), F.col("city"), F.col("avg_consumption"), F.col("avg_lat"), F.col("avg_lon")))


def feed_lines(windows: DataFrame, threshold: float = SPIKE_THRESHOLD) -> DataFrame:
    """The spike windows formatted as feed lines."""
    return with_feed_line(spikes(windows, threshold)).select("window_start", "city", "value")


def window_frame(windows: DataFrame) -> DataFrame:
    return windows.select(*WINDOW_COLUMNS)
