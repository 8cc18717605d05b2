"""Atypical consumption peaks, told live against each city's own last hour.

A window is judged once, when the watermark has closed it.  Closed windows are
archived batch by batch; the archive is the memory that the next windows are
compared with, so the stream keeps no more state than open windows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.feed_text import window_label
from wattline.operators.windows import window_averages, with_watermark
from wattline.operators.zones import ZONE_COLUMNS, with_zone
from wattline.schema import SPIKE_THRESHOLD
from wattline.sinks.archive import read_archive, write_batch
from wattline.sinks.push import capture_lines, push_lines

MEMORY_MINUTES, LEAST_WINDOWS, PEAK_RATIO = 60, 10, 1.5
DAY_MINUTES = 1440


def zone_windows(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Mean consumption per 1-minute window and canonical city of a stream of readings.

    Readings that count for no city still move the watermark: they are only left out of the finished windows.
    """
    zoned = with_zone(with_watermark(readings), zones).drop("city").withColumnRenamed("canonical", "city")
    return window_averages(zoned.drop(*[c for c in ZONE_COLUMNS if c != "canonical"])).where(
        F.col("city").isNotNull() & F.col("avg_consumption").isNotNull()).select("window_start", "city", "avg_consumption")


def atypical_peaks(windows: DataFrame) -> DataFrame:
    """Windows above ``PEAK_RATIO`` times the median of the city's windows in the ``MEMORY_MINUTES`` before, of which there must be some.

    Days are sorted one by one, each together with the last hour of the day before.
    """
    minute = F.floor(F.unix_seconds("window_start") / 60)
    days = F.array_distinct(F.array(F.floor(F.col("_minute") / DAY_MINUTES), F.floor((F.col("_minute") + MEMORY_MINUTES) / DAY_MINUTES)))
    before = Window.partitionBy("city", "_day").orderBy("_minute").rangeBetween(-MEMORY_MINUTES, -1)
    rows = windows.withColumn("_minute", minute).withColumn("_day", F.explode(days))
    rows = rows.withColumn("_past", F.sort_array(F.collect_list("avg_consumption").over(before))).withColumn("n_baseline", F.size("_past").cast("bigint"))
    rows = rows.where((F.col("_day") == F.floor(F.col("_minute") / DAY_MINUTES)) & (F.col("n_baseline") >= LEAST_WINDOWS))
    middle = lambda k: F.get("_past", F.floor((F.col("n_baseline") - k) / 2).cast("int"))
    rows = rows.withColumn("baseline", (middle(1) + middle(0)) / 2)
    return rows.where((F.col("avg_consumption") > SPIKE_THRESHOLD) & (F.col("avg_consumption") > PEAK_RATIO * F.col("baseline"))).select(
        "window_start", "city", "avg_consumption", "baseline", "n_baseline")


def judge_windows(root: str, connect: Callable | None = None, capture: str | None = None) -> Callable[[DataFrame, int], None]:
    """The micro-batch callback: archive the closed windows, archive the peaks among them, then push these."""

    def handle(closed: DataFrame, batch_id: int) -> None:
        spark = closed.sparkSession
        write_batch(closed, batch_id, root + "/windows")
        history = read_archive(spark, root + "/windows")
        new = history.where(F.col("batch_id") == batch_id)
        first = new.agg(F.min("window_start")).first()[0]
        recent = history.where((F.col("batch_id") <= batch_id) & (F.col("window_start") >= F.lit(first).cast("timestamp") - F.expr(f"INTERVAL {MEMORY_MINUTES} MINUTE")))
        peaks = atypical_peaks(recent.drop("batch_id")).join(new.select("window_start", "city"), ["window_start", "city"], "left_semi")
        write_batch(peaks, batch_id, root + "/peaks")
        parts = [window_label(F.col("window_start")), F.col("city"), F.col("avg_consumption").cast("string"), F.col("baseline").cast("string")]
        lines = read_archive(spark, root + "/peaks").where(F.col("batch_id") == batch_id).select(F.concat_ws(", ", *parts).alias("value"))
        if connect is not None:
            push_lines(lines, connect)
        if capture is not None:
            capture_lines(lines, capture)

    return handle
