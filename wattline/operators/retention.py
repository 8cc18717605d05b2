"""Keeping an ever-growing archive of windows small: older windows are rolled up by hour, then by day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.exact import exact_sum

MEANS = ("avg_consumption", "avg_lat", "avg_lon")
KEEP_MINUTES, KEEP_HOURS = dt.timedelta(hours=6), dt.timedelta(days=1)


def single_windows(revisions: DataFrame) -> DataFrame:
    """The latest revisions of windows as rows of the archive."""
    return revisions.select(
        F.lit("minute").alias("resolution"), F.col("window_start").alias("period_start"), "city", F.lit(1).cast("bigint").alias("n_windows"),
        F.col("consumption").alias("avg_consumption"), F.col("consumption").alias("max_consumption"),
        F.col("lat").alias("avg_lat"), F.col("lon").alias("avg_lon"))


def roll_up(archive: DataFrame, now: dt.datetime | None = None, keep_minutes: dt.timedelta = KEEP_MINUTES,
            keep_hours: dt.timedelta = KEEP_HOURS) -> DataFrame:
    """The archive with days that ended ``keep_hours`` before ``now`` as one row per city, and hours that ended ``keep_minutes`` before.

    ``now`` is the latest period's start unless given.  Rows that are rolled up
    already are taken on with their number of windows, so the job runs on its
    own result: with the same ``now`` nothing changes, and later hours become
    days.  Means weigh each row by its windows and skip NULLs.
    """
    if now is None:
        now = archive.agg(F.max("period_start")).first()[0]
    day, hour = (F.date_trunc(unit, "period_start") for unit in ("day", "hour"))
    ended = lambda start, length, keep: start + F.expr(f"INTERVAL 1 {length}") <= F.lit(now) - F.lit(keep)
    old_day, old_hour = ended(day, "DAY", keep_hours), ended(hour, "HOUR", keep_minutes)
    placed = archive.withColumns({
        "resolution": F.when(old_day, "day").when(old_hour, "hour").otherwise(F.col("resolution")),
        "period_start": F.when(old_day, day).when(old_hour, hour).otherwise(F.col("period_start"))})
    weighed = {name: exact_sum(F.col(name) * F.col("n_windows")) / F.sum(F.when(F.col(name).isNotNull(), F.col("n_windows"))) for name in MEANS}
    means = {name: F.when(F.count(name) == 1, F.max(name)).otherwise(value).alias(name) for name, value in weighed.items()}
    return placed.groupBy("resolution", "period_start", "city").agg(
        F.sum("n_windows").alias("n_windows"), means["avg_consumption"], F.max("max_consumption").alias("max_consumption"),
        means["avg_lat"], means["avg_lon"])
