"""The archived spike feed and the dashboard's views over it.

The archive keeps one text line per window revision.  ``parse_feed`` splits
lines back into typed fields; ``read_feed`` keeps the values above the spike
threshold, which is the message stream the dashboard receives.  The views
(series, averages, chart, map points, alerts) are built on that feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.feed_text import alert_text, feed_fields, feed_number, feed_time, kwh_label
from wattline.operators.dimensions import bounded_broadcast, column_name_for, column_values, dashboard_cities
from wattline.operators.sequence import number_rows
from wattline.schema import ALERT_THRESHOLD, FEED_COLUMNS, SPIKE_THRESHOLD
from wattline.functions.exact import exact_mean

ARRIVAL_COARSE = ("run_id", "batch_id")
ARRIVAL_FINE = ("window_start", "consumption")


def parse_feed(archive: DataFrame, keep_null: bool = False) -> DataFrame:
    """Typed fields of each archived line, positionally split on ``", "``.

    Fields 3 to 5 are read as finite decimal numbers (else NULL); ``n_fields``
    tells how many fields the line had.  NULL lines are dropped unless
    ``keep_null``.
    """
    lines = archive if keep_null else archive.where(F.col("value").isNotNull())
    fields = lines.select("run_id", "batch_id", "value", feed_fields(F.col("value")).alias("_f"))
    f = F.col("_f")
    return fields.select(
        "run_id", "batch_id", "value",
        feed_time(F.get(f, 0)).alias("window_start"),
        F.get(f, 1).alias("city"),
        feed_number(F.get(f, 2)).alias("consumption"),
        feed_number(F.get(f, 3)).alias("lat"),
        feed_number(F.get(f, 4)).alias("lon"),
        F.size(f).cast("int").alias("n_fields"),
    )


def feed_problem() -> F.Column:
    """The first reason a parsed line is unusable, or NULL for a good line."""
    ws = F.col("window_start")
    return (
        F.when(F.col("value").isNull(), F.lit("null_line"))
        .when(F.col("n_fields") != 5, F.lit("field_count"))
        .when(ws.isNull() | (F.second(ws) != 0), F.lit("bad_time"))
        .when(F.col("consumption").isNull() | F.col("lat").isNull() | F.col("lon").isNull(), F.lit("bad_number"))
    )


def feed_quarantine(archive: DataFrame) -> DataFrame:
    """Lines that are NULL or fail a check, with the first failing reason."""
    parsed = parse_feed(archive, keep_null=True).withColumn("reason", feed_problem())
    return parsed.where(F.col("reason").isNotNull()).select(
        "run_id", "batch_id", F.col("value").alias("raw"), "reason")


def read_feed(archive: DataFrame, threshold: float | None = SPIKE_THRESHOLD) -> DataFrame:
    """Every parsed line with a consumption strictly above ``threshold``, copies kept."""
    return read_feed_rows(parse_feed(archive), threshold)


def read_feed_rows(parsed: DataFrame, threshold: float | None = SPIKE_THRESHOLD) -> DataFrame:
    """The feed from already parsed lines."""
    rows = parsed.where(F.col("consumption").isNotNull())
    if threshold is not None:
        rows = rows.where(F.col("consumption") > F.lit(threshold))
    return rows.select(*FEED_COLUMNS)


def latest_revisions(feed: DataFrame) -> DataFrame:
    """The revision of each (window_start, city) with the greatest (run_id, batch_id).

    Retried copies of one revision count once in ``revisions``; between rows
    still tied, the greatest consumption wins.  The input may already be a
    compacted table (with a ``revisions`` column): its counts are carried
    over, so compacting a compacted table changes nothing.
    """
    weight = F.col("revisions") if "revisions" in feed.columns else F.lit(1).cast("bigint")
    per_batch = (
        feed.where(F.col("window_start").isNotNull())
        .groupBy("window_start", "city", "run_id", "batch_id")
        .agg(F.max(F.struct("consumption", "lat", "lon")).alias("_v"), F.max(weight).alias("_w"))
    )
    latest = per_batch.groupBy("window_start", "city").agg(
        F.max(F.struct("run_id", "batch_id", "_v")).alias("_l"),
        F.sum("_w").alias("revisions"),
    )
    return latest.select(
        "window_start", "city",
        F.col("_l.run_id").alias("run_id"), F.col("_l.batch_id").alias("batch_id"),
        F.col("_l._v.consumption").alias("consumption"), F.col("_l._v.lat").alias("lat"),
        F.col("_l._v.lon").alias("lon"), "revisions",
    )


def revision_history(feed: DataFrame) -> DataFrame:
    """Per window and city: revisions, runs, first and last value and spread."""
    distinct = feed.where(F.col("window_start").isNotNull()).dropDuplicates(
        ["run_id", "batch_id", "window_start", "city", "consumption"])
    agg = distinct.groupBy("window_start", "city").agg(
        F.count(F.lit(1)).alias("revisions"),
        F.size(F.collect_set("run_id")).cast("bigint").alias("runs"),
        F.min(F.struct("run_id", "batch_id", (-F.col("consumption")).alias("neg"))).alias("_first"),
        F.max(F.struct("run_id", "batch_id", "consumption")).alias("_last"),
        (F.max("consumption") - F.min("consumption")).alias("spread"),
    )
    return agg.select("window_start", "city", "revisions", "runs",
                      (-F.col("_first.neg")).alias("first_value"),
                      F.col("_last.consumption").alias("last_value"), "spread")


def dashboard_feed(feed: DataFrame, zones: DataFrame) -> DataFrame:
    """Feed rows of the dashboard cities, matched exactly and case-sensitively."""
    return feed.join(bounded_broadcast(dashboard_cities(zones)), "city", "left_semi")


def city_series(feed: DataFrame, zones: DataFrame) -> DataFrame:
    """Each dashboard city's values with their 1-based position in arrival order.

    Arrival order is (run_id, batch_id, window_start, consumption).
    """
    numbered = number_rows(dashboard_feed(feed, zones), ["city"], ARRIVAL_COARSE, ARRIVAL_FINE)
    return numbered.select("city", "seq", "run_id", "batch_id", "window_start", "consumption")


def city_running_average(feed: DataFrame, zones: DataFrame) -> DataFrame:
    """The city average as it stood after each received value."""
    numbered = number_rows(dashboard_feed(feed, zones), ["city"], ARRIVAL_COARSE, ARRIVAL_FINE,
                           value="consumption", running="_running")
    return numbered.select("city", "seq", "window_start", "consumption",
                           (F.col("_running") / F.col("seq")).alias("running_avg"))


def city_average(feed: DataFrame, zones: DataFrame) -> DataFrame:
    """Unweighted mean of each dashboard city's values, 0.0 for a city with none."""
    stats = dashboard_feed(feed, zones).groupBy("city").agg(
        F.count(F.lit(1)).alias("n_values"), exact_mean(F.col("consumption")).alias("_avg"))
    out = bounded_broadcast(dashboard_cities(zones)).join(stats, "city", "left")
    avg = F.coalesce(F.col("_avg"), F.lit(0.0))
    return out.select("city", F.coalesce(F.col("n_values"), F.lit(0)).cast("bigint").alias("n_values"),
                      avg.alias("avg_consumption"), kwh_label(avg).alias("label"))


def dashboard_snapshot(feed: DataFrame, zones: DataFrame, alert_threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """One summary row per dashboard city: points, average, latest value and alerts."""
    stats = dashboard_feed(feed, zones).groupBy("city").agg(
        F.count(F.lit(1)).alias("n_points"),
        exact_mean(F.col("consumption")).alias("_avg"),
        F.max(F.struct(*ARRIVAL_COARSE, *ARRIVAL_FINE)).alias("_last"),
        F.count(F.when(F.col("consumption") > F.lit(alert_threshold), 1)).alias("n_alerts"),
    )
    out = bounded_broadcast(dashboard_cities(zones)).join(stats, "city", "left")
    avg = F.coalesce(F.col("_avg"), F.lit(0.0))
    return out.select(
        "city", F.coalesce(F.col("n_points"), F.lit(0)).cast("bigint").alias("n_points"),
        avg.alias("avg_consumption"), kwh_label(avg).alias("label"),
        F.col("_last.consumption").alias("last_consumption"),
        F.coalesce(F.col("n_alerts"), F.lit(0)).cast("bigint").alias("n_alerts"),
    )


def city_chart(feed: DataFrame, zones: DataFrame) -> DataFrame:
    """One row per window start and a consumption column per dashboard city.

    A cell holds the city's value for that window with the greatest
    (run_id, batch_id), the greatest consumption among ties; NULL for a gap.
    """
    cities = [c for c in column_values(dashboard_cities(zones), "city") if c is not None]
    latest = dashboard_feed(feed, zones).groupBy("window_start", "city").agg(
        F.max(F.struct("run_id", "batch_id", "consumption")).alias("_l"))
    cells = [F.max(F.when(F.col("city") == F.lit(c), F.col("_l.consumption"))).alias(column_name_for(c))
             for c in cities]
    return latest.groupBy("window_start").agg(*cells)


def map_points(feed: DataFrame) -> DataFrame:
    """One map point per feed value, any city, nothing deduplicated."""
    return feed.select("city", "lat", "lon", "window_start", "consumption")


def consumption_alerts(feed: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Feed values strictly above ``threshold``, with the dashboard's alert text."""
    return feed.where(F.col("consumption") > F.lit(threshold)).select(
        "run_id", "batch_id", "window_start", "city", "consumption",
        alert_text(F.col("city"), F.col("consumption")).alias("text"))


def alert_digest(alerts: DataFrame) -> DataFrame:
    """Hourly count, distinct windows and peak of the alerts of each city."""
    return (
        alerts.where(F.col("window_start").isNotNull())
        .groupBy("city", F.date_trunc("hour", "window_start").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n_alerts"),
             F.count_distinct("window_start").alias("n_windows"),
             F.max("consumption").alias("max_consumption"))
    )


def feed_batch_lag(archive: DataFrame) -> DataFrame:
    """Per archived micro-batch: lines, windows revised, and how far back they reach.

    ``lag_minutes`` is the distance from the oldest to the newest window the
    batch revised: the watermark's reach in a running monitor, and the whole
    history when a restarted monitor re-emits its windows.
    """
    parsed = parse_feed(archive, keep_null=True)
    return parsed.groupBy("run_id", "batch_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("n_null_lines"),
        F.count_distinct("window_start").alias("n_windows"),
        F.min("window_start").alias("oldest_window"),
        F.max("window_start").alias("newest_window"),
    ).withColumn("lag_minutes", F.floor((F.unix_micros("newest_window") - F.unix_micros("oldest_window"))
                                        / 60_000_000).cast("bigint"))
