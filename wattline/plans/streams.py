"""Streaming jobs, run over the stored tables.

Offline the topics are the stored records: read as a file stream they arrive
in one micro-batch, or, delivered slice by slice (``streaming.replay``), as a
sequence of micro-batches cut by broker time.  Every job writes under a fresh
folder of the warehouse (checkpoint, archive, sinks) and returns its final
result as a batch DataFrame.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattline.operators.readings import parse_payloads
from wattline.operators.windows import window_averages, with_watermark
from wattline.schema import DEFAULT_TOPICS, RECORD_SCHEMA, SPIKE_THRESHOLD, WATERMARK
from wattline.session import fresh_location, use_utc
from wattline.sinks.archive import read_archive, write_batch
from wattline.sinks.push import websocket_endpoint
from wattline.sinks.tables import read_current, replace_table
from wattline.sinks.upsert import read_table as read_upserted
from wattline.sinks.upsert import upsert_batch
from wattline.sources import tables
from wattline.sources.feed import read_archive as read_feed_archive
from wattline.sources.topics import read_record_files, subscribed_records
from wattline.streaming import monitor as MON
from wattline.streaming.dedup import drop_retries, open_sessions
from wattline.streaming.feed_streams import alert_stream, live_city_average
from wattline.streaming.meter_state import VALUES as METER_VALUES
from wattline.streaming.meter_state import update_meter_state
from wattline.streaming.peaks import judge_windows, zone_windows
from wattline.streaming.replay import SLICE, deliver_slices, stage_slices, time_slices

REPLAY_BATCHES = 24
PUSH_URI_CONF = "spark.wattline.push.uri"
WINDOW_COLUMNS = ["window_start", "city", "n_readings", "avg_consumption", "avg_lat", "avg_lon"]


def _run_available(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def _record_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The stored records of the subscribed topics as a file stream, delivered in one micro-batch."""
    return read_record_files(spark, tables.stream_path(folder, "meter_records"), topics=DEFAULT_TOPICS, streaming=True)


def _subscriber(spark: SparkSession, base: str) -> dict:
    """Where the monitor pushes to: the WebSocket relay named by ``spark.wattline.push.uri``,
    else a folder beside the job's archive."""
    uri = spark.conf.get(PUSH_URI_CONF, None)
    return {"connect": websocket_endpoint(uri)} if uri else {"capture": base + "/pushed"}


def meter_monitor_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the monitor until it has caught up; the last archived line of each window and city."""
    use_utc(spark)
    base = fresh_location(spark, "meter_monitor_stream")
    query = MON.start_monitor(_record_stream(spark, folder), base + "/archive", base + "/checkpoint",
                              trigger={"availableNow": True}, **_subscriber(spark, base))
    _run_available(query)
    return MON.latest_lines(read_archive(spark, base + "/archive"))


def stream_push_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines the monitor delivered to a capturing subscriber, with their delivery counts."""
    use_utc(spark)
    base = fresh_location(spark, "stream_push_lines")
    pushed = base + "/pushed"
    query = MON.start_monitor(_record_stream(spark, folder), base + "/archive", base + "/checkpoint",
                              capture=pushed, trigger={"availableNow": True})
    _run_available(query)
    return spark.read.parquet(pushed).groupBy("value").agg(F.count(F.lit(1)).alias("deliveries"))


def _staged_replay(spark: SparkSession, records: DataFrame, base: str, n: int, fmt: str = "parquet",
                   one_file: bool = False) -> tuple[DataFrame, str]:
    sliced = time_slices(records, "broker_time", n)
    stage = base + "/stage"
    stage_slices(sliced, stage, fmt=fmt, one_file=one_file)
    return sliced, stage


def _start_replay(windows: DataFrame, base: str, handle: Callable[[DataFrame, int], None]) -> StreamingQuery:
    """Start a query over many short micro-batches of windows, whose few rows need no more tasks than there are cores."""
    cores = windows.sparkSession.sparkContext.defaultParallelism
    return MON.start_stream(windows, base + "/checkpoint", handle, "update", partitions=cores)


def monitor_restart_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Stop the running monitor after the first half of the records and restart it on the
    same checkpoint and archive for the second; every archived line with its batch."""
    use_utc(spark)
    base = fresh_location(spark, "monitor_restart_recovery")
    sliced, stage = _staged_replay(spark, tables.meter_records(spark, folder), base, 2)
    source = base + "/source"
    stream = spark.readStream.schema(RECORD_SCHEMA).parquet(source + "/*")

    def run_stretch(i: int) -> None:
        query = MON.start_monitor(stream, base + "/archive", base + "/checkpoint")
        try:
            query.processAllAvailable()
        finally:
            MON.stop(query)

    deliver_slices(sliced, stage, source, 2, run_stretch)
    archived = read_archive(spark, base + "/archive")
    return archived.select("batch_id", "window_start", "city", "value")


def _replay_windows(spark: SparkSession, folder: str, name: str, lateness: str | None):
    """Replay the subscribed records in 24 broker-time slices through the window
    averages; returns (archive of revisions, query progress, replayed records)."""
    use_utc(spark)
    base = fresh_location(spark, name)
    records = subscribed_records(tables.meter_records(spark, folder), DEFAULT_TOPICS)
    sliced, stage = _staged_replay(spark, records, base, REPLAY_BATCHES)
    source = base + "/source"
    readings = parse_payloads(spark.readStream.schema(RECORD_SCHEMA).parquet(source + "/*"))
    if lateness:
        readings = with_watermark(readings, lateness)
    windows = window_averages(readings).select(*WINDOW_COLUMNS)
    archive = base + "/revisions"
    query = _start_replay(windows, base, lambda b, i: write_batch(b, i, archive))
    dropped: dict[int, int] = {}

    def land(i: int) -> None:
        query.processAllAvailable()
        dropped.update(MON.dropped_by_watermark(query))  # Spark keeps the progress of recent batches only

    try:
        deliver_slices(sliced, stage, source, REPLAY_BATCHES, land)
    finally:
        query.stop()
    return read_archive(spark, archive), sorted(dropped.items()), sliced.drop(SLICE), base


def stream_window_updates(spark: SparkSession, folder: str) -> DataFrame:
    """The update-mode changelog of the window averages over 24 micro-batches."""
    revisions, _, _, _ = _replay_windows(spark, folder, "stream_window_updates", None)
    return revisions.select(F.col("batch_id").alias("batch"), *WINDOW_COLUMNS)


def stream_late_data(spark: SparkSession, folder: str) -> DataFrame:
    """Window averages under the 1-minute watermark, with the rows it dropped per group.

    A row is dropped when its window has closed: the window ends at or before
    the watermark Spark applies to late rows, the one of two batches back.  The
    stream's last revision of a group covers its kept rows; the replayed
    records counted per group give the dropped ones.  The per-batch drop
    counts Spark reports are written beside the result.
    """
    revisions, dropped, records, base = _replay_windows(spark, folder, "stream_late_data", WATERMARK)
    replace_table(spark.createDataFrame(dropped, "batch_id bigint, rows_dropped bigint"), base + "/dropped_per_batch")
    kept = revisions.groupBy("window_start", "city").agg(F.max(F.struct("batch_id", *WINDOW_COLUMNS[2:])).alias("_l"))
    kept = kept.select("window_start", "city", *[F.col(f"_l.{c}").alias(c) for c in WINDOW_COLUMNS[2:]])
    totals = window_averages(parse_payloads(records)).select("window_start", "city", F.col("n_readings").alias("_all"))
    joined = totals.join(kept, (totals.window_start == kept.window_start) & totals.city.eqNullSafe(kept.city), "left")
    return joined.select(
        totals.window_start, totals.city,
        F.coalesce(kept.n_readings, F.lit(0)).cast("bigint").alias("n_readings"),
        (F.col("_all") - F.coalesce(kept.n_readings, F.lit(0))).cast("bigint").alias("n_dropped"),
        kept.avg_consumption, kept.avg_lat, kept.avg_lon)


def window_table_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each micro-batch's window revisions into a table keyed by window and city."""
    use_utc(spark)
    base = fresh_location(spark, "window_table_upsert")
    records = subscribed_records(tables.meter_records(spark, folder), DEFAULT_TOPICS)
    sliced, stage = _staged_replay(spark, records, base, REPLAY_BATCHES)
    source = base + "/source"
    windows = window_averages(parse_payloads(spark.readStream.schema(RECORD_SCHEMA).parquet(source + "/*")))
    table = base + "/windows"
    query = _start_replay(windows.select(*WINDOW_COLUMNS), base, lambda b, i: upsert_batch(b, i, table))
    try:
        deliver_slices(sliced, stage, source, REPLAY_BATCHES, lambda i: query.processAllAvailable())
    finally:
        query.stop()
    return read_upserted(spark, table)


def stream_meter_state(spark: SparkSession, folder: str) -> DataFrame:
    """A table of every meter's latest reading, kept current by a stream of the records."""
    use_utc(spark)
    base = fresh_location(spark, "stream_meter_state")
    readings = parse_payloads(_record_stream(spark, folder), keep=("broker_time",))
    query = MON.start_stream(readings, base + "/checkpoint", lambda b, i: update_meter_state(b, base + "/meters"), "append",
                             trigger={"availableNow": True})
    _run_available(query)
    return read_upserted(spark, base + "/meters").select("meter_id", "event_time", "broker_time", *METER_VALUES)


def stream_atypical_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Windows far above their city's last hour, told as soon as they are closed."""
    use_utc(spark)
    base = fresh_location(spark, "stream_atypical_peaks")
    windows = zone_windows(parse_payloads(_record_stream(spark, folder)), tables.city_zones(spark, folder))
    query = MON.start_stream(windows, base + "/checkpoint", judge_windows(base, **_subscriber(spark, base)), "append",
                             trigger={"availableNow": True}, idle_batches=True)
    _run_available(query)
    return read_archive(spark, base + "/peaks").drop("batch_id")


def json_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The monitor fed from landed JSON-lines files, one file per micro-batch."""
    use_utc(spark)
    base = fresh_location(spark, "json_file_ingest")
    records = subscribed_records(tables.meter_records(spark, folder), DEFAULT_TOPICS)
    payloads = records.select("broker_time", F.make_valid_utf8(F.col("value").cast("string")).alias("value")).where(
        F.col("value").isNotNull() & ~F.col("value").rlike("[\\r\\n]"))
    sliced = time_slices(payloads, "broker_time", REPLAY_BATCHES).drop("broker_time")
    stage = base + "/stage"
    stage_slices(sliced, stage, fmt="text", one_file=True)
    source = base + "/landing"
    lines = spark.readStream.schema("value string").text(source + "/*")
    windows = window_averages(parse_payloads(lines)).select(*WINDOW_COLUMNS)
    archive = base + "/revisions"
    query = _start_replay(windows, base, lambda b, i: write_batch(b, i, archive))
    try:
        deliver_slices(sliced, stage, source, REPLAY_BATCHES, lambda i: query.processAllAvailable(), fmt="text")
    finally:
        query.stop()
    final = read_archive(spark, archive).groupBy("window_start", "city").agg(
        F.max(F.struct("batch_id", *WINDOW_COLUMNS[2:])).alias("_l"))
    return final.select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 MINUTE")).alias("window_end"),
                        "city", *[F.col(f"_l.{c}").alias(c) for c in WINDOW_COLUMNS[2:]])


def _archive_stream(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed_archive(spark, tables.stream_path(folder, "feed_archive"), streaming=True)


def stream_city_average(spark: SparkSession, folder: str) -> DataFrame:
    """A second stream over the archive keeping each dashboard city's average current."""
    use_utc(spark)
    base = fresh_location(spark, "stream_city_average")
    frame = live_city_average(_archive_stream(spark, folder), tables.city_zones(spark, folder))
    table = base + "/city_average"
    query = MON.start_stream(frame, base + "/checkpoint", lambda b, i: replace_table(b, table), "complete",
                             trigger={"availableNow": True})
    _run_available(query)
    return read_current(spark, table)


def stream_spike_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts over 3 kWh as a stream into an append-only table."""
    use_utc(spark)
    base = fresh_location(spark, "stream_spike_alerts")
    frame = alert_stream(_archive_stream(spark, folder))
    query = (frame.writeStream.format("parquet").outputMode("append")
             .option("path", base + "/alerts").option("checkpointLocation", base + "/checkpoint")
             .trigger(availableNow=True).start())
    _run_available(query)
    return spark.read.parquet(base + "/alerts")


def stream_dedup_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Records with producer retries removed, as a stream bounded by a broker-time watermark."""
    use_utc(spark)
    base = fresh_location(spark, "stream_dedup_readings")
    records = read_record_files(spark, tables.stream_path(folder, "meter_records"), DEFAULT_TOPICS, streaming=True)
    checkpoint = base + "/checkpoint"
    query = (drop_retries(records).writeStream.format("parquet").outputMode("append")
             .option("path", base + "/kept").option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    _run_available(query)
    kept = spark.read.parquet(base + "/kept").unionByName(open_sessions(spark, checkpoint))
    return kept.select("topic", "kafka_partition", "kafka_offset", "broker_time", "record_key", "value")


def feed_archive_backfill(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Batch backfill of the spike feed over all stored records, written as the typed archive."""
    use_utc(spark)
    frame = MON.monitor_frame(tables.meter_records(spark, folder), DEFAULT_TOPICS, lateness=None,
                              threshold=SPIKE_THRESHOLD)
    root = target or fresh_location(spark, "feed_archive_backfill")
    replace_table(frame, root)
    return read_current(spark, root)


def end_to_end_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per micro-batch of a 24-slice replay through the monitor: input rows, lines pushed and
    the time from the slice landing to its last line reaching the subscriber."""
    use_utc(spark)
    base = fresh_location(spark, "end_to_end_latency")
    sliced, stage = _staged_replay(spark, tables.meter_records(spark, folder), base, REPLAY_BATCHES)
    source = base + "/source"
    stream = spark.readStream.schema(RECORD_SCHEMA).parquet(source + "/*")
    pushed_at: dict[int, int] = {}
    handle = MON.fan_out(base + "/archive", capture=base + "/pushed")

    def timed(batch, batch_id):
        handle(batch, batch_id)
        pushed_at[batch_id] = int(time.time() * 1000)

    query = _start_replay(MON.monitor_frame(stream), base, timed)
    landed_at: dict[int, int] = {}
    rows_in: dict[int, int] = {}
    try:
        def land(i):
            landed_at[i] = int(time.time() * 1000)
            query.processAllAvailable()
            rows_in.update({p["batchId"]: p["numInputRows"] for p in query.recentProgress})
        deliver_slices(sliced, stage, source, REPLAY_BATCHES, land)
    finally:
        query.stop()
    lines = read_archive(spark, base + "/archive").where(F.col("value").isNotNull()).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_lines"))
    timing = spark.createDataFrame(
        [(i, rows_in.get(i, 0), landed_at.get(i), pushed_at.get(i)) for i in sorted(landed_at)],
        "batch_id bigint, n_input_rows bigint, landed_ms bigint, pushed_ms bigint")
    out = timing.join(lines, "batch_id", "left")
    return out.select("batch_id", "n_input_rows", F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
                      F.timestamp_millis("landed_ms").alias("landed_at"),
                      F.timestamp_millis("pushed_ms").alias("pushed_at"),
                      (F.col("pushed_ms") - F.col("landed_ms")).alias("latency_ms"))
