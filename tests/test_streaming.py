"""Streaming jobs: scripted micro-batches, idempotent archive, restart, push and replays."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile
import uuid

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.frames import diff, rows_of, same_rows, spark_rows
from wattline.operators.feed import consumption_alerts, dashboard_feed, read_feed
from wattline.operators.readings import parse_payloads
from wattline.operators.windows import window_averages
from wattline.plans import readings as RP
from wattline.plans import streams as S
from wattline.schema import DEFAULT_TOPICS, RECORD_SCHEMA
from wattline.session import WAREHOUSE_CONF, session_setting
from wattline.sources import tables
from wattline.sources.topics import subscribed_records


def scratch() -> str:
    return tempfile.mkdtemp(prefix="wattline-stream-")


def _line_fields(row):
    """A feed line with its three numbers read back, so means compare within a tolerance."""
    ws, city, value = row
    if value is None:
        return (ws, city, None)
    parts = value.split(", ")
    return (ws, city, tuple(parts[:-3]) + tuple(float(x) for x in parts[-3:]))


def test_monitor_lines_match_batch_spikes(spark, sf001):
    stream = S.meter_monitor_stream(spark, sf001)
    batch = RP.feed_lines(spark, sf001)
    a = [_line_fields(r) for r in spark_rows(stream, ["window_start", "city", "value"])]
    b = [_line_fields(r) for r in spark_rows(batch)]
    assert same_rows(a, b), diff(rows_of(a), rows_of(b))
    assert {r[0] for r in stream.select("batch_id").distinct().collect()} == {0}


def _files_in(folder: str, refuse: bool = False):
    """Connections that write what they receive to a file each, or refuse it."""

    class Connection:
        def __init__(self):
            os.makedirs(folder, exist_ok=True)
            self.file = open(f"{folder}/{uuid.uuid4().hex}.txt", "w", encoding="utf-8")

        def send(self, text):
            if refuse:
                raise ConnectionError("refused")
            self.file.write(text + "\n")

        def close(self):
            self.file.close()

    return lambda: Connection()


def test_pushed_lines_are_the_archived_ones(spark, sf001):
    delivered = {r.value: r.deliveries for r in S.stream_push_lines(spark, sf001).collect()}
    archived = {r.value for r in S.meter_monitor_stream(spark, sf001).collect() if r.value is not None}
    assert archived and delivered.keys() == archived and set(delivered.values()) == {1}


def test_last_revisions_equal_batch_averages(spark, sf001):
    updates = S.stream_window_updates(spark, sf001)
    last = updates.groupBy("window_start", "city").agg(F.max(F.struct("batch", "n_readings", "avg_consumption",
                                                                       "avg_lat", "avg_lon")).alias("l"))
    last = last.select("window_start", "city", "l.n_readings", "l.avg_consumption", "l.avg_lat", "l.avg_lon")
    batch = RP.window_averages_1m(spark, sf001).drop("window_end")
    a, b = spark_rows(last, batch.columns), spark_rows(batch)
    assert same_rows(a, b), diff(rows_of(a), rows_of(b))
    assert updates.agg(F.max("batch")).first()[0] <= 23


def test_upserted_table_equals_batch_averages(spark, sf001):
    table = S.window_table_upsert(spark, sf001)
    batch = RP.window_averages_1m(spark, sf001).drop("window_end")
    a, b = spark_rows(table, batch.columns), spark_rows(batch)
    assert same_rows(a, b), diff(rows_of(a), rows_of(b))


def test_json_files_give_batch_averages(spark, sf001):
    got = S.json_file_ingest(spark, sf001)
    want = RP.window_averages_1m(spark, sf001)
    a, b = spark_rows(got, want.columns), spark_rows(want)
    assert same_rows(a, b), diff(rows_of(a), rows_of(b))


def test_retries_are_dropped_like_brute_force(spark, sf001):
    got = rows_of(spark_rows(S.stream_dedup_readings(spark, sf001)))
    pdf = subscribed_records(tables.meter_records(spark, sf001), DEFAULT_TOPICS).toPandas()
    pdf["k"] = pdf["record_key"].map(lambda b: None if b is None else bytes(b))
    pdf["v"] = pdf["value"].map(lambda b: None if b is None else bytes(b))
    kept = []
    for _, g in pdf.groupby([pdf["topic"], pdf["k"].map(repr), pdf["v"].map(repr)]):
        g = g.sort_values("broker_time")
        group = []
        for _, r in g.iterrows():
            if group and (r["broker_time"] - group[-1]["broker_time"]) > pd.Timedelta(seconds=10):
                kept.append(min(group, key=lambda x: (x["kafka_offset"], x["kafka_partition"])))
                group = []
            group.append(r)
        kept.append(min(group, key=lambda x: (x["kafka_offset"], x["kafka_partition"])))
    want = rows_of([(r["topic"], r["kafka_partition"], r["kafka_offset"], r["broker_time"], r["k"], r["v"])
                    for r in kept])
    assert got == want


def test_feed_streams_equal_batch_views(spark, sf001):
    archive, zones = tables.feed_archive(spark, sf001), tables.city_zones(spark, sf001)
    key = ["run_id", "batch_id", "window_start", "city"]
    avg = S.stream_city_average(spark, sf001)
    want = dashboard_feed(read_feed(archive), zones).dropDuplicates(key).groupBy("city").agg(
        F.count(F.lit(1)).alias("n_values"), F.avg("consumption").alias("avg_consumption"))
    assert same_rows(spark_rows(avg), spark_rows(want, avg.columns))
    alerts = S.stream_spike_alerts(spark, sf001)
    want = consumption_alerts(read_feed(archive)).dropDuplicates(key)
    assert rows_of(spark_rows(alerts)) == rows_of(spark_rows(want, alerts.columns))


def test_replays_keep_state_in_no_more_parts_than_cores(spark):
    # Made-up readings, one for each hour of a day.
    start = dt.datetime(2025, 6, 2)
    rows = [(DEFAULT_TOPICS[0], 0, h, start + dt.timedelta(hours=h), None,
             f'{{"timestamp": "2025-06-02T{h:02d}:00:00Z", "meter_id": "1", "city": "A", "consumption_kWh": 9.5, "location": {{"lat": 1.0, "lon": 2.0}}}}'.encode())
            for h in range(24)]
    folder = scratch()
    spark.createDataFrame(rows, RECORD_SCHEMA).write.parquet(folder + "/meter_records.parquet")
    with session_setting(spark, WAREHOUSE_CONF, folder + "/out"), session_setting(spark, "spark.sql.shuffle.partitions", "40"):
        batches = S.end_to_end_latency(spark, folder).collect()
    assert sorted(r.batch_id for r in batches) == list(range(24))
    assert sum(r.n_lines for r in batches) == 24
    parts = glob.glob(folder + "/out/end_to_end_latency/*/checkpoint/state/0/[0-9]*")
    assert len(parts) == spark.sparkContext.defaultParallelism
