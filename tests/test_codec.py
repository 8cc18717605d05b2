"""Parsing, formatting and encoding edge cases on hand-written rows.

All payloads and rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from wattline.operators.feed import consumption_alerts, feed_quarantine, parse_feed, read_feed
from wattline.operators.publish import encode_samples, publish_quarantine, route_samples
from wattline.operators.readings import decode_payloads, parse_payloads
from wattline.operators.windows import feed_lines, spikes, window_averages
from wattline.schema import RECORD_SCHEMA

BASE = {"timestamp": "2024-01-01 00:00:10", "consumption_kWh": 2.5, "meter_id": 1,
        "location": {"lat": -1.8602, "lon": -79.9767}, "city": "Daule"}


def records(spark, payloads):
    rows = []
    for i, p in enumerate(payloads):
        value = None if p is None else (p if isinstance(p, bytes) else p.encode("utf-8"))
        rows.append(("consumo_daule", 0, i, dt.datetime(2024, 1, 1, 0, 0, 11), None, value))
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def payload(**changes):
    body = dict(BASE)
    for k, v in changes.items():
        if v is ...:
            body.pop(k)
        else:
            body[k] = v
    return json.dumps(body)


def parse_one(spark, text):
    return parse_payloads(records(spark, [text])).collect()[0]


def test_example_reading(spark):
    r = parse_one(spark, payload())
    assert r.meter_id == "1" and r.city == "Daule" and r.consumption_kwh == 2.5
    assert r.event_time == dt.datetime(2024, 1, 1, 0, 0, 10) and not r.corrupt
    assert (r.lat, r.lon) == (-1.8602, -79.9767)


@pytest.mark.parametrize("text", ['{"timestamp": "2024-01-01 00:00:10", "consumption', '[' + json.dumps(BASE) + ']'])
def test_damaged_json_nulls_every_field(spark, text):
    r = parse_one(spark, text)
    assert r.corrupt and r.city is None and r.event_time is None and r.consumption_kwh is None


def test_empty_payload_is_corrupt_and_null_value_is_not(spark):
    empty, missing = parse_payloads(records(spark, ["", None])).orderBy("kafka_offset").collect()
    assert empty.corrupt and empty.city is None
    assert not missing.corrupt and missing.city is None


@pytest.mark.parametrize("bad", ["abc", "2.5", "n/a"])
def test_wrong_type_nulls_only_that_field(spark, bad):
    r = parse_one(spark, payload(consumption_kWh=bad))
    assert r.corrupt and r.consumption_kwh is None and r.city == "Daule" and r.meter_id == "1"


def test_non_finite_consumption_becomes_null(spark):
    text = payload().replace("2.5", "NaN")
    r = parse_one(spark, text)
    assert r.consumption_kwh is None and not r.corrupt
    r = parse_one(spark, payload().replace("2.5", "-Infinity"))
    assert r.consumption_kwh is None


def test_keys_match_exactly(spark):
    r = parse_one(spark, payload(consumption_kWh=..., Consumption_kWh=3.0, extra="x"))
    assert r.consumption_kwh is None and not r.corrupt


@pytest.mark.parametrize("text,expected", [
    ("2024-01-01T00:00:10-05:00", dt.datetime(2024, 1, 1, 5, 0, 10)),
    ("2024-01-01T00:00:10.250Z", dt.datetime(2024, 1, 1, 0, 0, 10, 250000)),
    ("2024-01-01 00:01:00", dt.datetime(2024, 1, 1, 0, 1, 0)),
    ("01/01/2024 00:00:10", None),
    (1704067210, None),
    (None, None),
])
def test_event_time_forms(spark, text, expected):
    assert parse_one(spark, payload(timestamp=text)).event_time == expected


def test_location_as_text_is_corrupt(spark):
    r = parse_one(spark, payload(location="-1.86,-79.97"))
    assert r.corrupt and r.lat is None and r.city == "Daule"


def test_invalid_utf8_is_replaced(spark):
    raw = payload(city="Ocaví").encode("utf-8").replace(b"\\u00ed", b"\xed")
    decoded = decode_payloads(records(spark, [raw])).collect()[0].payload
    assert decoded == raw.decode("utf-8", errors="replace")
    assert parse_one(spark, raw).city == "Ocav�"


def test_window_boundaries_and_repeats(spark):
    texts = [payload(timestamp="2024-01-01 00:00:59"), payload(timestamp="2024-01-01 00:01:00"),
             payload(timestamp="2024-01-01 00:01:00"), payload(city=...), payload(timestamp="bad")]
    out = window_averages(parse_payloads(records(spark, texts))).orderBy("window_start", "city").collect()
    assert [(r.window_start.minute, r.city, r.n_readings) for r in out] == [(0, None, 1), (0, "Daule", 1), (1, "Daule", 2)]


def test_spike_threshold_is_strict_and_lines_go_null_with_parts(spark):
    rows = spark.createDataFrame([
        (dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 0, 1), "A", 1, 0.1, 1.0, 2.0),
        (dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 0, 1), "B", 1, 0.1000001, 1.0, 2.0),
        (dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 0, 1), None, 1, 5.0, 1.0, 2.0),
        (dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 0, 1), "C", 1, None, 1.0, 2.0),
    ], "window_start timestamp, window_end timestamp, city string, n_readings bigint, "
       "avg_consumption double, avg_lat double, avg_lon double")
    assert sorted((r.city or "") for r in spikes(rows).collect()) == ["", "B"]
    lines = {r.city: r.value for r in feed_lines(rows).collect()}
    assert lines["B"] == "2024-01-01 00:00:00, B, 1.000001E-1, 1.0, 2.0".replace("1.000001E-1", "0.1000001")
    assert lines[None] is None


def test_feed_lines_read_back(spark):
    archive = spark.createDataFrame([
        (1, 0, "2024-01-01 00:00:00, Daule, 2.1000000000000014, -1.86, -79.97"),
        (1, 0, "2024-01-01 00:00:00, Lumbrera, Centro, 3.0, -2.0, -80.0"),
        (1, 1, "2024-01-01 00:00:30, Daule, 3.5, -1.86, -79.97"),
        (1, 1, "2024-01-01 00:01:00, Daule, NaN, -1.86, -79.97"),
        (1, 2, "2024-01-01 00:02:00, Daule, 1.0E7, 1.0E-4, -79.97"),
        (1, 2, None),
        (2, 0, "2024-01-01 00:03:00, Daule, 3.0, -1.86, -79.97"),
    ], "run_id bigint, batch_id bigint, value string")
    parsed = {(r.run_id, r.batch_id, r.city): r for r in parse_feed(archive).collect()}
    assert parsed[(1, 0, "Daule")].consumption == 2.1000000000000014
    shifted = parsed[(1, 0, "Lumbrera")]
    assert shifted.n_fields == 6 and shifted.consumption is None and shifted.lat == 3.0
    assert parsed[(1, 2, "Daule")].consumption == 1.0e7 and parsed[(1, 2, "Daule")].lat == 1.0e-4
    reasons = sorted(r.reason for r in feed_quarantine(archive).collect())
    assert reasons == ["bad_number", "bad_time", "field_count", "null_line"]
    alerts = consumption_alerts(read_feed(archive)).collect()
    assert sorted(r.text for r in alerts) == ["Alerta: Daule - Consumo: 10000000.00 kWh",
                                              "Alerta: Daule - Consumo: 3.50 kWh"]


def test_publish_round_trip(spark):
    samples = spark.createDataFrame([
        Row(meter_id=7, reading_time=dt.datetime(2024, 1, 1, 0, 0, 10, 999999), consumption_kwh=2.5,
            location=Row(lat=-1.5, lon=-79.5), city="Daule"),
        Row(meter_id=8, reading_time=None, consumption_kwh=float("nan"), location=None, city="Daule"),
        Row(meter_id=9, reading_time=dt.datetime(2024, 1, 1), consumption_kwh=1.0, location=None, city=None),
        Row(meter_id=10, reading_time=dt.datetime(2024, 1, 1), consumption_kwh=1.0, location=None, city="Sauce Verde"),
    ], "meter_id bigint, reading_time timestamp, consumption_kwh double, "
       "location struct<lat double, lon double>, city string")
    routed = route_samples(samples)
    published = encode_samples(routed).collect()
    assert {r.topic for r in published} == {"consumo_daule"} and all(r.key is None for r in published)
    bodies = sorted((json.loads(r.value) for r in published), key=lambda b: b["meter_id"])
    assert bodies[0] == {"timestamp": "2024-01-01 00:00:10", "consumption_kWh": 2.5, "meter_id": 7,
                         "location": {"lat": -1.5, "lon": -79.5}, "city": "Daule"}
    assert bodies[1]["timestamp"] is None and bodies[1]["consumption_kWh"] is None and bodies[1]["location"] is None
    reasons = {r.meter_id: r.reason for r in publish_quarantine(routed).collect()}
    assert reasons == {9: "no_city", 10: "illegal_topic"}
    back = parse_payloads(encode_samples(routed).withColumn("value", F.col("value").cast("binary")))
    first = back.orderBy("meter_id").first()
    assert first.meter_id == "7" and first.event_time == dt.datetime(2024, 1, 1, 0, 0, 10)
    assert not math.isnan(first.consumption_kwh)
