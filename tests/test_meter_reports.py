"""Reports on meters, payloads and the archive against brute force.

All readings, heartbeats and payloads here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F
from wattline.operators.cleaning import clean_readings, rejected_readings, repair_readings
from wattline.operators.drift import payload_schema_drift
from wattline.operators.neighbours import neighbour_comparison
from wattline.operators.status import with_last_status
from wattline.session import checkpoint_root, session_setting

START = dt.datetime(2025, 6, 2)
READINGS = "meter_id string, event_time timestamp, city string, consumption_kwh double"


def after(seconds: float) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


def test_repairs_and_rejections_add_up(spark):
    zones = spark.createDataFrame([("Norte", "t", -3.0, -1.0, -80.0, -78.0, True)],
                                  "city string, topic string, lat_min double, lat_max double, lon_min double, lon_max double, on_dashboard boolean")
    rows = [("MTR-7", START, " NORTE", 1.0, -2.0, -79.0, False), ("7", START, "Norte", 1.0, -79.0, -2.0, False),
            ("7", START, "norte", 1.0, 0.0, 0.0, False), ("7", START, "Norte", 1.0, None, -79.0, False),
            ("MTR-MTR-7", START, "Norte", None, -3.0, -78.0, False), ("7", None, "Norte", 1.0, None, None, False),
            (None, START, "Norte", 1.0, None, None, False), ("7", START, "Sur", 1.0, None, None, False), ("7", START, "Norte", 1.0, None, None, True)]
    repaired = repair_readings(spark.createDataFrame(rows, READINGS + ", lat double, lon double, corrupt boolean"), zones)
    clean = {(r.meter_id, r.city, r.consumption_kwh, r.lat, r.lon): r.copies for r in clean_readings(repaired).collect()}
    assert clean == {("7", "Norte", 1.0, -2.0, -79.0): 2, ("7", "Norte", 1.0, None, None): 2, ("MTR-7", "Norte", None, -3.0, -78.0): 1}
    assert sorted(r.reason for r in rejected_readings(repaired).collect()) == ["corrupt", "no_event_time", "no_meter", "unknown_city"]


def test_last_status_is_carried_over_buckets(spark):
    rng = random.Random(4)
    reports = [(m, rng.choice(["ok", "tamper", "low"]), after(60 * rng.randint(0, 400)), p, p * 1000 + k)
               for k, (m, p) in enumerate((rng.choice("abc"), rng.randint(0, 1)) for _ in range(120))]
    reports += reports[:20]
    readings = [(k, rng.choice(["a", "MTR-a", "b", "c", "silent"]), after(30 * rng.randint(-20, 1600))) for k in range(500)]
    readings += [(500, None, START), (501, "a", None)]
    found = with_last_status(
        spark.createDataFrame(readings, "id int, meter_id string, event_time timestamp"),
        spark.createDataFrame(reports, "meter string, status string, status_time timestamp, kafka_partition int, kafka_offset long"), 900)
    got = {r.id: (r.status, r.status_time) for r in found.collect()}
    assert len(got) == found.count() == len(readings)
    for k, meter, time in readings:
        fitting = [(t, p, o, s) for m, s, t, p, o in reports if meter and time and m == meter.removeprefix("MTR-") and t <= time]
        last = max(fitting, default=None)
        assert got[k] == ((last[3], last[0]) if last else (None, None))


def test_payload_fields_of_any_depth(spark):
    deep = {"a": {"b": {"c": {"d": {"e": [{"f": 1}]}}}}, "a.b": {}, "location": {"lat": None}}
    texts = [json.dumps(deep), json.dumps(deep, indent=1), '{"city":NaN}', '{"city":"x","city":true}', "[{}]", '{"z":1},"y":2', "{}", None, "{"]
    rows = spark.createDataFrame([("t", after(k), text) for k, text in enumerate(texts)], "topic string, broker_time timestamp, value string")
    with session_setting(spark, "spark.sql.variant.allowDuplicateKeys", "true"):
        found = payload_schema_drift(rows.withColumn("value", F.col("value").cast("binary"))).collect()
    assert {(r.path, r.type): (r.n_records, r.in_schema) for r in found} == {
        ("a", "object"): (2, False), ("a.b", "object"): (2, False), ("a.b.c", "object"): (2, False), ("a.b.c.d", "object"): (2, False),
        ("a.b.c.d.e", "array"): (2, False), ("location", "object"): (2, True), ("location.lat", "null"): (2, True),
        ("city", "number"): (1, True), ("city", "boolean"): (1, True)}
    assert {(r.first_seen, r.last_seen) for r in found if r.path == "a"} == {(START, after(1))}


@pytest.fixture(scope="module")
def state_readings(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["m1", "m2", "m3", None]), rng.choice([None, after(rng.randint(-9, 9))]), after(rng.randint(0, 5)), rng.choice("tu"),
             rng.randint(0, 2), k, rng.choice([None, "A"]), rng.choice([None, 1.5]), None, 2.0) for k in range(200)]
    return rows + rows[:30], ("meter_id string, event_time timestamp, broker_time timestamp, topic string, kafka_partition int, kafka_offset long, "
                              "city string, consumption_kwh double, lat double, lon double")


def test_neighbours_equal_all_pairs(spark):
    rng = random.Random(12)
    # One building with 40 meters, a crowded street, scattered farms, a far one, a small town and a lone meter.
    places = [("A", 500, 500)] * 40 + [("A", rng.randint(0, 60), rng.randint(0, 6)) for _ in range(150)]
    places += [("A", rng.randint(-9000, 9000), rng.randint(-9000, 9000)) for _ in range(60)] + [("A", 90_000, -70_000)]
    places += [("B", k, -k) for k in range(4)] + [("C", 0, 0)]
    sites = [(f"m{k}", city, rng.choice([1.0, 2.5, 4.0]), x, y) for k, (city, x, y) in enumerate(places)]
    checkpoint_root(spark)
    frame = spark.createDataFrame(sites, "meter_id string, city string, avg_kwh double, x long, y long")
    got = {r.meter_id: (r.neighbours, r.neighbour_kwh) for r in neighbour_comparison(frame).collect()}
    assert len(got) == len(sites) and neighbour_comparison(frame.limit(0)).count() == 0
    for meter, city, _, x, y in sites:
        near = sorted(((x - b) ** 2 + (y - c) ** 2, m, kwh) for m, town, kwh, b, c in sites if town == city and m != meter)[:10]
        assert got[meter] == ([m for _, m, _ in near], sum(n[2] for n in near) / len(near) if near else None)
