"""Recovery of quarantined records and retention of the archive against plain Python.  Rows written out here are made up."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.frames import diff, rows_of, same_rows, spark_rows
from wattline.operators.recovery import recover_readings
from wattline.operators.retention import roll_up
from wattline.plans.records import quarantine_recovery, readings_ingest_quarantine
from wattline.sources import tables

NUMBER = re.compile(r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?")
ISO = re.compile(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)?")


def is_number(x) -> bool:
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def finite(x):
    return float(x) if is_number(x) and math.isfinite(x) else None


def time_of(x):
    try:
        if isinstance(x, int):
            return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=x)
        if not isinstance(x, str):
            return None
        if re.fullmatch(r"\d\d/\d\d/\d{4} \d\d:\d\d:\d\d", x):
            return dt.datetime.strptime(x, "%d/%m/%Y %H:%M:%S")
        if re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", x):
            return dt.datetime.strptime(x, "%Y-%m-%d %H:%M:%S")
        if ISO.fullmatch(x):
            found = dt.datetime.fromisoformat(x)
            return found.astimezone(dt.timezone.utc).replace(tzinfo=None) if found.tzinfo else found
    except (ValueError, OverflowError):
        pass
    return None


def plain_recovery(raw: str | None, zone_city: str | None):
    """event_time, meter_id, city, consumption, lat and lon, or None."""
    try:
        x = json.loads(raw or "")
    except ValueError:
        return None
    x = x[0] if isinstance(x, list) and len(x) == 1 else x
    if not isinstance(x, dict):
        return None
    time, kwh, meter, place, city = (x.get(k) for k in ("timestamp", "consumption_kWh", "meter_id", "location", "city"))
    if isinstance(kwh, str) and NUMBER.fullmatch(kwh):
        kwh = float(kwh)
    if isinstance(place, str) and len(place.split(",")) == 2 and all(NUMBER.fullmatch(p) for p in place.split(",")):
        place = dict(zip(("lat", "lon"), map(float, place.split(","))))
    place = {} if place is None else place
    sound = (time is None or isinstance(time, str) or is_number(time), kwh is None or is_number(kwh),
             meter is None or isinstance(meter, str) or is_number(meter), city is None or isinstance(city, str),
             isinstance(place, dict) and all(place.get(k) is None or is_number(place[k]) for k in ("lat", "lon")))
    city, when = zone_city if city is None else city, time_of(time)
    if not all(sound) or when is None or city is None:
        return None
    return when, None if meter is None else str(meter), city, finite(kwh), finite(place.get("lat")), finite(place.get("lon"))


def test_recovery_equals_plain_python(spark, sf01):
    topics = Counter(z.topic for z in tables.city_zones(spark, sf01).collect())
    cities = {z.topic: z.city for z in tables.city_zones(spark, sf01).collect() if topics[z.topic] == 1}
    want = []
    for r in readings_ingest_quarantine(spark, sf01).collect():
        if found := plain_recovery(r.raw, cities.get(r.topic)):
            want.append((r.topic, r.kafka_partition, r.kafka_offset, r.reason, *found))
    got = spark_rows(quarantine_recovery(spark, sf01))
    assert want and same_rows(got, want), diff(rows_of(got), rows_of(want))


MADE_UP = [
    '{"timestamp":1748822400,"city":"A"}', '{"timestamp":1748822400.5,"city":"A"}', '{"timestamp":"02/06/2025 10:00:00","consumption_kWh":"2.50"}',
    '[{"timestamp":0,"location":"-2.1,-79.9","meter_id":7}]', '[{"timestamp":0},{"timestamp":0}]', '[{"timestamp":0},null]', "[]", "null", None, "",
    '{"timestamp":0,"consumption_kWh":"+1"}', '{"timestamp":0,"consumption_kWh":"1 "}', '{"timestamp":0,"consumption_kWh":NaN,"city":null}',
    '{"timestamp":0,"location":"1, 2"}', '{"timestamp":0,"location":{"lat":"1"}}', '{"timestamp":0,"location":{"lat":1,"lon":null}}',
    '{"timestamp":true}', '{"timestamp":null}', '{"timestamp":"99/99/2025 10:00:00"}', '{"timestamp":0,"city":["A"]}', '{"timestamp":0} x',
    '{"timestamp":99999999999999}', '{"timestamp":"2025-06-02T10:00:00.250-05:00","meter_id":"MTR-7"}', '{"timestamp":0,"consumption_kWh":"1e999"}']


def test_recovery_of_made_up_records(spark):
    zones = spark.createDataFrame([("Norte", "one"), ("Sur", "two"), ("Este", "two")], "city string, topic string")
    rows = [(topic, k, raw) for topic in ("one", "two") for k, raw in enumerate(MADE_UP)]
    found = recover_readings(spark.createDataFrame(rows, "topic string, k int, raw string"), zones).collect()
    got = {(r.topic, r.k): (r.event_time, r.meter_id, r.city, r.consumption_kwh, r.lat, r.lon) if r.recovered else None for r in found}
    assert got == {(t, k): plain_recovery(raw, "Norte" if t == "one" else None) for t, k, raw in rows}


@pytest.mark.parametrize("hours", [1, 30, 70])
def test_retention_runs_on_its_own_result(spark, hours):
    start = dt.datetime(2025, 6, 2)
    rows = [("minute", start + dt.timedelta(minutes=7 * k), "AB"[k % 2], 1, k * 0.1, k * 0.1, None if k % 3 else 1.0, 2.0) for k in range(hours * 8)]
    archive = spark.createDataFrame(rows, "resolution string, period_start timestamp, city string, n_windows long, avg_consumption double, "
                                          "max_consumption double, avg_lat double, avg_lon double")
    now = max(r[1] for r in rows)
    once = roll_up(archive)
    twice = roll_up(once, now)
    assert rows_of(spark_rows(once), 17) == rows_of(spark_rows(twice), 17)
    assert once.agg(F.sum("n_windows")).first()[0] == len(rows)
    later = roll_up(once, now + dt.timedelta(days=9))  # everything becomes days
    assert same_rows(spark_rows(later.select("period_start", "city", "n_windows", "avg_consumption")),
                     spark_rows(roll_up(archive, now + dt.timedelta(days=9)).select("period_start", "city", "n_windows", "avg_consumption")))
