"""Malformed payloads, extreme numbers, retried batches and tables of many files.

All payloads here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from wattline.functions.exact import exact_mean, exact_sum
from wattline.operators.readings import parse_payloads
from wattline.plans import streams
from wattline.sinks import fs
from wattline.sinks.tables import read_current, replace_table

CORRUPT = {
    '{"city":5}': "city", '{"meter_id":{"a":1}}': "meter_id", '{"meter_id":true}': "meter_id",
    '{"consumption_kWh":"NaN"}': "consumption_kwh", '{"consumption_kWh":1} x': "consumption_kwh",
    '{"consumption_kWh":1}{"consumption_kWh":2}': "consumption_kwh", "{'consumption_kWh':1}": "consumption_kwh",
    '{"location":{"lat":"Infinity","lon":1}}': "lat", '[{"consumption_kWh":1}]': "consumption_kwh", "null": "city", "": "city",
    '{"city":"A"},"x":1': "city", '{"city":"A"},"value":{"city":"B"}': "city", '{"city":"A"}} x': "city", '{"city":"A"}] x': "city",
}
SOUND = {
    '{"consumption_kWh":NaN,"meter_id":12}': ("meter_id", "12"), '{"city":"Ocav\\u00ed"}': ("city", "Ocaví"), "{}": ("city", None),
    ' {"consumption_kWh":1.5} ': ("consumption_kwh", 1.5), '{"timestamp":17}': ("event_time", None), '{"city":null}': ("city", None),
}


def test_only_one_well_typed_object_is_sound(spark):
    texts = [*CORRUPT, *SOUND]
    rows = spark.createDataFrame([("t", 0, k, text) for k, text in enumerate(texts)],
                                 "topic string, kafka_partition int, kafka_offset long, value string")
    found = {texts[r["kafka_offset"]]: r for r in parse_payloads(rows.withColumn("value", F.col("value").cast("binary"))).collect()}
    for text, field in CORRUPT.items():
        assert found[text]["corrupt"] and found[text][field] is None, text
    for text, (field, value) in SOUND.items():
        assert not found[text]["corrupt"] and found[text][field] == value, text


@pytest.mark.parametrize("values", [[1e27, 1.0], [4e-13, 4e-13], [0.1, 0.2, -3.25], [1e300, -5.0], [None, None]])
def test_sums_take_every_finite_number(spark, values):
    row = spark.createDataFrame([(x,) for x in values], "x double").agg(exact_sum(F.col("x")), exact_mean(F.col("x"))).first()
    held = [x for x in values if x is not None]
    if not held:
        assert tuple(row) == (None, None)
    else:
        assert math.isclose(row[0], math.fsum(held), rel_tol=1e-12) and math.isclose(row[1], math.fsum(held) / len(held), rel_tol=1e-12)


def test_a_table_skips_an_unfinished_version(spark, tmp_path):
    root = str(tmp_path / "table")
    fs.mkdirs(spark, f"{root}/version=1")
    replace_table(spark.range(4), root)
    assert read_current(spark, root).count() == 4


@pytest.mark.parametrize("job", [streams.meter_monitor_stream, streams.stream_push_lines, streams.stream_city_average,
                                 streams.stream_spike_alerts, streams.stream_dedup_readings])
def test_streams_read_tables_of_many_files(spark, sf001, tmp_path_factory, job):
    folder = str(tmp_path_factory.mktemp("many"))
    for name, files in (("meter_records", 3), ("feed_archive", 3), ("city_zones", 1)):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(files).write.parquet(f"{folder}/{name}.parquet")
    one, many = (sorted(map(str, job(spark, x).collect())) for x in (sf001, folder))
    assert one and one == many
