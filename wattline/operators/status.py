"""The status each meter had last reported when it sent a reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.functions.codec import decode_utf8, event_time, is_number_type, json_member, json_type
from wattline.operators.cleaning import plain_meter_id
from wattline.operators.heartbeats import HEARTBEAT_TOPIC

STATUS_SCHEMA = T.StructType([T.StructField(name, T.VariantType()) for name in ("meter_id", "status", "ts")])
PLAIN_TIME = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
BUCKET_SECONDS = 3600


def status_reports(records: DataFrame, topic: str = HEARTBEAT_TOPIC) -> DataFrame:
    """Heartbeats that name a meter, a status and a time, with the meter's plain id; other records are left out."""
    beats = records.where(F.col("topic") == topic).select(
        "kafka_partition", "kafka_offset", "broker_time",
        F.explode(F.array(json_member(decode_utf8(F.col("value")), STATUS_SCHEMA)["value"])).alias("beat"))
    meter, status, ts = (F.col("beat")[name] for name in ("meter_id", "status", "ts"))
    text = lambda field: F.try_variant_get(field, "$", "string")
    typed = beats.where((json_type(status) == "STRING") & (json_type(ts) == "STRING")
                        & ((json_type(meter) == "STRING") | is_number_type(json_type(meter))))
    return typed.select(plain_meter_id(text(meter)).alias("meter"), text(status).alias("status"),
                        F.when(text(ts).rlike(PLAIN_TIME), event_time(text(ts))).alias("status_time"),
                        "kafka_partition", "kafka_offset", "broker_time").where(F.col("status_time").isNotNull())


def with_last_status(readings: DataFrame, reports: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Adds ``status`` and ``status_time``: the meter's report with the greatest time at or before the reading's.

    Time is cut into buckets.  A bucket holds the meter's reports in it (one a
    second at most) and the last one before it, carried over the buckets in
    between.  Readings only look up their bucket, so no meter's readings are
    ever sorted or grouped, however many it sends.  Readings without a fitting
    report, or without a meter or time, get NULL.
    """
    bucket = lambda time: F.floor(F.unix_seconds(time) / bucket_seconds)
    latest = reports.groupBy("meter", "status_time").agg(
        F.max(F.struct("kafka_partition", "kafka_offset", "status")).alias("last"))
    held = latest.groupBy("meter", bucket(F.col("status_time")).alias("bucket")).agg(
        F.sort_array(F.collect_list(F.struct("status_time", F.col("last.status").alias("status")))).alias("beats"))
    keyed = readings.withColumns({"_meter": plain_meter_id(F.col("meter_id")), "_bucket": bucket(F.col("event_time"))})
    asked = keyed.select(F.col("_meter").alias("meter"), F.col("_bucket").alias("bucket")).distinct().join(
        held.select("meter").distinct(), "meter", "left_semi")
    buckets = asked.join(held, ["meter", "bucket"], "full_outer")
    before = Window.partitionBy("meter").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(F.col("meter").alias("_meter"), F.col("bucket").alias("_bucket"), "beats",
                             F.last(F.try_element_at("beats", F.lit(-1)), ignorenulls=True).over(before).alias("carried"))
    found = keyed.join(buckets, ["_meter", "_bucket"], "left")
    inside = F.try_element_at(F.filter("beats", lambda beat: beat["status_time"] <= F.col("event_time")), F.lit(-1))
    found = found.withColumn("_beat", F.coalesce(inside, F.col("carried")))
    return found.select(*readings.columns, F.col("_beat.status").alias("status"), F.col("_beat.status_time").alias("status_time"))
