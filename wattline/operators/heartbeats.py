"""Meter health from the heartbeat topic.

Heartbeats carry ``meter_id``, ``status``, ``uptime_s`` and ``ts``.  Per meter
the report counts heartbeats and statuses, gives the first and last heartbeat
and the last status, and counts uptime resets: heartbeats whose uptime is
below the uptime reported at the meter's previous heartbeat time (a reboot).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.functions.codec import decode_utf8, event_time
from wattline.operators.ordered import with_previous

HEARTBEAT_TOPIC = "meter_status"
HEARTBEAT_SCHEMA = T.StructType([
    T.StructField("meter_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("uptime_s", T.LongType()),
    T.StructField("ts", T.StringType()),
])


def parse_heartbeats(records: DataFrame, topic: str = HEARTBEAT_TOPIC) -> DataFrame:
    """Typed heartbeats of the heartbeat topic, one per record."""
    beats = records.where(F.col("topic") == topic).select(
        "broker_time", F.explode(F.array(F.from_json(decode_utf8(F.col("value")), HEARTBEAT_SCHEMA))).alias("_h"))
    h = F.col("_h")
    return beats.select(h["meter_id"].alias("meter_id"), h["status"].alias("status"),
                        h["uptime_s"].alias("uptime_s"), event_time(h["ts"]).alias("heartbeat_time"), "broker_time")


def meter_heartbeats(heartbeats: DataFrame) -> DataFrame:
    beats = heartbeats.where(F.col("meter_id").isNotNull())
    stats = beats.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("n_heartbeats"),
        F.min("heartbeat_time").alias("first_heartbeat"),
        F.max("heartbeat_time").alias("last_heartbeat"),
        F.max_by("status", F.struct("heartbeat_time", "broker_time")).alias("last_status"),
        F.max("uptime_s").alias("max_uptime_s"),
    )
    per_status = beats.groupBy("meter_id", F.coalesce("status", F.lit("")).alias("status")).agg(
        F.count(F.lit(1)).alias("n"))
    statuses = per_status.groupBy("meter_id").agg(
        F.map_from_entries(F.collect_list(F.struct("status", "n"))).alias("status_counts"))
    timed = beats.where(F.col("heartbeat_time").isNotNull() & F.col("uptime_s").isNotNull())
    instants = timed.groupBy("meter_id", F.unix_micros("heartbeat_time").alias("_t")).agg(
        F.min("uptime_s").alias("_low"), F.max("uptime_s").alias("_high"))
    paired = with_previous(instants, ["meter_id"], "_t", F.floor(F.col("_t") / 86_400_000_000))
    before = instants.select("meter_id", F.col("_t").alias("previous"), F.col("_high").alias("_before"))
    resets = paired.join(before, ["meter_id", "previous"]).groupBy("meter_id").agg(
        F.count(F.when(F.col("_low") < F.col("_before"), 1)).alias("uptime_resets"))
    out = stats.join(statuses, "meter_id").join(resets, "meter_id", "left")
    return out.select("meter_id", "n_heartbeats", "first_heartbeat", "last_heartbeat", "last_status",
                      "status_counts", "max_uptime_s",
                      F.coalesce("uptime_resets", F.lit(0)).cast("bigint").alias("uptime_resets"))
