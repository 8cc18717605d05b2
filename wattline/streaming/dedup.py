"""Dropping producer retries from a stream of topic records.

Records with equal topic, key and value bytes whose broker times form a chain
of steps of at most ``gap`` are one reading: a session window on
``broker_time`` per (topic, key, value).  The watermark on ``broker_time``
bounds the sessions kept in state; of each session the record with the least
offset is kept.  A session is emitted (append mode) once the watermark has
passed its end; when a bounded replay stops, the sessions still open are
read from the checkpoint's state store (``open_sessions``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_COLUMNS = ("topic", "kafka_partition", "kafka_offset", "broker_time", "record_key", "value")
# A session grows while the next copy arrives at most 10 s after the previous one;
# the extra microsecond makes a step of exactly 10 s still join the session.
RETRY_GAP = "10 seconds 1 microsecond"


def drop_retries(records: DataFrame, gap: str = RETRY_GAP, lateness: str = "1 minute") -> DataFrame:
    sessions = records.withWatermark("broker_time", lateness).groupBy(
        "topic", "record_key", "value", F.session_window("broker_time", gap).alias("_session"))
    first = sessions.agg(F.min(F.struct("kafka_offset", "kafka_partition", "broker_time")).alias("_first"))
    return _kept(first, "_first", "_session")


def _kept(frame: DataFrame, first: str, session: str) -> DataFrame:
    return frame.select(
        "topic", F.col(f"{first}.kafka_partition").alias("kafka_partition"),
        F.col(f"{first}.kafka_offset").alias("kafka_offset"), F.col(f"{first}.broker_time").alias("broker_time"),
        "record_key", "value", F.col(f"{session}.start").alias("session_start"))


def open_sessions(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Sessions still held in the state of a stopped query, as kept records."""
    state = spark.read.format("statestore").load(checkpoint).select("value.*")
    buffer = state.columns[-1]
    return _kept(state, buffer, "session_window")
