"""Schemas and defaults shared by the batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# Topics the monitor subscribes to by default.
DEFAULT_TOPICS = ("consumo_quebranta", "consumo_lumbrera")
# A city's readings go to this prefix followed by the lower-cased city name.
TOPIC_PREFIX = "consumo_"

WINDOW = "1 minute"
WATERMARK = "1 minute"
# A window is a spike when its mean consumption is strictly above this.
SPIKE_THRESHOLD = 0.1
# A feed value raises a dashboard alert when strictly above this.
ALERT_THRESHOLD = 3.0

# Name of the column that keeps the raw text of a payload Spark could not parse.
CORRUPT_COLUMN = "_corrupt_record"

LOCATION = T.StructType([
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

# The fixed JSON schema of one reading payload, applied on read with no inference.
# Text fields are variants, as a text type would take any JSON value.
READING_SCHEMA = T.StructType([
    T.StructField("timestamp", T.VariantType()),
    T.StructField("consumption_kWh", T.DoubleType()),
    T.StructField("meter_id", T.VariantType()),
    T.StructField("location", LOCATION),
    T.StructField("city", T.VariantType()),
])

# Columns of a topic record, as a Kafka source delivers them.
RECORD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("broker_time", T.TimestampType()),
    T.StructField("record_key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

FEED_ARCHIVE_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("value", T.StringType()),
])

WINDOW_COLUMNS = ("window_start", "window_end", "city", "n_readings",
                  "avg_consumption", "avg_lat", "avg_lon")
FEED_COLUMNS = ("run_id", "batch_id", "window_start", "city", "consumption", "lat", "lon")
