"""From topic records to typed, flat readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.codec import decode_utf8, event_time, finite, is_number_type, json_member, json_type, quoted_number
from wattline.schema import CORRUPT_COLUMN, READING_SCHEMA

RECORD_ID = ("topic", "kafka_partition", "kafka_offset")
READING_COLUMNS = ("topic", "kafka_partition", "kafka_offset", "event_time", "meter_id",
                   "city", "consumption_kwh", "lat", "lon", "corrupt")
#: Payload fields read as variants, whose JSON type decides whether they are sound.
TEXT_FIELDS = ("timestamp", "meter_id", "city")


def _ids(records: DataFrame) -> list[str]:
    return [c for c in RECORD_ID if c in records.columns]


def decode_payloads(records: DataFrame) -> DataFrame:
    """Each record's value as UTF-8 text (invalid bytes become U+FFFD), with its position."""
    return records.select(*_ids(records), decode_utf8(F.col("value")).alias("payload"))


def parse_payloads(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed, flat readings from topic records.

    One row per record.  ``corrupt`` is true when a non-NULL value is not one
    JSON object or one of its fields has the wrong JSON type; the bad field (or
    every field) is then NULL while the others survive.  NaN and infinite
    numbers become NULL, and event-time text in an unknown form gives a
    NULL event time.  ``keep`` names extra record columns to carry along, such
    as ``broker_time``.
    """
    # The parsed struct and the event time come from one-element generators:
    # predicates on them then stay above instead of being pushed below the
    # projection, which would inline (and re-run) the parse per predicate.
    ids = _ids(records)
    decoded = records.select(*ids, *keep, F.col("value").isNull().alias("_null_value"), decode_utf8(F.col("value")).alias("_payload"))
    parsed = decoded.select("*", F.explode(F.array(json_member(F.col("_payload"), READING_SCHEMA))).alias("_r"))
    r = F.col("_r")["value"]
    lat, lon = r["location"]["lat"], r["location"]["lon"]
    typed = parsed.select("*", *[json_type(r[field]).alias(f"_{field}") for field in TEXT_FIELDS],
                          F.try_variant_get(r["timestamp"], "$", "string").alias("_time"))
    number = {field: is_number_type(F.col(f"_{field}")) for field in TEXT_FIELDS}
    is_text = {field: F.col(f"_{field}") == "STRING" for field in TEXT_FIELDS}
    wrong = (
        r.isNull() | F.col("_r")[CORRUPT_COLUMN].isNotNull()
        | ~(is_text["timestamp"] | number["timestamp"] | (F.col("_timestamp") == "VOID"))
        | ~(is_text["meter_id"] | number["meter_id"] | (F.col("_meter_id") == "VOID"))
        | ~(is_text["city"] | (F.col("_city") == "VOID"))
        | quoted_number(F.col("_payload"), "consumption_kWh", r["consumption_kWh"])
        | quoted_number(F.col("_payload"), "lat", lat) | quoted_number(F.col("_payload"), "lon", lon)
    )
    timed = typed.select("*", F.explode(F.array(F.when(is_text["timestamp"], event_time(F.col("_time"))))).alias("event_time"))
    return timed.select(
        *ids, *keep, "event_time",
        F.when(is_text["meter_id"] | number["meter_id"], F.try_variant_get(r["meter_id"], "$", "string")).alias("meter_id"),
        F.when(is_text["city"], F.try_variant_get(r["city"], "$", "string")).alias("city"),
        finite(r["consumption_kWh"]).alias("consumption_kwh"),
        finite(lat).alias("lat"),
        finite(lon).alias("lon"),
        (~F.col("_null_value") & wrong).alias("corrupt"),
    )
