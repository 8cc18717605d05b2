"""Bringing quarantined records back: known slips of the producers are read for what they mean."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.functions.codec import event_time, finite, is_number_type, json_member, json_type
from wattline.operators.dimensions import bounded_broadcast

NUMBER = r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?"
DAY_FIRST = r"\A\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}\z"
FIELDS = ("timestamp", "consumption_kWh", "meter_id", "location", "city")
#: Seconds since 1970 up to the year 9999.
LAST_SECOND = 253_402_300_799


def _get(value: Column, kind: str, path: str = "$") -> Column:
    return F.try_variant_get(value, path, kind)


def _number(value: Column) -> tuple[Column, Column]:
    """A JSON number as a finite double, and whether the value is neither that nor null."""
    kind = json_type(value)
    return F.when(is_number_type(kind), finite(_get(value, "double"))), ~(is_number_type(kind) | (kind == "VOID"))


def recover_readings(quarantine: DataFrame, zones: DataFrame) -> DataFrame:
    """Quarantined records with the reading they hold, and whether it is ``recovered``.

    Beyond sound payloads this reads a list of one object as that object, times
    as dd/MM/yyyy or as whole seconds since 1970, numbers in quotes, and a
    location written as "latitude,longitude".  A record without a city gets the
    one whose zone has its topic, if only one has.  A time is never made up.
    """
    held = quarantine.withColumn("_v", F.explode(F.array(json_member(F.col("raw"), T.VariantType())["value"])))
    listed = _get(F.col("_v"), "array<variant>")
    payload = F.when(json_type(F.col("_v")).startswith("ARRAY<"), F.when(F.size(listed) == 1, F.get(listed, F.lit(0)))).otherwise(F.col("_v"))
    held = held.withColumn("_v", payload).withColumn("_object", json_type(F.col("_v")).startswith("OBJECT<"))
    held = held.select("*", *[F.when(F.col("_object"), _get(F.col("_v"), "variant", f"$.{name}")).alias(f"_{name}") for name in FIELDS])
    time, kwh, meter, place, city = (F.col(f"_{name}") for name in FIELDS)
    kinds = {name: json_type(F.col(f"_{name}")) for name in FIELDS}

    text, seconds = _get(time, "string"), _get(time, "bigint")
    day_first = F.concat(F.substring(text, 7, 4), F.lit("-"), F.substring(text, 4, 2), F.lit("-"), F.substring(text, 1, 2), F.substring(text, 11, 9))
    when = (F.when((kinds["timestamp"] == "BIGINT") & seconds.between(-LAST_SECOND, LAST_SECOND), F.timestamp_seconds(seconds))
            .when(kinds["timestamp"] == "STRING", event_time(F.when(text.rlike(DAY_FIRST), day_first).otherwise(text))))
    quoted = (kinds["consumption_kWh"] == "STRING") & _get(kwh, "string").rlike(rf"\A{NUMBER}\z")
    number, not_number = _number(kwh)
    pair = (kinds["location"] == "STRING") & _get(place, "string").rlike(rf"\A{NUMBER},{NUMBER}\z")
    lat, bad_lat = _number(_get(place, "variant", "$.lat"))
    lon, bad_lon = _number(_get(place, "variant", "$.lon"))
    part = lambda k: finite(F.split(_get(place, "string"), ",")[k].try_cast("double"))
    in_object = kinds["location"].startswith("OBJECT<")
    damaged = (
        ~F.col("_object") | ~((kinds["timestamp"] == "STRING") | is_number_type(kinds["timestamp"]) | (kinds["timestamp"] == "VOID"))
        | (not_number & ~quoted) | ~(in_object | pair | (kinds["location"] == "VOID")) | (in_object & (bad_lat | bad_lon))
        | ~((kinds["meter_id"] == "STRING") | is_number_type(kinds["meter_id"]) | (kinds["meter_id"] == "VOID"))
        | ~kinds["city"].isin("STRING", "VOID"))
    own_zone = zones.groupBy("topic").agg(F.count(F.lit(1)).alias("_zones"), F.max("city").alias("_zone_city")).where("_zones = 1")
    found = held.join(bounded_broadcast(own_zone.drop("_zones")), "topic", "left").select(
        *quarantine.columns, when.alias("event_time"), _get(meter, "string").alias("meter_id"),
        F.coalesce(_get(city, "string"), F.col("_zone_city")).alias("city"),
        F.when(quoted, finite(_get(kwh, "string").try_cast("double"))).otherwise(number).alias("consumption_kwh"),
        F.when(pair, part(0)).when(in_object, lat).alias("lat"), F.when(pair, part(1)).when(in_object, lon).alias("lon"),
        F.coalesce(damaged, F.lit(True)).alias("_damaged"))
    usable = ~F.col("_damaged") & F.col("event_time").isNotNull() & F.col("city").isNotNull()
    return found.withColumn("recovered", usable).drop("_damaged")
