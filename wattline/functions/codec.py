"""Column expressions that decode, parse and encode reading payloads.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.schema import CORRUPT_COLUMN, TOPIC_PREFIX

# Accepted event-time text: 'yyyy-MM-dd HH:mm:ss', or ISO-8601 with a 'T',
# an optional fraction and an optional 'Z' or +hh:mm / -hh:mm offset.
EVENT_TIME_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}"
    r"|T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?)\z"
)
# Characters a Kafka topic name may hold, and its greatest length.
LEGAL_TOPIC_PATTERN = r"^[A-Za-z0-9._-]+\z"
MAX_TOPIC_LENGTH = 249


def decode_utf8(value: Column) -> Column:
    """Binary payload to text; each invalid UTF-8 sequence becomes U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def one_json_value(payload: Column) -> Column:
    """Whether a text is one JSON value with nothing after it.

    Spark's JSON reader ignores what follows the first value.  As the only
    element of an array a text cannot smuggle in members of an object, and as
    the only member of an object (``json_member``) no elements of an array, so
    a text that passes both is one value.  The quick count does not know NaN
    and the infinities; texts that it refuses are counted by the full reader.
    """
    listed = F.concat(F.lit("["), payload, F.lit("]"))
    count = F.coalesce(F.json_array_length(listed), F.size(F.from_json(listed, "array<string>")))
    return F.coalesce(count == 1, F.lit(False))


def json_member(payload: Column, kind: T.DataType) -> Column:
    """A payload parsed as the member ``value`` of an outer object, beside a corrupt-record field.

    Permissive mode keeps the fields that do parse: a field of the wrong JSON
    type is NULL and the raw text lands in the corrupt-record field.  A payload
    that is not one JSON value is NULL as a whole.
    """
    schema = T.StructType([T.StructField("value", kind), T.StructField(CORRUPT_COLUMN, T.StringType())])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN, "allowSingleQuotes": "false"}
    return F.when(one_json_value(payload), F.from_json(F.concat(F.lit('{"value":'), payload, F.lit("}")), schema, options))


def json_type(field: Column) -> Column:
    """The type of a variant: STRING, BIGINT, DOUBLE, DECIMAL(p,s), BOOLEAN, OBJECT<..>, ARRAY<..>, or VOID for null and missing."""
    return F.coalesce(F.schema_of_variant(field), F.lit("VOID"))


def is_number_type(kind: Column) -> Column:
    return kind.isin("BIGINT", "DOUBLE") | kind.startswith("DECIMAL(")


def quoted_number(payload: Column, key: str, value: Column) -> Column:
    """Whether a NaN or infinity was sent as text, which the JSON reader takes for a number."""
    odd = F.isnan(value) | (F.abs(value) == float("inf"))
    return F.coalesce(odd, F.lit(False)) & payload.rlike(rf'"{key}"\s*:\s*"')


def event_time(text: Column) -> Column:
    """UTC instant of an event-time text; any other form, numbers included, is NULL.

    Text without an offset is UTC; a trailing 'Z' is appended before the cast so
    that the result does not depend on the session time zone.
    """
    has_zone = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    zoned = F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(EVENT_TIME_PATTERN), F.try_to_timestamp(zoned))


def finite(x: Column) -> Column:
    """The double itself, or NULL for NaN and the infinities."""
    return F.when(~F.isnan(x) & (F.abs(x) != float("inf")), x)


def topic_for(city: Column, prefix: str = TOPIC_PREFIX) -> Column:
    """Topic of a city: the prefix followed by the lower-cased name, nothing trimmed."""
    return F.concat(F.lit(prefix), F.lower(city))


def topic_problem(topic: Column, city: Column) -> Column:
    """Why a sample cannot be published to ``topic``, or NULL when it can."""
    return (
        F.when(city.isNull(), F.lit("no_city"))
        .when(~topic.rlike(LEGAL_TOPIC_PATTERN) | (F.length(topic) > MAX_TOPIC_LENGTH), F.lit("illegal_topic"))
    )


def encode_reading(reading_time: Column, consumption: Column, meter_id: Column,
                   location: Column, city: Column) -> Column:
    """The JSON payload of one reading, as UTF-8 text.

    The time is printed in UTC whole seconds; NaN consumption is written as null;
    a NULL location is written as null, NULL coordinates inside it as null.
    """
    body = F.struct(
        F.date_format(F.date_trunc("second", reading_time), "yyyy-MM-dd HH:mm:ss").alias("timestamp"),
        finite(consumption).alias("consumption_kWh"),
        meter_id.cast("bigint").alias("meter_id"),
        F.when(location.isNotNull(),
               F.struct(location["lat"].alias("lat"), location["lon"].alias("lon"))).alias("location"),
        city.alias("city"),
    )
    return F.to_json(body, {"ignoreNullFields": "false"})
