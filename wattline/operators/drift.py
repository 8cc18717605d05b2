"""Which fields and JSON types the payloads really carry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.functions.codec import decode_utf8, json_member, json_type
from wattline.schema import READING_SCHEMA

OBJECT = "OBJECT<"
#: How deep payloads are followed at first; deeper ones double it.
DEPTH = 2


def schema_paths(schema: T.StructType = READING_SCHEMA, prefix: str = "") -> list[str]:
    """The dotted paths of a schema's fields, structs included."""
    out = []
    for field in schema.fields:
        out.append(prefix + field.name)
        if isinstance(field.dataType, T.StructType):
            out += schema_paths(field.dataType, f"{prefix}{field.name}.")
    return out


def _is_object(field: Column) -> Column:
    return field["type"].startswith(OBJECT)


def _plain_type(kind: Column) -> Column:
    return (F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null")
            .when(kind.startswith(OBJECT), "object").when(kind.startswith("ARRAY<"), "array").otherwise("number"))


def _members(value: Column, prefix: Column | None = None) -> Column:
    """The fields of a JSON object as (path, value, type)."""
    path = lambda e: e["key"] if prefix is None else F.concat(prefix, F.lit("."), e["key"])
    return F.transform(F.map_entries(F.try_variant_get(value, "$", "map<string,variant>")),
                       lambda e: F.struct(path(e).alias("path"), e["value"].alias("value"), json_type(e["value"]).alias("type")))


def payload_fields(records: DataFrame, depth: int = DEPTH) -> DataFrame:
    """Per topic, path and type, the records that hold it and when it was first and last seen.

    Payloads that are not one JSON object are left out; lists are not entered.
    Objects are opened level by level as variants, all levels of a record at
    once, and counted map-side.  ``deeper`` tells whether a record holds fields below the
    last level that were not followed.
    """
    payload = json_member(decode_utf8(F.col("value")), T.VariantType())["value"]
    level = records.select("topic", "broker_time", F.explode(F.array(payload)).alias("payload"))
    level = level.where(json_type(F.col("payload")).startswith(OBJECT)).withColumn("level_1", _members(F.col("payload")))
    for n in range(2, depth + 1):
        level = level.withColumn(f"level_{n}", F.flatten(F.transform(
            F.filter(f"level_{n - 1}", _is_object), lambda f: _members(f["value"], f["path"]))))
    levels = [F.col(f"level_{n}") for n in range(1, depth + 1)]
    # Two fields of a record can spell the same path ('a.b', and b in a); the record counts once.
    fields = F.array_distinct(F.transform(F.concat(*levels), lambda f: F.struct(f["path"].alias("path"), _plain_type(f["type"]).alias("type"))))
    deeper = F.exists(levels[-1], lambda f: _is_object(f) & (f["type"] != "OBJECT<>"))
    held = level.select("topic", "broker_time", deeper.alias("deeper"), F.explode(fields).alias("field"))
    return held.groupBy("topic", F.col("field.path").alias("path"), F.col("field.type").alias("type")).agg(
        F.count(F.lit(1)).alias("n_records"), F.min("broker_time").alias("first_seen"), F.max("broker_time").alias("last_seen"),
        F.max("deeper").alias("deeper"))


def payload_schema_drift(records: DataFrame, schema: T.StructType = READING_SCHEMA) -> DataFrame:
    """All fields of all payloads, whatever their depth, and whether ``schema`` knows them.

    The counts are checkpointed, which also tells how deep the payloads go;
    only where some go deeper are they read again.
    """
    depth = DEPTH
    while True:
        found = payload_fields(records, depth).checkpoint()
        if found.where("deeper").isEmpty():
            return found.drop("deeper").withColumn("in_schema", F.col("path").isin(schema_paths(schema)))
        depth *= 2
