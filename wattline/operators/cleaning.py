"""The readings table for analysis: repaired, each physical reading once.

Cities are mapped to their zone, meter ids lose a prefix that some firmware
adds, and positions are checked against the zone's box.  Readings that no
repair can make usable are set aside with a reason, so that the copies of the
clean readings and the rejected readings add up to the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.operators.records import READING_IDENTITY
from wattline.operators.zones import ZONE_COLUMNS, inside_box, with_zone


def plain_meter_id(meter_id: Column) -> Column:
    """A meter id without the leading ``MTR-``."""
    return F.regexp_replace(meter_id, r"\AMTR-", "")


def repair_readings(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Adds ``repaired``, a struct of the reading's six repaired fields, and ``reason``, NULL for usable readings.

    A position stays when it lies in the zone's box, its coordinates are
    exchanged when only the exchanged pair does, and it is dropped otherwise.
    Consumption is never touched.
    """
    zoned = with_zone(readings, zones)
    reason = (
        F.when(F.col("corrupt"), F.lit("corrupt"))
        .when(F.col("event_time").isNull(), F.lit("no_event_time"))
        .when(F.col("meter_id").isNull(), F.lit("no_meter"))
        .when(F.col("canonical").isNull(), F.lit("unknown_city"))
    )
    lat, lon = F.col("lat"), F.col("lon")
    straight, exchanged = inside_box(lat, lon), inside_box(lon, lat)
    repaired = F.struct(
        plain_meter_id(F.col("meter_id")).alias("meter_id"), "event_time", F.col("canonical").alias("city"), "consumption_kwh",
        F.when(straight, lat).when(exchanged, lon).alias("lat"), F.when(straight, lon).when(exchanged, lat).alias("lon"))
    return zoned.withColumns({"reason": reason, "repaired": repaired}).drop(*ZONE_COLUMNS)


def clean_readings(repaired: DataFrame) -> DataFrame:
    """Usable readings of ``repair_readings``, equal ones once, with the number of ``copies`` each stands for."""
    usable = repaired.where(F.col("reason").isNull()).select("repaired.*")
    return usable.groupBy(*READING_IDENTITY).agg(F.count(F.lit(1)).alias("copies"))


def rejected_readings(repaired: DataFrame) -> DataFrame:
    """Readings that stay out, as they were parsed, with the reason."""
    return repaired.where(F.col("reason").isNotNull()).drop("repaired")
