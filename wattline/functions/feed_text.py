"""The feed's text line: formatting windows and reading lines back.

A line is ``<window start>, <city>, <mean kWh>, <mean lat>, <mean lon>``: the
start as ``yyyy-MM-dd HH:mm:ss`` UTC and the means as Spark prints doubles.
There is no quoting, so a city containing ``", "`` shifts the later fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattline.functions.codec import finite

SEPARATOR = ", "
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# A decimal number, optionally signed, with an optional exponent.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def window_label(start: Column) -> Column:
    """Window start as ``yyyy-MM-dd HH:mm:ss`` in the (UTC) session zone."""
    return F.date_format(start, TIME_FORMAT)


def format_feed_line(start: Column, city: Column, consumption: Column, lat: Column, lon: Column) -> Column:
    """One feed line; any NULL part makes the whole line NULL (``concat``, not ``concat_ws``)."""
    sep = F.lit(SEPARATOR)
    return F.concat(window_label(start), sep, city, sep, consumption.cast("string"), sep,
                    lat.cast("string"), sep, lon.cast("string"))


def feed_fields(line: Column) -> Column:
    """The positional fields of a line."""
    return F.split(line, SEPARATOR)


def feed_number(text: Column) -> Column:
    """A field read as a finite decimal number, else NULL."""
    return finite(F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double")))


def feed_time(text: Column) -> Column:
    """A field read as ``yyyy-MM-dd HH:mm:ss`` UTC, else NULL."""
    return F.when(text.rlike(TIME_PATTERN), F.try_to_timestamp(text, F.lit(TIME_FORMAT)))


def two_decimals(value: Column) -> Column:
    """The number rounded to two decimals as text, without digit grouping.

    ``format_number`` rounds the exact binary value (2.675 is stored below the
    half and shows as ``2.67``), as the dashboard's number formatting does;
    ``format_string('%.2f')`` would round the shortest decimal text instead.
    """
    return F.regexp_replace(F.format_number(value, 2), ",", "")


def kwh_label(value: Column) -> Column:
    """Two decimals followed by `` kWh``, as the dashboard shows an average."""
    return F.concat(two_decimals(value), F.lit(" kWh"))


def alert_text(city: Column, consumption: Column) -> Column:
    """The dashboard's alert text for one feed value."""
    return F.concat(F.lit("Alerta: "), city, F.lit(" - Consumo: "), two_decimals(consumption), F.lit(" kWh"))
