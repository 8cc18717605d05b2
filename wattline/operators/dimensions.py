"""Small reference tables: size-checked broadcasts and the dashboard's cities."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Greatest row count of a side that is broadcast to every task.
BROADCAST_ROW_LIMIT = 100_000


def bounded_broadcast(small: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``small`` with a broadcast hint when it has at most ``max_rows`` rows.

    The check runs a ``limit(max_rows + 1)`` count, which stops reading as soon
    as the bound is exceeded.  Beyond the bound the side is returned as it is
    and Spark plans a shuffle join (or AQE converts it at run time).
    """
    if small.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(small)
    return small


def column_values(frame: DataFrame, column: str) -> list:
    """The values that become columns of a result, in stored order and without repeats."""
    return list(dict.fromkeys(r[0] for r in frame.select(column).collect()))


def dashboard_cities(zones: DataFrame) -> DataFrame:
    """The zone cities that have their own dashboard series."""
    return zones.where(F.col("on_dashboard")).select("city")


def column_name_for(city: str) -> str:
    """A column name for a city: accents dropped, lower case, runs of other characters as '_'."""
    plain = "".join(c for c in unicodedata.normalize("NFKD", city) if not unicodedata.combining(c))
    return re.sub(r"[^0-9a-z]+", "_", plain.lower()).strip("_")
