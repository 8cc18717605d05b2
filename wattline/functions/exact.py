"""Sums and means that do not depend on the order of their addends.

Double sums change in their last bits with the order rows arrive in, which
differs between runs, partitionings and replays of a micro-batch.  Adding the
values as DECIMAL(38, 12) is exact, so a replayed batch writes the same feed
line and a rerun gives the same table.  Values that 12 decimals or 13 digits
before the point cannot hold are added as doubles, so no finite value is lost
or refused.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

EXACT = T.DecimalType(38, 12)


def _fits(x: Column) -> Column:
    x = x.cast("double")
    size = F.abs(x)
    return (size < 1e13) & ((size >= 1e-3) | (x.try_cast(EXACT).cast("double") == x))


def exact_parts(x: Column, over=lambda total: total) -> Column:
    """The sum of ``x`` as a pair (decimal, double) that ``merged_parts`` adds up further without loss."""
    return F.struct(over(F.sum(F.when(_fits(x), x).try_cast(EXACT))).alias("exact"),
                    over(F.sum(F.when(~_fits(x), x).cast("double"))).alias("rest"))


def merged_parts(parts: Column, over=lambda total: total) -> Column:
    """The sum of partial sums."""
    return F.struct(over(F.sum(parts["exact"])).alias("exact"), over(F.sum(parts["rest"])).alias("rest"))


def parts_total(*parts: Column) -> Column:
    """Partial sums of one row as one double (NULL when none holds a value)."""
    # DECIMAL(37, 12) operands keep the sum at scale 12 (two 38-digit operands would lose a digit).
    narrow = T.DecimalType(37, 12)
    exact, rest = parts[0]["exact"], parts[0]["rest"]
    for more in parts[1:]:
        exact = F.coalesce(exact.cast(narrow) + more["exact"].cast(narrow), exact.cast(EXACT), more["exact"].cast(EXACT))
        rest = F.coalesce(rest + more["rest"], rest, more["rest"])
    exact = exact.cast("double")
    return F.when(rest.isNull(), exact).otherwise(F.coalesce(exact, F.lit(0.0)) + rest)


def exact_sum(x: Column) -> Column:
    """Sum of the non-NULL values as a double (NULL when there are none)."""
    return parts_total(exact_parts(x))


def exact_mean(x: Column) -> Column:
    """Mean of the non-NULL values as a double (NULL when there are none)."""
    return F.try_divide(exact_sum(x), F.count(x))


def exact_running_sum(x: Column, window) -> Column:
    """Sum of ``x`` over a window frame, exactly."""
    return parts_total(exact_parts(x, lambda total: total.over(window)))
