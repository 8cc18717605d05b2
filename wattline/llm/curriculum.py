"""Mixing sources to target weights that change over the course of training.

Every source gets a target number of words.  Its documents are laid end to end
in a fixed random order, repeated as often as the target asks, and a schedule
says how the source's weight rises or falls from the start of training to its
end.  Integrating the schedule gives the words the source has delivered at any
time; inverting that gives each document the time at which it is due.

Everything here is DataFrame functions.  Running sums are taken in two steps,
within hash buckets and over the buckets' totals, so that no source is sorted
in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Weights of the sources in code point order, repeating; a null source comes last.
WEIGHTS = (5.0, 2.0, 1.0)
#: Relative weight of those sources at the start and the end of training.
SCHEDULES = ((1.5, 0.5), (1.0, 1.0), (0.5, 1.5))
#: Words of the mix for each word of the corpus, and the most for each word of a source.
MIX_SHARE, MOST_REPEATS = 1.5, 2

_BUCKET_SHIFT = 52  # the upper 12 bits of a 64-bit hash: 4,096 buckets a source


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame) -> DataFrame:
    """``source_size`` per ``source`` with its ``target``, and ``from_weight`` and ``to_weight`` of its schedule.

    The targets share ``MIX_SHARE`` of all words by weight.  None is above
    ``MOST_REPEATS`` times the source's size; what that cuts off is shared anew
    among the others.  The input has one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(WEIGHTS) + 1
    pick = lambda values: F.element_at(F.array(*map(F.lit, values)), turn)
    rows = sources.select("source", "source_size", pick(WEIGHTS).alias("_weight"), pick([a for a, _ in SCHEDULES]).alias("from_weight"),
                          pick([b for _, b in SCHEDULES]).alias("to_weight"))
    rows = rows.withColumn("_most", (F.col("source_size") * MOST_REPEATS).cast("double"))
    # Sources reach their limit in the order of limit over weight.  If the first k are at theirs, the others get _level a weight.
    order = Window.orderBy(F.col("_most") / F.col("_weight"), F.col("source").asc_nulls_last())
    full, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = Window.partitionBy()
    left = F.sum("source_size").over(every) * MIX_SHARE - F.coalesce(F.sum("_most").over(full), F.lit(0.0))
    rows = rows.withColumn("_level", left / F.sum("_weight").over(rest))
    level = F.max(F.when(F.col("_level") * F.col("_weight") <= F.col("_most"), F.col("_level"))).over(every)
    target = F.least("_most", F.coalesce(level, F.lit(0.0)) * F.col("_weight"))
    return rows.withColumn("target", target).drop("_weight", "_most", "_level")


def with_mix(docs: DataFrame) -> DataFrame:
    """``docs`` with ``source_size``, ``target``, ``taken`` and ``positions``.

    ``docs`` has ``doc_id``, ``source`` and the number of words ``size``; other
    columns are passed through, and existing ones of the new names replaced.
    ``positions`` holds one time between 0 and 1 for each copy the mix takes,
    ``taken`` the words of those copies.  A source's copies come within one
    document of its target.  Null sources are one source.  Ties and repeated
    rows keep apart copies; an empty table gives an empty one.
    """
    docs = docs.drop("source_size", "target", "taken", "positions")
    rows = docs.withColumn("_hash", F.xxhash64("doc_id", "size")).withColumn("_bucket", F.shiftrightunsigned("_hash", _BUCKET_SHIFT))
    buckets = rows.groupBy("source", "_bucket").agg(F.sum("size").alias("_words"))
    targets = source_targets(buckets.groupBy("source").agg(F.sum("_words").alias("source_size")))
    earlier = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("_before", F.coalesce(F.sum("_words").over(earlier), F.lit(0))).drop("_words")
    buckets = _same_source(buckets, targets, [])
    rows = _same_source(rows, buckets, ["_bucket"])

    within = Window.partitionBy("source", "_bucket").orderBy("_hash", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.col("_before") + F.coalesce(F.sum("size").over(within), F.lit(0)) + F.col("size") / 2
    rows = rows.withColumn("_middle", middle)
    copies = F.transform(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1)), lambda k: F.col("_middle") + k * F.col("source_size"))
    rows = rows.withColumn("_copies", F.filter(copies, lambda x: x < F.col("target")))
    return rows.withColumns({
        "taken": F.size("_copies") * F.col("size"),
        "positions": F.transform("_copies", lambda x: _due(x / F.col("target"))),
    }).drop("_hash", "_bucket", "_before", "_middle", "_copies", "from_weight", "to_weight")


def _same_source(left: DataFrame, right: DataFrame, others: list[str]) -> DataFrame:
    right = right.withColumnsRenamed({name: f"_right_{name}" for name in ["source", *others]})
    same = left["source"].eqNullSafe(right["_right_source"])
    for name in others:
        same = same & (left[name] == right[f"_right_{name}"])
    return left.join(right, same).drop(*[f"_right_{name}" for name in ["source", *others]])


def _due(share: Column) -> Column:
    """When a source with a linear schedule has delivered this share of its words."""
    a, b = F.col("from_weight"), F.col("to_weight")
    area = share * (a + b) / 2  # = a t + (b - a) t^2 / 2
    return F.least(F.lit(1.0), 2 * area / (a + F.sqrt(a * a + 2 * (b - a) * area)))


def in_training_order(mixed: DataFrame) -> DataFrame:
    """One row per copy the mix takes, with its ``position``, sorted by it."""
    return mixed.withColumn("position", F.explode("positions")).drop("positions").orderBy("position", "doc_id")
