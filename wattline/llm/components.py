"""Connected components of a graph that no single task can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.session import checkpoint_root


def components(edges: DataFrame) -> DataFrame:
    """``node`` and the smallest node of its component as ``root``, for edges ``a`` and ``b`` of type long.

    Every round hangs the neighbours of a node on the smallest of them, first
    the larger ones, then the smaller ones, until all hang on their root; the
    rounds grow with the logarithm of the longest path.  A node with very many
    neighbours is an aggregate and a join, never a list.  Each round is
    checkpointed, so a lost executor costs one round.
    """
    checkpoint_root(edges.sparkSession)
    pairs = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        hung = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = hung.groupBy("a").agg(F.min("b").alias("least"))
        hung = hung.join(least, "a")
        hung = hung.select(F.col("b").alias("a"), F.col("least").alias("b")).union(hung.select("a", F.col("least").alias("b")))
        pairs = hung.filter("a <> b").distinct().checkpoint()
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            roots = pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return roots.union(roots.select(F.col("root").alias("node"), "root").distinct())
        before = now
