"""Comparing each meter's consumption with that of its nearest meters."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.exact import exact_mean

#: Positions are whole numbers of this many degrees.
UNIT = 0.00001
#: Side of the first grid's cells in units, and how much larger those of the next grid are.
FIRST_CELL, GROWTH = 8, 4


def meter_sites(readings: DataFrame) -> DataFrame:
    """Each meter in each city with its mean consumption and its latest position, in whole ``UNIT``."""
    placed = readings.where(F.col("consumption_kwh").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    sites = placed.groupBy("meter_id", "city").agg(
        exact_mean(F.col("consumption_kwh")).alias("avg_kwh"), F.max(F.struct("event_time", "lat", "lon")).alias("_last"))
    whole = lambda degrees: F.round(degrees / UNIT).cast("bigint")
    return sites.select("meter_id", "city", "avg_kwh", whole(F.col("_last.lat")).alias("x"), whole(F.col("_last.lon")).alias("y"))


def _nearest(sites: DataFrame, others: DataFrame, cell: int, k: int) -> DataFrame:
    """Sites with up to ``k`` nearest others from their own cell and the eight around it."""
    at = lambda name: F.floor(F.col(name) / cell)
    around = lambda name: F.explode(F.sequence(at(name) - 1, at(name) + 1))
    asked = sites.select("meter_id", "city", "x", "y", around("x").alias("_cx")).withColumn("_cy", around("y"))
    held = others.select("city", at("x").alias("_cx"), at("y").alias("_cy"), F.col("meter_id").alias("near"), F.col("avg_kwh").alias("near_kwh"),
                         F.col("x").alias("_x"), F.col("y").alias("_y"))
    pairs = asked.join(held, ["city", "_cx", "_cy"]).where(F.col("near") != F.col("meter_id"))
    pairs = pairs.withColumn("apart", (F.col("x") - F.col("_x")) * (F.col("x") - F.col("_x")) + (F.col("y") - F.col("_y")) * (F.col("y") - F.col("_y")))
    order = Window.partitionBy("city", "meter_id").orderBy("apart", "near")
    first = pairs.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= k)
    found = first.groupBy("city", "meter_id").agg(F.sort_array(F.collect_list(F.struct("apart", "near", "near_kwh"))).alias("found"))
    return sites.join(found, ["city", "meter_id"], "left")


def neighbour_comparison(sites: DataFrame, k: int = 10) -> DataFrame:
    """Each site's ``k`` nearest sites of the same city, nearest first and equals by meter id, and their mean consumption.

    The search runs on grids of growing cells.  A site is done once its ``k``-th
    neighbour is no further than a cell's side, as sites beyond the cells around
    it are further away.  So crowded places are settled on fine grids, and the
    few sites left for a coarse one meet many others without pairing those with
    each other.  Of sites at one and the same position only the first ``k + 1``
    can be neighbours.  The session needs a checkpoint folder.
    """
    sites = sites.checkpoint()
    here = Window.partitionBy("city", "x", "y").orderBy("meter_id")
    others = sites.withColumn("_rank", F.row_number().over(here)).where(F.col("_rank") <= k + 1).drop("_rank").checkpoint()
    widths = sites.groupBy("city").agg(F.greatest(F.max("x") - F.min("x"), F.max("y") - F.min("y")).alias("width"))
    widest = widths.agg(F.max("width")).first()[0]
    left, cell, done = sites, FIRST_CELL, [sites.limit(0).withColumn("found", F.expr("CAST(NULL AS array<struct<apart:bigint,near:string,near_kwh:double>>)"))]
    while widest is not None:
        settled = F.coalesce((F.size("found") == k) & (F.element_at("found", -1)["apart"] <= cell * cell), F.lit(False)) | F.lit(cell >= widest)
        tried = _nearest(left, others, cell, k).withColumn("_settled", settled).checkpoint()
        done.append(tried.where("_settled").select(*done[0].columns))
        left = tried.where("NOT _settled").select(*sites.columns)
        if cell >= widest or left.isEmpty():
            break
        cell *= GROWTH
    found = reduce(DataFrame.unionByName, done).withColumn("found", F.coalesce("found", F.array()))
    total = F.aggregate("found", F.lit(0.0), lambda total, site: total + site["near_kwh"])
    return found.select("meter_id", "city", "avg_kwh", F.col("found.near").alias("neighbours"),
                        F.when(F.size("found") > 0, total / F.size("found")).alias("neighbour_kwh"))
