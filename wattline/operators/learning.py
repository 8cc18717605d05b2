"""Load-shape clusters of meters."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PROFILE_LENGTH = 24


def _squared_distance(profile: Column, centre: list[float]) -> Column:
    diffs = F.zip_with(profile, F.array(*[F.lit(float(c)) for c in centre]), lambda a, b: (a - b) * (a - b))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x)


def _nearest(profile: Column, centres: list[list[float]]) -> Column:
    """Index of the nearest centre (the first one on ties)."""
    return F.array_min(_distances(profile, centres))["i"]


def _moved(cluster: Column, profile: Column, centres: list[list[float]]) -> Column:
    """The nearest centre, or the present one where none is nearer by more than rounding.

    So every move brings a profile nearer to its centre, and moves come to an end.
    """
    distances = _distances(profile, centres)
    best, present = F.array_min(distances), F.get(distances, cluster)
    return F.when(best["d"] < present["d"] * (1 - 1e-12), best["i"]).otherwise(cluster)


def _distances(profile: Column, centres: list[list[float]]) -> Column:
    return F.array(*[F.struct(_squared_distance(profile, c).alias("d"), F.lit(i).alias("i"))
                     for i, c in enumerate(centres)])


def _centres(assigned: DataFrame) -> list[list[float]]:
    """Element-wise mean profile of each cluster, in cluster order (k x 24 numbers)."""
    exploded = assigned.select("cluster", F.posexplode("profile").alias("pos", "x"))
    means = exploded.groupBy("cluster", "pos").agg(F.avg("x").alias("m")).collect()
    by_cluster: dict[int, list[float]] = {}
    for r in means:
        by_cluster.setdefault(r["cluster"], [0.0] * PROFILE_LENGTH)[r["pos"]] = r["m"]
    return [by_cluster[c] for c in sorted(by_cluster)]


def profile_clusters(profiles: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """k-means on the 24-value profiles, run to a fixed point.

    MLlib's k-means (k-means|| start) gives the first centres; Lloyd rounds then
    continue in Spark until no meter changes cluster, so every centre is the
    mean of its members and every meter sits with a nearest centre.  Clusters
    that fall empty are dropped.  Only the k centres pass through the driver.
    """
    profiles = profiles.select("meter_id", "profile").checkpoint()
    distinct = profiles.select("profile").distinct().limit(k).count()
    k = max(1, min(k, distinct))
    model = KMeans(k=k, seed=seed, maxIter=50, tol=0.0, featuresCol="features").fit(
        profiles.withColumn("features", array_to_vector("profile")))
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    # Each round's assignment is checkpointed to the session's checkpoint folder:
    # the plan does not grow with the rounds and a lost executor costs one round.
    assigned = profiles.withColumn("cluster", _nearest(F.col("profile"), centres)).checkpoint()
    while True:
        centres = _centres(assigned)
        # Centres are renumbered densely, so map the old cluster ids onto their positions.
        old_ids = sorted(r[0] for r in assigned.select("cluster").distinct().collect())
        position = F.create_map(*[x for i, c in enumerate(old_ids) for x in (F.lit(c), F.lit(i))])
        moved = assigned.withColumn("cluster", position[F.col("cluster")])
        moved = moved.withColumn("_next", _moved(F.col("cluster"), F.col("profile"), centres)).checkpoint()
        changed = moved.where(F.col("cluster") != F.col("_next")).limit(1).count()
        assigned = moved.withColumn("cluster", F.col("_next")).drop("_next")
        if changed == 0:
            break
    centres = _centres(assigned)
    old_ids = sorted(r[0] for r in assigned.select("cluster").distinct().collect())
    centre_map = F.create_map(*[x for i, c in zip(old_ids, centres) for x in
                                (F.lit(i), F.array(*[F.lit(float(v)) for v in c]))])
    out = assigned.withColumn("centroid", centre_map[F.col("cluster")]).withColumn(
        "_sq", F.aggregate(F.zip_with("profile", "centroid", lambda a, b: (a - b) * (a - b)), F.lit(0.0),
                           lambda acc, x: acc + x))
    wcss = out.groupBy("cluster").agg(F.sum("_sq").alias("wcss"))
    result = out.join(F.broadcast(wcss), "cluster").select(
        "meter_id", F.col("cluster").cast("int").alias("cluster"), "centroid", "wcss")
    return result
