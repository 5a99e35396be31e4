"""Segments of users by what they do, and from where.

A user's profile holds the share of the user's events that have each of the
given values. Profiles are clustered by k-means; many users share a profile,
so each distinct one takes part once, weighted by its users.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STARTS = 8


def user_profiles(events: DataFrame, values: DataFrame) -> DataFrame:
    """user_id and profile: for each (column_name, value), in their order, its share of the user's events."""
    pairs = sorted((r["column_name"], r["value"]) for r in values.select("column_name", "value").distinct().collect())
    shares = [F.count_if(F.col(c) == v) / F.count(F.lit(1)) for c, v in pairs]
    return events.groupBy("user_id").agg(F.array(*shares).alias("profile"))


def user_segments(events: DataFrame, values: DataFrame, segments: int = 6) -> DataFrame:
    """user_id and segment, from 1, for every user of the events.

    ``values`` lists the (column_name, value) pairs that make up a profile; it
    must be small. Users with equal profiles share a segment, and with fewer
    profiles than segments each is one. Of several random starts, the one whose
    users lie closest to their centres is taken.
    """
    profiles = user_profiles(events, values).checkpoint()
    distinct = profiles.groupBy("profile").agg(F.count(F.lit(1)).alias("users")).checkpoint()
    few = distinct.limit(segments + 1).collect()
    if len(few) <= segments:
        number = F.create_map(*[c for i, r in enumerate(sorted(few)) for c in (F.lit(r["profile"]), F.lit(i + 1))]) if few else F.lit(None)
        return profiles.select("user_id", (F.element_at(number, F.col("profile")) if few else number).cast("int").alias("segment"))
    points = distinct.select("profile", F.col("users").cast("double").alias("users"), array_to_vector("profile").alias("features")).persist()
    try:
        models = [KMeans(k=segments, weightCol="users", maxIter=100, tol=1e-6, seed=seed).fit(points) for seed in range(STARTS)]
        best = min(models, key=lambda m: m.summary.trainingCost)
        placed = best.transform(points).select("profile", (F.col("prediction") + 1).cast("int").alias("segment")).checkpoint()
    finally:
        points.unpersist()
    return profiles.join(placed, "profile").select("user_id", "segment")
