"""Groups of linked rows, for any size of group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every id that has a link.

    links has integer columns a and b. In turns, every id passes its smallest
    neighbour to its larger neighbours, then to its smaller ones; the links
    end up as one star for each component. Each turn is a grouped minimum and
    a join, so an id with very many links is no task's burden, and ends in a
    checkpoint.

    Returns id and component, without ids that have no link to another id.
    """
    links = links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = links.union(links.select("b", "a")).toDF("a", "b")
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        links = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = links.groupBy("a").agg(F.min("b").alias("m"))
        down = links.join(smallest, "a")
        links = (down.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(smallest.select("a", "m")).distinct().checkpoint())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            own = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(own)
        before = now
