"""Score users by how likely they are to purchase in the days after a cut.

The model is a logistic regression on what each user did before the cut:
events and purchases per week of log, how many days the user was seen on, and
how long ago the last visit was. It learns from an earlier cut, one horizon
before, where the outcome is already known, so nothing after the cut is used.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("events", "purchases", "days", "quiet")


def user_days(events: DataFrame) -> DataFrame:
    """Events and purchases per user and day (days since 1970, UTC)."""
    return events.groupBy("user_id", F.floor(F.col("t") / 86400).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("action") == "purchase").alias("bought"))


def _known_at(days: DataFrame, first_day: int, cut: int, horizon: int) -> DataFrame:
    """Per user seen before the cut: the features then, and whether a purchase followed."""
    before = F.col("day") < cut
    weeks = max(cut - first_day, 1) / 7

    def rate(c):
        return F.log1p(c / F.lit(weeks))

    return (days.where(F.col("day") < cut + horizon).groupBy("user_id").agg(
        rate(F.sum(F.when(before, F.col("n")))).alias("events"),
        rate(F.sum(F.when(before, F.col("bought")))).alias("purchases"),
        rate(F.count_if(before)).alias("days"),
        F.log1p(F.lit(cut) - F.max(F.when(before, F.col("day")))).cast("double").alias("quiet"),
        (F.count_if(~before & (F.col("bought") > 0)) > 0).alias("bought"))
        .where(F.col("events").isNotNull()))


def likely_buyers(days: DataFrame, horizon: int = 7) -> DataFrame:
    """user_id, score and bought for every user seen before the last ``horizon`` days.

    ``days`` holds one row per user and day, as ``user_days`` returns them; it
    is read several times, so pass a stored table. score is the learned
    probability of a purchase in the last days, bought whether there was one.
    A log too short to learn from gives every user the score 0.5; an empty one
    gives no rows.
    """
    first_day, last_day = days.agg(F.coalesce(F.min("day"), F.lit(0)), F.coalesce(F.max("day"), F.lit(0))).first()
    cut = last_day - horizon + 1
    earlier = cut - horizon
    users = _known_at(days, first_day, cut, horizon)
    if earlier <= first_day:
        return users.select("user_id", F.lit(0.5).alias("score"), "bought")
    vector = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    known = vector.transform(_known_at(days, first_day, earlier, horizon)).select(
        "features", F.col("bought").cast("double").alias("label"))
    model = LogisticRegression(maxIter=30, regParam=0.001).fit(known)
    scored = model.transform(vector.transform(users))
    return scored.select("user_id", vector_to_array("probability")[1].alias("score"), "bought")
