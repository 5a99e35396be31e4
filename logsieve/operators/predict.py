"""Fill missing device types from user, source, action and hour of day.

A naive Bayes model learned from grouped counts. The user's own record gives
the starting odds of each device type, drawn toward the overall shares as if
``USER_WEIGHT`` more rows had been seen; source, action and hour of day then
shift the odds:

    score(d) = log((n(user, d) + w * share(d)) / (n(user) + w))
               + sum over source, action, hour of log((n(value, d) + 1) / (n(d) + 1))

Values that are missing or never seen with a known device type shift nothing.
Each row is joined to one row of counts per feature, so the work grows with
the rows to fill, not with the variety of device types in the log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsieve.functions.times import with_epoch_seconds
from logsieve.plans.joins import broadcast_if_small

DEVICE_TYPES = ("desktop", "mobile", "tablet")
FEATURES = ("source", "action", "hour")
USER_WEIGHT = 10.0


def _with_hour(df: DataFrame, time_column: str) -> DataFrame:
    hour = F.floor(F.pmod(F.col("__t"), F.lit(86400)) / 3600).cast("string")
    return with_epoch_seconds(df, time_column, "__t").withColumn("hour", hour).drop("__t")


def learn(training: DataFrame, label: str, labels: Sequence[str], time_column: str) -> DataFrame:
    """(feature, value, n): per feature value, its rows with each label, in the order of labels.

    The feature 'all' counts every row. Rows with another label are left out.
    """
    known = _with_hour(training.where(F.col(label).isin(list(labels))), time_column)
    pairs = [F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in ("user_id",) + FEATURES]
    pairs.append(F.struct(F.lit("all").alias("feature"), F.lit("").alias("value")))
    return (known.select(F.col(label).alias("label"), F.inline(F.array(*pairs)))
            .where(F.col("value").isNotNull()).groupBy("feature", "value")
            .agg(*[F.count_if(F.col("label") == d).alias(f"n{i}") for i, d in enumerate(labels)])
            .select("feature", "value", F.array(*[f"n{i}" for i in range(len(labels))]).alias("n")))


def _score(i: int, totals: Sequence[int]) -> Column:
    share = (totals[i] + 1) / (sum(totals) + len(totals))
    of_user = F.aggregate("n_user_id", F.lit(0).cast("long"), lambda a, b: a + b)
    score = F.coalesce(F.log((F.col("n_user_id")[i] + USER_WEIGHT * share) / (of_user + USER_WEIGHT)),
                       F.log(F.lit(share)))
    for f in FEATURES:
        score = score + F.coalesce(F.log((F.col(f"n_{f}")[i] + 1) / F.lit(totals[i] + 1)), F.lit(0.0))
    return score


def predict_missing(log: DataFrame, label: str = "device_type", labels: Sequence[str] = DEVICE_TYPES,
                    training: DataFrame | None = None, time_column: str = "timestamp") -> DataFrame:
    """The log with missing labels predicted; adds ``<label>_predicted`` (boolean).

    ``labels`` lists the values to choose from. The model learns from the rows
    of ``training`` (default: the log) that hold one of them; pass a log with
    known typos corrected to learn from more. Rows with any label are
    returned unchanged. Equal scores go to the smaller label.
    """
    labels = sorted(labels)
    counts = learn(log if training is None else training, label, labels, time_column).checkpoint()
    everything = counts.where(F.col("feature") == "all").first()
    totals = everything["n"] if everything else [0] * len(labels)

    rows = _with_hour(log.where(F.col(label).isNull()), time_column)
    for f in ("user_id",) + FEATURES:
        of_value = counts.where(F.col("feature") == f).select(F.col("value").alias(f), F.col("n").alias(f"n_{f}"))
        rows = rows.join(broadcast_if_small(of_value), f, "left")
    best = F.array_max(F.array(*[
        F.struct(_score(i, totals).alias("score"), F.lit(-i).alias("order"), F.lit(d).alias("label"))
        for i, d in enumerate(labels)]))
    filled = rows.withColumn(label, best["label"]).select(*log.columns, F.lit(True).alias(f"{label}_predicted"))
    kept = log.where(F.col(label).isNotNull()).withColumn(f"{label}_predicted", F.lit(False))
    return kept.unionByName(filled)
