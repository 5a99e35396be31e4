"""Quantiles and Tukey fences over a numeric column.

Exact quantiles are observed values: the value at rank ceil(p * n) in
ascending order, repeats counted. They are found in two passes over the
rows, neither of which shuffles more than a small summary:

1. a coarse histogram counts values per bucket ``value >> shift`` (one row
   per bucket after map-side combining) and a running sum over the buckets
   locates the bucket holding each target rank, and the rank left inside it;
2. only rows inside the chosen buckets are counted per value, and a running
   sum inside each bucket locates the value.

With the default shift of 16 and epoch seconds of Spark timestamps
(|t| < 2**38), pass 1 ranks at most 2**22 buckets and pass 2 at most 2**16
values per target, whatever the number of rows. Approximate quantiles use
Spark's mergeable quantile sketch (``percentile_approx``), which also
returns observed values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsieve.operators.ranking import with_global_position

DEFAULT_SHIFT = 16
CHOSEN_SCHEMA = (("probability", "double"), ("bucket", "bigint"), ("rest", "bigint"))


def probability_rows(spark: SparkSession, probabilities: Sequence[float]) -> DataFrame:
    """A small local table with one row per probability."""
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    return spark.range(1).select(F.explode(probs).alias("probability"))


def histogram(df: DataFrame, value: str, weight: str | None = None) -> DataFrame:
    """(value, weight) pairs of the non-null values of a column, repeats summed."""
    w = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(F.col(value).cast("long").alias("value"))
        .agg(w.cast("long").alias("weight"))
    )


def coarse_histogram(df: DataFrame, value: Column, shift: int = DEFAULT_SHIFT) -> DataFrame:
    """(bucket, weight): rows per bucket = value >> shift, NULL values left out."""
    v = value.cast("long")
    return (df.where(v.isNotNull()).groupBy(F.shiftright(v, shift).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("weight")))


def literal_rows(spark: SparkSession, rows: Sequence[dict], schema: Sequence[tuple[str, str]]) -> DataFrame:
    """A small table of literal rows built in the JVM (no Python workers)."""
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(t).alias(n) for n, t in schema])
    structs = [F.struct(*[F.lit(r[n]).cast(t).alias(n) for n, t in schema]) for r in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def locate_buckets(coarse: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each probability, the bucket holding rank ceil(p * n) and the rank left inside it.

    ``coarse`` is a (bucket, weight) table with one row per bucket; the
    running sum runs over all buckets in one ordered window, so its size
    must be bounded (it is, by the value range over the bucket width).
    Returns (probability, bucket, rest); no row for a probability when n = 0.
    """
    spark = coarse.sparkSession
    ordered = Window.orderBy("bucket")
    upto = F.sum("weight").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum("weight").over(ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    running = coarse.select("bucket", (upto - F.col("weight")).alias("before"), upto.alias("through"),
                            total.alias("n"))
    target = F.ceil(F.col("probability") * F.col("n")).cast("long")
    return (F.broadcast(probability_rows(spark, probabilities))
            .join(running, (target > F.col("before")) & (target <= F.col("through")))
            .select("probability", "bucket", (target - F.col("before")).alias("rest")))


def locate_values(fine: DataFrame, chosen: DataFrame, shift: int = DEFAULT_SHIFT) -> DataFrame:
    """Inside each chosen bucket, the value at the rank left (``rest``).

    ``fine`` is a (value, weight) table covering at least the chosen
    buckets; ``chosen`` is (probability, bucket, rest) with one row per
    probability. Returns (probability, value).
    """
    inside = fine.join(F.broadcast(chosen), F.shiftright("value", shift) == F.col("bucket"))
    per_value = inside.groupBy("probability", "rest", "value").agg(F.sum("weight").alias("w"))
    upto = F.sum("w").over(Window.partitionBy("probability").orderBy("value")
                           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = per_value.select("probability", "rest", "value", "w", upto.alias("through"))
    return ranked.where((F.col("rest") > F.col("through") - F.col("w"))
                        & (F.col("rest") <= F.col("through"))).select("probability", "value")


def _with_all_probabilities(spark: SparkSession, probabilities: Sequence[float],
                            found: DataFrame) -> DataFrame:
    return F.broadcast(probability_rows(spark, probabilities)).join(found, "probability", "left").select(
        "probability", F.col("value").cast("long").alias("value"))


def values_at_ranks(hist: DataFrame, probabilities: Sequence[float],
                    shift: int = DEFAULT_SHIFT) -> DataFrame:
    """Exact quantiles of a (value, weight) histogram: (probability, value), NULL when empty."""
    coarse = hist.groupBy(F.shiftright("value", shift).alias("bucket")).agg(
        F.sum("weight").alias("weight"))
    chosen = locate_buckets(coarse, probabilities)
    return _with_all_probabilities(hist.sparkSession, probabilities,
                                   locate_values(hist, chosen, shift))


def is_whole(df: DataFrame, column: str) -> bool:
    """Whether a column holds whole numbers."""
    return isinstance(df.schema[column].dataType, T.IntegralType)


def sorted_quantiles(df: DataFrame, column: str, probabilities: Sequence[float]) -> DataFrame:
    """Exact quantiles of a column with fractions, by numbering its values in order.

    Such values have no buckets of bounded size, so this sorts the column
    across the cluster. NaN counts as missing.
    """
    spark = df.sparkSession
    values = df.select(F.col(column).cast("double").alias("value")).where(
        F.col("value").isNotNull() & ~F.isnan("value"))
    placed = with_global_position(values, [F.col("value").asc()])
    n = placed.count()
    ranks = {float(p): math.ceil(float(p) * n) for p in probabilities}
    found = {r["position"]: r["value"] for r in
             placed.where(F.col("position").isin(sorted(set(ranks.values())))).collect()}
    return literal_rows(spark, [{"probability": p, "value": found.get(rank)} for p, rank in ranks.items()],
                        (("probability", "double"), ("value", "double")))


def exact_quantiles(df: DataFrame, column: str, probabilities: Sequence[float] = (0.25, 0.5, 0.75),
                    shift: int = DEFAULT_SHIFT) -> DataFrame:
    """Exact quantiles (observed values) of a column: one row per probability.

    Whole numbers take two passes over df: the coarse bucket counts, then the
    per-value counts of the rows inside the located buckets only. Columns with
    fractions are sorted.
    """
    if not is_whole(df, column):
        return sorted_quantiles(df, column, probabilities)
    spark = df.sparkSession
    v = F.col(column).cast("long")
    chosen_rows = [r.asDict() for r in locate_buckets(coarse_histogram(df, v, shift), probabilities).collect()]
    chosen = literal_rows(spark, chosen_rows, CHOSEN_SCHEMA)
    if not chosen_rows:
        return _with_all_probabilities(spark, probabilities, chosen.select("probability", F.lit(None).cast("long").alias("value")))
    buckets = sorted({r["bucket"] for r in chosen_rows})
    fine = histogram(df.where(F.shiftright(v, shift).isin(buckets)), column)
    return _with_all_probabilities(spark, probabilities, locate_values(fine, chosen, shift))


def approx_quantiles(df: DataFrame, column: str, probabilities: Sequence[float] = (0.25, 0.5, 0.75),
                     relative_error: float = 0.01) -> DataFrame:
    """Approximate quantiles with the given rank error, from a mergeable sketch.

    Each value is an observed value whose rank is within relative_error * n
    of the exact rank; the sketch is built per partition and merged.
    """
    accuracy = max(1, int(round(1.0 / relative_error)))
    probs = [float(p) for p in probabilities]
    qs = F.percentile_approx(F.col(column), probs, accuracy)
    one = df.agg(qs.alias("qs"))
    out = "long" if is_whole(df, column) else "double"
    rows = F.array(*[
        F.struct(F.lit(p).alias("probability"), F.col("qs")[i].cast(out).alias("value"))
        for i, p in enumerate(probs)
    ])
    return one.select(F.inline(rows))


def quantiles(df: DataFrame, column: str, probabilities: Sequence[float] = (0.25, 0.5, 0.75),
              relative_error: float = 0.0) -> DataFrame:
    """Exact quantiles when relative_error is 0, otherwise the sketch."""
    if relative_error and relative_error > 0:
        return approx_quantiles(df, column, probabilities, relative_error)
    return exact_quantiles(df, column, probabilities)


def fences_from_quartiles(q1: Column, q3: Column, multiplier: float = 1.5) -> list[Column]:
    """iqr, low and high of the Tukey fences, as doubles."""
    q1d, q3d = q1.cast("double"), q3.cast("double")
    iqr = q3d - q1d
    return [iqr.alias("iqr"), (q1d - F.lit(multiplier) * iqr).alias("low"),
            (q3d + F.lit(multiplier) * iqr).alias("high")]


def tukey_fences(df: DataFrame, column: str, multiplier: float = 1.5,
                 relative_error: float = 0.0) -> DataFrame:
    """One row: q1, q3, iqr, low and high, all double; NULLs when no value."""
    q = quantiles(df, column, (0.25, 0.75), relative_error)
    one = q.agg(
        F.max(F.when(F.col("probability") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("probability") == 0.75, F.col("value"))).alias("q3"),
    )
    return one.select(F.col("q1").cast("double").alias("q1"), F.col("q3").cast("double").alias("q3"),
                      *fences_from_quartiles(F.col("q1"), F.col("q3"), multiplier))
