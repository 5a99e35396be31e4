"""Answers for any range of dates from small stored summaries.

The log is read once, when it arrives. What is kept of it are sketches of a
fixed size: of the distinct users of each date, and of the event times of each
delivery. Sketches merge without losing accuracy, so a range of dates is
answered by merging those of its dates, however many rows they stand for.

All ranges are answered together: each date's summary goes to every range that
starts on or before it, and a running merge per start date gives one answer
for each end date. The work grows with the square of the number of dates.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsieve.functions.times import utc_date, with_epoch_seconds
from logsieve.plans.joins import broadcast_if_small
from logsieve.sources.parquet import read_parquet, write_parquet

# The standard error of a distinct count is 1.04 / sqrt(2 ** USER_BITS), 0.8%.
USER_BITS = 14
# Ranks are off by about 0.15% of the rows, in 99 of 100 cases.
TIME_ACCURACY = 2000
SUMMARY_SCHEMA = "file_id bigint, rows bigint, times binary"


def _running(days: DataFrame, **answers: Column) -> DataFrame:
    """One row per pair first_day <= last_day of the dates of ``days``, with running aggregates over the range."""
    upto = F.collect_list("day").over(Window.orderBy("day"))  # one row a date
    ranges = days.withColumn("starts", upto).withColumn("first_day", F.explode("starts")).drop("starts")
    range_so_far = Window.partitionBy("first_day").orderBy("day")
    return ranges.select("first_day", F.col("day").alias("last_day"),
                         *[c.over(range_so_far).alias(name) for name, c in answers.items()])


def store_daily_users(events: DataFrame, path: str) -> None:
    """Write one row per UTC date of the events (user_id, t): the date, its events and a sketch of its users."""
    write_parquet(events.groupBy(utc_date("t").alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.hll_sketch_agg("user_id", F.lit(USER_BITS)).alias("users")), path)


def users_by_date_range(spark: SparkSession, path: str) -> DataFrame:
    """Distinct users (approximate) and events (exact) of every range of stored dates."""
    out = _running(read_parquet(spark, path), users=F.hll_union_agg("users"), events=F.sum("events"))
    return out.select("first_day", "last_day", F.hll_sketch_estimate("users").alias("users"), "events")


def add_delivery_times(log: DataFrame, files: DataFrame, path: str) -> None:
    """Store a sketch of the event times of every delivery in ``files`` that has none yet.

    Earlier summaries are neither read again nor changed. A delivery without
    a readable time gets no summary. A run that stopped can be repeated.
    """
    spark = log.sparkSession
    missing = files.select("file_id").distinct()
    try:
        missing = missing.join(spark.read.schema(SUMMARY_SCHEMA).parquet(path).select("file_id"), "file_id", "left_anti")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    rows = with_epoch_seconds(log.select("file_id", "timestamp").join(broadcast_if_small(missing), "file_id"), "timestamp", "t")
    rows.where(F.col("t").isNotNull()).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("rows"), F.kll_sketch_agg_bigint("t", F.lit(TIME_ACCURACY)).alias("times")
    ).write.mode("append").parquet(path)


def time_quartiles_by_date_range(spark: SparkSession, path: str, files: DataFrame) -> DataFrame:
    """Rows (exact), quartiles and median of event times (approximate) for every range of arrival dates.

    ``files`` (file_id, received_at) says when each delivery arrived.
    """
    day = utc_date(F.unix_timestamp("received_at")).alias("day")
    stored = spark.read.schema(SUMMARY_SCHEMA).parquet(path).join(broadcast_if_small(files.select("file_id", day)), "file_id")
    days = stored.groupBy("day").agg(F.sum("rows").alias("rows"), F.kll_merge_agg_bigint("times").alias("times"))
    out = _running(days, rows=F.sum("rows"), times=F.kll_merge_agg_bigint("times"))
    at = F.kll_sketch_get_quantile_bigint("times", F.array(*[F.lit(p) for p in (0.25, 0.5, 0.75)]))
    return out.select("first_day", "last_day", "rows", at.alias("at")).select(
        "first_day", "last_day", "rows", *[F.col("at")[i].alias(name) for i, name in enumerate(("q1", "median", "q3"))])
