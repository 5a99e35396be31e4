"""Action counts and top actions per calendar period of the cleaned log.

Periods are UTC calendar hours, days, weeks starting Monday 00:00, and
months.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.functions.times import period_start_seconds, seconds_to_timestamp, utc_date
from logsieve.operators.ranking import ACTION_KEYS, GROUP_KEYS, top_k_per_group

PERIODS = ("hour", "day", "week", "month")
# Events whose counts one task expands into periods, sums and ranks in memory.
EVENTS_PER_TASK = 250_000


def counts_by_period(events: DataFrame, periods: Sequence[str] = PERIODS,
                     time_seconds: str = "clean_t", n_events: int | None = None) -> DataFrame:
    """(period, period_start, user_id, source, device_type, action, action_count).

    Rows are counted once per UTC hour; days, Monday weeks and months are
    unions of whole hours, so each hourly count is expanded into its
    periods and summed again. The hourly counts are placed by user, source
    and device type before that, so neither the copies nor a ranking within
    these groups moves again. ``n_events``, if known, sets in how many
    parts: the copies take several times the memory of the counts that are
    placed, which is all that Spark goes by when it joins small parts.
    """
    hour = period_start_seconds(F.col(time_seconds), "hour").alias("hour_start")
    hourly = events.groupBy(hour, *ACTION_KEYS).agg(F.count(F.lit(1)).alias("n"))
    parts = [] if n_events is None else [max(events.sparkSession.sparkContext.defaultParallelism, -(-n_events // EVENTS_PER_TASK))]
    hourly = hourly.repartition(*parts, *GROUP_KEYS)
    spans = F.array(*[F.struct(F.lit(p).alias("period"),
                               period_start_seconds(F.col("hour_start"), p).alias("start"))
                      for p in periods])
    counts = (hourly.select(F.inline(spans), *ACTION_KEYS, "n")
              .groupBy("period", "start", *ACTION_KEYS).agg(F.sum("n").alias("action_count")))
    return counts.select("period", seconds_to_timestamp(F.col("start")).alias("period_start"),
                         "user_id", "source", "device_type", "action",
                         F.col("action_count").cast("long"))


def top_actions_by_period(events: DataFrame, k: int = 3, periods: Sequence[str] = PERIODS,
                          time_seconds: str = "clean_t", n_events: int | None = None) -> DataFrame:
    """Each user's top k actions per source and device type within every period."""
    counts = counts_by_period(events, periods, time_seconds, n_events)
    top = top_k_per_group(counts, k, group=("period", "period_start") + GROUP_KEYS)
    return top.select("period", "period_start", "user_id", "source", "device_type",
                      F.col("action").alias("top_action"), "action_count", "rank")


def daily_counts(events: DataFrame, time_seconds: str = "clean_t") -> DataFrame:
    """Rows per (UTC day, user, source, device, action)."""
    day = utc_date(F.col(time_seconds)).alias("day")
    return events.groupBy(day, "user_id", "source", "device_type", "action").agg(
        F.count(F.lit(1)).alias("action_count"))
