"""Sudden, lasting changes in hourly counts.

An outage or a broken tracker shows as a stretch of hours whose counts lie off
the usual ones for their time of day. The hours of every value are cut into
runs so that the squared distances from each run's mean, plus a penalty a run,
are least. The cut is exact: dynamic programming over the hours, which drops
starting points that can never be best again.

Rows are counted per hour on the cluster; one value's series, a number an
hour, is then cut in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.functions.times import seconds_to_timestamp

HOUR = 3600
DAY_HOURS = 24


def daily_deviation(counts: np.ndarray) -> np.ndarray:
    """Counts minus the median (an observed one) of all counts at the same hour of the day."""
    out = counts.copy()
    for start in range(min(DAY_HOURS, len(counts))):
        same = counts[start::DAY_HOURS]
        out[start::DAY_HOURS] -= np.sort(same)[(len(same) + 1) // 2 - 1]
    return out


def best_runs(values: np.ndarray, penalty: float) -> list[tuple[int, int]]:
    """The consecutive runs (start, end) with the least squared distances from their means plus penalty a run.

    Of equal totals, the fewest runs win.
    """
    n = len(values)
    if penalty <= 0 and not np.ptp(values):
        return [(0, n)]
    sums = np.concatenate(([0.0], np.cumsum(values, dtype=float)))
    squares = np.concatenate(([0.0], np.cumsum(np.square(values, dtype=float))))
    slack = 1e-12 * (squares[-1] + penalty)
    best, runs, came = np.zeros(n + 1), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    best[0] = -penalty
    starts = np.array([0])
    for end in range(1, n + 1):
        spread = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        without = best[starts] + spread
        least = without.min()
        tied = starts[without <= least + slack]
        came[end] = tied[np.argmin(runs[tied])]
        best[end], runs[end] = least + penalty, runs[came[end]] + 1
        # A later run never costs less than its parts, so these starts stay behind `end`.
        starts = np.append(starts[without <= best[end] + slack], end)
    out, end = [], n
    while end:
        out.append((int(came[end]), end))
        end = int(came[end])
    return out[::-1]


def traffic_changes(events: DataFrame, values: DataFrame, columns: Sequence[str] = ("action", "source", "device_type"),
                    strength: float = 6.0) -> DataFrame:
    """Runs of hours with a steady level, for every (column_name, value) of ``values``.

    Hours go from the first event's (t, in epoch seconds) to the last one's;
    hours without events count 0. A further run must lower the squared
    distances by ``strength`` * ln(hours) times the variance of the series.

    Returns column_name, value, first_hour, last_hour and mean_count. A value
    that changes nowhere has one run. Without events there are no rows.
    """
    hour = F.floor(F.col("t") / HOUR).alias("hour")
    hourly = events.groupBy(hour, *columns).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    low, high = hourly.agg(F.min("hour"), F.max("hour")).first()
    named = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    counts = hourly.select("hour", "n", F.inline(named)).groupBy("column_name", "value", "hour").agg(F.sum("n").alias("n"))
    listed = values.where(F.col("column_name").isin(list(columns))).select("column_name", "value").distinct()
    series = listed.join(counts, ["column_name", "value"], "left")

    def cut(frame: pd.DataFrame) -> pd.DataFrame:
        held = frame.dropna(subset=["hour"])
        x = np.zeros(high - low + 1, np.int64)
        x[held["hour"].to_numpy(np.int64) - low] = held["n"].to_numpy(np.int64)
        y = daily_deviation(x)
        runs = best_runs(y, strength * np.log(len(y)) * y.var())
        return pd.DataFrame({"column_name": frame["column_name"].iloc[0], "value": frame["value"].iloc[0],
                             "first_hour": [(low + a) * HOUR for a, _ in runs], "last_hour": [(low + b - 1) * HOUR for _, b in runs],
                             "mean_count": [x[a:b].mean() for a, b in runs]})

    if low is None:
        series = series.limit(0)
    out = series.groupBy("column_name", "value").applyInPandas(
        cut, "column_name string, value string, first_hour long, last_hour long, mean_count double")
    return out.select("column_name", "value", seconds_to_timestamp("first_hour").alias("first_hour"),
                      seconds_to_timestamp("last_hour").alias("last_hour"), "mean_count")
