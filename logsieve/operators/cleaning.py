"""Row-level cleaning operators: fill, drop, correct, filter and de-outlier.

Each takes a DataFrame and returns a DataFrame. Statistics that an operator
needs (a median, quartiles) are computed first, from small distributed
summaries, and enter the returned plan as literals, so the rows are read
once more and never gathered.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsieve.operators import stats

# The one correction the original cleaning applies: a device-type typo with
# a precomposed e-acute (U+00E9), replaced by exact whole-value match.
DEVICE_TYPO_FIX = {"d\u00e9sktop": "desktop"}
PASS_SCHEMA = (("pass", "int"), ("rows_in", "bigint"), ("q1", "bigint"), ("q3", "bigint"),
               ("low", "double"), ("high", "double"), ("removed", "bigint"))


def _is_float(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, (T.FloatType, T.DoubleType))


def _missing(df: DataFrame, column: str) -> Column:
    c = F.col(column)
    return (c.isNull() | F.isnan(c)) if _is_float(df, column) else c.isNull()


def fill_nulls(df: DataFrame, column: str, value) -> DataFrame:
    """Replace NULL (and NaN in floating-point columns) in one column by a value.

    Other columns, and empty or blank text, are left as they are.
    """
    dtype = df.schema[column].dataType
    fill = value if isinstance(value, Column) else F.lit(value)
    return df.withColumn(column, F.when(_missing(df, column), fill.cast(dtype)).otherwise(F.col(column)))


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a missing value in any of the columns (default: all).

    Written as plain null tests rather than ``dropna`` so the predicates can
    reach the Parquet scan.
    """
    cols = list(columns) if columns is not None else df.columns
    keep = F.lit(True)
    for c in cols:
        keep = keep & ~_missing(df, c)
    return df.where(keep)


def replace_values(column: Column, mapping: Mapping[str, str]) -> Column:
    """Exact whole-value replacement; unmatched values and NULL stay."""
    out = None
    for wrong, right in mapping.items():
        out = (F.when(column == F.lit(wrong), F.lit(right)) if out is None
               else out.when(column == F.lit(wrong), F.lit(right)))
    return column if out is None else out.otherwise(column)


def fix_values(df: DataFrame, column: str = "device_type",
               mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Correct known typos in one column by exact, case-sensitive match."""
    mapping = DEVICE_TYPO_FIX if mapping is None else mapping
    return df.withColumn(column, replace_values(F.col(column), mapping))


def fix_values_from_table(df: DataFrame, fixes: DataFrame,
                          columns: Iterable[str] = ("action", "source", "device_type"),
                          max_broadcast_rows: int = 100_000) -> DataFrame:
    """Apply a table of corrections (fix_id, column_name, wrong_value, right_value).

    For each column, a value equal to a wrong_value listed for that column
    becomes the right_value of the lowest fix_id. Every column is looked up
    once against its original value, so corrections never chain.
    """
    best = fixes.groupBy("column_name", "wrong_value").agg(
        F.min_by("right_value", "fix_id").alias("right_value")
    )
    # One size check covers every per-column lookup cut from the table.
    small = best.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows
    out = df
    for i, c in enumerate(columns):
        key, rep = f"__fix_key_{i}", f"__fix_value_{i}"
        lookup = best.where(F.col("column_name") == c).select(
            F.col("wrong_value").alias(key), F.col("right_value").alias(rep))
        lookup = F.broadcast(lookup) if small else lookup
        out = (out.join(lookup, F.col(c) == F.col(key), "left")
               .withColumn(c, F.coalesce(F.col(rep), F.col(c))).drop(key, rep))
    return out.select(*df.columns)


def within(value: Column, low: float, high: float) -> Column:
    """low <= value <= high for an integer column, with a single reference to value.

    With whole-number bounds L = ceil(low) and H = floor(high) the test is
    |2 * value - (L + H)| <= H - L in exact integer arithmetic. Referencing
    the value once matters when it is an expensive expression (a parsed
    time): Spark inlines it wherever the pushed-down filter mentions it.
    """
    lo, hi = math.ceil(low), math.floor(high)
    return F.abs(value.cast("long") * F.lit(2) - F.lit(lo + hi)) <= F.lit(hi - lo)


def range_filter(df: DataFrame, column: Column | str, low, high) -> DataFrame:
    """Keep rows whose value lies between low and high, both inclusive."""
    c = F.col(column) if isinstance(column, str) else column
    return df.where(c.between(low, high))


def quantile_values(df: DataFrame, column: str, probabilities: Sequence[float],
                    relative_error: float = 0.0) -> list:
    """The quantiles of a column as Python values (None without any value)."""
    rows = stats.quantiles(df, column, probabilities, relative_error).collect()
    by_p = {r["probability"]: r["value"] for r in rows}
    return [by_p.get(float(p)) for p in probabilities]


def impute_median(df: DataFrame, column: str, relative_error: float = 0.0) -> DataFrame:
    """Fill NULLs of a numeric column with its median over all rows.

    The median is an observed value (rank ceil(n/2)); with relative_error > 0
    it comes from the quantile sketch. Without any value, NULLs stay. The
    median is computed once, and enters the row plan as a literal.
    """
    (median,) = quantile_values(df, column, (0.5,), relative_error)
    return df if median is None else fill_nulls(df, column, median)


def fence_bounds(df: DataFrame, column: str, multiplier: float = 1.5,
                 relative_error: float = 0.0) -> tuple[float | None, float | None]:
    """The lower and upper Tukey fences of a column (None without any value)."""
    q1, q3 = quantile_values(df, column, (0.25, 0.75), relative_error)
    if q1 is None or q3 is None:
        return None, None
    iqr = float(q3) - float(q1)
    return float(q1) - multiplier * iqr, float(q3) + multiplier * iqr


def remove_outliers(df: DataFrame, column: str, multiplier: float = 1.5,
                    relative_error: float = 0.0) -> DataFrame:
    """Drop rows outside the table-wide Tukey fences of a column, in one pass.

    Bounds are inclusive and values are not clipped; NULL values are dropped,
    and without any value no row remains.
    """
    low, high = fence_bounds(df, column, multiplier, relative_error)
    if low is None:
        return df.where(F.lit(False))
    if not stats.is_whole(df, column):
        return df.where(F.col(column).between(low, high))
    return df.where(within(F.col(column), low, high))


def remove_outliers_until_stable(df: DataFrame, column: str, multiplier: float = 1.5) -> tuple[DataFrame, DataFrame]:
    """Repeat exact Tukey outlier removal on the survivors until nothing changes.

    The survivors of every pass are the rows inside the intersection of all
    fences so far, so the passes run on a persisted (value, weight)
    histogram instead of the rows, and only one small row per pass returns
    to the driver. The column must hold whole numbers. Returns the surviving
    rows and a table of (pass, rows_in, q1, q3, low, high, removed) with one
    row per pass, the last of which removes nothing; none without any value.
    """
    if not stats.is_whole(df, column):
        raise TypeError(f"column {column!r} must hold whole numbers")
    hist = stats.histogram(df, column).persist()
    low, high = -math.inf, math.inf
    passes = []
    rows_in = hist.agg(F.sum("weight")).first()[0] or 0
    while rows_in:
        inside = hist.where(F.col("value").between(low, high))
        q = {r["probability"]: r["value"] for r in stats.values_at_ranks(inside, (0.25, 0.75)).collect()}
        q1, q3 = q[0.25], q[0.75]
        fences = q1 - multiplier * (q3 - q1), q3 + multiplier * (q3 - q1)
        low, high = max(low, fences[0]), min(high, fences[1])
        kept = hist.where(F.col("value").between(low, high)).agg(F.sum("weight")).first()[0]
        passes.append({"pass": len(passes) + 1, "rows_in": rows_in, "q1": q1, "q3": q3,
                       "low": fences[0], "high": fences[1], "removed": rows_in - kept})
        if kept == rows_in:
            break
        rows_in = kept
    hist.unpersist()
    survivors = df.where(within(F.col(column), low, high) if passes else F.lit(False))
    return survivors, stats.literal_rows(df.sparkSession, passes, PASS_SCHEMA)
