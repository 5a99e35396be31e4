"""Data-quality views of a raw log and its delivery manifest.

All of them are grouped aggregates, so partial aggregation on the map side
keeps shuffles small even when one user, file or value holds a large share
of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsieve.functions.times import parse_timestamp, utc_date
from logsieve.plans.joins import broadcast_if_small

LOG_FIELDS = ("user_id", "timestamp", "action", "source", "device_type")
CODED_FIELDS = ("action", "source", "device_type")


def stacked(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value) rows, one per input row and listed column."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in columns])
    return df.select(F.inline(pairs))


def profile_columns(df: DataFrame, columns: Sequence[str] = LOG_FIELDS,
                    time_column: str = "timestamp") -> DataFrame:
    """Per column: rows, NULLs, blanks, distinct values, unparseable times, longest value.

    Values are first counted per (column, value), so each distinct time text
    is parsed once and the per-column totals come from the small counts. An
    empty log still gives one row per column.
    """
    values = stacked(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    v = F.col("value")
    unparsed = v.isNotNull() & parse_timestamp(v).isNull()
    listed = df.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name"), F.lit(None).cast("string").alias("value"),
        F.lit(0).cast("long").alias("n"))
    out = values.unionByName(listed).groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(v.isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(v.rlike(r"^\s*$"), F.col("n"))), F.lit(0)).alias("blanks"),
        F.count(v).alias("distinct_values"),
        F.coalesce(F.sum(F.when(unparsed, F.col("n"))), F.lit(0)).alias("unparseable"),
        F.max(F.length(v)).alias("max_length"),
    )
    return out.select(
        "column_name", F.col("rows").cast("long"), F.col("nulls").cast("long"),
        F.col("blanks").cast("long"), F.col("distinct_values").cast("long"),
        F.when(F.col("column_name") == time_column, F.col("unparseable").cast("long")).alias("unparseable"),
        F.col("max_length").cast("int"))


def best_fixes(fixes: DataFrame) -> DataFrame:
    """One correction per (column_name, wrong_value): the lowest fix_id's right_value."""
    return fixes.groupBy("column_name", "wrong_value").agg(
        F.min_by("right_value", "fix_id").alias("right_value"))


def unknown_values(df: DataFrame, allowed: DataFrame, fixes: DataFrame,
                   columns: Sequence[str] = CODED_FIELDS) -> DataFrame:
    """Values not allowed for their column, with row counts and a suggested correction."""
    counts = (stacked(df, columns).where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))
    ok = broadcast_if_small(allowed.select("column_name", "value").distinct())
    suggestion = broadcast_if_small(best_fixes(fixes).select(
        "column_name", F.col("wrong_value").alias("value"), F.col("right_value").alias("suggested")))
    return (counts.join(ok, ["column_name", "value"], "left_anti")
            .join(suggestion, ["column_name", "value"], "left")
            .select("column_name", "value", "rows", "suggested"))


def repeated_rows(df: DataFrame, file_column: str = "file_id") -> DataFrame:
    """Per file: rows, distinct rows (NULL equal to NULL) and repeated = rows - distinct.

    Most rows are distinct, so they are placed before they are counted:
    counting them where they are read would save little and hold them all.
    """
    groups = df.repartition(*df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_file = groups.groupBy(file_column).agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_file.select(file_column, F.col("rows").cast("long"), F.col("distinct_rows").cast("long"),
                           (F.col("rows") - F.col("distinct_rows")).cast("long").alias("repeated"))


def repeated_rows_by_user(df: DataFrame, fields: Sequence[str] = LOG_FIELDS) -> DataFrame:
    """Per non-null user: rows, distinct rows over the log fields (any delivery), repeated.

    Repeats across deliveries count too, which is how much duplicate
    logging adds to the user's action counts.
    """
    groups = (df.where(F.col("user_id").isNotNull()).groupBy(*fields)
              .agg(F.count(F.lit(1)).alias("copies")))
    per_user = groups.groupBy("user_id").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_user.select("user_id", F.col("rows").cast("long"), F.col("distinct_rows").cast("long"),
                           (F.col("rows") - F.col("distinct_rows")).cast("long").alias("repeated"))


def duplicate_deliveries(files: DataFrame) -> DataFrame:
    """File names delivered more than once, with their deliveries in arrival order."""
    order = F.struct("received_at", "file_id")
    grouped = files.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("deliveries"), F.sort_array(F.collect_list(order)).alias("d"))
    ids = F.transform("d", lambda x: x["file_id"])
    return grouped.where(F.col("deliveries") > 1).select(
        "file_name", F.col("deliveries").cast("long"), ids[0].alias("first_file_id"),
        ids.alias("file_ids"))


def truncated_seconds(micros: Column) -> Column:
    """Whole seconds of a microsecond difference, truncated toward zero."""
    return ((micros - micros % F.lit(1_000_000)) / F.lit(1_000_000)).cast("long")


def file_time_ranges(files: DataFrame, log: DataFrame, layout: str = "csv_rows") -> DataFrame:
    """Per delivery: rows, rows with a parsed time, earliest and latest event, arrival lag."""
    ts = parse_timestamp(F.col("timestamp"))
    per_file = log.select("file_id", ts.alias("ts")).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count("ts").alias("timed_rows"),
        F.min("ts").alias("min_event"), F.max("ts").alias("max_event"))
    deliveries = files.where(F.col("layout") == layout).select("file_id", "received_at")
    zero = F.lit(0).cast("long")
    lag = truncated_seconds(F.unix_micros("received_at") - F.unix_micros("max_event"))
    return deliveries.join(per_file, "file_id", "left").select(
        "file_id", "received_at", F.coalesce("rows", zero).alias("rows"),
        F.coalesce("timed_rows", zero).alias("timed_rows"), "min_event", "max_event",
        lag.alias("lag_seconds"))


def day_completeness(events: DataFrame, deliveries: DataFrame) -> DataFrame:
    """How much of each UTC day's log had arrived after how many days.

    ``events`` has file_id and t (epoch seconds), ``deliveries`` file_id and
    received_at. Returns event_day, days_later, events so far and their share
    of all events of the day, a row for each date on which some arrived.
    Events dated after their arrival are left out.
    """
    arrived = utc_date(F.unix_timestamp("received_at")).alias("arrival_day")
    per_file = events.groupBy("file_id", utc_date("t").alias("event_day")).agg(F.count(F.lit(1)).alias("n"))
    per_day = (per_file.join(deliveries.select("file_id", arrived), "file_id").where(F.col("event_day") <= F.col("arrival_day"))
               .groupBy("event_day", "arrival_day").agg(F.sum("n").alias("n")))
    day = Window.partitionBy("event_day")
    return per_day.select("event_day", F.date_diff("arrival_day", "event_day").alias("days_later"),
                          F.sum("n").over(day.orderBy("arrival_day")).alias("events"), F.sum("n").over(day).alias("all_events")).select(
        "event_day", "days_later", "events", (F.col("events") / F.col("all_events")).alias("share"))
