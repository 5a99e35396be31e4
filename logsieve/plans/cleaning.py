"""The cleaning pipeline over a raw interaction log.

Steps, in this order (the order changes the answer):

1. parse the event-time text; a malformed time becomes NULL;
2. fill missing times with the median of all parsed times (every row
   counts, complete or not);
3. drop rows missing user_id, action, source or device_type;
4. correct known value typos (by default only device type 'désktop');
5. drop rows whose time lies outside the Tukey fences of the remaining
   rows, imputed times included.

With exact statistics, the median and both quartiles come from two passes
that shuffle only small summaries (see ``exact_statistics``), and the
statistics enter the row plan as literals: the log is read twice for the
statistics and once for the rows, however large it is, and only a few
numbers come back to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsieve.functions.times import format_epoch_seconds, seconds_to_timestamp, to_epoch_seconds, \
    with_epoch_seconds
from logsieve.operators import stats
from logsieve.operators.stats import literal_rows
from logsieve.operators.cleaning import DEVICE_TYPO_FIX, fix_values_from_table, replace_values, within

LOG_FIELDS = ("user_id", "timestamp", "action", "source", "device_type")
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
REQUIRED = ("user_id", "action", "source", "device_type")


def typed_log(raw: DataFrame, time_column: str = "timestamp",
              required: Sequence[str] = REQUIRED) -> DataFrame:
    """Raw rows plus ``t`` (parsed whole epoch seconds) and ``complete``.

    The raw columns are kept unchanged. If the time column is already a
    timestamp it is not parsed again.
    """
    if raw.schema[time_column].dataType.typeName() in ("timestamp", "timestamp_ntz"):
        typed = raw.select("*", to_epoch_seconds(F.col(time_column)).alias("t"))
    else:
        typed = with_epoch_seconds(raw, time_column, "t")
    complete = F.lit(True)
    for c in required:
        complete = complete & F.col(c).isNotNull()
    return typed.withColumn("complete", complete)


STATISTICS_SCHEMA = (("n", "bigint"), ("median", "bigint"), ("k", "bigint"), ("q1", "bigint"),
                     ("q3", "bigint"), ("low", "double"), ("high", "double"))


@dataclass(frozen=True)
class CleaningStatistics:
    """The numbers one cleaning run uses, in epoch seconds."""

    n: int
    median: int | None
    k: int
    q1: int | None
    q3: int | None
    low: float | None
    high: float | None

    def as_dataframe(self, spark: SparkSession) -> DataFrame:
        return literal_rows(spark, [self.__dict__], STATISTICS_SCHEMA)


def _fences(q1, q3, multiplier: float):
    if q1 is None or q3 is None:
        return None, None
    iqr = float(q3) - float(q1)
    return float(q1) - multiplier * iqr, float(q3) + multiplier * iqr


def _ranks_held(counts: DataFrame, key: str, group: Sequence[str], n: Column, k: Column,
                untimed: Column, before: tuple[Column, Column]) -> DataFrame:
    """Of (key, timed, whole) counts, those keys that hold the median or a quartile.

    Keys are searched in order, per group. ``timed`` counts all rows of a key
    and ``whole`` the complete ones; ``untimed`` complete rows without a time
    join the key that holds the median. ``before`` gives how many of each lie
    ahead of the group.
    """
    upto = Window.partitionBy(*group).orderBy(key)

    def holds(rank: Column, through: str, rows: str) -> Column:
        return (F.col(through) >= rank) & (F.col(through) - F.col(rows) < rank)

    medians = (counts.select("*", n.alias("n"), k.alias("k"), untimed.alias("untimed"))
               .withColumn("timed_through", before[0] + F.sum("timed").over(upto))
               .withColumn("median", holds(F.ceil(F.col("n") / 2), "timed_through", "timed")))
    return (medians.withColumn("whole", F.col("whole") + F.when(F.col("median"), F.col("untimed")).otherwise(0))
            .withColumn("whole_through", before[1] + F.sum("whole").over(upto))
            .withColumn("q1", holds(F.ceil(F.col("k") / 4), "whole_through", "whole"))
            .withColumn("q3", holds(F.ceil(F.col("k") * 3 / 4), "whole_through", "whole"))
            .where(F.col("median") | F.col("q1") | F.col("q3")))


def _near(typed: DataFrame, time_column: str, buckets: Sequence[int], shift: int) -> Column:
    """For stored timestamps, a filter on the buckets' time ranges that the scan can use."""
    if typed.schema[time_column].dataType.typeName() != "timestamp":
        return F.lit(True)
    near = F.lit(False)
    for b in buckets:
        near = near | F.col(time_column).between(F.timestamp_seconds(F.lit((b << shift) - 1)),
                                                 F.timestamp_seconds(F.lit((b + 1) << shift)))
    return near


def exact_statistics(typed: DataFrame, multiplier: float = 1.5, shift: int = stats.DEFAULT_SHIFT,
                     time_column: str = "timestamp") -> CleaningStatistics:
    """Exact median, quartiles and fences in two passes over the log.

    Pass 1 counts rows per time bucket of 2**shift seconds and finds the
    buckets of the median and the quartiles; every imputed time equals the
    median, so it is known then in which bucket it lies. Pass 2 counts rows per
    second inside those (at most three) buckets. Both passes shuffle small
    counts, never the rows, and at most three rows return to the driver.
    """
    timed = F.when(F.col("bucket").isNotNull(), F.col("rows")).otherwise(0)
    every = Window.partitionBy()
    coarse = (typed.groupBy(F.shiftright("t", shift).alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("complete").alias("complete"))
        .select("bucket", timed.alias("timed"), "complete",
                F.when(F.col("bucket").isNotNull(), F.col("complete")).otherwise(0).alias("whole")))
    zero = F.lit(0)
    found = _ranks_held(coarse, "bucket", (), F.sum("timed").over(every), F.sum("complete").over(every),
                        F.sum(F.col("complete") - F.col("whole")).over(every), (zero, zero)).collect()
    found = [r for r in found if r["bucket"] is not None]
    if not any(r["median"] for r in found):
        return CleaningStatistics(0, None, 0, None, None, None, None)
    n, k, untimed = found[0]["n"], found[0]["k"], found[0]["untimed"]

    buckets = [r["bucket"] for r in found]
    ahead = literal_rows(typed.sparkSession, [
        {"bucket": r["bucket"], "timed_before": r["timed_through"] - r["timed"],
         "whole_before": r["whole_through"] - r["whole"]} for r in found],
        (("bucket", "bigint"), ("timed_before", "bigint"), ("whole_before", "bigint")))
    bucket = F.shiftright("t", shift)
    fine = (typed.where(_near(typed, time_column, buckets, shift) & bucket.isin(buckets))
            .groupBy("t").agg(F.count(F.lit(1)).alias("timed"), F.count_if("complete").alias("whole"))
            .withColumn("bucket", bucket).join(F.broadcast(ahead), "bucket"))
    held = _ranks_held(fine, "t", ("bucket",), F.lit(n), F.lit(k), F.lit(untimed),
                       (F.col("timed_before"), F.col("whole_before"))).collect()
    median, q1, q3 = (next((r["t"] for r in held if r[c]), None) for c in ("median", "q1", "q3"))
    low, high = _fences(q1, q3, multiplier)
    return CleaningStatistics(n, median, k, q1, q3, low, high)


def approx_statistics(typed: DataFrame, relative_error: float = 0.01,
                      multiplier: float = 1.5) -> CleaningStatistics:
    """As exact_statistics, with median and quartiles from the quantile sketch.

    The same median value fills the missing times and feeds the quartiles.
    """
    accuracy = max(1, int(round(1.0 / relative_error)))
    first = typed.agg(F.count("t").alias("n"),
                      F.percentile_approx("t", 0.5, accuracy).alias("m")).first()
    median = first["m"]
    moved = typed.where(F.col("complete")).select(
        F.coalesce(F.col("t"), F.lit(median).cast("long")).alias("v"))
    second = moved.agg(F.count("v").alias("k"),
                       F.percentile_approx("v", [0.25, 0.75], accuracy).alias("q")).first()
    q1, q3 = (second["q"] or [None, None])
    low, high = _fences(q1, q3, multiplier)
    return CleaningStatistics(first["n"], median, second["k"], q1, q3, low, high)


@dataclass
class CleaningRun:
    """One cleaning run: typed rows, their statistics and the views derived from them."""

    typed: DataFrame
    stats: CleaningStatistics
    fixes: Mapping[str, str] | DataFrame | None = None
    fix_columns: Sequence[str] = ("action", "source", "device_type")
    fix_column: str = "device_type"

    @property
    def statistics(self) -> DataFrame:
        return self.stats.as_dataframe(self.typed.sparkSession)

    def cleaned_time(self) -> Column:
        return F.coalesce(F.col("t"), F.lit(self.stats.median).cast("long"))

    def inside_fences(self) -> Column:
        """Whether the cleaned time lies within the fences, both inclusive."""
        if self.stats.low is None:
            return F.lit(False)
        return within(self.cleaned_time(), self.stats.low, self.stats.high)

    def _fixed(self, df: DataFrame) -> DataFrame:
        if isinstance(self.fixes, DataFrame):
            return fix_values_from_table(df, self.fixes, self.fix_columns)
        mapping = DEVICE_TYPO_FIX if self.fixes is None else self.fixes
        return df.withColumn(self.fix_column, replace_values(F.col(self.fix_column), mapping))

    def survivors(self) -> DataFrame:
        """Typed rows that survive cleaning, with ``clean_t`` in epoch seconds."""
        rows = self.typed.where(F.col("complete") & self.inside_fences())
        return self._fixed(rows.withColumn("clean_t", self.cleaned_time()))

    def cleaned(self, time_as: str = "text") -> DataFrame:
        """The cleaned log: user_id, timestamp, action, source, device_type.

        time_as='text' gives 'yyyy-MM-dd HH:mm:ss' in UTC, 'timestamp' a real
        timestamp and 'seconds' the epoch seconds.
        """
        t = F.col("clean_t")
        out = {"text": format_epoch_seconds(t), "timestamp": seconds_to_timestamp(t),
               "seconds": t}[time_as]
        return self.survivors().select("user_id", out.alias("timestamp"), "action", "source",
                                       "device_type")

    def quarantine(self, keep: Sequence[str] = ("file_id",) + LOG_FIELDS) -> DataFrame:
        """Rows that cleaning removes, with reason 'incomplete' or 'outlier'."""
        reason = F.when(~F.col("complete"), F.lit("incomplete")).otherwise(F.lit("outlier"))
        dropped = self.typed.where(~(F.col("complete") & self.inside_fences()))
        return dropped.select(*keep, reason.alias("reason"), F.col("t").isNull().alias("time_imputed"))

    def write_outcomes(self, folder: str) -> tuple[DataFrame, DataFrame]:
        """Write the cleaned log and the quarantine in one pass; return both, read back.

        Every row goes to ``folder/outcome=cleaned`` or
        ``folder/outcome=quarantine`` of one Parquet table, so the log is
        read and parsed once for both outputs. Quarantined rows keep their
        raw values; cleaned rows carry the cleaned time and corrected values.
        """
        raw = ("action", "source", "device_type")
        kept = F.col("complete") & self.inside_fences()
        flagged = self.typed.select("*", kept.alias("__kept"),
                                    *[F.col(c).alias(f"__raw_{c}") for c in raw])
        fixed = self._fixed(flagged)
        reason = F.when(~F.col("complete"), F.lit("incomplete")).otherwise(F.lit("outlier"))
        rows = fixed.select(
            F.when(F.col("__kept"), F.lit("cleaned")).otherwise(F.lit("quarantine")).alias("outcome"),
            "file_id", "user_id", F.col("timestamp").alias("raw_timestamp"),
            *[F.col(f"__raw_{c}").alias(f"raw_{c}") for c in raw],
            F.when(F.col("__kept"), format_epoch_seconds(self.cleaned_time())).alias("clean_timestamp"),
            *[F.when(F.col("__kept"), F.col(c)).alias(f"clean_{c}") for c in raw],
            F.when(~F.col("__kept"), reason).alias("reason"),
            F.when(~F.col("__kept"), F.col("t").isNull()).alias("time_imputed"))
        spark = self.typed.sparkSession
        before = spark.conf.get(OPEN_FILES, None)
        spark.conf.set(OPEN_FILES, 2)  # one for each outcome, so that rows need not be sorted by it
        try:
            rows.write.mode("overwrite").partitionBy("outcome").parquet(folder)
        finally:
            spark.conf.unset(OPEN_FILES) if before is None else spark.conf.set(OPEN_FILES, before)
        both = spark.read.schema(rows.schema).parquet(folder)  # also for an empty log
        cleaned = both.where(F.col("outcome") == "cleaned").select(
            "user_id", F.col("clean_timestamp").alias("timestamp"),
            *[F.col(f"clean_{c}").alias(c) for c in raw])
        quarantine = both.where(F.col("outcome") == "quarantine").select(
            "file_id", "user_id", F.col("raw_timestamp").alias("timestamp"),
            *[F.col(f"raw_{c}").alias(c) for c in raw], "reason", "time_imputed")
        return cleaned, quarantine

    def audit(self, time_column: str = "timestamp") -> DataFrame:
        """Rows in, rows out and values changed per cleaning step, in one aggregation.

        The fix step counts complete rows in which the corrections change at
        least one value (the single device typo, a mapping, or a fix table).
        """
        t_null = F.col("t").isNull()
        has_median = F.lit(self.stats.median is not None)
        if isinstance(self.fixes, DataFrame):
            cols = list(self.fix_columns)
            base = self.typed.select("*", *[F.col(c).alias(f"__was_{c}") for c in cols])
            source = fix_values_from_table(base, self.fixes, cols)
            wrong = F.lit(False)
            for c in cols:
                wrong = wrong | ~F.col(c).eqNullSafe(F.col(f"__was_{c}"))
        else:
            mapping = self.fixes if isinstance(self.fixes, Mapping) else DEVICE_TYPO_FIX
            source = self.typed
            wrong = F.col(self.fix_column).isin(list(mapping))
        counts = source.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col(time_column).isNotNull() & t_null).alias("unparsed"),
            F.count_if(t_null & has_median).alias("imputed"),
            F.count_if(F.col("complete")).alias("complete"),
            F.count_if(F.col("complete") & wrong).alias("fixed"),
            F.count_if(F.col("complete") & self.inside_fences()).alias("kept"),
        )
        zero = F.lit(0).cast("long")

        def step(order, name, rows_in, rows_out, changed):
            return F.struct(F.lit(order).alias("step_order"), F.lit(name).alias("step"),
                            rows_in.alias("rows_in"), rows_out.alias("rows_out"),
                            changed.alias("values_changed"))

        rows, complete = F.col("rows"), F.col("complete")
        steps = F.array(
            step(1, "parse", rows, rows, F.col("unparsed")),
            step(2, "impute", rows, rows, F.col("imputed")),
            step(3, "drop_incomplete", rows, complete, zero),
            step(4, "fix_values", complete, complete, F.col("fixed")),
            step(5, "remove_outliers", complete, F.col("kept"), zero),
        )
        return counts.select(F.inline(steps))


def cleaning_run(raw: DataFrame, relative_error: float = 0.0, multiplier: float = 1.5,
                 fixes: Mapping[str, str] | DataFrame | None = None,
                 time_column: str = "timestamp") -> CleaningRun:
    """Type the raw rows and compute the run's statistics.

    Statistics are computed now, in two jobs; the row views stay lazy.
    """
    typed = typed_log(raw, time_column)
    if relative_error and relative_error > 0:
        st = approx_statistics(typed, relative_error, multiplier)
    else:
        st = exact_statistics(typed, multiplier, time_column=time_column)
    return CleaningRun(typed=typed, stats=st, fixes=fixes)


def clean_logs(raw: DataFrame, relative_error: float = 0.0, multiplier: float = 1.5,
               fixes: Mapping[str, str] | DataFrame | None = None, time_as: str = "text") -> DataFrame:
    """Clean a raw log; see the module docstring for the steps."""
    return cleaning_run(raw, relative_error, multiplier, fixes).cleaned(time_as)
