"""The users who cause a notable share of a log stream, in a fixed amount of state.

The state is a summary of at most ``counters`` users with a count each. A
micro-batch is counted on the cluster and added to it. If more users than that
remain, the largest count that must go is taken off all of them, and only
users with something left stay. Each such cut takes at least counters + 1
times as much off the sum as it takes off any user, so a count is never too
high, and too low by less than 1 / counters of all rows, however the stream is
divided into batches.

The state has two places, which batches use in turn. A batch that is repeated
after a stop finds the state before it untouched, so it neither loses nor
repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

COUNTERS = 10_000
# The row without a user holds the number of all rows counted so far.
STATE_SCHEMA = "user_id string, events bigint, batch bigint"


def _state(spark: SparkSession, out: str, before: int) -> DataFrame:
    """The state after the last complete batch earlier than ``before``."""
    path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path_of(out).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    latest, found = -1, spark.createDataFrame([], STATE_SCHEMA)
    for place in (0, 1):
        if files.exists(path_of(f"{out}/state-{place}/_SUCCESS")):
            stored = spark.read.schema(STATE_SCHEMA).parquet(f"{out}/state-{place}")
            batch = stored.agg(F.max("batch")).first()[0]
            if batch is not None and latest < batch < before:
                latest, found = batch, stored
    return found


def add_counts(state: DataFrame, rows: DataFrame, counters: int) -> DataFrame:
    """Count rows, all with a user, into the state and cut it back to ``counters`` users."""
    batch = rows.rollup("user_id").agg(F.count(F.lit(1)).alias("events"))  # with one row for all users
    counted = state.select("user_id", "events").unionByName(batch).groupBy("user_id").agg(F.sum("events").alias("events")).checkpoint()
    users = counted.where(F.col("user_id").isNotNull())
    highest = users.orderBy(F.desc("events")).limit(counters + 1).agg(F.count("*"), F.min("events")).first()
    cut = highest[1] if highest[0] > counters else 0
    return users.select("user_id", (F.col("events") - cut).alias("events")).where(F.col("events") > 0).unionByName(
        counted.where(F.col("user_id").isNull()))


def start_frequent_users(stream: DataFrame, out: str, checkpoint: str, counters: int = COUNTERS,
                         available_now: bool = True) -> StreamingQuery:
    """Keep the summary of the stream's users under ``out`` up to date; rows without a user take no part."""

    def write(batch: DataFrame, batch_id: int) -> None:
        state = _state(batch.sparkSession, out, batch_id)
        add_counts(state, batch, counters).withColumn("batch", F.lit(batch_id).cast("bigint")).coalesce(1).write.mode(
            "overwrite").parquet(f"{out}/state-{batch_id % 2}")

    writer = (stream.where(F.col("user_id").isNotNull()).select("user_id").writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def frequent_users(spark: SparkSession, out: str, share: float = 0.0004) -> DataFrame:
    """Users with more than ``share`` of all rows so far, by their counts in the summary.

    With c counters, nobody with less is listed, and nobody with more than
    share + 1 / c is missing.
    """
    state = _state(spark, out, 1 << 62)
    total = state.where(F.col("user_id").isNull()).agg(F.max("events")).first()[0] or 0
    return state.where(F.col("user_id").isNotNull() & (F.col("events") > share * total)).select("user_id", "events")
