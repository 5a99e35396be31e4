"""Incremental staging and count upserts over a delivery manifest.

Each run decides every delivery that is new in the manifest (in arrival
order: received_at, then file_id), skips redelivered file names, and
commits the result together with its ledger as one batch. A run that stops
before committing leaves nothing visible, so the next run simply decides
the same deliveries again; a committed delivery is never processed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsieve.functions.times import parse_timestamp
from logsieve.plans.joins import broadcast_if_small
from logsieve.streaming import ledger as L

KEYS = ("user_id", "action", "source", "device_type")
STAGED_SCHEMA = ("file_id bigint, user_id string, timestamp timestamp, action string, "
                 "source string, device_type string")
COUNTS_SCHEMA = ("user_id string, action string, source string, device_type string, "
                 "action_count bigint, last_file_id bigint")


def ingest_new_deliveries(files: DataFrame, log: DataFrame, table: str,
                          max_deliveries: int | None = None) -> int | None:
    """Append the rows of newly taken deliveries to a staged table; return the batch number.

    Rows keep file_id and their text fields; the time is parsed. Returns
    None when there is nothing new.
    """
    spark = files.sparkSession
    decided = L.pending_deliveries(files, L.read_ledger(spark, table), limit=max_deliveries).cache()
    try:
        if decided.limit(1).count() == 0:
            return None
        taken = broadcast_if_small(decided.where(F.col("status") == "taken").select("file_id"))
        rows = log.join(taken, "file_id").select(
            "file_id", "user_id", parse_timestamp(F.col("timestamp")).alias("timestamp"),
            "action", "source", "device_type")
        return L.commit_batch(spark, table, rows, decided)
    finally:
        decided.unpersist()


def staged_rows(spark: SparkSession, table: str) -> DataFrame:
    """All committed staged rows."""
    rows = L.read_part(spark, table, "rows", STAGED_SCHEMA)
    return rows if rows is not None else spark.createDataFrame([], STAGED_SCHEMA)


def current_counts(spark: SparkSession, table: str) -> DataFrame:
    """The latest committed version of an upserted counts table."""
    batches = L.committed_batches(spark, table)
    if not batches:
        return spark.createDataFrame([], COUNTS_SCHEMA)
    return spark.read.schema(COUNTS_SCHEMA).parquet(f"{table}/batch={batches[-1]}/rows")


def upsert_new_deliveries(files: DataFrame, log: DataFrame, table: str,
                          max_deliveries: int | None = None) -> int | None:
    """Merge the counts of newly taken deliveries into a stored counts table.

    Complete rows (no NULL key) of each delivery are counted per key and
    added to the stored count, or inserted; last_file_id is the latest
    delivery, in arrival order, that changed the row. Each run writes the
    merged table as a new version, committed with its ledger.
    """
    spark = files.sparkSession
    decided = L.pending_deliveries(files, L.read_ledger(spark, table), limit=max_deliveries).cache()
    try:
        if decided.limit(1).count() == 0:
            return None
        arrival = F.row_number().over(Window.orderBy("received_at", "file_id"))
        taken = broadcast_if_small(decided.where(F.col("status") == "taken")
                                   .select("file_id", arrival.alias("arrival")))
        complete = F.lit(True)
        for k in KEYS:
            complete = complete & F.col(k).isNotNull()
        delta = (log.where(complete).join(taken, "file_id")
                 .groupBy(*KEYS).agg(F.count(F.lit(1)).alias("added"), F.max("arrival").alias("arrival"))
                 .join(taken.withColumnRenamed("file_id", "delta_last"), "arrival").drop("arrival"))
        old = current_counts(spark, table)
        merged = old.join(delta, list(KEYS), "full_outer").select(
            *KEYS,
            (F.coalesce("action_count", F.lit(0)) + F.coalesce("added", F.lit(0))).cast("long")
            .alias("action_count"),
            F.coalesce("delta_last", "last_file_id").alias("last_file_id"))
        return L.commit_batch(spark, table, merged, decided)
    finally:
        decided.unpersist()
