"""Committed batches with a delivery ledger, for restartable incremental jobs.

A table is a folder of committed batches ``batch=<n>``; each batch holds
``rows`` (the data) and ``ledger`` (the deliveries it took or skipped). A
batch is written under a hidden temporary name and renamed into place
only when complete, so readers and restarts never see half a batch, and the
ledger commits together with the data it describes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LEDGER_SCHEMA = ("file_id bigint, file_name string, received_at timestamp, status string, "
                 "batch bigint")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_batches(spark: SparkSession, table: str) -> list[int]:
    """Numbers of the committed batches of a table, ascending."""
    fs, root = _fs(spark, table)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch="):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def read_part(spark: SparkSession, table: str, part: str, schema: str | None = None) -> DataFrame | None:
    """One part (rows or ledger) of all committed batches, or None without any."""
    batches = committed_batches(spark, table)
    if not batches:
        return None
    paths = [f"{table}/batch={b}/{part}" for b in batches]
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(*paths)


def read_ledger(spark: SparkSession, table: str) -> DataFrame:
    """Every delivery decision recorded so far (empty without any batch)."""
    ledger = read_part(spark, table, "ledger", LEDGER_SCHEMA)
    return ledger if ledger is not None else spark.createDataFrame([], LEDGER_SCHEMA)


def commit_batch(spark: SparkSession, table: str, rows: DataFrame, ledger: DataFrame) -> int:
    """Write rows and ledger as the next batch; visible only once both are complete."""
    done = committed_batches(spark, table)
    number = (done[-1] + 1) if done else 1
    staging = f"{table}/_writing-{uuid.uuid4().hex}"
    rows.write.mode("errorifexists").parquet(f"{staging}/rows")
    ledger.withColumn("batch", F.lit(number).cast("long")).write.mode("errorifexists").parquet(
        f"{staging}/ledger")
    fs, src = _fs(spark, staging)
    _, dst = _fs(spark, f"{table}/batch={number}")
    if fs.exists(dst) or not fs.rename(src, dst):
        raise RuntimeError(f"batch {number} of {table} was committed by another run")
    return number


def pending_deliveries(files: DataFrame, ledger: DataFrame, layout: str = "csv_rows",
                       limit: int | None = None) -> DataFrame:
    """Deliveries not yet in the ledger, in arrival order, marked 'taken' or 'skipped'.

    A delivery is skipped when its file name was taken before, either in an
    earlier batch or by an earlier delivery of this one. ``limit`` caps how
    many deliveries one run decides (later ones wait for the next run).
    """
    seen = ledger.select("file_id")
    taken_names = ledger.where(F.col("status") == "taken").select("file_name").distinct()
    new = (files.where(F.col("layout") == layout)
           .join(seen, "file_id", "left_anti")
           .select("file_id", "file_name", "received_at"))
    if limit is not None:
        first = Window.orderBy("received_at", "file_id")
        new = new.withColumn("__n", F.row_number().over(first)).where(F.col("__n") <= limit).drop("__n")
    by_name = Window.partitionBy("file_name").orderBy("received_at", "file_id")
    new = new.withColumn("__k", F.row_number().over(by_name))
    new = new.join(taken_names.withColumn("__old", F.lit(True)), "file_name", "left")
    status = F.when((F.col("__k") == 1) & F.col("__old").isNull(), F.lit("taken")).otherwise(F.lit("skipped"))
    return new.select("file_id", "file_name", "received_at", status.alias("status"))
