"""Loading the log tables from a folder of Parquet files.

A folder holds one Parquet dataset per table, named ``<table>.parquet``:
``interaction_log`` (rows already split into text fields), ``log_lines``
(raw CSV text, one row per line), ``landed_files`` (the delivery manifest),
``value_fixes`` (known value corrections) and ``allowed_values``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOG_FIELDS = ("user_id", "timestamp", "action", "source", "device_type")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def interaction_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "interaction_log")


def raw_log(spark: SparkSession, folder: str) -> DataFrame:
    """The five text fields of the interaction log, as a CSV reader returns them."""
    return interaction_log(spark, folder).select(*LOG_FIELDS)


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_files")


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "log_lines")


def value_fixes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "value_fixes")


def allowed_values(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "allowed_values")
