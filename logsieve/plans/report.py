"""The activity report: each user's most frequent actions per source and device.

``activity_report`` is the whole batch job: stage the raw log as typed
Parquet, clean it, count and rank actions, and write the report as
Parquet. The pieces are also available on their own.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.functions.times import parse_timestamp
from logsieve.operators.ranking import count_actions, first_rows, project_report, top_k_per_group
from logsieve.plans.cleaning import LOG_FIELDS, CleaningRun, cleaning_run
from logsieve.sources.parquet import check_separate_paths, read_parquet, write_parquet


def count_and_rank(events: DataFrame, k: int = 3) -> DataFrame:
    """Count each action per user, source and device type and keep the top k.

    Columns: user_id, action, source, device_type, action_count, rank.
    """
    return top_k_per_group(count_actions(events), k)


def report_from_run(run: CleaningRun, k: int = 3) -> DataFrame:
    """The report columns from a cleaning run's surviving rows."""
    return project_report(count_and_rank(run.survivors(), k))


def activity_report_rows(raw: DataFrame, relative_error: float = 0.0, k: int = 3,
                         fixes: Mapping[str, str] | DataFrame | None = None) -> DataFrame:
    """Report rows (user_id, source, device_type, top_action, action_count) of a raw log."""
    return report_from_run(cleaning_run(raw, relative_error, fixes=fixes), k)


def stage_log(raw: DataFrame, staging_path: str) -> DataFrame:
    """Write raw log rows as Parquet with the event time typed; return the staged table.

    Every row is kept; a time that does not parse is stored as NULL.
    """
    typed = raw.withColumn("timestamp", parse_timestamp(F.col("timestamp")))
    write_parquet(typed.select(*LOG_FIELDS), staging_path)
    return read_parquet(raw.sparkSession, staging_path)


def activity_report(raw: DataFrame, staging_path: str, output_path: str, input_path: str | None = None,
                    relative_error: float = 0.01, k: int = 3,
                    fixes: Mapping[str, str] | DataFrame | None = None) -> DataFrame:
    """The whole job: stage, clean, count, rank and write the report.

    relative_error 0.01 matches the original job's approximate statistics;
    pass 0 for exact, reproducible statistics. Input, staging and output
    paths must be distinct and not nested. Returns the report as read back
    from output_path.
    """
    paths = {"staging": staging_path, "output": output_path}
    if input_path is not None:
        paths["input"] = input_path
    check_separate_paths(**paths)
    staged = stage_log(raw, staging_path)
    report = activity_report_rows(staged, relative_error, k, fixes)
    write_parquet(report, output_path)
    return read_parquet(raw.sparkSession, output_path)


def preview_report(spark: SparkSession, report_path: str, n: int = 20) -> DataFrame:
    """The first n rows of a written report in a fixed order, with their position.

    Order: user_id as text ascending, action_count descending, then source,
    device_type and top_action ascending.
    """
    report = read_parquet(spark, report_path)
    order = [F.col("user_id").asc_nulls_first(), F.col("action_count").desc(),
             F.col("source").asc_nulls_first(), F.col("device_type").asc_nulls_first(),
             F.col("top_action").asc_nulls_first()]
    out = first_rows(report, order, n)
    return out.select(F.col("position").cast("int").alias("position"), "user_id", "source",
                      "device_type", "top_action", "action_count")
