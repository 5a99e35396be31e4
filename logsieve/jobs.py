"""Ready-made jobs over a folder of log tables.

Each function takes a SparkSession and the folder holding the tables
(``interaction_log.parquet``, ``log_lines.parquet``, ``landed_files.parquet``,
``value_fixes.parquet``, ``allowed_values.parquet``) and returns a
DataFrame. Jobs that must write (staging, reports, quarantine) write under
``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve import tables
from logsieve.functions.times import format_epoch_seconds, parse_timestamp, with_epoch_seconds
from logsieve.operators import changes, cleaning, quality, ranking, spelling, stats
from logsieve.plans import journeys, periods, ranges, report, visits
from logsieve.plans.cleaning import cleaning_run
from logsieve.session import work_folder
from logsieve.sources import csv_text
from logsieve.sources.parquet import read_parquet, write_parquet

# Bounds of the range filter job: the four weeks the log covers, in UTC.
RANGE_LOW = "2026-03-02 00:00:00"
RANGE_HIGH = "2026-03-29 23:59:59"


def _with_t(df: DataFrame) -> DataFrame:
    return with_epoch_seconds(df, "timestamp", "__t")


def epoch_of(text: str) -> int:
    """Whole epoch seconds of a 'yyyy-MM-dd HH:mm:ss' UTC time."""
    moment = datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)
    return int(moment.timestamp())


# -- scalar functions -----------------------------------------------------------

def parse_timestamp_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct non-null time text and its lenient parse."""
    texts = tables.interaction_log(spark, folder).select("timestamp").where(
        F.col("timestamp").isNotNull()).distinct()
    return texts.select(F.col("timestamp").alias("timestamp_text"),
                        parse_timestamp(F.col("timestamp")).alias("parsed"))


def to_epoch_seconds_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct parseable time text and its whole epoch seconds."""
    texts = tables.interaction_log(spark, folder).select("timestamp").where(
        F.col("timestamp").isNotNull()).distinct()
    seconds = with_epoch_seconds(texts, "timestamp", "epoch_seconds")
    return seconds.where(F.col("epoch_seconds").isNotNull()).select(
        F.col("timestamp").alias("timestamp_text"), "epoch_seconds")


def format_epoch_seconds_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct epoch second of the log and its UTC text."""
    secs = to_epoch_seconds_job(spark, folder).select("epoch_seconds").distinct()
    return secs.select("epoch_seconds", format_epoch_seconds(F.col("epoch_seconds")).alias("formatted"))


# -- row operators ---------------------------------------------------------------

def fill_nulls_job(spark: SparkSession, folder: str) -> DataFrame:
    """Missing device types become 'unknown'."""
    return cleaning.fill_nulls(tables.interaction_log(spark, folder), "device_type", "unknown")


def drop_incomplete_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the stored log with no NULL in any column."""
    return cleaning.drop_incomplete(tables.interaction_log(spark, folder))


def fix_values_job(spark: SparkSession, folder: str) -> DataFrame:
    """The stored log with the 'désktop' device typo corrected."""
    return cleaning.fix_values(tables.interaction_log(spark, folder))


def fix_values_from_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """The stored log with every known value correction applied once."""
    return cleaning.fix_values_from_table(tables.interaction_log(spark, folder),
                                          tables.value_fixes(spark, folder))


def range_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose parsed time, in whole seconds, lies in the log's four weeks."""
    log = tables.interaction_log(spark, folder)
    kept = _with_t(log).where(cleaning.within(F.col("__t"), epoch_of(RANGE_LOW), epoch_of(RANGE_HIGH)))
    return kept.select(*log.columns)


def impute_median_job(spark: SparkSession, folder: str, relative_error: float = 0.0) -> DataFrame:
    """The stored log with times as epoch seconds and missing ones set to the median."""
    log = tables.interaction_log(spark, folder)
    typed = _with_t(log).select(*[F.col("__t").alias(c) if c == "timestamp" else F.col(c)
                                  for c in log.columns])
    return cleaning.impute_median(typed, "timestamp", relative_error)


def impute_median_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    """As impute_median_job with a median of rank error 0.01."""
    return impute_median_job(spark, folder, 0.01)


def remove_outliers_job(spark: SparkSession, folder: str, relative_error: float = 0.0) -> DataFrame:
    """Rows inside the Tukey fences of all parsed times, one pass."""
    log = tables.interaction_log(spark, folder)
    kept = cleaning.remove_outliers(_with_t(log), "__t", relative_error=relative_error)
    return kept.select(*log.columns)


def remove_outliers_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    """As remove_outliers_job with quartiles of rank error 0.01."""
    return remove_outliers_job(spark, folder, 0.01)


def remove_outliers_until_stable_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows left once repeated Tukey passes stop removing anything; the passes are written as a report."""
    log = tables.interaction_log(spark, folder)
    kept, passes = cleaning.remove_outliers_until_stable(_with_t(log), "__t")
    write_parquet(passes, f"{work_folder(spark, 'outliers')}/passes")
    return kept.select(*log.columns)


def outlier_passes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, quartiles, fences and losses of each pass of repeated outlier removal."""
    return cleaning.remove_outliers_until_stable(_with_t(tables.interaction_log(spark, folder)), "__t")[1]


# -- statistics ------------------------------------------------------------------

def quantiles_job(spark: SparkSession, folder: str, relative_error: float = 0.0) -> DataFrame:
    """Quartiles and median of the parsed times, as epoch seconds."""
    log = _with_t(tables.interaction_log(spark, folder))
    return stats.quantiles(log, "__t", (0.25, 0.5, 0.75), relative_error)


def quantiles_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    """As quantiles_job from the mergeable sketch, rank error 0.01."""
    return quantiles_job(spark, folder, 0.01)


def tukey_fences_job(spark: SparkSession, folder: str) -> DataFrame:
    """q1, q3, iqr and the fences of the parsed times."""
    return stats.tukey_fences(_with_t(tables.interaction_log(spark, folder)), "__t")


# -- cleaning --------------------------------------------------------------------

def clean_logs_job(spark: SparkSession, folder: str) -> DataFrame:
    """The log cleaned with exact statistics; times as UTC text."""
    return cleaning_run(tables.raw_log(spark, folder)).cleaned("text")


def clean_logs_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    """The log cleaned with sketch statistics of rank error 0.01."""
    return cleaning_run(tables.raw_log(spark, folder), relative_error=0.01).cleaned("text")


def clean_logs_typed_job(spark: SparkSession, folder: str) -> DataFrame:
    """The exactly cleaned log with the time as a timestamp."""
    return cleaning_run(tables.raw_log(spark, folder)).cleaned("timestamp")


def cleaning_statistics_job(spark: SparkSession, folder: str) -> DataFrame:
    """The median, quartiles and fences of one exact cleaning run, with n and k."""
    return cleaning_run(tables.raw_log(spark, folder)).statistics


def stage_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows in, rows out and values changed per cleaning step."""
    return cleaning_run(tables.raw_log(spark, folder)).audit()


def quarantine_rejected_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows cleaning drops, with the reason, written beside the cleaned log in the same pass."""
    run = cleaning_run(tables.interaction_log(spark, folder))
    _, quarantine = run.write_outcomes(f"{work_folder(spark, 'cleaned')}/outcomes")
    return quarantine


def dropped_users_job(spark: SparkSession, folder: str) -> DataFrame:
    """Users of the raw log missing from the report, with why their rows went."""
    run = cleaning_run(tables.raw_log(spark, folder))
    typed = run.typed.where(F.col("user_id").isNotNull())
    kept = F.col("complete") & run.inside_fences()
    per_user = typed.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(~F.col("complete")).alias("incomplete_rows"),
        F.count_if(F.col("complete") & ~run.inside_fences()).alias("outlier_rows"),
        F.count_if(kept).alias("kept"))
    return per_user.where(F.col("kept") == 0).select(
        "user_id", "raw_rows", "incomplete_rows", "outlier_rows")


# -- counting and ranking ----------------------------------------------------------

def count_actions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per (user, action, source, device) of the uncleaned log."""
    return ranking.count_actions(tables.raw_log(spark, folder))


def rank_actions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every action count numbered within its user, source and device."""
    return ranking.rank_actions(count_actions_job(spark, folder))


def top_k_per_group_job(spark: SparkSession, folder: str) -> DataFrame:
    """The three highest counts per user, source and device, rank kept."""
    return ranking.top_k_per_group(count_actions_job(spark, folder), 3)


def count_and_rank_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count and keep the top three actions of the log taken as cleaned."""
    return report.count_and_rank(tables.raw_log(spark, folder), 3)


def project_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """count_and_rank shaped into the report's five columns."""
    return ranking.project_report(count_and_rank_job(spark, folder))


def sort_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """All action counts with their position in user-then-count order."""
    counts = count_actions_job(spark, folder)
    order = [F.col("user_id").asc_nulls_first(), F.col("action_count").desc(),
             F.col("action").asc_nulls_first(), F.col("source").asc_nulls_first(),
             F.col("device_type").asc_nulls_first()]
    out = ranking.with_global_position(counts, order)
    return out.select("position", "user_id", "action", "source", "device_type", "action_count")


def activity_report_exact_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows with exact statistics, without writing files."""
    return report.activity_report_rows(tables.raw_log(spark, folder), 0.0)


def top_actions_with_ties_job(spark: SparkSession, folder: str) -> DataFrame:
    """The top three actions per group, keeping every action tied at the cut."""
    run = cleaning_run(tables.raw_log(spark, folder))
    top = ranking.top_k_with_ties(ranking.count_actions(run.survivors()), 3)
    return top.select("user_id", "source", "device_type", F.col("action").alias("top_action"),
                      "action_count", F.col("rank").cast("int"))


def top_actions_overall_job(spark: SparkSession, folder: str) -> DataFrame:
    """The three most frequent actions per source and device across all users."""
    run = cleaning_run(tables.raw_log(spark, folder))
    counts = ranking.count_actions(run.survivors(), ("source", "device_type", "action"))
    top = ranking.top_k_per_group(counts, 3, group=("source", "device_type"))
    return top.select("source", "device_type", F.col("action").alias("top_action"),
                      "action_count", "rank")


def most_active_users_job(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The n users with the most cleaned events, with their share of all events."""
    run = cleaning_run(tables.raw_log(spark, folder))
    per_user = run.survivors().groupBy("user_id").agg(F.count(F.lit(1)).alias("events")).checkpoint()
    total = per_user.agg(F.sum("events")).scalar()
    order = [F.col("events").desc(), F.col("user_id").asc_nulls_first()]
    top = ranking.first_rows(per_user, order, n, name="rank")
    return top.select("user_id", "events", F.col("rank").cast("int"),
                      (F.col("events") / total).alias("share"))


def top_actions_by_period_job(spark: SparkSession, folder: str) -> DataFrame:
    """Top three actions per user, source and device in every hour, day, week and month."""
    run = cleaning_run(tables.raw_log(spark, folder))
    return periods.top_actions_by_period(run.survivors(), n_events=run.stats.k)


def action_counts_by_period_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily action counts per user, source and device of the cleaned log."""
    run = cleaning_run(tables.raw_log(spark, folder))
    return periods.daily_counts(run.survivors())


def activity_report_fixed_values_job(spark: SparkSession, folder: str) -> DataFrame:
    """The exact report with every known value correction applied while cleaning."""
    return report.activity_report_rows(tables.raw_log(spark, folder), 0.0,
                                       fixes=tables.value_fixes(spark, folder))


# -- visits and users over time ----------------------------------------------------

def _timed_events(spark: SparkSession, folder: str) -> DataFrame:
    return visits.timed_events(cleaning_run(tables.raw_log(spark, folder)))


def session_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Visits of every user, with length, events and purchases, written as Parquet."""
    out = f"{work_folder(spark, 'sessions')}/sessions"
    write_parquet(visits.sessions(_timed_events(spark, folder)), out)
    return read_parquet(spark, out)


def action_transitions_job(spark: SparkSession, folder: str) -> DataFrame:
    """What users do next within a visit."""
    return visits.action_transitions(_timed_events(spark, folder))


def conversion_funnel_job(spark: SparkSession, folder: str) -> DataFrame:
    """Users who view, add to the cart and purchase, per source and device type."""
    return visits.conversion_funnel(_timed_events(spark, folder))


def active_users_by_period_job(spark: SparkSession, folder: str) -> DataFrame:
    """Active users and their events per day, week and month, with totals."""
    return visits.active_users_by_period(_timed_events(spark, folder))


def weekly_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many users first seen in a week come back in later weeks."""
    return visits.weekly_retention(_timed_events(spark, folder))


def likely_buyers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every user's learned chance of a purchase in the log's last seven days."""
    from logsieve.operators.buyers import likely_buyers, user_days

    days = f"{work_folder(spark, 'buyers')}/user_days"
    write_parquet(user_days(_timed_events(spark, folder)), days)
    return likely_buyers(read_parquet(spark, days))


def peak_visits_job(spark: SparkSession, folder: str) -> DataFrame:
    """The most visits open at the same moment on each day."""
    return visits.peak_visits(_timed_events(spark, folder))


def purchase_searches_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every purchase with the search behind it, written as Parquet."""
    out = f"{work_folder(spark, 'purchases')}/purchases"
    write_parquet(journeys.searches_behind_purchases(_timed_events(spark, folder)), out)
    return read_parquet(spark, out)


def frequent_action_paths_job(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive actions that at least one in 1,000 visits hold."""
    return journeys.frequent_paths(_timed_events(spark, folder))


def traffic_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lasting changes in the hourly counts of every allowed action, source and device type."""
    return changes.traffic_changes(_timed_events(spark, folder), tables.allowed_values(spark, folder))


def user_segments_job(spark: SparkSession, folder: str) -> DataFrame:
    """Six segments of users by their actions, sources and device types."""
    from logsieve.operators.segments import user_segments

    allowed = tables.allowed_values(spark, folder).where(F.col("column_name").isin("action", "source", "device_type"))
    return user_segments(_timed_events(spark, folder), allowed)


# -- answers for date ranges from stored summaries -----------------------------------

def users_by_date_range_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users of every range of dates, from one stored sketch a date."""
    summaries = f"{work_folder(spark, 'daily_users')}/summaries"
    ranges.store_daily_users(_timed_events(spark, folder), summaries)
    return ranges.users_by_date_range(spark, summaries)


def time_quartiles_by_date_range_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles of event times for every range of arrival dates, from one stored sketch a delivery."""
    summaries = f"{work_folder(spark, 'delivery_times')}/summaries"
    files = tables.landed_files(spark, folder).where(F.col("layout") == "csv_rows")
    ranges.add_delivery_times(tables.interaction_log(spark, folder), files, summaries)
    return ranges.time_quartiles_by_date_range(spark, summaries, files)


# -- whole jobs with files -----------------------------------------------------------

def activity_report_job(spark: SparkSession, folder: str, relative_error: float = 0.01) -> DataFrame:
    """Stage, clean (sketch statistics), rank and write the report; return it."""
    out = work_folder(spark, "activity_report")
    return report.activity_report(tables.raw_log(spark, folder), f"{out}/staged", f"{out}/report",
                                  input_path=tables.table_path(folder, "interaction_log"),
                                  relative_error=relative_error)


def activity_report_exact_job(spark: SparkSession, folder: str) -> DataFrame:
    """As activity_report_job with exact statistics."""
    return activity_report_job(spark, folder, 0.0)


def preview_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The first 20 rows of the written exact report, in its fixed order."""
    out = work_folder(spark, "preview")
    report.activity_report(tables.raw_log(spark, folder), f"{out}/staged", f"{out}/report",
                           input_path=tables.table_path(folder, "interaction_log"), relative_error=0.0)
    return report.preview_report(spark, f"{out}/report")


def parquet_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """The stored log read back from Parquet with its own schema."""
    return read_parquet(spark, tables.table_path(folder, "interaction_log"))


def parquet_overwrite_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the manifest, then the log, to one path; read back what remains."""
    path = f"{work_folder(spark, 'overwrite')}/table"
    write_parquet(tables.landed_files(spark, folder), path)
    write_parquet(tables.interaction_log(spark, folder), path)
    return read_parquet(spark, path)


# -- CSV text ------------------------------------------------------------------------

def _csv_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    files = tables.landed_files(spark, folder).where(F.col("layout") == "csv_text")
    return tables.log_lines(spark, folder), files


def csv_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the landed CSV text files, all fields as text, bound by each header.

    Files rejected for their header are written as a report.
    """
    lines, files = _csv_inputs(spark, folder)
    write_parquet(csv_text.rejected_files(lines, files), f"{work_folder(spark, 'csv_scan')}/rejected_files")
    return csv_text.lines_to_rows(lines, files)


def validate_log_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Header status and line-shape counts of every landed CSV text file."""
    lines, files = _csv_inputs(spark, folder)
    return csv_text.validate_files(lines, files)


def quarantine_csv_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the CSV text files and return the lines kept aside, with the reason.

    The quarantined lines are written beside the staged table.
    """
    out = work_folder(spark, "csv_stage")
    stage_csv(spark, folder, out)
    return read_parquet(spark, f"{out}/quarantine")


def stage_csv(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Stage the landed CSV text files under out/: rows, rejected files, quarantined lines."""
    lines, files = _csv_inputs(spark, folder)
    headers = csv_text.file_headers(lines, files).persist()
    try:
        write_parquet(csv_text.stage_rows(csv_text.lines_to_rows(lines, files, headers=headers)),
                      f"{out}/staged")
        write_parquet(csv_text.rejected_files(lines, files, headers=headers), f"{out}/rejected_files")
        write_parquet(csv_text.quarantined_lines(lines, files, headers=headers), f"{out}/quarantine")
    finally:
        headers.unpersist()
    return read_parquet(spark, f"{out}/staged")


def csv_to_parquet_job(spark: SparkSession, folder: str) -> DataFrame:
    """Landed CSV text staged as typed Parquet, read back."""
    return stage_csv(spark, folder, work_folder(spark, "csv_stage"))


def activity_report_from_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    """The exact report from the landed CSV text files: stage, clean, rank, write."""
    out = work_folder(spark, "csv_report")
    staged = stage_csv(spark, folder, out)
    rows = report.activity_report_rows(staged, 0.0)
    write_parquet(rows, f"{out}/report")
    return read_parquet(spark, f"{out}/report")


# -- quality -------------------------------------------------------------------------

def profile_raw_log_job(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs, blanks, distinct values, unparseable times and lengths per raw column."""
    return quality.profile_columns(tables.raw_log(spark, folder))


def unknown_value_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Values outside the allowed lists, with frequency and known correction."""
    return quality.unknown_values(tables.raw_log(spark, folder), tables.allowed_values(spark, folder),
                                  tables.value_fixes(spark, folder))


def spelling_suggestions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Allowed values within two edits of every value that is not allowed."""
    allowed = tables.allowed_values(spark, folder)
    unknown = quality.unknown_values(tables.raw_log(spark, folder), allowed, tables.value_fixes(spark, folder)).drop("suggested")
    found = spelling.spelling_suggestions(unknown, allowed)
    return found.select("column_name", "value", "suggestion", "edits", "rows")


def day_completeness_job(spark: SparkSession, folder: str) -> DataFrame:
    """The share of each day's log that had arrived after each number of days; redeliveries do not count."""
    from logsieve.streaming.ledger import LEDGER_SCHEMA, pending_deliveries

    none_taken = spark.createDataFrame([], LEDGER_SCHEMA)
    taken = pending_deliveries(tables.landed_files(spark, folder), none_taken).where(F.col("status") == "taken")
    events = _with_t(tables.interaction_log(spark, folder)).where(cleaning.within(F.col("__t"), epoch_of(RANGE_LOW), epoch_of(RANGE_HIGH)))
    return quality.day_completeness(events.select("file_id", F.col("__t").alias("t")), taken)


def repeated_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeated rows per delivered file."""
    return quality.repeated_rows(tables.interaction_log(spark, folder))


def duplicate_deliveries_job(spark: SparkSession, folder: str) -> DataFrame:
    """File names delivered more than once."""
    return quality.duplicate_deliveries(tables.landed_files(spark, folder))


def file_time_ranges_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery: rows, timed rows, event-time range and arrival lag."""
    return quality.file_time_ranges(tables.landed_files(spark, folder),
                                    tables.interaction_log(spark, folder))


# -- incremental processing of deliveries ------------------------------------------------

def incremental_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stage new row deliveries in arrival order, each file name once; return the staged table."""
    from logsieve.streaming import incremental

    table = f"{work_folder(spark, 'incremental')}/staged"
    incremental.ingest_new_deliveries(tables.landed_files(spark, folder),
                                      tables.interaction_log(spark, folder), table)
    return incremental.staged_rows(spark, table)


def upsert_action_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each new delivery's action counts into a stored table; return the table."""
    from logsieve.streaming import incremental

    table = f"{work_folder(spark, 'upsert')}/counts"
    incremental.upsert_new_deliveries(tables.landed_files(spark, folder),
                                      tables.interaction_log(spark, folder), table)
    return incremental.current_counts(spark, table)


def predict_device_type_job(spark: SparkSession, folder: str) -> DataFrame:
    """The stored log with missing device types predicted instead of the rows dropped."""
    from logsieve.operators.predict import predict_missing

    log = tables.interaction_log(spark, folder)
    corrected = cleaning.fix_values_from_table(log, tables.value_fixes(spark, folder), ("device_type",))
    return predict_missing(log, training=corrected)


def cleaning_statistics_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    """The statistics of one cleaning run with sketch quantiles (rank error 0.01)."""
    return cleaning_run(tables.raw_log(spark, folder), relative_error=0.01).statistics


def activity_report_incremental_job(spark: SparkSession, folder: str) -> DataFrame:
    """The exact report over the incrementally staged table (each file name once)."""
    from logsieve.streaming import incremental

    table = f"{work_folder(spark, 'incremental_report')}/staged"
    incremental.ingest_new_deliveries(tables.landed_files(spark, folder),
                                      tables.interaction_log(spark, folder), table)
    staged = incremental.staged_rows(spark, table).drop("file_id")
    return report.activity_report_rows(staged, 0.0)


def stage_audit_fixed_values_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-step audit of the cleaning that applies the whole correction table."""
    return cleaning_run(tables.raw_log(spark, folder), fixes=tables.value_fixes(spark, folder)).audit()


def repeated_rows_by_user_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeated rows per user across all deliveries."""
    return quality.repeated_rows_by_user(tables.interaction_log(spark, folder))
