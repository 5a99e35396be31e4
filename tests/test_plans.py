"""Physical plans: top-k below the window, no Python evaluation, pushed-down filters."""

from pyspark.sql import DataFrameWriter

from logsieve import jobs, tables
from logsieve.operators import cleaning, ranking
from logsieve.plans.cleaning import cleaning_run


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_uses_window_group_limit(spark, small_tables):
    counts = ranking.count_actions(tables.raw_log(spark, small_tables))
    optimized = ranking.top_k_per_group(counts, 3)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in optimized


def test_no_python_in_the_report(spark, small_tables):
    for df in (jobs.activity_report_exact_rows_job(spark, small_tables), jobs.clean_logs_job(spark, small_tables),
               jobs.csv_scan_job(spark, small_tables), jobs.profile_raw_log_job(spark, small_tables)):
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_null_filters_reach_the_scan(spark, small_tables):
    df = cleaning.drop_incomplete(tables.interaction_log(spark, small_tables))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(file_id), IsNotNull(user_id)" in text


def test_report_reads_only_needed_columns(spark, small_tables):
    df = jobs.count_and_rank_job(spark, small_tables)
    text = plan(df)
    assert "ReadSchema: struct<user_id:string,action:string,source:string,device_type:string>" in text


def test_cleaning_parses_once_and_pushes_null_filters(spark, small_tables):
    from logsieve.plans.cleaning import cleaning_run

    text = plan(cleaning_run(tables.raw_log(spark, small_tables)).cleaned())
    assert text.count("RLIKE(") == 1
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(action), IsNotNull(source), IsNotNull(device_type)]" in text


def test_report_has_no_global_sort(spark, small_tables):
    text = plan(jobs.activity_report_exact_rows_job(spark, small_tables))
    assert "rangepartitioning" not in text.lower()
    assert text.lower().count("exchange hashpartitioning") == 2


def test_header_table_broadcast_only_within_its_bound(spark, small_tables):
    from pyspark.sql import functions as F

    from logsieve.sources import csv_text

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        lines = tables.log_lines(spark, small_tables)
        files = tables.landed_files(spark, small_tables).where(F.col("layout") == "csv_text").select("file_id")
        small = plan(csv_text.classified_lines(lines, files))
        large = plan(csv_text.classified_lines(lines, files, max_broadcast_files=0))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert "BroadcastHashJoin" in small
    assert "BroadcastHashJoin" not in large and "SortMergeJoin" in large


def test_period_report_moves_rows_twice(spark, small_tables):
    from logsieve import jobs

    plan = jobs.top_actions_by_period_job(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2


def test_stored_times_are_filtered_by_range_in_the_scan(spark, small_tables, tmp_path):
    from pyspark.sql import functions as F

    from logsieve import tables
    from logsieve.plans import cleaning

    raw = tables.raw_log(spark, small_tables)
    raw.withColumn("timestamp", F.expr("try_cast(timestamp as timestamp)")).write.parquet(str(tmp_path / "typed"))
    typed = cleaning.typed_log(spark.read.parquet(str(tmp_path / "typed")))
    near = typed.where(cleaning._near(typed, "timestamp", [27000], 16)).groupBy("t").count()
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(timestamp" in plan.split("PushedFilters")[1]


def test_active_users_place_one_row_per_month(spark, small_tables):
    text = plan(jobs.active_users_by_period_job(spark, small_tables))
    placed = [line for line in text.splitlines() if "REPARTITION_BY_COL" in line]
    assert len(placed) == 1 and "hashpartitioning(user_id" in placed[0] and "month#" in placed[0]


def test_peak_visits_finds_visits_once(spark, small_tables):
    text = plan(jobs.peak_visits_job(spark, small_tables))
    assert "FileScan" not in text and "Scan ExistingRDD" in text


def test_next_actions_read_the_log_once(spark, small_tables):
    assert plan(jobs.action_transitions_job(spark, small_tables)).count("FileScan") == 1


def test_outcomes_are_written_side_by_side(spark, small_tables, tmp_path, monkeypatch):
    name, seen, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet

    def noted(self, *args, **kwargs):
        seen.append(spark.conf.get(name))
        return write(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    before = spark.conf.get(name)
    cleaning_run(tables.interaction_log(spark, small_tables)).write_outcomes(str(tmp_path / "outcomes"))
    assert seen == ["2"] and spark.conf.get(name) == before


def test_repeated_rows_are_placed_before_they_are_counted(spark, small_tables):
    lines = plan(jobs.repeated_rows_job(spark, small_tables)).splitlines()
    placed = next(i for i, line in enumerate(lines) if "REPARTITION_BY_COL" in line)
    assert not any("HashAggregate" in line for line in lines[placed:])


def test_period_counts_are_placed_in_parts_that_grow_with_the_events(spark, small_tables, monkeypatch):
    from logsieve.plans import periods

    monkeypatch.setattr(periods, "EVENTS_PER_TASK", 100)
    text = plan(jobs.top_actions_by_period_job(spark, small_tables))
    placed = next(line for line in text.splitlines() if "REPARTITION_BY_NUM" in line)
    kept = cleaning_run(tables.raw_log(spark, small_tables)).stats.k
    assert kept > 1000 and f", {-(-kept // 100)})" in placed
