"""Every job that has reference SQL returns the same rows as DuckDB does."""

import math

import pytest

from logsieve import jobs
from logsieve.plans.sql import available, reference_sql


def normal(value):
    if isinstance(value, float):
        return round(value, 9) if not math.isnan(value) else "nan"
    if isinstance(value, list):
        return tuple(normal(v) for v in value)
    return value


def table(records):
    return sorted((tuple(normal(v) for v in r) for r in records), key=repr)


@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, duck, small_tables, name):
    job = getattr(jobs, f"{name}_job", None) or getattr(jobs, f"{name}_rows_job")
    got = table(job(spark, small_tables).collect())
    want = table(duck.sql(reference_sql(name)).fetchall())
    assert got == want


def test_odd_tables(spark, data_dir):
    """The odd copy (NULLs, repeated rows and keys) runs through the main report."""
    import duckdb

    folder = f"{data_dir}/odd"
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in ("interaction_log", "landed_files", "log_lines", "value_fixes", "allowed_values"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    for name in ("activity_report_exact", "cleaning_statistics", "unknown_value_report",
                 "fix_values_from_table", "upsert_action_counts", "duplicate_deliveries"):
        job = getattr(jobs, f"{name}_job")
        assert table(job(spark, folder).collect()) == table(con.sql(reference_sql(name)).fetchall()), name
