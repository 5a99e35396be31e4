"""Incremental jobs give the same result in one run or in many runs."""

import pytest
from pyspark.sql import functions as F

from logsieve import tables
from logsieve.streaming import incremental, ledger


def table(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def inputs(spark, small_tables):
    return tables.landed_files(spark, small_tables), tables.interaction_log(spark, small_tables)


def test_ingest_in_runs_equals_one_run(spark, inputs, tmp_path):
    files, log = inputs
    one, many = str(tmp_path / "one"), str(tmp_path / "many")
    incremental.ingest_new_deliveries(files, log, one)
    while incremental.ingest_new_deliveries(files, log, many, max_deliveries=3) is not None:
        pass
    assert table(incremental.staged_rows(spark, one)) == table(incremental.staged_rows(spark, many))
    decided = ledger.read_ledger(spark, many)
    assert decided.count() == files.where(F.col("layout") == "csv_rows").count()
    assert incremental.ingest_new_deliveries(files, log, many) is None


def test_half_written_batch_is_invisible(spark, inputs, tmp_path):
    files, log = inputs
    target = str(tmp_path / "t")
    incremental.ingest_new_deliveries(files, log, target, max_deliveries=2)
    before = table(incremental.staged_rows(spark, target))
    # A run that stopped while writing leaves only a hidden folder behind.
    log.limit(5).write.parquet(f"{target}/_writing-stopped/rows")
    assert table(incremental.staged_rows(spark, target)) == before


def test_upsert_in_runs_equals_one_run(spark, inputs, tmp_path):
    files, log = inputs
    one, many = str(tmp_path / "one"), str(tmp_path / "many")
    incremental.upsert_new_deliveries(files, log, one)
    while incremental.upsert_new_deliveries(files, log, many, max_deliveries=4) is not None:
        pass
    assert table(incremental.current_counts(spark, one)) == table(incremental.current_counts(spark, many))
