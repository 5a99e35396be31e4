"""Stored summaries against exact answers, on made-up logs."""

import random
from math import ceil

import pytest
from pyspark.sql import functions as F

from logsieve.functions.times import format_epoch_seconds
from logsieve.plans import ranges

DAY = 86400


def test_distinct_users_of_every_range(spark, tmp_path):
    rng = random.Random(1)
    rows = [(str(min(int(rng.expovariate(0.0004)), 9000)), DAY * rng.choice([-1, 0, 1, 3, 7]) + rng.randrange(DAY)) for _ in range(30_000)]
    rows += [("rare", 30 * DAY), (" rare", 30 * DAY), ("rare", 30 * DAY)]
    ranges.store_daily_users(spark.createDataFrame(rows, "user_id string, t long"), str(tmp_path / "days"))
    stored = spark.read.parquet(str(tmp_path / "days"))
    assert stored.count() == 6 and stored.agg(F.max(F.octet_length("users"))).first()[0] < 20_000
    out = ranges.users_by_date_range(spark, str(tmp_path / "days")).selectExpr("unix_date(first_day)", "unix_date(last_day)", "users", "events").collect()
    days = [-1, 0, 1, 3, 7, 30]
    assert sorted((r[0], r[1]) for r in out) == sorted((a, b) for a in days for b in days if a <= b)
    for first, last, users, events in out:
        own = [u for u, t in rows if first <= t // DAY <= last]
        assert events == len(own) and abs(users - len(set(own))) <= max(2, 0.05 * len(set(own)))


def test_quartiles_of_every_range_without_reading_the_log_again(spark, tmp_path):
    rng = random.Random(2)
    path = str(tmp_path / "times")
    files = [(i, rng.choice([0, 0, 2, 5])) for i in range(40)]
    times = {i: [int(rng.gauss(i * 1000, 5000)) // 50 * 50 for _ in range(rng.choice([0, 1, 50, 3000]))] for i, _ in files}
    frame = lambda ids: spark.createDataFrame([(i, t) for i in ids for t in times[i]], "file_id long, t long").select(
        "file_id", format_epoch_seconds("t").alias("timestamp")).unionByName(
        spark.createDataFrame([(i, "n/a") for i in ids], "file_id long, timestamp string"))
    manifest = spark.createDataFrame(files, "file_id long, day long").select("file_id", F.timestamp_seconds(F.col("day") * DAY + 5).alias("received_at"))
    ranges.add_delivery_times(frame(range(25)), manifest.where("file_id < 25"), path)
    before = {r.file_id: r.times for r in spark.read.parquet(path).collect()}
    for _ in range(2):  # the second time, nothing is new
        ranges.add_delivery_times(frame(range(40)), manifest, path)
    after = {r.file_id: r.times for r in spark.read.parquet(path).collect()}
    assert len(after) == spark.read.parquet(path).count() == sum(len(t) > 0 for t in times.values())
    assert all(after[i] == s for i, s in before.items())

    out = ranges.time_quartiles_by_date_range(spark, path, manifest).selectExpr("unix_date(first_day)", "unix_date(last_day)", "rows", "q1", "median", "q3").collect()
    assert len(out) == 6
    for first, last, n, *found in out:
        own = sorted(t for i, day in files if first <= day <= last for t in times[i])
        assert n == len(own) and found == sorted(found)
        for p, value in zip((0.25, 0.5, 0.75), found, strict=True):
            ranks = [r + 1 for r, t in enumerate(own) if t == value]
            assert ranks and ranks[0] - 0.01 * n <= ceil(p * n) <= ranks[-1] + 0.01 * n


def test_nothing_stored(spark, tmp_path):
    ranges.store_daily_users(spark.createDataFrame([], "user_id string, t long"), str(tmp_path / "days"))
    assert ranges.users_by_date_range(spark, str(tmp_path / "days")).count() == 0
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        ranges.users_by_date_range(spark, str(tmp_path / "elsewhere"))
