"""User segments and the completeness of days, on made-up logs."""

import random
from collections import Counter

from pyspark.sql import functions as F

from logsieve.operators.quality import day_completeness
from logsieve.operators.segments import user_profiles, user_segments

EVENTS = "user_id string, action string, source string"
VALUES = [("action", "view"), ("action", "click"), ("source", "web"), ("source", "web")]


def test_users_of_six_kinds_are_told_apart(spark):
    rng = random.Random(1)
    kinds = [(a, s) for a in (0.0, 0.5, 1.0) for s in (0.1, 0.9)]
    rows = [(f"{i}", "view" if rng.random() < kinds[i % 6][0] else "click", "web" if rng.random() < kinds[i % 6][1] else "app")
            for i in range(240) for _ in range(150)]
    events, values = spark.createDataFrame(rows, EVENTS), spark.createDataFrame(VALUES, "column_name string, value string")
    out = {r.user_id: r.segment for r in user_segments(events, values).collect()}
    pairs = Counter((int(u) % 6, s) for u, s in out.items())
    assert len(out) == 240 and sorted(pairs.values()) == [40] * 6 and {s for _, s in pairs} == {1, 2, 3, 4, 5, 6}


def test_few_profiles_are_a_segment_each(spark):
    rows = [("1", "view", "web"), ("2", "view", "web"), ("2", "view", "web"), (" 2", "click", "web"), ("3", "share", None)]
    values = spark.createDataFrame(VALUES, "column_name string, value string")
    out = {r.user_id: r.segment for r in user_segments(spark.createDataFrame(rows, EVENTS), values).collect()}
    assert out["1"] == out["2"] and sorted(set(out.values())) == [1, 2, 3]
    assert user_segments(spark.createDataFrame([], EVENTS), values).count() == 0
    assert user_profiles(spark.createDataFrame(rows, EVENTS), values).where("user_id = ' 2'").first().profile == [1.0, 0.0, 1.0]


def test_days_fill_up_as_deliveries_arrive(spark):
    day = 86400
    events = [(1, 0), (1, 5), (1, day), (2, 7), (2, 3 * day), (3, 9), (3, day + 1), (3, day + 1)]
    arrived = spark.createDataFrame([(1, 1), (2, 2), (3, 2)], "file_id long, day long").select(
        "file_id", F.timestamp_seconds(F.col("day") * day + 60).alias("received_at"))
    out = day_completeness(spark.createDataFrame(events, "file_id long, t long"), arrived)
    assert sorted(tuple(r) for r in out.selectExpr("unix_date(event_day)", "days_later", "events", "share").collect()) == [
        (0, 1, 2, 0.5), (0, 2, 4, 1.0), (1, 0, 1, 1 / 3), (1, 1, 3, 1.0)]
