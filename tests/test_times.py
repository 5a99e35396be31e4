from datetime import datetime

import pytest

from logsieve.functions import times
from pyspark.sql import functions as F

from logsieve.functions.times import format_epoch_seconds, parse_timestamp, period_start_seconds, \
    to_epoch_seconds

# (text, expected UTC time or None)
CASES = [
    ("2024-13-05 01:00:00", None),
    ("2024-01-32 01:00:00", None),
    ("2023-02-29 00:00:00", None),
    ("05/03/2024", None),
    ("", None),
    ("   ", None),
    ("NULL", None),
    ("n/a", None),
    ("-", None),
    ("2024-03-05 24:00:00", None),
    ("2024", None),
    ("2024-03", None),
    ("2024-03-05 01:02", None),
    ("2024/03/05 01:02:03", None),
    ("2024-03-05 01:02:03Z", None),
    ("12024-3-05 01:02:03", None),
    ("2024-03-05 01:02:0Z", None),
    ("2024-03-05 01:02:3.", None),
    ("2024-03-05 1:02:03 ", datetime(2024, 3, 5, 1, 2, 3)),
    ("2024-3-5 1:2:3.1234", datetime(2024, 3, 5, 1, 2, 3, 123400)),
    ("2024-02-29 00:00:00", datetime(2024, 2, 29)),
    ("2024-03-05", datetime(2024, 3, 5)),
    ("2024-3-5 1:2:3", datetime(2024, 3, 5, 1, 2, 3)),
    ("2024-03-05T01:02:03", datetime(2024, 3, 5, 1, 2, 3)),
    ("  2024-03-05 01:02:03 ", datetime(2024, 3, 5, 1, 2, 3)),
    ("2024-03-05 01:02:03.123456", datetime(2024, 3, 5, 1, 2, 3, 123456)),
    ("2024-03-05 01:02:03+02:00", datetime(2024, 3, 4, 23, 2, 3)),
    ("2024-03-05 01:02:03-05:00", datetime(2024, 3, 5, 6, 2, 3)),
    ("1905-06-15 12:00:00", datetime(1905, 6, 15, 12)),
    ("2090-06-15 12:00:00", datetime(2090, 6, 15, 12)),
]


def test_parse_cases(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES] + [(None,)], "s string")
    got = {r["s"]: r["p"] for r in df.select("s", parse_timestamp("s").alias("p")).collect()}
    for text, want in CASES:
        assert got[text] == want, text
    assert got[None] is None


def test_usual_text_needs_no_pattern(spark, monkeypatch):
    monkeypatch.setattr(times, "TIME_TEXT_PATTERN", "never")
    df = spark.createDataFrame([("2024-03-05 01:02:03",), ("2024-03-05T01:02:03",), ("2024-3-5",)], "s string")
    assert [r[0] for r in df.select(to_epoch_seconds(parse_timestamp("s"))).collect()] == [1709600523, 1709600523, None]


def test_parse_ignores_session_zone(spark):
    df = spark.createDataFrame([("2024-03-05 01:02:03",), ("2024-03-05 01:02:03+02:00",)], "s string")
    expr = to_epoch_seconds(parse_timestamp("s")).alias("t")
    before = [r["t"] for r in df.select(expr).collect()]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        after = [r["t"] for r in df.select(expr).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after == [1709600523, 1709593323]


def test_epoch_truncates_toward_zero_and_formats_utc(spark):
    df = spark.createDataFrame([("1905-06-15 12:00:00.5",), ("2026-03-29 23:59:59.999",)], "s string")
    out = df.select(to_epoch_seconds(parse_timestamp("s")).alias("t")).select(
        "t", format_epoch_seconds("t").alias("f")).collect()
    assert [(r["t"], r["f"]) for r in out] == [(-2036923199, "1905-06-15 12:00:01"),
                                              (1774828799, "2026-03-29 23:59:59")]


@pytest.mark.parametrize("period,expected", [
    ("hour", "2026-03-04 13:00:00"), ("day", "2026-03-04 00:00:00"),
    ("week", "2026-03-02 00:00:00"), ("month", "2026-03-01 00:00:00")])
def test_period_starts(spark, period, expected):
    # 2026-03-04 13:45:10 UTC is a Wednesday.
    df = spark.range(1).select(F.lit(1772631910).cast("long").alias("t"))
    got = df.select(format_epoch_seconds(period_start_seconds("t", period)).alias("s")).first()["s"]
    assert got == expected


def test_times_that_summer_time_skips(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2026-03-08 02:30:00",), ("2026-03-08",)], "t string")
        seconds = [r[0] for r in df.select(times.to_epoch_seconds(times.parse_timestamp("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert seconds == [1772937000, 1772928000]
