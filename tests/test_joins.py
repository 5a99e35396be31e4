"""Only sides of a proven size are broadcast."""

from pyspark.sql import functions as F

from logsieve.plans.joins import broadcast_if_small


def hinted(df) -> bool:
    return "ResolvedHint" in df._jdf.queryExecution().analyzed().toString()


def test_rows_and_bytes_are_both_checked(spark):
    few = spark.range(10).withColumn("text", F.repeat(F.lit("x"), 1000))
    assert hinted(broadcast_if_small(few))
    assert not hinted(broadcast_if_small(few, max_rows=9))
    assert not hinted(broadcast_if_small(few, max_bytes=9000))


def test_empty_and_null_rows(spark):
    assert hinted(broadcast_if_small(spark.createDataFrame([], "a long, b string")))
    assert hinted(broadcast_if_small(spark.createDataFrame([(None, None)], "a long, b string")))
