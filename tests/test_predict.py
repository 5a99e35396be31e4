"""Device-type prediction: held-out accuracy and a hand-checked case."""

from pyspark.sql import functions as F

from logsieve import tables
from logsieve.operators.predict import DEVICE_TYPES, predict_missing


def test_learns_a_user_device_habit(spark):
    rows = [("u1", "2026-03-02 10:00:00", "view", "web", "desktop")] * 5
    rows += [("u2", "2026-03-02 11:00:00", "view", "app", "mobile")] * 5
    rows += [("u1", "2026-03-03 10:00:00", "click", "web", None), ("u2", None, "view", "app", None),
             (None, None, None, None, None)]
    df = spark.createDataFrame(rows, "user_id string, timestamp string, action string, source string, device_type string")
    out = predict_missing(df)
    got = sorted((r["user_id"] or "", r["device_type"], r["device_type_predicted"])
                 for r in out.where(F.col("device_type_predicted")).collect())
    assert got == [("", "desktop", True), ("u1", "desktop", True), ("u2", "mobile", True)]
    assert out.count() == len(rows)


def test_held_out_accuracy_beats_the_majority_class(spark, small_tables):
    log = tables.interaction_log(spark, small_tables)
    labelled = log.where(F.col("device_type").isin(list(DEVICE_TYPES)) & F.col("user_id").isNotNull())
    held = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in log.columns], F.rand(3)) % 5 == 0
    marked = labelled.withColumn("held", held).cache()
    truth = marked.where("held").drop("held")
    train = marked.where(~F.col("held")).drop("held")
    hidden = truth.withColumn("truth", F.col("device_type")).withColumn("device_type", F.lit(None).cast("string"))
    out = predict_missing(train.unionByName(hidden.drop("truth")))
    predicted = out.where("device_type_predicted").select(*[c for c in log.columns])
    joined = predicted.join(hidden.drop("device_type"), [c for c in log.columns if c != "device_type"])
    accuracy = joined.where(F.col("device_type") == F.col("truth")).count() / joined.count()
    majority = train.groupBy("device_type").count().orderBy(F.desc("count")).first()["count"] / train.count()
    assert accuracy > majority
