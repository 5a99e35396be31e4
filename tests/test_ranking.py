from pyspark.sql import functions as F

from logsieve.operators import ranking

COUNTS = "user_id string, action string, source string, device_type string, action_count long"


def test_tie_at_the_cut_and_small_groups(spark):
    counts = spark.createDataFrame(
        [("1", "a", "web", "d", 5), ("1", "b", "web", "d", 3), ("1", "d", "web", "d", 2),
         ("1", "c", "web", "d", 2), ("2", "a", "app", "m", 1), ("2", "b", "app", "m", 1)], COUNTS)
    top = ranking.top_k_per_group(counts, 3)
    got = sorted((r["user_id"], r["action"], r["rank"]) for r in top.collect())
    assert got == [("1", "a", 1), ("1", "b", 2), ("1", "c", 3), ("2", "a", 1), ("2", "b", 2)]


def test_ties_kept_with_rank(spark):
    counts = spark.createDataFrame(
        [("1", "a", "web", "d", 5), ("1", "b", "web", "d", 3), ("1", "c", "web", "d", 2),
         ("1", "d", "web", "d", 2), ("1", "e", "web", "d", 1)], COUNTS)
    got = sorted((r["action"], r["rank"]) for r in ranking.top_k_with_ties(counts, 3).collect())
    assert got == [("a", 1), ("b", 2), ("c", 3), ("d", 3)]


def test_counts_repeats_and_null_users(spark):
    df = spark.createDataFrame([("1", "view", "web", "d")] * 2 + [(None, "view", "web", "d")] * 2,
                               "user_id string, action string, source string, device_type string")
    got = sorted((r["user_id"] or "", r["action_count"]) for r in ranking.count_actions(df).collect())
    assert got == [("", 0), ("1", 2)]


def test_null_action_sorts_first_in_rank(spark):
    counts = spark.createDataFrame([("1", None, "w", "d", 2), ("1", "a", "w", "d", 2)], COUNTS)
    got = [r["action"] for r in ranking.rank_actions(counts).orderBy("rank").collect()]
    assert got == [None, "a"]


def test_global_position_matches_a_sort(spark):
    import random
    rnd = random.Random(3)
    data = [(str(rnd.randint(1, 120)), rnd.choice(["a", "b", None]), "w", "d", rnd.randint(1, 9))
            for _ in range(500)]
    df = spark.createDataFrame(data, COUNTS).repartition(5)
    order = [F.col("user_id").asc_nulls_first(), F.col("action_count").desc(),
             F.col("action").asc_nulls_first(), F.col("source").asc_nulls_first(),
             F.col("device_type").asc_nulls_first()]
    got = [tuple(r) for r in ranking.with_global_position(df, order).orderBy("position").collect()]
    assert [g[0] for g in got] == list(range(1, 501))

    def key(row):
        return (row[0], -row[4], row[1] is not None, row[1] or "")

    assert [g[1:] for g in got] == sorted(data, key=key)


def test_text_order_of_users(spark):
    df = spark.createDataFrame([("2",), ("10",), ("1",)], "user_id string")
    got = [r["user_id"] for r in ranking.first_rows(df, [F.col("user_id")], 3).collect()]
    assert got == ["1", "10", "2"]
