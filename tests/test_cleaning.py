from datetime import datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logsieve.operators import cleaning
from logsieve.plans.cleaning import cleaning_run

SCHEMA = "user_id string, timestamp string, action string, source string, device_type string"


def text(seconds):
    if seconds is None:
        return None
    return datetime.fromtimestamp(seconds, timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


def log(spark, times, action="view"):
    return spark.createDataFrame([("7", text(t), action, "web", "mobile") for t in times], SCHEMA)


def kept_seconds(spark, raw):
    run = cleaning_run(raw)
    return sorted(r["timestamp"] for r in run.cleaned("seconds").collect())


def test_median_is_an_observed_value(spark):
    assert kept_seconds(spark, log(spark, [1, 2, 4, 5, None])) == [1, 2, 2, 4, 5]


def test_fences_are_inclusive(spark):
    times = [69, 70, 100, 105, 110, 115, 120, 150, 151]
    assert kept_seconds(spark, log(spark, times)) == [70, 100, 105, 110, 115, 120, 150]


def test_step_order_median_before_dropping(spark):
    # Five incomplete rows at 1000 pull the median up but never reach the quartiles.
    good = log(spark, [10, 20, 30, 40, None])
    bad = spark.createDataFrame([("7", text(1000), None, "web", "mobile")] * 5, SCHEMA)
    assert kept_seconds(spark, good.unionByName(bad)) == [10, 20, 30, 40]


def test_collapsed_fences_keep_only_the_median(spark):
    assert kept_seconds(spark, log(spark, [10, 20, 30, None, None, None, None, None])) == [20] * 6


def test_one_row(spark):
    assert kept_seconds(spark, log(spark, [7])) == [7]


def test_no_valid_time_gives_no_rows(spark):
    raw = log(spark, [None, None])
    run = cleaning_run(raw)
    assert run.cleaned().count() == 0
    stats = run.statistics.first()
    assert (stats["n"], stats["k"], stats["median"], stats["low"]) == (0, 0, None, None)


def test_statistics_match_brute_force(spark):
    import random
    rnd = random.Random(7)
    times = [rnd.choice([None] + list(range(1_000_000, 1_000_500))) for _ in range(600)]
    times += [5, 3_000_000_000]
    actions = [rnd.choice(["view", None, "click"]) for _ in times]
    raw = spark.createDataFrame([("u", text(t), a, "app", "desktop") for t, a in zip(times, actions)], SCHEMA)
    st_ = cleaning_run(raw).stats
    known = sorted(t for t in times if t is not None)
    m = known[(len(known) + 1) // 2 - 1]
    moved = sorted((t if t is not None else m) for t, a in zip(times, actions) if a is not None)
    k = len(moved)
    q1, q3 = moved[-(-k // 4) - 1], moved[-(-3 * k // 4) - 1]
    assert (st_.n, st_.median, st_.k, st_.q1, st_.q3) == (len(known), m, k, q1, q3)


def test_sketch_statistics_respect_the_rank_error(spark):
    raw = log(spark, list(range(1000, 3000)) + [None] * 50)
    for parts in (1, 3, 8):
        st_ = cleaning_run(raw.repartition(parts), relative_error=0.01).stats
        assert abs((st_.median - 1000 + 1) - 1000) <= 0.01 * 2000 + 1


def test_fix_values_is_exact(spark):
    precomposed, decomposed = "d\u00e9sktop", "de\u0301sktop"
    df = spark.createDataFrame([(precomposed,), ("D\u00e9sktop",), (decomposed,), ("mobile",), (None,),
                                (precomposed + " ",)], "device_type string")
    out = [r[0] for r in cleaning.fix_values(df).collect()]
    assert out == ["desktop", "D\u00e9sktop", decomposed, "mobile", None, precomposed + " "]


def test_fix_values_from_table_lowest_id_no_chaining(spark):
    df = spark.createDataFrame([("desktp",), ("mobil",), ("APP",), ("x",), (None,)], "device_type string")
    fixes = spark.createDataFrame(
        [(1, "device_type", "d\u00e9sktop", "desktop"), (2, "device_type", "mobil", "mobile"),
         (4, "device_type", "desktp", "d\u00e9sktop"), (6, "device_type", "mobil", "mobile"),
         (3, "device_type", "x", "y"), (1, "source", "x", "z"), (0, "device_type", "x", "w")],
        "fix_id long, column_name string, wrong_value string, right_value string")
    out = [r[0] for r in cleaning.fix_values_from_table(df, fixes, ["device_type"]).collect()]
    assert out == ["d\u00e9sktop", "mobile", "APP", "w", None]


def test_fill_nulls_and_drop_incomplete(spark):
    df = spark.createDataFrame([("a", None), ("b", ""), (None, "x"), ("c", "NULL")], "k string, v string")
    assert sorted(map(tuple, cleaning.fill_nulls(df, "v", "unknown").collect()), key=repr) == sorted(
        [("a", "unknown"), ("b", ""), (None, "x"), ("c", "NULL")], key=repr)
    assert sorted(map(tuple, cleaning.drop_incomplete(df).collect())) == [("b", ""), ("c", "NULL")]
    floats = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x double")
    assert cleaning.drop_incomplete(floats).count() == 1


@settings(max_examples=200, deadline=None)
@given(st.integers(-10**9, 10**9), st.floats(-1e9, 1e9, allow_nan=False), st.floats(-1e9, 1e9, allow_nan=False))
def test_within_matches_between(value, low, high):
    import math
    lo, hi = math.ceil(low), math.floor(high)
    single_reference = abs(2 * value - (lo + hi)) <= hi - lo
    assert single_reference == (low <= value <= high)


def test_remove_outliers_until_stable_is_a_fixed_point(spark):
    df = spark.createDataFrame([(t,) for t in [1, 50, 52, 53, 54, 55, 56, 60, 90, 200]], "t long")
    kept, passes = cleaning.remove_outliers_until_stable(df, "t")
    again = cleaning.remove_outliers(kept, "t")
    assert sorted(r[0] for r in kept.collect()) == sorted(r[0] for r in again.collect())
    assert passes.orderBy("pass").collect()[-1]["removed"] == 0


@pytest.mark.parametrize("shift", [2, 16])
def test_exact_quantiles_brute_force(spark, shift):
    import random
    from logsieve.operators import stats
    rnd = random.Random(shift)
    values = [rnd.randint(-300, 300) for _ in range(777)] + [None] * 5 + [10**11, -10**11]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    probs = (0.1, 0.25, 0.5, 0.75, 1.0)
    got = {r["probability"]: r["value"] for r in stats.exact_quantiles(df, "v", probs, shift=shift).collect()}
    known = sorted(v for v in values if v is not None)
    for p in probs:
        import math
        assert got[p] == known[math.ceil(p * len(known)) - 1]
    empty = spark.createDataFrame([(None,)], "v long")
    assert [r["value"] for r in stats.exact_quantiles(empty, "v", (0.5,)).collect()] == [None]


@pytest.mark.parametrize("seed", range(4))
def test_cleaning_statistics_brute_force(spark, seed):
    import math
    import random
    from logsieve.plans import cleaning as plan
    rnd = random.Random(seed)
    times = [rnd.choice([None] * 60 + list(range(10**6, 10**6 + 300_000, 997))) for _ in range(400)] + [7, 4 * 10**9]
    rows = [("u", text(t), rnd.choice(["view", None]), "app", "desktop") for t in times]
    known = sorted(t for t in times if t is not None)
    median = known[math.ceil(len(known) / 2) - 1]
    whole = sorted(median if t is None else t for t, r in zip(times, rows) if r[2])
    q1, q3 = whole[math.ceil(len(whole) / 4) - 1], whole[math.ceil(3 * len(whole) / 4) - 1]
    expected = plan.CleaningStatistics(len(known), median, len(whole), q1, q3,
                                       q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
    raw = spark.createDataFrame(rows, SCHEMA)
    assert plan.exact_statistics(plan.typed_log(raw)) == expected
    stored = raw.withColumn("timestamp", F.to_timestamp("timestamp"))
    assert plan.exact_statistics(plan.typed_log(stored)) == expected


def test_columns_with_fractions(spark):
    df = spark.createDataFrame([(v,) for v in (1.5, 2.5, 3.5, None)], "v double")
    assert sorted(r[0] for r in cleaning.impute_median(df, "v").collect()) == [1.5, 2.5, 2.5, 3.5]
    df = spark.createDataFrame([(v,) for v in (0.1, 0.2, 0.3, 0.4, 0.95, float("nan"))], "v double")
    assert sorted(r[0] for r in cleaning.remove_outliers(df, "v").collect()) == [0.1, 0.2, 0.3, 0.4]


def test_sketch_quantiles_within_rank_error_on_the_log(spark, data_dir):
    from logsieve import jobs
    folder = f"{data_dir}/sf0.01"
    exact_t = sorted(r["t"] for r in jobs._with_t(jobs.tables.interaction_log(spark, folder))
                     .select(F.col("__t").alias("t")).where("t is not null").collect())
    n = len(exact_t)
    import bisect
    import math
    for r in jobs.quantiles_approx_job(spark, folder).collect():
        target = math.ceil(r["probability"] * n)
        first = bisect.bisect_left(exact_t, r["value"]) + 1
        last = bisect.bisect_right(exact_t, r["value"])
        assert first <= last, "an observed value"
        assert min(abs(target - first), abs(target - last)) <= 0.01 * n or first <= target <= last


def test_times_but_no_complete_row(spark):
    raw = spark.createDataFrame([("7", text(t), None, "web", "mobile") for t in (10, 20, 30)], SCHEMA)
    from logsieve.plans import cleaning as plan
    typed = plan.typed_log(raw)
    expected = plan.CleaningStatistics(3, 20, 0, None, None, None, None)
    assert plan.exact_statistics(typed) == expected
    assert cleaning_run(raw).cleaned().count() == 0


def test_spark_csv_reader_for_well_formed_files(spark, tmp_path):
    from logsieve.sources.csv_text import read_csv_rows
    (tmp_path / "a.csv").write_text("user_id,timestamp,action,source,device_type\n7,,view,web,\n", encoding="utf-8")
    rows = [tuple(r) for r in read_csv_rows(spark, str(tmp_path)).collect()]
    assert rows == [("7", None, "view", "web", None)]


def test_sketch_cleaning_statistics_within_rank_bounds(spark, small_tables):
    import bisect
    import math
    from logsieve import jobs
    from logsieve.plans import cleaning as plan

    raw = jobs.tables.raw_log(spark, small_tables)
    exact = plan.exact_statistics(plan.typed_log(raw))
    approx = jobs.cleaning_statistics_approx_job(spark, small_tables).first()
    times = sorted(r["t"] for r in plan.typed_log(raw).where("t is not null").select("t").collect())
    n = len(times)
    first = bisect.bisect_left(times, approx["median"]) + 1
    last = bisect.bisect_right(times, approx["median"])
    target = math.ceil(n / 2)
    assert first <= target + 0.01 * n and last >= target - 0.01 * n
    assert (approx["n"], approx["k"]) == (exact.n, exact.k)


def test_until_stable_matches_python_iteration(spark, small_tables):
    import math
    from logsieve import jobs

    log = jobs._with_t(jobs.tables.interaction_log(spark, small_tables))
    values = sorted(r["__t"] for r in log.select("__t").where("__t is not null").collect())
    kept = values
    while True:
        k = len(kept)
        q1, q3 = kept[math.ceil(k / 4) - 1], kept[math.ceil(3 * k / 4) - 1]
        low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        survivors = [v for v in kept if low <= v <= high]
        if len(survivors) == len(kept):
            break
        kept = survivors
    got = jobs.remove_outliers_until_stable_job(spark, small_tables)
    got_t = sorted(r["__t"] for r in jobs._with_t(got).select("__t").collect())
    assert got_t == kept


def test_sketch_quartiles_within_rank_bounds_of_the_imputed_times(spark, small_tables):
    import bisect
    import math
    from logsieve import jobs
    from logsieve.plans import cleaning as plan

    raw = jobs.tables.raw_log(spark, small_tables)
    st_ = plan.cleaning_run(raw, relative_error=0.01).stats
    typed = plan.typed_log(raw).where("complete").select("t").collect()
    moved = sorted(r["t"] if r["t"] is not None else st_.median for r in typed)
    k = len(moved)
    for p, value in ((0.25, st_.q1), (0.75, st_.q3)):
        first = bisect.bisect_left(moved, value) + 1
        last = bisect.bisect_right(moved, value)
        target = math.ceil(p * k)
        assert first <= last
        assert first - 0.01 * k <= target <= last + 0.01 * k


def test_outcomes_written_in_one_pass_split_every_row(spark, small_tables, tmp_path):
    from logsieve import jobs

    run = cleaning_run(jobs.tables.interaction_log(spark, small_tables))
    cleaned, quarantine = run.write_outcomes(str(tmp_path / "outcomes"))
    assert sorted(map(tuple, cleaned.collect())) == sorted(map(tuple, run.cleaned().collect()))
    assert sorted(map(tuple, quarantine.collect()), key=repr) == sorted(map(tuple, run.quarantine().collect()), key=repr)
    assert cleaned.count() + quarantine.count() == run.typed.count()


def test_audit_counts_rows_changed_by_a_fix_table(spark):
    rows = [("1", text(100), "clik", "web", "mobil"), ("1", text(101), "view", "APP", "mobile"),
            ("1", text(102), "view", "web", "mobile"), (None, text(103), "clik", "web", "mobil")]
    raw = spark.createDataFrame(rows, SCHEMA)
    fixes = spark.createDataFrame(
        [(1, "action", "clik", "click"), (2, "device_type", "mobil", "mobile"), (3, "source", "APP", "app")],
        "fix_id long, column_name string, wrong_value string, right_value string")
    audit = {r["step"]: r for r in cleaning_run(raw, fixes=fixes).audit().collect()}
    assert (audit["fix_values"]["rows_in"], audit["fix_values"]["values_changed"]) == (3, 2)
    plain = {r["step"]: r for r in cleaning_run(raw).audit().collect()}
    assert plain["fix_values"]["values_changed"] == 0
