"""Visits, funnels and buyer scores on small made-up logs."""

from datetime import datetime

import pytest

from logsieve import jobs
from logsieve.operators.buyers import likely_buyers, user_days
from logsieve.operators.quality import profile_columns
from logsieve.plans import visits

EVENTS = "user_id string, t long, action string, source string, device_type string"


def events(spark, rows):
    return spark.createDataFrame([(u, t, a, "web", "mobile") for u, t, a in rows], EVENTS)


def test_a_visit_ends_after_a_longer_pause_only(spark):
    df = events(spark, [("1", 1799, "view"), ("1", 3599, "purchase"), ("1", 3599, "purchase"),
                        ("1", 5400, "view"), (" 1", 3599, "view")])
    got = sorted((r["user_id"], r["session_start"], r["events"], r["purchases"]) for r in visits.sessions(df).collect())
    assert got == [(" 1", datetime(1970, 1, 1, 0, 59, 59), 1, 0), ("1", datetime(1970, 1, 1, 0, 29, 59), 3, 2),
                   ("1", datetime(1970, 1, 1, 1, 30), 1, 0)]


def test_next_actions_cross_cells_and_skip_repeats(spark):
    df = events(spark, [("1", 1799, "view"), ("1", 1799, "view"), ("1", 1801, "click"), ("1", 1801, "buy"),
                        ("1", 9000, "view")])
    got = {(r["action"], r["next_action"]): (r["transitions"], r["share"]) for r in visits.action_transitions(df).collect()}
    assert got == {("view", "buy"): (1, 0.5), ("view", None): (1, 0.5), ("buy", "click"): (1, 1.0), ("click", None): (1, 1.0)}


def test_funnel_steps_may_share_a_second(spark):
    df = events(spark, [("1", 5, "purchase"), ("1", 7, "view"), ("1", 7, "add_to_cart"), ("1", 9, "purchase"),
                        ("2", 1, "add_to_cart"), ("2", 2, "view"), ("3", 1, "purchase")])
    assert [tuple(r) for r in visits.conversion_funnel(df).collect()] == [("web", "mobile", 2, 1, 1, 2)]


@pytest.mark.parametrize("job", [visits.sessions, visits.action_transitions, visits.conversion_funnel,
                                 visits.active_users_by_period, visits.weekly_retention])
def test_no_events(spark, job):
    assert job(events(spark, []).limit(0)).count() == 0


def test_buyer_scores_rank_buyers_first(spark, data_dir):
    scored = jobs.likely_buyers_job(spark, f"{data_dir}/sf0.01").toPandas()
    ranks = scored["score"].rank()
    buyers = scored["bought"].sum()
    area = (ranks[scored["bought"]].sum() - buyers * (buyers + 1) / 2) / (buyers * (len(scored) - buyers))
    assert area > 0.8
    assert abs(scored["score"].mean() - scored["bought"].mean()) < 0.1


def test_buyer_scores_of_short_and_one_sided_logs(spark):
    day = 86400
    assert likely_buyers(user_days(events(spark, []).limit(0))).count() == 0
    short = events(spark, [("1", 0, "view"), ("1", 8 * day, "purchase"), ("2", 9 * day, "view")])
    assert [tuple(r) for r in likely_buyers(user_days(short)).collect()] == [("1", 0.5, True)]
    never = events(spark, [(u, d * day, "view") for u in "123" for d in range(0, 28, 3)])
    assert all(0 <= r["score"] <= 1 and not r["bought"] for r in likely_buyers(user_days(never)).collect())


def test_profile_of_an_empty_log(spark, small_tables):
    got = profile_columns(jobs.tables.raw_log(spark, small_tables).limit(0)).collect()
    assert sorted((r["column_name"], r["rows"], r["distinct_values"]) for r in got) == [
        (c, 0, 0) for c in ("action", "device_type", "source", "timestamp", "user_id")]
