"""Purchases' searches, frequent paths and peaks against direct computations on small made-up logs."""

import random
from collections import Counter, defaultdict

import pytest

from logsieve.plans import journeys, visits

EVENTS = "user_id string, t long, action string, source string, device_type string"
PAUSE = 1800


def made_up_log(seed, n=400):
    """Few users, one of them with half of all rows, with ties, repeats and long gaps."""
    rng = random.Random(seed)
    times = [rng.choice([rng.randint(-5000, 5000), rng.randint(80_000, 95_000), rng.randint(0, 400_000)]) for _ in range(60)]
    rows = [(rng.choice(["1", "1", "1", "17", " 17", "2"]), rng.choice(times), rng.choice(["search", "view", "purchase"]),
             rng.choice(["web", "app"]), rng.choice(["mobile", "desktop"])) for _ in range(n)]
    return rows + rows[:20]


def sessions(rows, key=lambda r: r[1]):
    """Each user's rows in order, cut at pauses."""
    by_user = defaultdict(list)
    for r in rows:
        by_user[r[0]].append(r)
    out = []
    for own in by_user.values():
        own.sort(key=key)
        for i, r in enumerate(own):
            if i == 0 or r[1] - own[i - 1][1] > PAUSE:
                out.append([])
            out[-1].append(r)
    return out


def test_the_search_behind_each_purchase(spark):
    for seed in range(3):
        rows = made_up_log(seed)
        expected = []
        for user, t, action, source, device in rows:
            if action == "purchase":
                found = [(-r[1], r[3], r[4]) for r in rows if r[0] == user and r[2] == "search" and r[1] <= t]
                s = min(found) if found else None
                expected.append((user, t, source, device, *((-s[0], s[1], s[2]) if s else (None, None, None))))
        out = journeys.searches_behind_purchases(spark.createDataFrame(rows, EVENTS)).selectExpr(
            "user_id", "unix_timestamp(purchased_at)", "source", "device_type", "unix_timestamp(searched_at)", "search_source", "search_device_type")
        assert sorted(map(tuple, out.collect()), key=repr) == sorted(expected, key=repr)


def test_frequent_paths_of_any_length(spark):
    for seed in range(2):
        rows = made_up_log(seed)
        held, all_sessions = Counter(), sessions(set(rows), key=lambda r: (r[1], r[2]))
        for own in all_sessions:
            actions = [r[2] for r in own]
            held.update({tuple(actions[i:j]) for i in range(len(actions)) for j in range(i + 2, min(len(actions), i + 12) + 1)})
        least = 6
        expected = {p: (n, n / len(all_sessions)) for p, n in held.items() if n >= least}
        assert max(map(len, expected)) < 12
        out = journeys.frequent_paths(spark.createDataFrame(rows, EVENTS), least_sessions=least).collect()
        assert {tuple(r.path): (r.sessions, r.share) for r in out} == expected and len(out) == len(expected)


@pytest.mark.parametrize("cells", [1, 2])
def test_paths_run_on_through_long_sessions(spark, monkeypatch, cells):
    """Made-up visits of many hours, one event every 25 minutes; paths are longer than a stored part."""
    monkeypatch.setattr(journeys, "PART_CELLS", cells)
    rows = [(str(user), user + 1500 * i, "abcdefg"[i], "web", "mobile") for user in range(12) for i in range(7)]
    out = journeys.frequent_paths(spark.createDataFrame(rows, EVENTS)).collect()
    expected = {tuple("abcdefg"[i:j]) for i in range(7) for j in range(i + 2, 8)}
    assert {tuple(r.path) for r in out} == expected and {(r.sessions, r.share) for r in out} == {(12, 1.0)} and len(out) == len(expected)


def test_paths_keep_no_copy_of_the_log_per_length(spark, monkeypatch):
    kept, checkpoint = [], type(spark.range(0)).checkpoint

    def noted(df, *args, **kwargs):
        kept.append(df.columns)
        return checkpoint(df, *args, **kwargs)

    monkeypatch.setattr(type(spark.range(0)), "checkpoint", noted)
    rows = [(str(user), i, "abcde"[i], "web", "mobile") for user in range(12) for i in range(5)]
    assert journeys.frequent_paths(spark.createDataFrame(rows, EVENTS)).count() == 10
    assert sum("user_id" in columns for columns in kept) == 1


def test_peaks_of_open_visits(spark):
    for seed in range(3):
        rows = made_up_log(seed)
        open_at = Counter(t for own in sessions(rows) for t in range(own[0][1], own[-1][1] + 1))
        expected = {}
        for t, n in open_at.items():
            expected[t // 86400] = max(expected.get(t // 86400, (0, 0)), (n, -t))
        out = visits.peak_visits(spark.createDataFrame(rows, EVENTS)).selectExpr("unix_date(day)", "peak", "unix_timestamp(peak_at)").collect()
        assert {r[0]: (r[1], -r[2]) for r in out} == expected and len(out) == len(expected)


def test_a_visit_over_several_days_counts_on_each(spark):
    rows = [("1", t, "view", "web", "mobile") for t in range(80_000, 300_000, 1500)]
    assert sorted(r.peak for r in visits.peak_visits(spark.createDataFrame(rows, EVENTS)).collect()) == [1, 1, 1, 1]


def test_empty_logs(spark):
    none = spark.createDataFrame([], EVENTS)
    for job in (journeys.searches_behind_purchases, journeys.frequent_paths, visits.peak_visits):
        assert job(none).count() == 0
