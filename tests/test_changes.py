"""Changes in hourly counts against trying every cut, and planted changes."""

import random
from itertools import combinations

import numpy as np

from logsieve.operators.changes import HOUR, best_runs, daily_deviation, traffic_changes

EVENTS = "t long, action string, source string, device_type string"


def total(values, cuts, penalty):
    edges = [0, *cuts, len(values)]
    return sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + penalty for a, b in zip(edges, edges[1:]))


def test_the_cut_is_the_best_of_all():
    rng = np.random.default_rng(1)
    for trial in range(60):
        values = rng.integers(0, 4, 11) + np.repeat(rng.integers(0, 3, 11) * 5 * (trial % 3), 11)[::11]
        penalty = float(rng.choice([0.3, 2.0, 20.0]))
        least = min(total(values, cuts, penalty) for k in range(11) for cuts in combinations(range(1, 11), k))
        runs = best_runs(values, penalty)
        assert [a for a, _ in runs[1:]] == [b for _, b in runs[:-1]] and (runs[0][0], runs[-1][1]) == (0, 11)
        assert abs(total(values, [a for a, _ in runs[1:]], penalty) - least) < 1e-6


def test_equal_totals_take_the_fewest_runs():
    assert best_runs(np.zeros(50), 0.0) == [(0, 50)]
    assert best_runs(np.array([0, 2]), 2.0) == [(0, 2)]


def test_counts_that_repeat_every_day_deviate_nowhere():
    assert not daily_deviation(np.tile(np.arange(24), 9)[5:-3]).any()


def test_an_outage_is_found_and_a_steady_log_is_one_run(spark):
    rng = random.Random(3)
    rows = []
    for hour in range(24 * 14):
        down = 100 <= hour < 130
        for action, level in (("view", 2 if down else 20), ("click", 12)):
            rows += [((1000 + hour) * HOUR + rng.randrange(HOUR), action, "web", "mobile")] * (level + hour % 24 // 6 + rng.randint(-1, 1))
    values = [("action", "view"), ("action", "click"), ("action", "click"), ("source", "app"), ("other", "x")]
    out = traffic_changes(spark.createDataFrame(rows, EVENTS), spark.createDataFrame(values, "column_name string, value string"))
    found = {}
    for r in out.selectExpr("value", "unix_timestamp(first_hour) div 3600 - 1000", "unix_timestamp(last_hour) div 3600 - 1000").collect():
        found.setdefault(r[0], []).append((r[1], r[2]))
    assert {v: sorted(runs) for v, runs in found.items()} == {"view": [(0, 99), (100, 129), (130, 335)], "click": [(0, 335)], "app": [(0, 335)]}


def test_no_events(spark):
    out = traffic_changes(spark.createDataFrame([], EVENTS), spark.createDataFrame([("action", "view")], "column_name string, value string"))
    assert out.count() == 0
