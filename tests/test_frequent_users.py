"""The bounded summary of a stream's users, for any batches and with a restart."""

import random
from collections import Counter

import pytest

from logsieve.streaming import frequent
from logsieve.streaming.streams import run

COUNTERS = 50


@pytest.mark.parametrize("files_per_batch", [1, 4])
def test_bounds_hold_for_any_batches_and_after_a_stop(spark, tmp_path, monkeypatch, files_per_batch):
    rng = random.Random(files_per_batch)
    counts, landing = Counter(), str(tmp_path / "landing")
    frame = lambda users: spark.createDataFrame([(u,) for u in users], "user_id string").coalesce(1)

    def land(files):
        for _ in range(files):
            users = ["1"] * 300 + [str(min(int(rng.paretovariate(0.7)), 5000)) for _ in range(700)] + [None, " 1"]
            counts.update(u for u in users if u is not None)
            frame(users).write.mode("append").parquet(landing)

    def drain():
        stream = spark.readStream.schema("user_id string").option("maxFilesPerTrigger", files_per_batch).parquet(landing)
        run(frequent.start_frequent_users, stream, str(tmp_path / "out"), str(tmp_path / "checkpoint"), COUNTERS)

    land(5)
    add_counts, calls = frequent.add_counts, []

    def stops_once(*args):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return add_counts(*args)

    monkeypatch.setattr(frequent, "add_counts", stops_once)
    with pytest.raises(Exception, match="stopped"):
        drain()
    drain()
    land(3)
    drain()

    total = sum(counts.values())
    found = {r.user_id: r.events for r in frequent.frequent_users(spark, str(tmp_path / "out"), share=0.03).collect()}
    assert {u for u, n in counts.items() if n > 0.05 * total} <= set(found) <= {u for u, n in counts.items() if n > 0.03 * total}
    assert all(0 <= counts[u] - n <= total / COUNTERS for u, n in found.items())
    states = [spark.read.parquet(str(tmp_path / "out" / f"state-{i}")).count() for i in (0, 1)]
    assert max(states) <= COUNTERS + 1 and len(list((tmp_path / "out").iterdir())) == 2
