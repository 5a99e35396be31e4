"""Shards of near equal bytes."""

import random
import zlib
from collections import Counter

from pyspark.sql import functions as F

from logsieve.llm.sharding import _place_heavy, kd_tree_shards


SCHEMA = "text string, doc_id long, source string, shard int, node string"


def dimensions():
    return {"source": F.col("source"), "length": F.length("text")}




def deal(spark, rows, shards):
    out = kd_tree_shards(spark.createDataFrame(rows, SCHEMA), shards, dimensions()).collect()
    assert sorted((repr(r.doc_id), r.size, r.text_crc32) for r in out) == sorted(
        (repr(i), len((t or "").encode()) + 1, None if t is None else zlib.crc32(t.encode())) for t, i, *_ in rows)
    for k in {r.shard for r in out}:
        own = sorted(r.slot for r in out if r.shard == k)
        assert own == list(range(len(own)))
    return out


def test_equal_bytes_with_a_hot_source_and_copies(spark):
    """The copies weigh a sixth of all bytes: with eight shards they fill one, and the others are equal."""
    rng = random.Random(1)
    rows = [("é" * rng.randint(0, 60), i, rng.choice(["a", "a", "b", "c", None]), 1, "x") for i in range(3000)]
    rows += [("copy" * 5, 5000 + i, "a", 1, "x") for i in range(1500)] + [(None, 9000, "a", 1, None), ("x", None, "a", 1, None)]
    for shards in (8, 5):
        sizes = Counter()
        for r in deal(spark, rows, shards):
            sizes[r.shard] += r.size
        if shards == 8:
            assert max(sizes.values()) < 1.5 * min(sizes.values())
            sizes.pop(max(sizes, key=sizes.get))
        assert len(sizes) in (5, 7) and max(sizes.values()) < 1.04 * min(sizes.values())


def test_equal_texts_stay_together_whatever_their_source_and_number(spark):
    rng = random.Random(2)
    texts = ["", None, *[f"{i} " * rng.randint(1, 40) for i in range(400)]]
    rows = [(rng.choice(texts[:rng.choice([3, 30, 402])]), i, rng.choice("abc"), 1, "x") for i in range(6000)]
    found, sizes = {}, Counter()
    for r in deal(spark, rows, 8):
        found.setdefault(rows[r.doc_id][0], set()).add(r.shard)
        sizes[r.shard] += r.size
    assert len(found) > 390 and all(len(s) == 1 for s in found.values())
    assert len(sizes) == 8


def test_room_beside_heavy_texts():
    placed, room = _place_heavy([(1, 50), (2, 10), (3, 5)], 100, 4)
    assert placed == {1: 0, 2: 1, 3: 2} and [round(r, 6) for r in room] == [0, round(50 / 3 - 10, 6), round(50 / 3 - 5, 6), round(50 / 3, 6)]
    assert _place_heavy([], 80, 4) == ({}, [20.0] * 4)
    assert _place_heavy([], 0, 2) == ({}, [0.0, 0.0])


def test_small_groups_of_equal_texts_stay_together(spark):
    rows = [(f"text {i // 3}", i, "a", 1, "x") for i in range(3000)]
    shards = {}
    for r in deal(spark, rows, 4):
        shards.setdefault(r.doc_id // 3, set()).add(r.shard)
    assert all(len(s) == 1 for s in shards.values())


def test_sources_with_a_long_common_start_are_told_apart(spark):
    rows = [(f"text {i:04}", i, f"https://{'ab'[i % 2]}.example", 1, "x") for i in range(1000)]
    shards = {}
    for r in deal(spark, rows, 2):
        shards.setdefault(r.doc_id % 2, set()).add(r.shard)
    assert sorted(map(sorted, shards.values())) == [[0], [1]]


def test_tiny_tables(spark):
    assert deal(spark, [], 8) == []
    assert len(deal(spark, [("a", 1, "s", 1, "x")] * 3, 8)) == 3


def test_no_python_on_the_executors(spark):
    plan = kd_tree_shards(spark.createDataFrame([("a", 1, "s", 1, "x")], SCHEMA).repartition(2), 2, dimensions())
    text = plan._jdf.queryExecution().optimizedPlan().toString()
    assert "Python" not in text and "Arrow" not in text
