"""Resampling against a direct computation, and the distributed sort against Python's."""

import hashlib
import math
import random
import re
import zlib

import pytest

from logsieve.llm import resampling
from logsieve.llm.resampling import drawn_documents, radix_sort, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, rank int, id string, weight string"


def features(text, longest):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return words, [" ".join(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]


def expected(rows, target, longest, buckets, percent, least):
    place = lambda f: zlib.crc32(f.encode()) % buckets
    s, t = [0] * buckets, [0] * buckets
    for counts, texts in ((s, [r[1] for r in rows]), (t, target)):
        for text in texts:
            for f in features(text, longest)[1]:
                counts[place(f)] += 1
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + buckets) / ((a + 1) * (sum(t) + buckets)))) for a, b in zip(s, t)]
    out = []
    for doc_id, text, *_ in rows:
        words, found = features(text, longest)
        weight = sum(gain[place(f)] for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        out.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, len(words) >= least])
    able = sorted((r for r in out if r[5]), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for i, r in enumerate(able[:percent * len(able) // 100]):
        r[4] = i + 1
    return sorted((tuple(r[:5]) for r in out), key=repr)


@pytest.mark.parametrize("longest", [1, 2])
def test_equals_direct_computation(spark, monkeypatch, longest):
    monkeypatch.setattr(resampling, "CHUNK_ROWS", 32)
    rng = random.Random(longest)
    text = lambda n: "".join(w + rng.choice([" ", ", ", "\n"]) for w in rng.choices(["A", "b", "É", "d1", "ü", "q", "RR"], k=n))
    rows = [(i * 1000 - 5000, text(rng.randint(0, 30)), 1, "x", "y") for i in range(300)] + [
        (None, text(20), 1, "x", "y"), (9_000_000, None, None, None, None), (9_000_001, "", 1, "x", "y"), (7, "b " * 5000, 1, "x", "y")]
    target = ["q q b", "É rr", None, ""]
    out = resample(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(t, 1) for t in target], "text string, rank int"),
                   percent=30, least_words=10, longest=longest, buckets=50)
    assert sorted((tuple(r) for r in out.collect()), key=repr) == expected(rows, target, longest, 50, 30, 10)


def test_ties_go_to_the_smaller_id_and_wide_ids_sort(spark, monkeypatch):
    monkeypatch.setattr(resampling, "noise", lambda seed, id_col: resampling.F.lit(0))
    ids = [5, -3, (1 << 63) - 1, -(1 << 63), 0, 70_000, None, 5]
    out = resample(spark.createDataFrame([(i, "same words", 1, "x", "y") for i in ids], SCHEMA),
                   spark.createDataFrame([], "text string"), percent=100, least_words=2)
    assert [r.doc_id for r in out.orderBy("rank").collect()] == sorted(ids, key=lambda i: (i is None, i or 0))


def test_sort_is_stable_over_many_chunks(spark, monkeypatch):
    monkeypatch.setattr(resampling, "CHUNK_ROWS", 100)
    rng = random.Random(5)
    rows = [(rng.choice([3, 3, 3, 70_000, 1 << 40]), rng.randint(0, 5), i) for i in range(3000)]
    out = radix_sort(spark.createDataFrame(rows, "a long, b long, i long").coalesce(1), ["a", "b"]).orderBy("place").collect()
    assert [tuple(r)[:3] for r in out] == sorted(rows, key=lambda r: r[:2])
    assert [r.place for r in out] == list(range(3000))


def test_empty_table_and_drawn_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert resample(none, none).count() == 0
    docs = spark.createDataFrame([(i, "w " * 30, 1, "x", "y") for i in range(20)], SCHEMA)
    assert drawn_documents(docs, resample(docs, docs)).count() == 2
