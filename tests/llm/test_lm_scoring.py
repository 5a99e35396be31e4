"""Language-model scores against a direct count of word runs."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logsieve.llm import lm_scoring
from logsieve.llm.lm_scoring import score_texts

SCHEMA = "doc_id long, text string, held_out boolean, n_tokens string"


def tokens(text):
    return [w.lower() if w.isascii() else w for w in (text or "").encode().decode().split()] + [None]


def expected(rows, order, doubt):
    """The same probabilities, by their definition, from counts of all runs."""
    counts = Counter()
    for _, text, held, _ in rows:
        t = tokens(text)
        if not held:
            counts.update(tuple(t[i:i + k]) for k in range(1, order + 1) for i in range(len(t) - k + 1))
    total = {k: sum(c for r, c in counts.items() if len(r) == k) for k in range(1, order + 1)}
    words = sum(len(r) == 1 for r in counts)
    trust = {k: 1 - sum(c == 1 for r, c in counts.items() if len(r) == k) / n if n else 0.0 for k, n in total.items()}

    def chance(run):
        if len(run) == 1:
            return (counts[run] + 0.5) / (total[1] + 0.5 * (words + 1))
        before = counts[run[:-1]]
        t = trust[len(run)] * before / (before + doubt)
        return (t * counts[run] / before if before else 0.0) + (1 - t) * chance(run[1:])

    out = []
    for doc_id, text, held, _ in rows:
        t = tokens(text)
        base = sum(math.log10(chance((w,))) for w in t)
        score = sum(math.log10(chance(tuple(t[max(0, i - order + 1):i + 1]))) for i in range(len(t)))
        out.append((doc_id, bool(held), len(t), sum(counts[(w,)] > 0 for w in t), total[1], round(base, 6), round(score, 6)))
    return sorted(out, key=repr)


def scored(spark, rows, **options):
    out = score_texts(spark.createDataFrame(rows, SCHEMA), held_out=F.col("held_out"), **options)
    return sorted(((*r[:5], round(r.base_score, 6), round(r.score, 6)) for r in out.collect()), key=repr)


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_equals_direct_counts(spark, monkeypatch, order):
    rng = random.Random(order)
    rows = [(i, " \n".join(rng.choices(["a", "B", "b", "é", "x1", "..."], k=rng.randint(0, 40))), i % 5 == 1, "x") for i in range(60)]
    rows += [(100, None, False, None), (101, "", True, "x"), (None, "a b unseen", None, "x"), (102, "a b " * 400, False, "x"), rows[3], rows[3]]
    monkeypatch.setattr(lm_scoring, "BLOCK_BYTES", 900)
    monkeypatch.setattr(lm_scoring, "STRETCH", 16)
    assert scored(spark, rows, order=order, doubt=1.5) == expected(rows, order, 1.5)


def test_nothing_to_learn_from(spark):
    assert scored(spark, []) == []
    assert scored(spark, [(1, "a b", True, "x"), (2, None, True, "x")]) == [(1, True, 3, 0, 0, 0.0, 0.0), (2, True, 1, 0, 0, 0.0, 0.0)]


def test_probabilities_after_a_run_sum_to_one():
    """Over all known words, the end and one unknown word."""
    import numpy as np

    texts = [b"a b c", b"a b a", b"c a b", b"b", b"a b", b"a a", b"unknown"]
    learns = np.array([True] * 4 + [False] * 3)
    full = lm_scoring.Block(texts, 3)
    counts = full.counts(learns).astype(np.int64)
    single = (full.runs & lm_scoring.LENGTH) == 1
    model = lm_scoring.Automaton(full, counts, int(counts[single].sum()), int((counts[single] > 0).sum()), [0.9, 0.6, 0.4], 2.0)
    for state in range(len(model.fail_to)):
        words = np.unique(model.words)
        chances = 10 ** model._step(np.full(len(words), state), words)
        assert abs(chances.sum() - 1) < 1e-9


def test_held_out_texts_score_better_than_by_single_words(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    out = score_texts(docs, held_out=F.crc32(F.col("doc_id").cast("string")) % 5 == 1).where("held_out")
    score, base = out.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > base
