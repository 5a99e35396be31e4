"""Near-duplicate classes against weighted Jaccard similarity of all pairs."""

import random
from collections import Counter

import numpy as np
import pytest

from logsieve.llm import near_dedup
from logsieve.llm.components import connected_components
from logsieve.llm.near_dedup import BANDS, near_duplicate_classes, signatures, similarity, word_weights

ONES = np.ones(1 << 16, np.float32)


def changed(rng, text, n):
    words = text.split()
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10 ** 9)}"
    return " ".join(words)


def plain_similarity(a, b):
    a, b = ([*zip(*(t.lower().split()[i:] for i in range(5)))] for t in (a, b))
    a, b = Counter(a), Counter(b)
    return (a & b).total() / ((a | b).total() or 1)


def test_similarity_is_weighted_jaccard():
    rng = random.Random(2)
    for _ in range(30):
        a = " ".join(rng.choices("abc", k=rng.randint(5, 80)))
        b = changed(rng, a, rng.randint(0, 6))
        assert abs(similarity(a.encode(), b.encode(), ONES) - plain_similarity(a, b)) < 1e-6


def test_samples_agree_as_often_as_texts_are_similar():
    """Bands hold four samples, so they agree with the fourth power of the similarity."""
    rng, same, want = random.Random(5), 0, 0
    for _ in range(300):
        a = " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(100))
        b = changed(rng, a, 2)
        keys = signatures([a.encode(), b.encode()], ONES)
        same += (keys[0] == keys[1]).sum()
        want += BANDS * plain_similarity(a, b) ** 4
    assert abs(same / want - 1) < 0.07


@pytest.mark.parametrize(("group_bytes", "whole_blocks"), [(1 << 20, 16), (3000, 1 << 20), (3000, 1)])
def test_classes_equal_all_pairs(spark, monkeypatch, group_bytes, whole_blocks):
    monkeypatch.setattr(near_dedup, "GROUP_BYTES", group_bytes)
    monkeypatch.setattr(near_dedup, "WHOLE_BLOCKS", whole_blocks)
    rng, rows = random.Random(8), []
    text = " ".join(f"h{i}" for i in range(150))
    rows += [changed(rng, text, rng.randint(0, 7)) for _ in range(60)]  # many pairs a little below the threshold
    for _ in range(25):
        text = " ".join(f"w{rng.randrange(3000)}" for _ in range(rng.choice([8, 60, 300])))
        rows.append(text)
        rows += [changed(rng, text, rng.randint(0, len(text.split()) // 25)) for _ in range(rng.randint(0, 5))]
        rows.append(changed(rng, rows[-1], len(text.split()) // 40))
    rows += ["a b", "A b", "a b", "", " ", "", None, None, "x " * 3000]
    ids = rng.sample(range(10 ** 6), len(rows))
    docs = spark.createDataFrame([*zip(ids, rows, ids), (None, rows[0], 1)], "doc_id long, text string, class_id long")
    weights, group = word_weights(docs), {i: i for i in ids}
    for x, (i, a) in enumerate(zip(ids, rows)):
        for j, b in zip(ids[:x], rows[:x]):
            if a is not None and b is not None and (a == b or similarity(a.lower().encode(), b.lower().encode(), weights) >= 0.8):
                lo, hi = sorted((group[i], group[j]))
                group = {k: lo if v == hi else v for k, v in group.items()}
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    assert found.pop(None) is None and found == group


def test_large_groups_are_divided(spark):
    """Documents that share half of their words, made up as pairs that are alike, in parts of two."""
    form = " ".join(f"form{i}" for i in range(60))
    rows = []
    for pair in range(40):
        own = " ".join(f"own{pair}x{i}" for i in range(60))
        rows += [(2 * pair, f"{form} {own}"), (2 * pair + 1, f"{form} {own} end")]
    texts = spark.createDataFrame([*rows, (100, f"{form} alone {' '.join('abcdefghijklmnopqrstuvwxyz')}"), (101, "")], "id long, text string")
    parts = near_dedup.parts_by_rare_shingles(texts, spark.sparkContext.broadcast(ONES), 0.8)
    part = {r.id: r.part for r in parts.collect() if 0 <= r.id <= 101}
    assert sorted(part) == list(range(80)) and len(set(part.values())) == 40
    assert all(part[i] == part[i + 1] for i in range(0, 80, 2))


def test_dropping_keeps_one_of_each_class(spark):
    text = " ".join(f"w{i}" for i in range(200))
    rows = [(5, text, "a"), (3, f"{text} end", None), (3, f"{text} end", None), (None, text, "b"), (7, None, "c"), (8, "", "d"), (9, "", "e"), (10, "other", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, class_id string")
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.class_id or "") for r in kept.collect()) == [(0, "b"), (3, ""), (3, ""), (7, "c"), (8, "d"), (10, "f")]
    assert near_dedup.drop_near_duplicates(docs.limit(0)).count() == 0


def test_empty_table(spark):
    assert near_duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, 90), (90, 95), (95, 100), (7, 7)] + [(200, i) for i in range(201, 260)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(31)} | {i: 90 for i in (90, 95, 100)} | {i: 200 for i in range(200, 260)}
