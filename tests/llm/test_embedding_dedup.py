"""Links between vectors against all pairs."""

import numpy as np
import pytest

from logsieve.llm import embedding_dedup
from logsieve.llm.embedding_dedup import similar_vectors

SCHEMA = "embedding array<float>, vec_id long, label int, id int, x string"


def expected(rows, threshold):
    ok = [(i, np.array(v, float), lab) for v, i, lab, *_ in rows
          if v is not None and lab is not None and None not in v and np.isfinite(v).all() and np.any(v)]
    ids = [i for _, i, *_ in rows]
    links, root = dict.fromkeys(ids, 0), {i: i for i in ids}
    for k, (i, a, la) in enumerate(ok):
        for j, b, lb in ok[:k]:
            if la == lb and len(a) == len(b) and a @ b / np.sqrt((a @ a) * (b @ b)) >= threshold:
                links[i] += 1
                links[j] += 1
                lo, hi = sorted((root[i], root[j]))
                root = {x: lo if r == hi else r for x, r in root.items()}
    return sorted((i, links[i], root[i], root[i] == i) for i in ids)


@pytest.mark.parametrize("block", [2048, 30])
def test_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", block)
    rng = np.random.default_rng(4)
    rows = []
    for label in (0, 1, None):
        for size in (1, 1, 1, 2, 5, 40):
            centre = rng.normal(size=8)
            rows += [((centre + rng.normal(size=8) * rng.choice([0, .05, .2])).astype(np.float32).tolist(), label) for _ in range(size * 2)]
    odd = [None, [], [0.0] * 8, [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] + [1.0] * 7, [1.0, 2.0], [1.0, 2.0], [1e-30] * 8, [1e30] * 8]
    rows += [(v, 0) for v in odd]
    rows = [(v, int(i), label, 1, "x") for i, (v, label) in zip(rng.permutation(len(rows)), rows)]
    out = similar_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, out)) == expected(rows, 0.93)


def test_vectors_of_one_direction_link_at_any_length(spark):
    rows = [([float(k), 0.0] if side else [0.0, float(k)], 2 * k + side, 0, 1, "x") for k in range(1, 14) for side in (0, 1)]
    out = similar_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.n_links for r in out} == {12}
    assert sorted(map(tuple, out)) == expected(rows, 0.93)


def test_clusters_are_parted_before_vectors_are_copied(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 20)
    rng = np.random.default_rng(7)
    rows = []
    for i in range(480):
        centre = np.eye(8)[i % 8] * (1 if i % 16 < 8 else -1) + rng.normal(size=8) * rng.choice([.05, .12, .3])
        rows.append((centre.astype(np.float32).tolist(), i, 0, 1, "x"))
    given = spark.createDataFrame(rows, SCHEMA)
    parted = embedding_dedup.cells(given.selectExpr("label", "8 length", "cast(vec_id as long) id", "1L copies", "embedding vector"), 0.93)
    sizes = [r["count"] for r in parted.groupBy("cell").count().collect()]
    assert len(sizes) > 8 and sum(sizes) < 3 * len(rows) and max(sizes) < len(rows) / 4
    assert sorted(map(tuple, similar_vectors(given).collect())) == expected(rows, 0.93)


def test_empty_table(spark):
    assert similar_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
