"""Held-out accuracy of the quality and toxicity models, and odd rows."""

import numpy as np
from pyspark.sql import functions as F

from logsieve.llm import quality, toxicity

ODD = [(None, 1, "s", "en"), ("", 2, None, None), ("a", None, "s", "en"), ("word " * 5000, 3, "s", "en")]
SCHEMA = "text string, doc_id long, source string, lang string"


def parts(spark, data_dir, size="sf0.01"):
    docs = spark.read.parquet(f"{data_dir}/{size}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/{size}/labels.parquet")
    held = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    return docs, labels.where(~held), {r.doc_id: r for r in labels.where(held).collect()}


def test_quality_on_held_out_documents(spark, data_dir):
    docs, known, held = parts(spark, data_dir)
    out = quality.score_quality(docs, quality.fit(docs, known), F.col("source"), F.col("lang")).collect()
    assert len(out) == docs.count()
    right = [(r.quality >= 0.5) == held[r.doc_id].quality for r in out if r.doc_id in held]
    assert np.mean(right) > np.mean([h.quality for h in held.values()]) + 0.03


def test_sparse_sites_shrink_towards_their_host(spark):
    rows = [("good text here", i, "big", "a") for i in range(50)] + [("bad bad bad", 100, "big", "b")]
    rows += [("bad bad bad", 200 + i, "poor", "a") for i in range(50)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(r[1], int(r[0][0] == "g")) for r in rows], "doc_id long, quality int")
    out = {r.doc_id: r for r in quality.score_quality(docs, quality.fit(docs, labels), F.col("source"), F.col("lang")).collect()}
    assert out[200].path_prior < out[100].path_prior < out[0].path_prior
    assert out[100].evidence == out[200].evidence and out[200].quality < out[100].quality < 0.5 < out[0].quality


def test_toxicity_on_held_out_documents(spark, data_dir):
    """About three in ten toxic labels stand on documents without any toxic word."""
    docs, known, held = parts(spark, data_dir, "sf0.1")
    model = toxicity.fit(docs, known)
    assert (np.diff(model.thresholds) > 0).all()
    out = [r for r in toxicity.score_toxicity(docs, model).collect() if r.doc_id in held]
    hits = sum(r.toxic and held[r.doc_id].toxic for r in out)
    assert hits >= 0.6 * sum(h.toxic for h in held.values()) and hits >= 0.9 * sum(r.toxic for r in out)


def test_severity_follows_given_grades(spark):
    """Made-up grades: each mark stands for a severity."""
    rng, rows, grades = np.random.default_rng(1), [], []
    for i in range(600):
        grade = i % 4
        rows.append((" ".join([*rng.choice(list("abcdefgh"), 10), *["bad"] * grade]), i, "s", "en"))
        grades.append((i, grade))
    docs = spark.createDataFrame(rows, SCHEMA)
    out = toxicity.score_toxicity(docs, toxicity.fit(docs, spark.createDataFrame(grades, "doc_id long, toxic int"))).collect()
    means = [np.mean([r.severity for r in out if r.doc_id % 4 == g]) for g in range(4)]
    assert means[0] < 0.5 and means[3] > 2.5 and (np.diff(means) > 0.5).all()


def test_odd_and_empty_tables(spark):
    labels = spark.createDataFrame([(1, 1, 0), (3, 0, 1), (9, None, None)], "doc_id long, quality int, toxic int")
    for rows in (ODD, []):
        docs = spark.createDataFrame(rows, SCHEMA)
        for known in (labels, labels.limit(0)):
            assert quality.score_quality(docs, quality.fit(docs, known), F.col("source"), F.col("lang")).count() == len(rows)
            assert toxicity.score_toxicity(docs, toxicity.fit(docs, known)).count() == len(rows)


def test_dropping_poor_documents_keeps_odd_rows_whole(spark):
    """Made-up texts: repeated rows stay or go together, and rows without an id stay."""
    rows = [("good text here", i, "s", "en", "a") for i in range(40)] + [("bad bad bad", 100 + i, "t", "en", None) for i in range(40)]
    rows += [rows[0], rows[-1], ("bad bad bad", None, "t", None, "b"), ("bad bad bad", None, "t", None, "b")]
    docs = spark.createDataFrame(rows, f"{SCHEMA}, quality string")
    labels = spark.createDataFrame([(r[1], int(r[0][0] == "g")) for r in rows[:80]], "doc_id long, quality int")
    kept = quality.drop_poor_documents(docs, labels)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([*rows[:40], rows[0], *rows[-2:]], key=repr)
    assert quality.drop_poor_documents(docs.limit(0), labels).count() == 0
