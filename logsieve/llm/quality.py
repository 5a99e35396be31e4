"""Text quality from a document's own evidence and its site's record.

A logistic model on a few measures of the text gives each document's evidence.
Sites (the host, and paths within it) are then judged by hierarchical
empirical Bayes: the mean score of a host is shrunk towards the mean of all
documents, and that of a path towards its host, the more the fewer documents
they have. How strongly is estimated from how much hosts and paths differ. A
document's posterior joins its evidence with the prior of its path.

Site records are grouped sums, so a host with a third of all documents costs
as little as any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsieve.llm.hashing import Texts

BINS = 12
BATCH_BYTES = 1 << 22
MEASURES = ["words", "distinct", "adjacent", "word_bytes", "marks", "bars", "digits", "ends", "lines"]
_IS = {name: np.isin(np.arange(256), np.frombuffer(chars, np.uint8)) for name, chars in {
    "marks": b"#$%&*+<=>@[\\]^_`{}~", "bars": b"|", "digits": b"0123456789", "ends": b".!?", "lines": b"\n"}.items()}


def _batches(column: pa.Array) -> Iterator[list[bytes]]:
    held, total = [], 0
    for text in column.cast(pa.binary()):
        held.append(text.as_py() or b"")
        total += len(held[-1])
        if total >= BATCH_BYTES:
            yield held
            held, total = [], 0
    if held:
        yield held


def measures(texts: list[bytes]) -> np.ndarray:
    """One row for each text: its length, repetition and make-up."""
    text = Texts(texts)
    data = np.frombuffer(text.data, np.uint8)
    sizes = np.diff(text.first)
    n = np.maximum(sizes, 1)
    limits = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
    limits[-1] -= 1
    owner = text.owner()
    keys = np.sort(owner.astype(np.uint64) << np.uint64(40) | text.words >> np.uint64(24))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    distinct = np.bincount((keys[new] >> np.uint64(40)).astype(np.int64), minlength=len(texts))
    again = np.flatnonzero((text.words[1:] == text.words[:-1]) & (owner[1:] == owner[:-1]))
    out = [np.log1p(sizes), distinct / n, np.bincount(owner[again], minlength=len(texts)) / n,
           np.bincount(owner, weights=text.ends - text.starts, minlength=len(texts)) / n]
    for is_one in _IS.values():
        at = np.flatnonzero(is_one[data])
        out.append(np.diff(np.searchsorted(at, limits)) / n)
    return np.stack(out, axis=1)


class Model:
    """A logistic model, additive in measures that are cut into bins of equal counts."""

    def __init__(self, rows: np.ndarray, good: np.ndarray, penalty: float = 1.0):
        self.cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in rows.T] if len(rows) else [
            np.zeros(0)] * len(MEASURES)
        x = self._bins(rows)
        self.weights = np.zeros(x.shape[1])
        for _ in range(12 if len(rows) else 0):  # Newton's method
            p = 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))
            slope = x.T @ (good - p) - penalty * self.weights
            bend = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(x.shape[1])
            self.weights += np.linalg.solve(bend, slope)

    def _bins(self, rows: np.ndarray) -> np.ndarray:
        parts = [np.ones((len(rows), 1))]
        for column, cuts in zip(rows.T, self.cuts, strict=True):
            parts.append(np.eye(len(cuts) + 1)[np.searchsorted(cuts, column)])
        return np.concatenate(parts, axis=1)

    def predict(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._bins(rows) @ self.weights, -30, 30)))


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, most: int, text_col: str = "text") -> DataFrame:
    """id, text and label of at most `most` labelled documents, picked by a hash of the id."""
    picked = labels.where(F.col("doc_id").isNotNull() & F.col(label_col).isNotNull()).select(
        F.col("doc_id").alias("id"), F.col(label_col).cast("int").alias("label")).orderBy(F.xxhash64("id"), "id").limit(most)
    return docs.select(F.col("doc_id").alias("id"), F.col(text_col).alias("text")).join(F.broadcast(picked), "id")


def fit(docs: DataFrame, labels: DataFrame, most: int = 20_000, label_col: str = "quality") -> Model:
    """Learn from at most `most` documents with label 1 (good) or 0."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [measures(texts) for texts in _batches(batch.column("text"))]
            values = pa.array(list(np.concatenate(rows)) if rows else [], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), values], names=["id", "label", "values"])

    rows = labelled_sample(docs, labels, label_col, most).mapInArrow(measure, "id long, label int, values array<double>").toArrow().sort_by("id")
    values = np.array(rows["values"].to_pylist(), float).reshape(-1, len(MEASURES))
    return Model(values, rows["label"].to_numpy().astype(float))


def _shrunk(total: Column, n: Column, prior: Column, strength: Column) -> Column:
    return (total + strength * prior) / (n + strength)


def _strength(groups: DataFrame, prior: str) -> float:
    """How many documents the prior is worth: method of moments on the groups' means."""
    row = groups.agg(
        F.sum(F.col("n") * F.pow(F.col("total") / F.col("n") - F.col(prior), 2)).alias("between"), F.sum("n").alias("n"),
        F.sum("within").alias("within"), F.count("*").alias("groups"), F.sum(F.col("n") * F.col(prior) * (1 - F.col(prior))).alias("spread")).first()
    if not row.n or row.groups < 2:
        return 1.0
    noise = row.within / row.n  # mean variance inside the groups
    real = max((row.between - row.groups * noise) / row.n, 1e-6)
    return float(np.clip(noise / real, 1.0, 1e6))


def score_quality(docs: DataFrame, model: Model, host: Column, path: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The probability that each document is good.

    Null texts count as empty; null hosts and paths are a site of their own.

    Returns one row per input row: doc_id, evidence (from the text alone),
    host_prior, path_prior and quality.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(measures(texts)) for texts in _batches(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "host", "path")), pa.array(np.concatenate(found) if found else [], pa.float64())],
                names=["doc_id", "host", "path", "evidence"])

    scored = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(host.cast("string"), F.lit("")).alias("host"),
        F.coalesce(path.cast("string"), F.lit("")).alias("path"), F.col(text_col).alias("text")).mapInArrow(
        score, "doc_id long, host string, path string, evidence double").checkpoint()
    paths = scored.groupBy("host", "path").agg(F.sum("evidence").alias("total"), F.count("*").alias("n"),
                                               (F.coalesce(F.var_pop("evidence"), F.lit(0.0)) * F.count("*")).alias("within")).checkpoint()
    whole = paths.agg(F.sum("total"), F.sum("n")).first()
    base = float(np.clip(whole[0] / whole[1], 1e-4, 1 - 1e-4)) if whole[1] else 0.5
    hosts = paths.groupBy("host").agg(F.sum("total").alias("total"), F.sum("n").alias("n"), F.sum("within").alias("within")).withColumn("base", F.lit(base))
    hosts = hosts.withColumn("host_prior", _shrunk(F.col("total"), F.col("n"), F.lit(base), F.lit(_strength(hosts, "base"))))
    nested = paths.join(hosts.select("host", "host_prior"), "host")
    nested = nested.withColumn("path_prior", _shrunk(F.col("total"), F.col("n"), F.col("host_prior"), F.lit(_strength(nested, "host_prior"))))
    odds = lambda p: F.log(F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6)) / (1 - F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))))
    joined = scored.join(nested.select("host", "path", "host_prior", "path_prior"), ["host", "path"])
    posterior = 1 / (1 + F.exp(-(odds(F.col("evidence")) + odds(F.col("path_prior")) - odds(F.lit(base)))))
    return joined.select("doc_id", "evidence", "host_prior", "path_prior", posterior.alias("quality"))


def drop_poor_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """Keep documents whose probability of being good is at least `least`, and rows without an id."""
    scores = score_quality(docs, fit(docs, labels), F.col("source"), F.col("lang"))
    poor = scores.where(F.col("quality") < least).select("doc_id").where("doc_id is not null").distinct()
    return docs.join(poor, "doc_id", "left_anti").select(docs.columns)
