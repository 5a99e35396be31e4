"""Severity of toxic text by ordinal regression.

Grades run from 0 (harmless) upwards. The model is a cumulative-link one:
P(grade > k) = logistic(w . x - threshold_k), with one set of word weights w
for all grades and thresholds in ascending order. A document's features are
the logarithms of its counts of up to 2,000 marker words: those that tell the
labelled documents apart by more than chance. The output is the expected grade.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.llm.hashing import Texts
from logsieve.llm.quality import _batches, labelled_sample

#: Lower-cases A-Z and turns what is neither letter nor digit in ASCII into spaces.
WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
MARKERS = 2000
LEAST_DOCUMENTS = 5
#: Chi-squared with one degree of freedom; chance exceeds it for one word in 10,000.
LEAST_CHI = 15.0
GRADES = 4


def _counts(texts: list[bytes], markers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, marker and count of every marker word that occurs; markers are sorted hashes."""
    text = Texts([t.translate(WORDS) for t in texts])
    at = np.minimum(np.searchsorted(markers, text.words), max(len(markers) - 1, 0))
    hit = np.flatnonzero(markers[at] == text.words) if len(markers) else np.zeros(0, np.int64)
    pairs, counts = np.unique(text.owner()[hit] * max(len(markers), 1) + at[hit], return_counts=True)
    return pairs // max(len(markers), 1), pairs % max(len(markers), 1), counts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Model:
    """Weights of marker words and ascending thresholds between grades."""

    def __init__(self, markers: np.ndarray, weights: np.ndarray, thresholds: np.ndarray):
        self.markers, self.weights, self.thresholds = markers, weights, thresholds

    @classmethod
    def learn(cls, markers: np.ndarray, doc: np.ndarray, marker: np.ndarray, value: np.ndarray, grades: np.ndarray,
              penalty: float = 0.5, steps: int = 400) -> Model:
        """Maximise the penalised likelihood of the grades by gradient ascent with step sizes of Adam."""
        top = GRADES - 1
        shares = [np.clip((grades > k).mean() if len(grades) else 0.1, 1e-3, 1 - 1e-3) for k in range(top)]
        first = -np.log(shares[0] / (1 - shares[0]))
        gaps = np.log(np.maximum(np.diff([-np.log(s / (1 - s)) for s in shares]), 0.1))
        state = np.concatenate((np.zeros(len(markers)), [first], gaps))
        mean, square = np.zeros_like(state), np.zeros_like(state)
        for step in range(1, steps + 1 if len(grades) else 1):
            weights, limits = state[:len(markers)], cls._limits(state[len(markers):])
            score = np.bincount(doc, weights=weights[marker] * value, minlength=len(grades))
            above = np.concatenate((np.ones((len(grades), 1)), _sigmoid(score[:, None] - limits), np.zeros((len(grades), 1))), axis=1)
            rows = np.arange(len(grades))
            upper, lower = above[rows, grades], above[rows, grades + 1]
            chance = np.maximum(upper - lower, 1e-9)
            up, down = upper * (1 - upper) / chance, lower * (1 - lower) / chance
            slope = up - down  # of the log-likelihood, by the score
            by_limit = np.array([down[grades == k].sum() - up[grades == k + 1].sum() for k in range(top)])
            tail = np.cumsum(by_limit[::-1])[::-1]
            grad = np.concatenate((np.bincount(marker, weights=slope[doc] * value, minlength=len(markers)) - penalty * weights,
                                   [tail[0]], tail[1:] * np.exp(state[len(markers) + 1:])))
            mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad * grad
            state += 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        return cls(markers, state[:len(markers)], cls._limits(state[len(markers):]))

    @staticmethod
    def _limits(raw: np.ndarray) -> np.ndarray:
        return np.concatenate((raw[:1], raw[0] + np.cumsum(np.exp(raw[1:]))))

    def above(self, texts: list[bytes]) -> np.ndarray:
        """For each text, the probability of exceeding each grade but the highest."""
        doc, marker, counts = _counts(texts, self.markers)
        score = np.bincount(doc, weights=self.weights[marker] * np.log1p(counts), minlength=len(texts))
        return _sigmoid(score[:, None] - self.thresholds)


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic, at = batch.column("label").to_numpy(zero_copy_only=False) > 0, 0
        for texts in _batches(batch.column("text")):
            text = Texts([t.translate(WORDS) for t in texts])
            own = toxic[at:at + len(texts)]
            at += len(texts)
            order = np.lexsort((text.owner(), text.words))
            words, owner = text.words[order], text.owner()[order]
            new = np.ones(len(words), bool)
            new[1:] = (words[1:] != words[:-1]) | (owner[1:] != owner[:-1])
            found, place = np.unique(words[new], return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), pa.array(np.bincount(place, minlength=len(found))),
                 pa.array(np.bincount(place, weights=own[owner[new]], minlength=len(found)).astype(np.int64))], names=["word", "n", "toxic"])


def fit(docs: DataFrame, labels: DataFrame, most: int = 10_000, label_col: str = "toxic") -> Model:
    """Learn from at most `most` labelled documents.

    Labels above 1 are grades. If labels say only toxic (1) or not (0), toxic
    documents are graded 1 to 3 by how many different markers they hold: up to
    one, up to three, or more.
    """
    sample = labelled_sample(docs, labels, label_col, most).checkpoint()
    totals = sample.agg(F.count("*"), F.coalesce(F.sum((F.col("label") > 0).cast("int")), F.lit(0)), F.max("label")).first()
    n, toxic = totals[0], totals[1]
    words = sample.select("label", "text").mapInArrow(_frequencies, "word long, n long, toxic long").groupBy("word").agg(
        F.sum("n").alias("n"), F.sum("toxic").alias("toxic")).where(F.col("n") >= LEAST_DOCUMENTS)
    gap = F.col("toxic") * F.lit(float(n)) - F.col("n") * F.lit(float(toxic))
    chi = gap * gap * F.lit(n / max(toxic * (n - toxic), 1)) / (F.col("n") * (F.lit(n + 1.0) - F.col("n")))
    best = words.withColumn("chi", chi).where(F.col("chi") >= LEAST_CHI).orderBy(F.desc("chi"), "word").limit(MARKERS).collect()
    markers = np.sort(np.array([r.word for r in best], np.int64).view(np.uint64))
    telling = np.array([r.word for r in best if r.toxic * n > 3 * r.n * toxic], np.int64).view(np.uint64)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in _batches(batch.column("text")):
                doc, marker, counts = _counts(texts, markers)
                ids, grades = (batch.column(c).slice(at, len(texts)).to_numpy(zero_copy_only=False) for c in ("id", "label"))
                at += len(texts)
                parts = np.searchsorted(doc, np.arange(len(texts) + 1))
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids), pa.array(grades), pa.ListArray.from_arrays(pa.array(parts, pa.int32()), pa.array(marker, pa.int64())),
                    pa.ListArray.from_arrays(pa.array(parts, pa.int32()), pa.array(counts, pa.int64()))], names=["id", "label", "markers", "counts"])

    rows = sample.mapInArrow(features, "id long, label int, markers array<long>, counts array<long>").toArrow().sort_by("id")
    held = rows["markers"].combine_chunks()
    grades = rows["label"].to_numpy().astype(np.int64)
    doc = np.repeat(np.arange(len(grades)), np.array([len(m) for m in held.to_pylist()], np.int64))
    marker = held.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    value = np.log1p(rows["counts"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float))
    if (totals[2] or 0) <= 1:
        different = np.bincount(doc, weights=np.isin(markers, telling)[marker], minlength=len(grades))
        grades = np.where(grades > 0, 1 + (different > 1) + (different > 3), 0)
    return Model.learn(markers, doc, marker, value, np.clip(grades, 0, GRADES - 1))


def score_toxicity(docs: DataFrame, model: Model, least: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Expected severity of every document, from 0 to GRADES - 1.

    Null and empty texts are scored as texts without markers.

    Returns one row per input row: doc_id, severity, grade (the most likely
    side of every threshold) and toxic (grade 1 or more has a probability of
    at least `least`).
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.above(texts) for texts in _batches(batch.column("text"))]
            above = np.concatenate(found) if found else np.zeros((0, GRADES - 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(above.sum(axis=1)), pa.array((above >= 0.5).sum(axis=1)), pa.array(above[:, 0] >= least)],
                names=["doc_id", "severity", "grade", "toxic"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        score, "doc_id long, severity double, grade long, toxic boolean")
