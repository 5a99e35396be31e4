"""Drawing the documents that look most like a target text collection.

Importance resampling with hashed features: a feature is a run of words, and
its bucket is a checksum modulo `buckets`. The logarithm of how much more
frequent a bucket is in the target than in the documents is its gain. All
gains fit one array, so that a document is weighed by one look-up a feature.
Weighted draws without replacement then take the highest sums of weight and
random noise, which depends on the document's id and a seed alone.

The order comes from a distributed radix sort, least significant digit first.
Every pass is a stable counting sort: rows lie in chunks of equal length, each
chunk counts its digits, sums over all chunks and digits say where each
chunk's share of a digit begins, and every row moves to its new place. Chunks
are cut by place, not by value, so ties and copies load no task more than
others. After the last pass a row's place is its rank.

Only ids and numbers take part in the sort, never texts. Each pass ends in a
checkpoint.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsieve.llm.decontaminate import split_words
from logsieve.plans.joins import broadcast_if_small

DIGIT_BITS = 9
CHUNK_ROWS = 1 << 12


def feature_hashes(text: bytes, longest: int) -> np.ndarray:
    """Checksums of all runs of 1 to `longest` words, joined by one space."""
    words = split_words(text)
    runs = [crc32(w) for w in words]
    hashes = [np.array(runs, np.int64)]
    for length in range(2, longest + 1):
        runs = [crc32(w, crc32(b" ", run)) for run, w in zip(runs, words[length - 1:])]
        hashes.append(np.array(runs, np.int64))
    return np.concatenate(hashes)


def count_buckets(texts: DataFrame, text_col: str, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                found += np.bincount(feature_hashes(text.as_py() or b"", longest) % buckets, minlength=buckets)
        held = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(found[held])], names=["bucket", "n"])

    counts = texts.select(F.col(text_col).cast("binary").alias("text")).mapInArrow(count, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for bucket, n in counts.groupBy("bucket").agg(F.sum("n")).collect():  # one row a bucket at most
        out[bucket] = n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of target over source frequency, with one added to every count."""
    s, t, n = float(source.sum()), float(target.sum()), float(len(source))
    return np.array([math.floor(1000 * math.log((b + 1.0) * (s + n) / ((a + 1.0) * (t + n))))
                     for a, b in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int, id_col: str, text_col: str) -> DataFrame:
    """id, n_features, n_words and weight (the floored mean gain of the features) of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            out = np.zeros((3, batch.num_rows), np.int64)
            for i, text in enumerate(batch.column("text")):
                hashes = feature_hashes(text.as_py() or b"", longest)
                n = len(hashes)
                words = n if longest == 1 else len(split_words(text.as_py() or b""))
                out[:, i] = n, words, int(table[hashes % len(table)].sum()) // n if n else 0
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, out)], names=["id", "n_features", "n_words", "weight"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text")).mapInArrow(
        score, "id long, n_features long, n_words long, weight long")


def noise(seed: str, id_col: str) -> Column:
    """Thousandths of a Gumbel-distributed number that depends on seed and id alone."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(F.lit(-1000.0) * F.log(-F.log((drawn + 0.5) / 4294967296.0))).cast("long")


def _placed(rows: DataFrame) -> DataFrame:
    """Number checkpointed rows from 0, in the order in which they lie."""
    tagged = rows.withColumn("part", F.spark_partition_id()).withColumn(
        "place", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
    sizes = tagged.groupBy("part").agg(F.count("*").alias("n"))
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return tagged.join(broadcast_if_small(before), "part").withColumn("place", F.col("place") + F.col("before")).drop("part", "before")


def _move(key: tuple[pa.Scalar, ...], rows: pa.Table, starts: pa.Table) -> pa.Table:
    """One chunk's part of a counting sort: the place of each row after the pass."""
    rows = rows.take(np.argsort(rows["place"].to_numpy()))
    digits = rows["digit"].to_numpy().astype(np.uint16)
    start = np.zeros(1 << DIGIT_BITS, np.int64)
    start[starts["of_digit"].to_numpy()] = starts["start"].to_numpy()
    order = np.argsort(digits, kind="stable")
    counts = np.bincount(digits, minlength=len(start))
    within = np.arange(len(digits)) - np.repeat(np.cumsum(counts) - counts, counts)
    place = np.empty(len(digits), np.int64)
    place[order] = start[digits[order]] + within
    return rows.set_column(rows.column_names.index("place"), "place", pa.array(place)).drop_columns(["chunk", "digit"])


def radix_sort(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add `place`, from 0, by ascending keys.

    Keys are whole numbers from 0 without nulls, the most significant first.
    Rows that agree in all of them keep the order in which they lay. Digits
    that are equal in all rows are passed over.
    """
    rows = _placed(rows.checkpoint()).checkpoint()
    spans = rows.agg(*[f(k) for k in keys for f in (F.bit_or, F.bit_and)]).first()
    for i in reversed(range(len(keys))):
        differ = (spans[2 * i] or 0) ^ (spans[2 * i + 1] or 0)
        for shift in range(0, differ.bit_length(), DIGIT_BITS):
            if not differ >> shift & (1 << DIGIT_BITS) - 1:
                continue
            at = rows.select("*", F.floor(F.col("place") / CHUNK_ROWS).alias("chunk"),
                             F.shiftright(keys[i], shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1)).alias("digit"))
            counts = at.groupBy("digit", "chunk").agg(F.count("*").alias("n"))
            totals = counts.groupBy("digit").agg(F.sum("n").alias("total"))  # one row a digit
            lower = totals.select("digit", (F.sum("total").over(Window.orderBy("digit")) - F.col("total")).alias("lower"))
            earlier = F.sum("n").over(Window.partitionBy("digit").orderBy("chunk")) - F.col("n")
            starts = counts.withColumn("earlier", earlier).join(F.broadcast(lower), "digit").select(
                F.col("chunk").alias("of_chunk"), F.col("digit").alias("of_digit"), (F.col("lower") + F.col("earlier")).alias("start"))
            rows = at.groupBy("chunk").cogroup(starts.groupBy("of_chunk")).applyInArrow(_move, rows.schema).checkpoint()
    return rows


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1, buckets: int = 10_000,
             seed: str = "2024", id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text") -> DataFrame:
    """Weigh all documents by their likeness to the target texts and draw `percent` of those with `least_words` words.

    Words are what ASCII's signs and spaces separate, with A-Z in lower case.

    Returns one row per input row: the id, `n_features`, `weight`, `score`
    (weight and noise) and `rank` (from 1 by descending score, ties to the
    smaller id; null if not drawn). Null and empty texts have no features and
    weight 0. Null ids come last among ties. Rows that repeat an id count
    each, and have the same noise. An empty target weighs all words alike but
    for their frequency in the documents.
    """
    gains = bucket_gains(count_buckets(docs, text_col, longest, buckets), count_buckets(target, target_text_col, longest, buckets))
    weighed = weigh(docs, gains, longest, id_col, text_col).withColumn("score", F.col("weight") + noise(seed, "id")).checkpoint()
    able = weighed.where(F.col("n_words") >= least_words)
    n, top, low, high = able.agg(F.count("*"), F.max("score"), F.min("id"), F.max("id")).first()
    wide = low is not None and high - low >= 1 << 62
    ids = F.col("id").bitwiseXOR(F.lit(-(1 << 63))) if wide else F.col("id") - F.lit(low or 0)
    halves = [F.shiftrightunsigned(ids, 32), ids.bitwiseAND(F.lit((1 << 32) - 1))]
    ordered = radix_sort(able.select(
        "*", ((F.lit(top or 0) - F.col("score")) * 2 + F.col("id").isNull().cast("long")).alias("key0"),
        *[F.coalesce(h, F.lit(0)).cast("long").alias(f"key{i + 1}") for i, h in enumerate(halves)]), ["key0", "key1", "key2"])
    rank = F.when(F.col("place") < percent * n // 100, F.col("place") + 1)
    columns = [F.col("id").alias(id_col), "n_features", "weight", "score"]
    return ordered.select(*columns, rank.alias("rank")).unionByName(
        weighed.where(F.col("n_words") < least_words).select(*columns, F.lit(None).cast("long").alias("rank")))


def drawn_documents(docs: DataFrame, ranks: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents that `resample` drew, with all their columns; of a repeated id, all rows or none."""
    return docs.join(ranks.where(F.col("rank").isNotNull()).select(id_col), id_col, "left_semi")
