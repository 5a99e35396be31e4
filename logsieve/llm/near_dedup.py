"""Near-duplicate documents by weighted MinHash.

A document is the weighted set of its runs of five words. A run weighs its
count in the document times the mean inverse document frequency of its words.
Improved consistent weighted sampling (Ioffe 2010) draws samples that two
documents share with a probability equal to their weighted Jaccard
similarity. Bands of samples make buckets, and documents that meet in a bucket
are compared by their texts.

Equal texts are one document all along. Each document is first compared with
its buckets' leaders, the members that share most buckets with others, which
settles most groups at a cost in line with their size. Only buckets whose
members are then still in several classes are searched further: documents of
one leader are compared in blocks of bounded size, and of the links found only
those leave a task that join classes. Where that would take many blocks, the
documents are first divided into parts that share none of their rarest
shingles, since similar texts always do. So no link inside a bucket is lost,
and no pairs are listed.

Document frequencies are counted over all documents in a table of fixed size,
so words that share a counter share a weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsieve.llm.components import connected_components
from logsieve.llm.hashing import Texts, hash_runs, mix

BANDS, ROWS = 14, 4
SHINGLE = 5
COUNTERS = 1 << 16
BATCH_BYTES = 1 << 20
GROUP_BYTES = 1 << 20
#: Up to this many blocks, comparing all of a group copies less than dividing it.
WHOLE_BLOCKS = 16
_rng = np.random.Generator(np.random.PCG64(11))
_SEEDS = np.random.PCG64(12).random_raw(BANDS * ROWS) | np.uint64(1)
#: Draws of the two gamma variables, looked up by 16 bits of a shingle's hash.
_R = _rng.gamma(2, 1, 1 << 16).astype(np.float32)
_INVERSE_R = (1 / _R).astype(np.float32)
_LOG_C = np.log(_rng.gamma(2, 1, 1 << 16)).astype(np.float32)
_LOW_16, _LOW_32 = np.uint64(0xFFFF), np.uint64(0xFFFFFFFF)


def _batches(column: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """First row and lower-cased texts, in lists of about BATCH_BYTES bytes."""
    first, held, total = 0, [], 0
    for text in column.cast(pa.binary()):
        held.append((text.as_py() or b"").lower())
        total += len(held[-1])
        if total >= BATCH_BYTES:
            yield first, held
            first, held, total = first + len(held), [], 0
    if held:
        yield first, held


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for _, texts in _batches(batch.column("text")):
            text = Texts(texts)
            pairs = np.unique(text.owner().astype(np.uint64) << np.uint64(16) | text.words & _LOW_16)
            total += np.bincount((pairs & _LOW_16).astype(np.int64), minlength=COUNTERS)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["counter", "n"])


def word_weights(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Inverse document frequency for each of COUNTERS groups of words."""
    texts = docs.select(F.col(text_col).alias("text"))
    rows = texts.mapInArrow(_document_frequencies, "counter long, n long").groupBy("counter").agg(F.sum("n")).collect()
    found = np.zeros(COUNTERS)
    for counter, n in rows:
        found[counter] = n
    return (1 + np.log((1 + docs.count()) / (1 + found))).astype(np.float32)


def weighted_shingles(texts: list[bytes], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingle hashes, their weights, and where each text's shingles begin.

    Sorted within each text. A text of one to four words has one shingle.
    """
    text = Texts(texts)
    hashes, at = text.runs(SHINGLE)
    sums = np.concatenate(([0.0], np.cumsum(weights[text.words & _LOW_16], dtype=np.float64)))
    means = ((sums[at + SHINGLE] - sums[at]) / SHINGLE).astype(np.float32)
    owner = np.searchsorted(text.first, at, side="right") - 1
    sizes = np.diff(text.first)
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE))
    if len(short):
        hashes = np.concatenate((hashes, [hash_runs(text.words[text.first[i]:text.first[i + 1]], int(sizes[i]))[0] for i in short]))
        means = np.concatenate((means, [(sums[text.first[i + 1]] - sums[text.first[i]]) / sizes[i] for i in short])).astype(np.float32)
        owner = np.concatenate((owner, short))
    order = np.lexsort((hashes, owner)) if len(short) or len(texts) >= 1 << 16 else np.argsort(
        owner.astype(np.uint64) << np.uint64(48) | hashes >> np.uint64(16))
    hashes, means, owner = hashes[order], means[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    heads = np.flatnonzero(new)
    counts = np.diff(np.append(heads, len(hashes)))
    return hashes[heads], means[heads] * counts.astype(np.float32), np.searchsorted(owner[heads], np.arange(len(texts) + 1))


def signatures(texts: list[bytes], weights: np.ndarray) -> np.ndarray:
    """One key for each text and band; texts without words have keys of 0."""
    hashes, weight, first = weighted_shingles(texts, weights)
    filled = np.flatnonzero(np.diff(first))
    keys = np.zeros((len(texts), BANDS), np.uint64)
    if not len(filled):
        return keys
    samples = np.full((BANDS * ROWS, len(texts)), np.uint64(np.iinfo(np.uint64).max))
    cuts = np.unique(np.concatenate((first[filled], np.arange(0, len(hashes), 1 << 15))))
    owner = np.searchsorted(first[filled], cuts, side="right") - 1
    for a in range(0, len(hashes), 1 << 15):  # pieces that stay in the processor's cache
        h, log_w = hashes[a:a + (1 << 15)], np.log(weight[a:a + (1 << 15)])
        i, j = np.searchsorted(cuts, [a, a + (1 << 15)])
        heads, docs = cuts[i:j] - a, filled[owner[i:j]]
        for k, seed in enumerate(_SEEDS):
            draw = h * seed
            draw ^= draw >> np.uint64(29)
            draw *= np.uint64(0xBF58476D1CE4E5B9)
            draw ^= draw >> np.uint64(32)
            at = (draw & _LOW_16).astype(np.intp)
            beta = (draw >> np.uint64(40)).astype(np.float32) * np.float32(2.0 ** -24)
            t = np.floor(log_w * _INVERSE_R[at] + beta)
            place = (draw >> np.uint64(16) & _LOW_16).astype(np.intp)
            log_a = _LOG_C[place] - _R[at] * (t - beta + np.float32(1)) + np.float32(512)
            tag = (draw ^ (t.astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20))) & _LOW_32
            least = np.minimum.reduceat(log_a.view(np.uint32).astype(np.uint64) << np.uint64(32) | tag, heads)
            samples[k, docs] = np.minimum(samples[k, docs], least)
    for band in range(BANDS):
        key = np.full(len(texts), band + 1, np.uint64)
        for row in range(ROWS):
            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + (samples[band * ROWS + row] & _LOW_32))
        keys[filled, band] = key[filled]
    return keys


def similarity(a: bytes, b: bytes, weights: np.ndarray) -> float:
    """Weighted Jaccard similarity of two lower-cased texts."""
    hashes, weight, first = weighted_shingles([a, b], weights)
    cut = first[1]
    _, i, j = np.intersect1d(hashes[:cut], hashes[cut:], assume_unique=True, return_indices=True)
    both = float(np.minimum(weight[:cut][i], weight[cut:][j]).sum(dtype=np.float64))
    total = float(weight.sum(dtype=np.float64)) - both
    return both / total if total else 0.0


def _verified(pairs: DataFrame, texts: DataFrame, weights, threshold: float) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (batch.column(c).cast(pa.binary()) for c in ("text_a", "text_b"))
            good = [similarity(x.as_py().lower(), y.as_py().lower(), weights.value) >= threshold for x, y in zip(a, b, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    left, right = (texts.select(F.col("id").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def _links_between(texts: list[bytes], left: np.ndarray, right: np.ndarray, component: np.ndarray, weights: np.ndarray,
                   threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of a left text with a right one of another component, enough to join what they connect."""
    hashes, weight, first = weighted_shingles(texts, weights)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    total = np.bincount(owner, weights=weight, minlength=len(texts))
    known = np.flatnonzero(np.isin(owner, right))
    known = known[np.argsort(hashes[known], kind="stable")]
    lists, posted, held = hashes[known], owner[known], weight[known]
    found: tuple[list[int], list[int]] = [], []
    for i in left.tolist():
        own = slice(first[i], first[i + 1])
        low, high = np.searchsorted(lists, hashes[own]), np.searchsorted(lists, hashes[own], side="right")
        n = high - low
        at = np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)
        both = np.bincount(posted[at], weights=np.minimum(np.repeat(weight[own], n), held[at]), minlength=len(texts))
        near = np.flatnonzero((both >= threshold * (total + total[i] - both)) & (both > 0) & (component != component[i]))
        near = near[np.unique(component[near], return_index=True)[1]]  # one link for each component
        found[0].extend([i] * len(near))
        found[1].extend(near.tolist())
    return np.array(found[0], np.int64), np.array(found[1], np.int64)


def parts_by_rare_shingles(texts: DataFrame, weights, threshold: float) -> DataFrame:
    """Parts of documents such that no text reaches the threshold with one of another part.

    Let all shingles be sorted from rare to frequent. Two similar texts share
    at least `threshold` of either's weight, so the first shingle that they
    share lies within the first 1 - threshold of both. Texts that share such a
    shingle get into one part.

    texts: id (each once) and text. Returns id and part, without the texts
    that are similar to none.
    """
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for start, held in _batches(batch.column("text")):
                hashes, weight, first = weighted_shingles(held, weights.value)
                owner = np.repeat(ids[start:start + len(held)], np.diff(first))
                yield pa.RecordBatch.from_arrays([pa.array(owner), pa.array(hashes.view(np.int64)), pa.array(weight)], names=["id", "shingle", "weight"])

    shingles = texts.select("id", "text").mapInArrow(spread, "id long, shingle long, weight float")
    shared = shingles.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    text = Window.partitionBy("id")
    rare_first = text.orderBy(F.coalesce("n", F.lit(1)), "shingle").rowsBetween(Window.unboundedPreceding, -1)
    placed = shingles.join(shared, "shingle", "left").select(
        "id", "shingle", "n", F.coalesce(F.sum("weight").over(rare_first), F.lit(0)).alias("before"), F.sum("weight").over(text).alias("total"))
    rarest = placed.where((F.col("n") > 1) & (F.col("before") <= (1 - threshold + 1e-4) * F.col("total")))  # sums of floats are not exact
    return connected_components(rarest.select(F.col("id").alias("a"), F.col("shingle").alias("b"))).withColumnRenamed("component", "part")


def _blocks(rows: DataFrame) -> DataFrame:
    """The last block's number for each group that has documents of several components."""
    return rows.groupBy("leader", "part").agg(
        F.floor(F.sum(F.octet_length("text")) / GROUP_BYTES).alias("last"), F.min("component").alias("lo"), F.max("component").alias("hi")).where(
        "lo <> hi").select("leader", "part", "last")


def _linked_in_groups(rows: DataFrame, texts: DataFrame, weights, threshold: float) -> DataFrame:
    """Links between components among the documents that share a leader.

    rows: leader, id, component. A group is compared in pairs of blocks of
    bounded size, and only links leave a task, at most one for each document
    and component.
    """
    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        ids, component, block = (table[c].to_numpy() for c in ("id", "component", "block"))
        left, right = (np.flatnonzero(block == k.as_py()) for k in key[2:])
        a, b = _links_between([t.lower() for t in table["text"].cast(pa.binary()).to_pylist()], left, right, component, weights.value, threshold)
        return pa.table({"a": ids[a], "b": ids[b]})

    rows = rows.join(texts, "id").select("leader", F.lit(0).cast("long").alias("part"), "id", "component", "text")
    large = _blocks(rows).where(F.col("last") >= WHOLE_BLOCKS).select("leader").checkpoint()
    if not large.isEmpty():
        divided = rows.join(large, "leader", "left_semi").drop("part")
        parts = parts_by_rare_shingles(divided.dropDuplicates(["id"]), weights, threshold)
        rows = rows.join(large, "leader", "left_anti").unionByName(divided.join(parts, "id")).checkpoint()
    dealt = rows.join(_blocks(rows), ["leader", "part"]).withColumn("block", F.pmod(F.xxhash64("id"), F.col("last") + 1)).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("last"))))
    return dealt.select("leader", "part", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                        "id", "component", "block", "text").groupBy("leader", "part", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The class of every document: the smallest id linked to it by similar texts.

    Texts are compared in lower case (A-Z). Equal texts are always linked;
    texts without words have no other links, and null texts none at all.
    Chance: a pair at the threshold of 0.8 shares no bucket in 1 of 1,500 cases.

    Returns one row per input row: doc_id and class_id. Rows without an id are
    their own class, with a null class_id.
    """
    spark = docs.sparkSession
    weights = spark.sparkContext.broadcast(word_weights(docs, text_col))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [signatures(texts, weights.value) for _, texts in _batches(batch.column("text"))]
            flat = pa.array(np.concatenate(keys).view(np.int64).ravel())
            bands = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, BANDS), pa.int32()), flat)
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in ("id", "x", "y")] + [bands], names=["id", "x", "y", "bands"])

    given = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = given.where("id is not null and text is not null").select(
        "id", "text", F.xxhash64("text").alias("x"), F.xxhash64(F.lit(1), "text").alias("y")).mapInArrow(
        sign, "id long, x long, y long, bands array<long>").checkpoint()
    first = signed.groupBy("x", "y").agg(F.min("id").alias("first"), F.min_by("bands", "id").alias("bands"))
    buckets = first.where("bands[0] <> 0").select(F.col("first").alias("id"), F.posexplode("bands").alias("band", "key"))
    shared = buckets.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1")
    met = buckets.join(shared, ["band", "key"]).checkpoint()
    central = met.groupBy("id").agg(F.sum("n").alias("company"))
    leaders = met.join(central, "id").groupBy("band", "key").agg(F.max_by("id", F.struct("company", -F.col("id"))).alias("leader"))
    met = met.join(leaders, ["band", "key"]).select("band", "key", "id", "leader").checkpoint()
    stars = met.where("id <> leader").select(F.col("id").alias("a"), F.col("leader").alias("b")).distinct()
    # Texts that may be needed: one pass over the documents, however many rounds follow.
    texts = given.join(met.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]).checkpoint()
    links = _verified(stars, texts, weights, threshold).checkpoint()
    placed = met.join(connected_components(links), "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = placed.groupBy("band", "key").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo <> hi")
    open_rows = placed.join(mixed.select("band", "key"), ["band", "key"]).select("leader", "id", "component").distinct()
    more = _linked_in_groups(open_rows, texts, weights, threshold)
    classes = connected_components(links.union(more))
    members = signed.select("id", "x", "y").join(first.select("x", "y", "first"), ["x", "y"]).select("id", "first")
    named = (members.join(classes.withColumnRenamed("id", "first"), "first", "left")
             .groupBy("id").agg(F.min(F.coalesce("component", "first")).alias("class_id")))
    return given.select(F.col("id").alias("doc_id")).join(named.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Keep the document with the smallest doc_id of each class, and rows without an id."""
    classes = near_duplicate_classes(docs.select("doc_id", "text"), threshold)
    gone = classes.where("doc_id <> class_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)
