"""Scoring documents with an n-gram language model learned from the same table.

The model is a weighted backoff automaton. Its states are the word runs that
occur in the training documents. An arc leads from a run to the next one for
every word seen after it, and carries the word's log-probability. A failure
arc leads to the run without its first word and carries what backing off
costs. A text is read once from left to right; the state and the sum of
weights are all that is carried along.

With c(h) the count of a run h and h' the run without its first word, word w
follows h with probability t * c(hw) / c(h) + (1 - t) * p(w | h'), so that
probabilities after every run sum to one. The trust t in a run is
T * c(h) / (c(h) + m), where m is the `doubt` in rare runs and T the share of
training text whose runs of that length (hw) occur more than once. Without a
run, the probability is (c(w) + 1/2) / (N + (V + 1) / 2) for N training tokens,
V of them distinct.

The whole model would grow with the corpus, so no task holds it. Documents are
dealt into blocks; each block asks buckets of counters for the runs that it
holds, once each, and gets a part of the model that is complete for its own
texts. Runs are compared by hashes, whose width follows the size of the corpus:
one run in 2^SPARE_BITS is taken for another at most, up to 2^42 runs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsieve.llm.hashing import Texts, hash_runs

BLOCK_BYTES = 6 << 20
BUCKET_RUNS = 1 << 21
STRETCH = 256
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Stands for the end of a text; words have random 64-bit hashes.
END = np.uint64(0x2545F4914F6CDD1D)
#: The lowest bits of a run's hash tell its length.
LENGTH = np.uint64(7)
SPARE_BITS = 22


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers as compressed planes of bytes, so that leading zeros cost little."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T)
    return pa.compress(planes, codec="zstd", asbytes=True)


def _unpack(data: bytes, count: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, count * width, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, count).T).view(kind).ravel()


class Block:
    """The tokens of some documents and all their runs of up to `order` tokens."""

    def __init__(self, texts: list[bytes | None], order: int, width: int = 64):
        found = Texts([(t or b"").translate(LOWER) for t in texts])
        tokens = np.insert(found.words, found.first[1:], END)
        self.order, self.width = order, width
        self.first = found.first + np.arange(len(found.first))
        self.doc = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(self.first))
        hashes, self.starts = [], []
        for length in range(1, order + 1):
            runs = hash_runs(tokens, length)
            self.starts.append(np.flatnonzero(self.doc[:len(runs)] == self.doc[length - 1:]).astype(np.int32))
            hashes.append(runs[self.starts[-1]] >> np.uint64(64 - width) & ~LENGTH | np.uint64(length))
        hashes = np.concatenate(hashes)
        by_hash = np.argsort(hashes)
        hashes = hashes[by_hash]
        new = np.ones(len(hashes), bool)
        new[1:] = hashes[1:] != hashes[:-1]
        #: The different runs, one occurrence of each, and the run of each occurrence.
        self.runs, self.example = hashes[new], by_hash[new].astype(np.int32)
        self.run_at = np.empty(len(hashes), np.int32)
        self.run_at[by_hash] = np.cumsum(new, dtype=np.int32) - 1

    def counts(self, learns: np.ndarray) -> np.ndarray:
        """How often each run occurs in the documents that the model learns from."""
        weights = np.concatenate([learns[self.doc[s]] for s in self.starts])
        return np.bincount(self.run_at, weights=weights, minlength=len(self.runs)).astype(np.uint32)

    def by_bucket(self, buckets: int) -> np.ndarray:
        """Where the runs of each bucket begin; runs are sorted and buckets follow their leading bits."""
        edges = np.arange(buckets, dtype=np.uint64) << np.uint64(self.width - (buckets.bit_length() - 1))
        return np.append(np.searchsorted(self.runs, edges), len(self.runs))


class Automaton:
    """The part of the model that the texts of one block can reach."""

    def __init__(self, block: Block, counts: np.ndarray, tokens: int, words: int, trust: list[float], doubt: float):
        self.block, self.order = block, block.order
        sizes = np.cumsum([0, *map(len, block.starts)])
        length = np.searchsorted(sizes, block.example, side="right").astype(np.int32)
        start = np.concatenate(block.starts)[block.example]
        runs = [np.zeros(len(block.doc) + 1, np.int32) for _ in block.starts]  # the run of each length at each token
        for k, at in enumerate(block.starts):
            runs[k][at] = block.run_at[sizes[k]:sizes[k + 1]]
        single = length == 1
        number = np.cumsum(single, dtype=np.int32) - 1
        self.words = number[runs[0][:-1]]
        self.width = int(single.sum())
        self.known = counts[runs[0][:-1]] > 0
        ends = np.append(block.doc[1:] != block.doc[:-1], True)  # the last token of each text

        scale = tokens + 0.5 * (words + 1)
        chance = (counts + 0.5) / scale
        self.plain = np.log10(chance[runs[0][:-1]])
        self.unknown = np.log10(0.5 / scale)
        before, after = np.full((2, len(length)), -1, np.int32)  # runs without the last and the first token
        for k in range(2, self.order + 1):
            own = np.flatnonzero(length == k)
            before[own], after[own] = runs[k - 2][start[own]], runs[k - 2][start[own] + 1]
            share = trust[k - 1] / (counts[before[own]] + doubt)
            chance[own] = share * counts[own] + (1 - share * counts[before[own]]) * chance[after[own]]

        state = np.zeros(len(length) + 1, np.int32)  # the last entry is for the empty run
        last = start + length - 1
        lasting = np.flatnonzero((counts > 0) & (length < self.order) & ~ends[last])
        state[lasting] = np.arange(1, len(lasting) + 1)
        self.fail_to = np.concatenate(([0], state[after[lasting]]))
        share = np.array(trust)[length[lasting]] / (counts[lasting] + doubt)
        self.fail_weight = np.concatenate(([0.0], np.log10(1 - share * counts[lasting])))
        seen = np.flatnonzero(counts > 0)
        keys = state[before[seen]].astype(np.int64) * self.width + self.words[last[seen]]
        target = np.where(ends[last[seen]], 0, np.where(length[seen] < self.order, state[seen], state[after[seen]]))
        by_key = np.argsort(keys)
        self.arcs, self.arc_to, self.arc_weight = keys[by_key], target[by_key], np.log10(chance[seen])[by_key]

    def _step(self, state: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Read one word in many places at once; changes the states and returns the weights."""
        gained = np.zeros(len(state))
        left = np.arange(len(state))
        while len(left):
            keys = state[left] * self.width + word[left]
            arc = np.searchsorted(self.arcs, keys)
            hit = np.zeros(len(left), bool)
            inside = arc < len(self.arcs)
            hit[inside] = self.arcs[arc[inside]] == keys[inside]
            gained[left[hit]] += self.arc_weight[arc[hit]]
            state[left[hit]] = self.arc_to[arc[hit]]
            left = left[~hit]
            root = state[left] == 0
            gained[left[root]] += self.unknown
            left = left[~root]
            gained[left] += self.fail_weight[state[left]]
            state[left] = self.fail_to[state[left]]
        return gained

    def read(self) -> np.ndarray:
        """The log-probability of every text.

        All texts are read side by side. Long ones are cut into stretches; as a
        state holds fewer than `order` words, a stretch finds its first state
        by reading so many words before its own.
        """
        first = self.block.first
        pieces = -(-np.diff(first) // STRETCH)
        doc = np.repeat(np.arange(len(pieces)), pieces)
        begin = first[doc] + STRETCH * (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        end = np.minimum(begin + STRETCH, first[doc + 1])
        start = np.maximum(begin - self.order + 1, first[doc])
        longest = np.argsort(start - end, kind="stable")
        doc, begin, start, size = doc[longest], begin[longest], start[longest], (end - start)[longest]
        state, score = np.zeros(len(doc), np.int64), np.zeros(len(doc))
        for step in range(size[0] if len(size) else 0):
            open_ = np.searchsorted(-size, -step)  # stretches of more than `step` words come first
            at = start[:open_] + step
            gained = self._step(state[:open_], self.words[at])
            score[:open_] += np.where(at >= begin[:open_], gained, 0.0)
        return np.bincount(doc, weights=score, minlength=len(pieces))


def _add_up(messages: pa.Table) -> pa.Table:
    """Total count of every run of a bucket, for each block that asked.

    The first row also tells the bucket's distinct words and, for each length
    of run, how many occurrences it has and how many runs that occur once.
    """
    sizes = messages["n"].to_numpy()
    pairs = zip(messages["hashes"], messages["counts"], sizes, strict=True)
    asked = [(np.cumsum(_unpack(h.as_py(), n, np.uint64), dtype=np.uint64), _unpack(c.as_py(), n, np.uint32)) for h, c, n in pairs]
    runs, place = np.unique(np.concatenate([h for h, _ in asked]), return_inverse=True)
    totals = np.bincount(place, weights=np.concatenate([c for _, c in asked]), minlength=len(runs)).astype(np.uint64)
    length = (runs & LENGTH).astype(np.int64)
    every, single = (np.bincount(length, weights=w, minlength=int(LENGTH) + 1).astype(np.int64) for w in (totals, totals == 1))
    nothing = [None] * (len(sizes) - 1)
    return pa.table({
        "block": messages["block"], "bucket": messages["bucket"],
        "totals": pa.array([_pack(t) for t in np.split(totals[place], np.cumsum(sizes)[:-1])], pa.binary()),
        "words": pa.array([int(((length == 1) & (totals > 0)).sum()), *nothing], pa.int64()),
        "occurrences": pa.array([every, *nothing], pa.list_(pa.int64())), "single": pa.array([single, *nothing], pa.list_(pa.int64()))})


def score_texts(docs: DataFrame, held_out: Column, order: int = 3, doubt: float = 2.0, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Log-probability (base 10) of every text under a model of the rows for which `held_out` is not true.

    Tokens are words in lower case (A-Z only) and one end of each text. The
    longest runs have `order` tokens, seven at most.

    Returns one row per input row: the id, `held_out`, `n_tokens`, `n_known`
    (tokens that the training rows hold), `train_tokens`, `base_score` (by
    single tokens alone) and `score`. Null and empty texts are an end alone.
    Rows that repeat an id or a text count each. Without any training rows all
    probabilities are 1 for want of anything else, and scores are 0.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    buckets = 256
    while size * order // 6 > buckets * BUCKET_RUNS:
        buckets *= 2
    width = min(64, (size * order // 6 + 1).bit_length() + int(LENGTH).bit_length() + SPARE_BITS)
    rows = docs.select(F.pmod(F.xxhash64(id_col, text_col), F.lit(blocks)).alias("block"), F.col(id_col).alias("id"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col).cast("binary").alias("text"))

    def ask(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        block = Block(table["text"].to_pylist(), order, width)
        counts = block.counts(~table["held_out"].to_numpy())
        edges = block.by_bucket(buckets)
        held = np.flatnonzero(np.diff(edges))
        parts = [slice(edges[b], edges[b + 1]) for b in held]
        return pa.table({
            "block": pa.array(np.full(len(held), key[0].as_py())), "bucket": pa.array(held), "n": pa.array([p.stop - p.start for p in parts], pa.int64()),
            "hashes": pa.array([_pack(np.diff(block.runs[p], prepend=np.uint64(0))) for p in parts], pa.binary()),
            "counts": pa.array([_pack(counts[p]) for p in parts], pa.binary())})

    totals = rows.groupBy("block").applyInArrow(ask, "block long, bucket long, n long, hashes binary, counts binary").groupBy(
        "bucket").applyInArrow(_add_up, "block long, bucket long, totals binary, words long, occurrences array<long>, single array<long>")
    sums = totals.agg(F.struct(F.sum("words").alias("words"), *[
        F.array(*[F.sum(F.col(c)[k]) for k in range(1, order + 1)]).alias(c) for c in ("occurrences", "single")])).scalar()

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(table["text"].to_pylist(), order, width)
        edges = block.by_bucket(buckets)
        whole = answers["sums"][0].as_py()
        tokens = whole["occurrences"][0]
        trust = [1 - once / every if every else 0.0 for every, once in zip(whole["occurrences"], whole["single"], strict=True)]
        counts = np.zeros(len(block.runs), np.int64)
        for bucket, packed in zip(answers["bucket"].to_pylist(), answers["totals"], strict=True):
            part = slice(edges[bucket], edges[bucket + 1])
            counts[part] = _unpack(packed.as_py(), part.stop - part.start, np.uint64)
        model = Automaton(block, counts, tokens, whole["words"], trust, doubt)
        n = table.num_rows
        return pa.table({
            "id": table["id"], "held_out": table["held_out"], "n_tokens": np.diff(block.first),
            "n_known": np.bincount(block.doc, weights=model.known, minlength=n).astype(np.int64), "train_tokens": np.full(n, tokens),
            "base_score": np.bincount(block.doc, weights=model.plain, minlength=n), "score": model.read()})

    id_type = docs.schema[id_col].dataType.simpleString()
    return rows.groupBy("block").cogroup(totals.select("block", "bucket", "totals", sums.alias("sums")).groupBy("block")).applyInArrow(
        score, f"id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    ).withColumnRenamed("id", id_col)
