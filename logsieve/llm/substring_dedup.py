"""Removal of passages that occur earlier in the corpus.

A relative Lempel-Ziv parse: every document is written as factors, each a copy
of a passage that starts earlier in the corpus, and the words of factors go.
The corpus is cut into blocks of documents, and every block is indexed: the
hashes of its runs of `window` words go to index buckets by hash, with their
places. Reading a document from left to right, a factor starts at the first
run that has an earlier copy, and goes on for as long as the next run's
earliest copy is the next one in the same source. So the source holds each
factor in one piece. Where the earliest copy changes, a new factor starts at
that run and overlaps the last one: no copy across the boundary is missed.

Only hashes cross the network, once a block however often the block repeats a
passage, so a passage that fills a third of the corpus loads no task more than
any other. Runs are compared by 64-bit hashes; for n runs about n^2 / 2^65
pairs of different runs are taken as equal.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsieve.llm.hashing import Texts

BLOCK_BYTES = 8 << 20
BUCKET_RUNS = 1 << 21
NO_SOURCE = np.iinfo(np.int64).max

FACTORS = T.ArrayType(T.StructType([
    T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()),
    T.StructField("source", T.LongType()),
    T.StructField("source_start", T.LongType()),
]))


class _Block:
    """Runs of one block of documents in ascending id order (null ids last)."""

    def __init__(self, rows: pa.StructArray, id_col: str, text_col: str, window: int):
        ids = rows.field(id_col).cast(pa.int64())
        order = np.argsort(ids.fill_null(NO_SOURCE).to_numpy(), kind="stable")
        self.rows = rows.take(pa.array(order))
        self.ids = self.rows.field(id_col).cast(pa.int64()).fill_null(NO_SOURCE).to_numpy()
        self.texts = Texts(self.rows.field(text_col).cast(pa.binary()).to_pylist())
        self.hashes, self.at = self.texts.runs(window)
        self.owner = np.searchsorted(self.texts.first, self.at, side="right") - 1
        by_hash = np.argsort(self.hashes, kind="stable")
        ordered = self.hashes[by_hash]
        new = np.ones(len(ordered), bool)
        new[1:] = ordered[1:] != ordered[:-1]
        #: For each run, the first equal run of the block.
        self.earliest = np.empty(len(ordered), np.int64)
        self.earliest[by_hash] = by_hash[new][np.cumsum(new) - 1] if len(new) else by_hash
        self.asked = np.flatnonzero(self.earliest == np.arange(len(ordered)))

    def by_bucket(self, buckets: int) -> list[tuple[int, np.ndarray]]:
        """The runs that the index is asked about, in document order for each bucket."""
        bucket = (self.hashes[self.asked] & np.uint64(buckets - 1)).astype(
            np.uint16 if buckets <= 1 << 16 else np.uint32)
        order = np.argsort(bucket, kind="stable")
        cuts = np.flatnonzero(np.diff(bucket[order])) + 1
        return [(int(bucket[part[0]]), self.asked[part]) for part in np.split(order, cuts) if len(part)]


def _struct(table: pa.Table, name: str) -> pa.StructArray:
    column = table[name].combine_chunks()
    return column if isinstance(column, pa.StructArray) else pa.concat_arrays(column.chunks)


def _binary(arrays: list[np.ndarray]) -> pa.Array:
    return pa.array([a.tobytes() for a in arrays], pa.binary())


def _pack_places(places: np.ndarray, heads: np.ndarray) -> bytes:
    """Places of runs in their documents as steps, low bytes first; the high bytes are nearly all 0 and compress away."""
    steps = np.diff(places, prepend=0)
    steps[heads] = places[heads]
    return steps.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack_places(packed: bytes, counts: np.ndarray) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view("<u4").ravel()
    total = np.cumsum(steps, dtype=np.int64)
    heads = np.cumsum(counts) - counts
    return (total - np.repeat(total[heads] - steps[heads], counts)).astype(np.uint32)


def _resolve(messages: pa.Table) -> pa.Table:
    """For every run of an index bucket, the earliest document with it and the run's place there."""
    hashes, ids, places, sizes = [], [], [], []
    for h, docs, counts, packed in zip(*(messages[c].to_pylist() for c in ("hashes", "docs", "counts", "places")), strict=True):
        planes = np.frombuffer(h, np.uint8).reshape(-1, 7)
        wide = np.zeros((len(planes), 8), np.uint8)
        wide[:, :7] = planes
        hashes.append(wide.view(np.uint64).ravel())
        ids.append(np.repeat(np.frombuffer(docs, np.int64), np.frombuffer(counts, np.int32)))
        places.append(_unpack_places(packed, np.frombuffer(counts, np.int32)))
        sizes.append(len(planes))
    runs, docs = np.concatenate(hashes), np.concatenate(ids)
    order = np.argsort(runs, kind="stable")
    new = np.ones(len(runs), bool)
    new[1:] = runs[order][1:] != runs[order][:-1]
    group = np.cumsum(new) - 1
    smallest = np.minimum.reduceat(docs[order], np.flatnonzero(new))
    source = np.empty(len(runs), np.int64)
    source[order] = smallest[group]
    found = source < docs
    first = order[~found[order]]  # a block asks once about each run, so one entry a run is the earliest
    place = np.empty(len(runs), np.uint32)
    place[order] = np.concatenate(places)[first][group]
    cuts = np.cumsum(sizes)[:-1]
    flags, sources, places = np.split(found, cuts), np.split(source, cuts), np.split(place, cuts)
    return pa.table({
        "block": messages["block"], "bucket": messages["bucket"],
        "found": _binary([np.packbits(f) for f in flags]),
        "sources": _binary([s[f] for s, f in zip(sources, flags, strict=True)]),
        "places": _binary([p[f] for p, f in zip(places, flags, strict=True)]),
    })


def _parse(block: _Block, answers: pa.Table, buckets: int, window: int, text_col: str) -> dict:
    """Factor every document of a block and drop the words that factors cover."""
    source, place = np.full(len(block.hashes), NO_SOURCE), np.zeros(len(block.hashes), np.int64)
    replies = {b: reply for b, *reply in zip(*(answers[c].to_pylist() for c in ("bucket", "found", "sources", "places")), strict=True)}
    for bucket, runs in block.by_bucket(buckets):
        found, docs, places = replies[bucket]
        hit = np.unpackbits(np.frombuffer(found, np.uint8), count=len(runs)).astype(bool)
        source[runs[hit]] = np.frombuffer(docs, np.int64)
        place[runs[hit]] = np.frombuffer(places, np.uint32)
    repeated = block.earliest != np.arange(len(source))
    first = block.earliest[repeated]
    inside = source[first] == NO_SOURCE
    place[repeated] = np.where(inside, block.at[first] - block.texts.first[block.owner[first]], place[first])
    source[repeated] = np.where(inside, block.ids[block.owner[first]], source[first])
    repeated |= source != NO_SOURCE

    hits = np.flatnonzero(repeated)
    at, owner, src, place = block.at[hits], block.owner[hits], source[hits], place[hits]
    begins = np.ones(len(hits), bool)
    begins[1:] = (np.diff(at) != 1) | (np.diff(owner) != 0) | (src[1:] != src[:-1]) | (np.diff(place) != 1)
    heads = np.flatnonzero(begins)
    tails = np.append(heads[1:], len(hits)) - 1
    words = len(block.texts.words)
    depth = np.zeros(words + 1, np.int64)
    if len(hits):
        np.add.at(depth, at[heads], 1)
        np.add.at(depth, at[tails] + window, -1)
    kept = np.cumsum(depth)[:words] == 0

    firsts, data = block.texts.first, block.texts.data
    removed = np.concatenate(([0], np.cumsum(~kept)))
    removed = removed[firsts[1:]] - removed[firsts[:-1]]
    texts = []
    for i, is_null in enumerate(block.rows.field(text_col).is_null().to_pylist()):
        a, b = firsts[i], firsts[i + 1]
        if is_null:
            texts.append(None)
        elif not removed[i]:
            texts.append(b" ".join(data[block.texts.starts[a]:block.texts.ends[b - 1]].split()) if b > a else b"")
        else:
            keep = np.flatnonzero(np.diff(kept[a:b], prepend=False, append=False)) + a
            texts.append(b" ".join(w for s, e in zip(keep[::2], keep[1::2], strict=True)
                                   for w in data[block.texts.starts[s]:block.texts.ends[e - 1]].split()))
    owners = owner[heads]
    factors = pa.StructArray.from_arrays(
        [pa.array(at[heads] - firsts[owners]), pa.array(at[tails] - at[heads] + window),
         pa.array(src[heads], mask=src[heads] == NO_SOURCE), pa.array(place[heads])],
        ["start", "length", "source", "source_start"])
    return {
        "texts": pa.array(texts, pa.binary()).cast(pa.string()), "n_words": np.diff(firsts), "n_removed": removed,
        "factors": pa.ListArray.from_arrays(
            pa.array(np.searchsorted(owners, np.arange(len(firsts))), pa.int32()), factors),
    }


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = 20) -> DataFrame:
    """Drop every word inside a run of `window` words that also starts earlier.

    Earlier means in a document of smaller id, or further left in the same
    one; runs are judged on the input, not on what is left of it.

    Returns one row per input row: `doc` (all input columns, the text replaced
    by its kept words joined by one space), `n_words`, `n_removed` and
    `factors` (start and length in words, source document id, start there).
    A null text stays null and has no words; texts shorter than `window` stay
    whole. Null ids count as the largest id. Rows that repeat an id are ordered
    as they come, and a factor may name any of them.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    buckets = 256
    while size // 6 > buckets * BUCKET_RUNS:
        buckets *= 2
    rows = docs.select(F.pmod(F.xxhash64(F.col(id_col)), F.lit(blocks)).alias("block"), F.struct("*").alias("doc"))

    def index(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        block = _Block(_struct(table, "doc"), id_col, text_col, window)
        out = {"block": [], "bucket": [], "hashes": [], "docs": [], "counts": [], "places": []}
        for bucket, runs in block.by_bucket(buckets):
            owner = block.owner[runs]
            heads = np.flatnonzero(np.diff(owner, prepend=-1))
            out["block"].append(key[0].as_py())
            out["bucket"].append(bucket)
            out["hashes"].append(block.hashes[runs].view(np.uint8).reshape(-1, 8)[:, 1:].tobytes())
            out["docs"].append(block.ids[owner[heads]].tobytes())
            out["counts"].append(np.diff(np.append(heads, len(owner))).astype(np.int32).tobytes())
            out["places"].append(_pack_places(block.at[runs] - block.texts.first[owner], heads))
        return pa.table(out, pa.schema([("block", pa.int64()), ("bucket", pa.int64()), ("hashes", pa.binary()),
                                        ("docs", pa.binary()), ("counts", pa.binary()), ("places", pa.binary())]))

    def parse(left: pa.Table, right: pa.Table) -> pa.Table:
        block = _Block(_struct(left, "doc"), id_col, text_col, window)
        out = _parse(block, right, buckets, window, text_col)
        names = [f.name for f in block.rows.type]
        fields = [out["texts"] if n == text_col else block.rows.field(n) for n in names]
        return pa.table({"doc": pa.StructArray.from_arrays(fields, names), "n_words": out["n_words"],
                         "n_removed": out["n_removed"], "factors": out["factors"]})

    answers = (rows.groupBy("block").applyInArrow(
        index, "block long, bucket long, hashes binary, docs binary, counts binary, places binary")
        .groupBy("bucket").applyInArrow(_resolve, "block long, bucket long, found binary, sources binary, places binary"))
    schema = T.StructType([T.StructField("doc", docs.schema), T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("factors", FACTORS)])
    return rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(parse, schema)
