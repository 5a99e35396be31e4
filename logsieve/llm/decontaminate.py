"""Finding benchmark questions and answers inside training documents.

All runs of `window` words of the benchmark texts become patterns of one
Aho-Corasick automaton, which reads every document once, from end to end.
Words are compared after lower-casing A-Z; everything in ASCII but letters
and digits separates words, and all other characters belong to words.
Normalising replaces bytes one for one, so a word's place in the normalised
text is its place in the original.

The documents are never shuffled. The benchmark's patterns are sent to every
worker; benchmarks of more than `PACK_BYTES` are dealt into several automata
of bounded size, which the documents pass one after another.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PACK_BYTES = 1 << 20
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
_automata: dict[int, tuple[ahocorasick.Automaton, Broadcast]] = {}


def split_words(text: bytes) -> list[bytes]:
    """Lower-cased words of a UTF-8 text."""
    return text.translate(_NORMAL).split()


def patterns(items: list[tuple[int | None, str | None]], window: int, short_items: bool = True) -> dict[bytes, tuple[int, list[int]]]:
    """Each run of `window` words (or, with `short_items`, a shorter item's whole text), its length and the items that hold it."""
    found: dict[bytes, tuple[int, set[int]]] = defaultdict(lambda: (0, set()))
    for item_id, text in items:
        words = split_words((text or "").encode())
        if len(words) < window and not short_items:
            continue
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            run = b" ".join(words[i:i + size])
            found[run] = (size, found[run][1] | ({item_id} - {None}))
    return {run: (size, sorted(ids)) for run, (size, ids) in found.items()}


def _automaton(shared: Broadcast) -> ahocorasick.Automaton:
    """Built once in each Python worker."""
    if id(shared.value) not in _automata:
        made = ahocorasick.Automaton()
        for run, what in shared.value.items():
            made.add_word(f" {run.decode('latin-1')} ", what)
        made.make_automaton()
        _automata[id(shared.value)] = made, shared  # holding the value keeps its id its own
    return _automata[id(shared.value)][0]


def _scan(words: list[bytes], automaton: ahocorasick.Automaton, hit: np.ndarray, items: set[int]) -> None:
    """Mark the words of one document that occurrences cover."""
    matches = list(automaton.iter(f" {b' '.join(words).decode('latin-1')} ")) if len(automaton) else []
    if matches:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)  # of the space after each word
        for last, (end, (size, ids)) in zip(np.searchsorted(ends, [m[0] for m in matches]), matches, strict=True):
            hit[last - size + 1:last + 1] = True
            items.update(ids)


def _spans(text: bytes, hit: np.ndarray) -> list[tuple[int, int]]:
    """Character offsets of the stretches of hit words in the original text."""
    gaps = np.frombuffer(text.translate(_NORMAL), np.uint8) == 32
    edges = np.flatnonzero(np.diff(gaps, prepend=True, append=True))
    runs = np.flatnonzero(np.diff(hit, prepend=False, append=False))
    chars = np.concatenate(([0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)))
    return [(int(chars[edges[2 * a]]), int(chars[edges[2 * b - 1]])) for a, b in zip(runs[::2], runs[1::2], strict=True)]


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                        item_text_col: str = "text", window: int = 10, short_items: bool = True) -> DataFrame:
    """Mark the words of each document that repeat benchmark text.

    An item of fewer than `window` words counts as one run, or finds nothing
    if `short_items` is false; an item without words finds nothing.

    Returns one row per input row: `doc` (all input columns), `n_words`,
    `n_hit` (words inside any occurrence), `items` (ids whose runs occur,
    ascending) and `spans` (start and end of each hit stretch, in characters
    of the original text). Null and empty texts have no words. Items without
    an id hit words but are not listed.
    """
    spark = docs.sparkSession
    size = benchmark.agg(F.sum(F.octet_length(item_text_col))).first()[0] or 0
    packs = size // PACK_BYTES + 1
    numbered = benchmark.select(item_id_col, item_text_col, F.pmod(F.xxhash64(item_text_col), F.lit(packs)).alias("pack"))
    result = T.StructType([
        T.StructField("doc", docs.schema), T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
        T.StructField("items", T.ArrayType(T.LongType())),
        T.StructField("spans", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
        T.StructField("hit", T.BinaryType())])
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def scanner(shared: Broadcast):
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = _automaton(shared)
            for batch in batches:
                docs_in = batch.column("doc")
                out = defaultdict(list)
                for text, before, known in zip(docs_in.field(text_col).cast(pa.binary()), batch.column("hit"), batch.column("items"), strict=True):
                    text = text.as_py() or b""
                    words = split_words(text)
                    before = before.as_py()
                    hit = np.unpackbits(np.frombuffer(before, np.uint8), count=len(words)).astype(bool) if before else np.zeros(len(words), bool)
                    items = set(known.as_py() or ())
                    _scan(words, automaton, hit, items)
                    out["n_words"].append(len(words))
                    out["n_hit"].append(int(hit.sum()))
                    out["items"].append(sorted(items))
                    out["spans"].append([{"start": a, "end": b} for a, b in _spans(text, hit)] if hit.any() else [])
                    out["hit"].append(np.packbits(hit).tobytes() if hit.any() else b"")
                yield pa.RecordBatch.from_arrays(
                    [docs_in, pa.array(out["n_words"], pa.int64()), pa.array(out["n_hit"], pa.int64()),
                     pa.array(out["items"], pa.list_(pa.int64())), pa.array(out["spans"], spans_type), pa.array(out["hit"], pa.binary())],
                    names=result.names)
        return scan

    out = docs.select(F.struct("*").alias("doc"), F.lit(None).cast("array<long>").alias("items"), F.lit(None).cast("binary").alias("hit"))
    for pack in range(packs):
        items = [(r[0], r[1]) for r in numbered.where(F.col("pack") == pack).collect()]
        out = out.mapInArrow(scanner(spark.sparkContext.broadcast(patterns(items, window, short_items))), result)
    return out.drop("hit")


def drop_benchmark_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Keep the documents that repeat no run of ten words of a benchmark text.

    Shorter items, such as the answer "yes", occur in any text and drop nothing.
    """
    return find_benchmark_text(docs, benchmark, short_items=False).where("n_hit = 0").select("doc.*")
