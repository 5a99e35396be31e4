"""Token ids of documents as compact files that many readers decode at once.

Every token id is one symbol of a range asymmetric numeral system with a
static frequency table that all blocks share. A block holds whole documents,
about a million ids; its ids are dealt round-robin to `LANES` coders that run
side by side, so numpy encodes and decodes a lane-wide row of ids at a time.
A block stores the coders' states at regular steps: a reader can start at any
of these checkpoints, and needs nothing from other blocks. Checksums cover
the coded bytes and the decoded ids.

The files are Parquet tables of blocks beside a Parquet table of frequencies,
so Spark commits them as a whole and any store that Spark writes to will do.
Each part holds a range of document ids, in ascending order.
"""

from __future__ import annotations

import re
import string
import unicodedata
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logsieve.llm.hashing import Texts

LANES = 1024
#: Offsets of this many blocks, 16 bytes each, may be sent to every executor.
BROADCAST_BLOCKS = 1 << 20
BLOCK_IDS = 1 << 20
CHECKPOINT_STEPS = 256
PART_IDS = 1 << 24
CACHED_WORDS = 1 << 21
LOW = np.uint64(1 << 31)
BLOCKS = ("part int, block int, doc_ids binary, counts binary, steps binary, offsets binary, states binary, "
          "coded binary, coded_crc32 long, ids_crc32 long")


class Encoder:
    """Token ids of texts, as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        return [np.array(self.tokenizer.encode(t.decode(), add_special_tokens=False).ids, "<u4").tobytes() for t in texts]


MARKS = string.punctuation.encode()
#: Byte-level vocabularies write printable Latin-1 bytes as themselves and the others as letters from U+0100 on.
_HIDDEN = [b for b in range(256) if b < 33 or 127 <= b <= 160 or b == 173]
_BYTE_LETTERS = {b: 256 + i for i, b in enumerate(_HIDDEN)}


class WordEncoder(Encoder):
    """Encodes each distinct word once, for tokenizers whose tokens stay inside words.

    This equals encoding whole texts where the tokenizer lower-cases, drops
    white space, splits letters from marks, and then merges bytes. Words are
    remembered by their hashes, in a table of bounded size.
    """

    def __init__(self, tokenizer_file: str):
        super().__init__(tokenizer_file)
        self.tags = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.tag = re.compile(b"(" + b"|".join(map(re.escape, sorted(self.tags, key=len, reverse=True))) + b")", re.IGNORECASE)
        self.parts: dict[bytes, list[int]] = {}
        self.words = WordTable()

    def _part(self, part: bytes) -> list[int]:
        """Ids of a run of letters or of marks."""
        found = self.parts.get(part)
        if found is None:
            text = part.decode()
            if part.isalpha():  # ASCII letters, lower-cased already
                found = [t.id for t in self.tokenizer.model.tokenize(text)]
            elif text.isalpha() and text.lower().isalpha() and unicodedata.is_normalized("NFC", text) and "\u03a3" not in text:  # sigma lower-cases by its place
                text = text.lower().encode().decode("latin-1").translate(_BYTE_LETTERS)
                found = [t.id for t in self.tokenizer.model.tokenize(text)]
            else:
                found = self.tokenizer.encode(text, add_special_tokens=False).ids
            self.parts[part] = found
        return found

    def _word(self, word: bytes) -> list[int]:
        if word.isalpha():
            return self._part(word)
        letters = word.rstrip(MARKS)
        if letters and len(letters) < len(word) and letters.decode().isalpha():
            return self._part(letters) + self._part(word[len(letters):])
        return self._part(word)

    def _lower(self, text: bytes) -> bytes:
        """Special tokens are matched before lower-casing, so their spelling counts."""
        lower = text.lower()
        if not any(t.lower() in lower for t in self.tags):
            return lower
        return b"".join(part if i % 2 else part.lower() for i, part in enumerate(self.tag.split(text)))

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        text = Texts([self._lower(t) for t in texts])
        if self.words.count > CACHED_WORDS:
            self.words, self.parts = WordTable(), {}
        place = self.words.find(text.words)
        missing = np.flatnonzero(place < 0)
        if len(missing):
            new, first = np.unique(text.words[missing], return_index=True)
            at = missing[first]
            data = text.data
            self.words.add(new, [self._word(data[s:e]) for s, e in zip(text.starts[at].tolist(), text.ends[at].tolist(), strict=True)])
            place[missing] = self.words.find(text.words[missing])
        ids, ends = self.words.values(place)
        cuts = np.concatenate(([0], ends))[text.first]
        return [ids[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


class WordTable:
    """Lists of ids by 64-bit key, with open addressing on whole arrays."""

    def __init__(self, bits: int = 22):
        self.mask = np.uint64((1 << bits) - 1)
        self.keys = np.zeros(1 << bits, np.uint64)
        self.place = np.zeros(1 << bits, np.int32)
        self.starts, self.ids, self.count = np.zeros(1, np.int64), np.zeros(0, "<u4"), 0

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, or -1."""
        slot = keys & self.mask
        held = self.keys[slot]
        out = np.where(held == keys, self.place[slot], -1)
        left = np.flatnonzero((held != keys) & (held != 0))
        while len(left):
            slot[left] = slot[left] + np.uint64(1) & self.mask
            held = self.keys[slot[left]]
            same = held == keys[left]
            out[left[same]] = self.place[slot[left[same]]]
            left = left[~same & (held != 0)]
        return out

    def add(self, keys: np.ndarray, lists: list[list[int]]) -> None:
        """Add distinct keys that are not in the table."""
        if self.count + len(keys) > len(self.keys) // 2:  # keep half of the slots free
            self._grow(self.count + len(keys))
        self._put(keys, np.arange(self.count, self.count + len(keys), dtype=np.int32))
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum(sizes)))
        self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(lists), "<u4", int(sizes.sum()))))
        self.count += len(keys)

    def _put(self, keys: np.ndarray, places: np.ndarray) -> None:
        slot, left = keys & self.mask, np.arange(len(keys))
        while len(left):
            free = left[self.keys[slot[left]] == 0]
            self.keys[slot[free]] = keys[free]
            self.place[slot[free]] = places[free]
            own = self.keys[slot[left]] == keys[left]
            left = left[~own]
            slot[left] = slot[left] + np.uint64(1) & self.mask
        # Where two keys wrote one free slot, the last of them stays, with its own place.

    def _grow(self, count: int) -> None:
        used = np.flatnonzero(self.keys)
        keys, places = self.keys[used], self.place[used]
        size = 1 << (2 * count).bit_length()
        self.mask, self.keys, self.place = np.uint64(size - 1), np.zeros(size, np.uint64), np.zeros(size, np.int32)
        self._put(keys, places)

    def values(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the places in a row, and where each place's ids end."""
        sizes = self.starts[places + 1] - self.starts[places]
        ends = np.cumsum(sizes)
        shift = np.repeat(self.starts[places] - ends + sizes, sizes)
        return self.ids[np.arange(len(shift)) + shift], ends


_encoders: dict[tuple[str, bool], Encoder] = {}


def _batches(column: pa.Array, size: int = 1 << 22) -> Iterator[list[bytes]]:
    """Texts in lists of about `size` bytes."""
    held, total = [], 0
    for text in column.cast(pa.binary()):
        held.append(text.as_py() or b"")
        total += len(held[-1])
        if total >= size:
            yield held
            held, total = [], 0
    yield held


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int | None = None, by_word: bool = False,
             id_type: str = "<u4", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and token_ids (integers of id_type) of every row; null texts count as empty.

    by_word: see WordEncoder for the tokenizers that allow it.
    id_type: "<u2" halves what is stored and shuffled for vocabularies of at most 65,536 ids.
    """
    end = np.array([] if end_id is None else [end_id], id_type).tobytes()
    if Tokenizer.from_file(tokenizer_file).get_vocab_size() > np.iinfo(id_type).max + 1:
        raise ValueError(f"the vocabulary has more ids than {id_type} holds")
    key = tokenizer_file, by_word

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _encoders:  # a worker keeps what it has learned for its next tasks
            _encoders[key] = (WordEncoder if by_word else Encoder)(tokenizer_file)
        for batch in batches:
            ids = pa.array([np.frombuffer(ids, "<u4").astype(id_type).tobytes() + end for texts in _batches(batch.column("text")) for ids in _encoders[key](texts)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], names=["doc_id", "token_ids"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        encode, "doc_id long, token_ids binary")


class Table:
    """Frequencies scaled to a power of two, at least one for each symbol that occurs."""

    def __init__(self, counts: np.ndarray):
        used = np.flatnonzero(counts)
        self.bits = max(12, int(len(used)).bit_length() + 4)
        total = 1 << self.bits
        self.freq = np.zeros(len(counts), np.int64)
        if len(used):
            share = counts[used] / counts[used].sum() * (total - len(used))
            self.freq[used] = 1 + np.floor(share).astype(np.int64)
            self.freq[used[np.argmax(counts[used])]] += total - self.freq.sum()
        self.start = (np.cumsum(self.freq) - self.freq).astype(np.uint64)
        self.symbol = np.repeat(np.arange(len(counts), dtype=np.uint32), self.freq)
        self.freq = self.freq.astype(np.uint64)

    def encode(self, ids: np.ndarray) -> dict[str, bytes]:
        """Code the ids from last to first, so that they decode from first to last."""
        states, words, steps, saved, offsets, written = np.full(LANES, LOW), [], [], [], [], 0
        bits = np.uint64(self.bits)
        for step in range(-(-len(ids) // LANES) - 1, -1, -1):
            row = ids[step * LANES:(step + 1) * LANES]
            x, f = states[:len(row)], self.freq[row]
            full = x >= f << np.uint64(63 - self.bits)
            if full.any():
                words.append(x[full].astype(np.uint32))
                written += len(words[-1])
                x = np.where(full, x >> np.uint64(32), x)
            states[:len(row)] = (x // f << bits) + x % f + self.start[row]
            if step % CHECKPOINT_STEPS == 0:
                steps.append(step)
                saved.append(states.copy())
                offsets.append(written)
        return {
            "steps": np.array(steps[::-1], "<i8").tobytes(),
            "offsets": (written - np.array(offsets[::-1], "<i8")).tobytes(),
            "states": b"".join(s.astype("<u8").tobytes() for s in saved[::-1]),
            "coded": b"".join(w.astype("<u4").tobytes() for w in words[::-1]),
        }

    def decode(self, block: dict, total: int, first: int = 0, last: int | None = None) -> np.ndarray:
        """Ids first to last of a block of `total` ids, from the nearest checkpoint on."""
        last = total if last is None else min(last, total)
        if first >= last:
            return np.zeros(0, np.uint32)
        steps = np.frombuffer(block["steps"], "<i8")
        k = int(np.searchsorted(steps, first // LANES, side="right")) - 1
        states = np.frombuffer(block["states"], "<u8")[k * LANES:(k + 1) * LANES].astype(np.uint64)
        at = int(np.frombuffer(block["offsets"], "<i8")[k])
        words = np.frombuffer(block["coded"], "<u4")
        mask, bits, out = np.uint64((1 << self.bits) - 1), np.uint64(self.bits), []
        for step in range(int(steps[k]), -(-last // LANES)):
            x = states[:min(LANES, total - step * LANES)]
            slot = x & mask
            row = self.symbol[slot]
            x = self.freq[row] * (x >> bits) + slot - self.start[row]
            low = np.flatnonzero(x < LOW)
            x[low] = x[low] << np.uint64(32) | words[at:at + len(low)]
            at += len(low)
            states[:len(x)] = x
            out.append(row)
        begin = int(steps[k]) * LANES
        return np.concatenate(out)[first - begin:last - begin]


def _counter(id_type: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            for texts in _batches(batch.column("token_ids")):
                more = np.bincount(np.frombuffer(b"".join(texts), id_type))
                if len(more) > len(total):
                    total, more = more, total
                total[:len(more)] += more
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])
    return count


def _table(frequencies: DataFrame) -> Table:
    """From one row for each token id of the vocabulary."""
    rows = frequencies.collect()
    counts = np.zeros(max((r.id for r in rows), default=0) + 1, np.int64)
    for r in rows:
        counts[r.id] = r.n
    return Table(counts)


def write_token_files(tokens: DataFrame, path: str, id_type: str = "<u4") -> None:
    """Write doc_id and token_ids (integers of id_type) in ascending doc_id order; null ids come first.

    tokens is read three times and should be a stored table.
    """
    width = np.dtype(id_type).itemsize
    frequencies = tokens.select("token_ids").mapInArrow(_counter(id_type), "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    frequencies.coalesce(1).write.parquet(f"{path}/frequencies")
    shared = tokens.sparkSession.sparkContext.broadcast(_table(tokens.sparkSession.read.parquet(f"{path}/frequencies")))
    size = tokens.agg(F.sum(F.octet_length("token_ids"))).first()[0] or 0

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, docs, held = TaskContext.get().partitionId(), 0, [], 0

        def block() -> pa.RecordBatch:
            data = np.frombuffer(b"".join(ids for _, ids in docs), id_type).astype("<u4").tobytes()
            coded = shared.value.encode(np.frombuffer(data, "<u4"))
            row = {"part": part, "block": number,
                   "doc_ids": pa.array([d for d, _ in docs], pa.int64()),
                   "counts": np.array([len(ids) // width for _, ids in docs], "<i8").tobytes()} | coded
            known = np.array([d is not None for d, _ in docs])
            row["doc_ids"] = np.packbits(known).tobytes() + np.array([d or 0 for d, _ in docs], "<i8").tobytes()
            row |= {"coded_crc32": zlib.crc32(coded["coded"]), "ids_crc32": zlib.crc32(data)}
            return pa.RecordBatch.from_pylist([row], schema=_BLOCK_SCHEMA)

        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("token_ids"), strict=True):
                docs.append((doc_id, ids.as_py()))
                held += len(docs[-1][1]) // width
                if held >= BLOCK_IDS:
                    yield block()
                    number, docs, held = number + 1, [], 0
        if docs:
            yield block()

    parts = size // width // PART_IDS + 4
    (tokens.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id").mapInArrow(blocks, BLOCKS)
     .write.option("compression", "none").parquet(f"{path}/blocks"))


_BLOCK_SCHEMA = pa.schema([(n, {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}[t])
                           for n, t in (c.split() for c in BLOCKS.split(", "))])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and token_ids of every document.

    Fails on a block whose checksums do not hold.
    """
    shared = spark.sparkContext.broadcast(_table(spark.read.parquet(f"{path}/frequencies")))
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = [int(np.frombuffer(c.as_py(), "<i8").sum()) for c in batch.column("counts")]
            yield pa.RecordBatch.from_arrays([batch.column("part"), batch.column("block"), pa.array(n, pa.int64())], names=["part", "block", "n"])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.frombuffer(row["counts"], "<i8")
                ends = np.cumsum(counts)
                if zlib.crc32(row["coded"]) != row["coded_crc32"]:
                    raise ValueError(f"part {row['part']}, block {row['block']}: the coded bytes are damaged")
                data = shared.value.decode(row, int(ends[-1])).astype("<u4").tobytes()
                if zlib.crc32(data) != row["ids_crc32"]:
                    raise ValueError(f"part {row['part']}, block {row['block']}: the ids are damaged")
                flags = -(-len(counts) // 8)
                known = np.unpackbits(np.frombuffer(row["doc_ids"][:flags], np.uint8), count=len(counts))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.frombuffer(row["doc_ids"][flags:], "<i8"), mask=known == 0),
                    pa.array(row["before"] + ends - counts), pa.array(counts),
                    pa.array([data[4 * (e - n):4 * e] for e, n in zip(ends.tolist(), counts.tolist(), strict=True)], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "token_ids"])

    totals = blocks.select("part", "block", "counts").mapInArrow(sizes, "part int, block int, n long")
    parts = totals.groupBy("part").agg(F.sum("n").alias("total"))
    parts = parts.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("parts_before"))
    before = totals.join(parts, "part").select("part", "block", (
        F.col("parts_before") + F.sum("n").over(Window.partitionBy("part").orderBy("block")) - F.col("n")).alias("before"))
    if blocks.count() <= BROADCAST_BLOCKS:  # otherwise the coded blocks are shuffled to their offsets
        before = F.broadcast(before)
    return blocks.join(before, ["part", "block"]).mapInArrow(
        decode, "doc_id long, start long, n_tokens long, token_ids binary")
