"""SentencePiece encoding by suffix-array matching, and decoding.

For byte-pair models with the identity normaliser. A batch's text is cut where
no piece of the vocabulary can cross, and each part not seen before is
encoded once: the new parts are joined to one text, whose suffix array is
searched for every piece. Each piece's range of suffixes gives its
occurrences, or edges. The edges are sorted by position and relaxed from left
to right: at each position exactly one edge ends that continues the encoding
of the text before it, because byte-pair encoding leaves two neighbouring
pieces apart if and only if it leaves them apart when they stand alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from logsieve.llm.hashing import Texts, mix
from logsieve.llm.token_files import WordTable

SPACE = "▁"
BATCH_BYTES = 1 << 19
#: Characters of new parts that are searched at once; every one takes about 600 bytes for the time.
LEARN_CHARS = 1 << 16
#: Longer text, which only a very long part makes, is searched in stretches of this many characters.
STRETCH_CHARS = 1 << 17
REMEMBERED = 1 << 20
#: Parts take ten times the memory of words, so fewer are kept.
REMEMBERED_PARTS = 1 << 18
#: Words and parts are also forgotten once they hold this many ids, as encoded images in a text soon do.
REMEMBERED_IDS = 1 << 23


class Pieces:
    """Encodes and decodes lists of UTF-8 texts; remembers the parts it has met."""

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.unknown = model.unk_id()
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        self.score = {model.id_to_piece(i): (model.get_score(i), i) for i in ids
                      if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        if any(SPACE in p.lstrip(SPACE) for p in self.score):
            raise ValueError("pieces that go on after a space are not supported")
        self.name = {i: p for p, (_, i) in self.score.items()}
        self.longest = max(map(len, self.score))
        self.output = [b""] * len(ids)
        for p, (_, i) in self.score.items():
            self.output[i] = p.replace(SPACE, " ").encode()
        for b, i in self.bytes.items():
            self.output[i] = bytes([b])
        if self.unknown >= 0:
            self.output[self.unknown] = " ⁇ ".encode()
        self.crossed = {p[i:i + 2] for p in self.score for i in range(len(p) - 1)}
        self.apart: dict[int, bool] = {}
        self.parts: dict[str, tuple[int, ...]] = {}
        self.held_ids = 0
        self.number = list(ids)  # one object for each id, shared by all parts
        self.words = WordTable(20)
        codes = sorted(set("".join(self.score)))
        self.code = {c: k + 1 for k, c in enumerate(codes)}
        self.keys = np.array([self._key(p) for p in self.score], f"S{2 * self.longest}")
        self.ends = np.array([self._key(p) + b"\xff\xff" for p in self.score], f"S{2 * self.longest + 2}")
        self.sizes = np.array([len(p) for p in self.score])
        self.ids = np.array([i for _, i in self.score.values()])

    def _key(self, piece: str) -> bytes:
        return np.array([self.code[c] for c in piece], ">u2").tobytes()

    def _merge(self, text: str) -> list[str]:
        """Byte-pair encoding of a short text, step by step."""
        parts = list(text)
        while True:
            best = max(((self.score[a + b][0], -k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.score), default=None)
            if best is None:
                return parts
            k = -best[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether two neighbouring pieces stay as they are; left is negative if no piece is there."""
        want = [self.name[i] for i in (left, right) if i >= 0]
        return self._merge("".join(want)) == want

    def _stretches(self, parts: list[str]) -> Iterator[tuple[int, list[int], list[int], list[int]]]:
        """The edges of the joined parts, a stretch at a time, each with the last position it covers.

        Stretches overlap by the longest piece, so that none is cut.
        """
        text = np.frombuffer("\0".join([*parts, ""]).encode("utf-32-le"), "<u4")
        for first in range(0, len(text), STRETCH_CHARS):
            begin = max(0, first - self.longest)
            ends, sizes, ids = self._edges(text[begin:first + STRETCH_CHARS])
            own = np.searchsorted(ends, first - begin, side="right")
            yield first + STRETCH_CHARS, [*(ends[own:] + begin).tolist(), -1], sizes[own:].tolist(), ids[own:].tolist()

    def _edges(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """End position, size and id of every occurrence of a piece in a text, by end and size."""
        letters, place = np.unique(text, return_inverse=True)
        codes = np.array([self.code.get(chr(c), 0) for c in letters], np.uint16)[place]
        n, rank, width = len(codes), codes.astype(np.uint64), 1
        while width < self.longest:  # rank every suffix by its first 1, 2, 4, ... characters
            after = np.zeros(n, np.uint64)
            after[:max(0, n - width)] = rank[width:]
            both = rank << np.uint64(32) | after
            order = np.argsort(both)
            new = np.ones(n, np.uint64)
            new[1:] = both[order][1:] != both[order][:-1]
            rank = np.empty(n, np.uint64)
            rank[order] = np.cumsum(new)
            width *= 2
        suffixes = np.argsort(rank)
        padded = np.concatenate((codes, np.zeros(self.longest, np.uint16))).astype(">u2")
        windows = np.lib.stride_tricks.sliding_window_view(padded, self.longest)[suffixes]
        windows = np.ascontiguousarray(windows).view(f"S{2 * self.longest}").ravel()
        low, high = np.searchsorted(windows, self.keys), np.searchsorted(windows, self.ends)
        hits = high - low
        first = np.repeat(low - np.cumsum(hits) + hits, hits)
        starts = suffixes[first + np.arange(len(first))]
        sizes, ids = np.repeat(self.sizes, hits), np.repeat(self.ids, hits)
        order = np.argsort((starts + sizes) * 64 + 63 - np.minimum(sizes, 63), kind="stable")
        return (starts + sizes)[order], sizes[order], ids[order]

    def _learn(self, parts: list[str]) -> None:
        """Encode new parts, a bounded number of characters at a time."""
        held, total = [], 0
        for part in parts:
            held.append(part)
            total += len(part)
            if total >= LEARN_CHARS:
                self._relax(held)
                held, total = [], 0
        if held:
            self._relax(held)

    def _relax(self, parts: list[str]) -> None:
        """Relax the edges of new parts from left to right."""
        stretches, searched = self._stretches(parts), 0
        begin, apart, number, pieces = 0, self.apart, self.number, len(self.number)
        for part in parts:
            piece, size = [-1], [0]  # of the edge that ends at each position
            for end in range(begin + 1, begin + len(part) + 1):
                if end > searched:
                    searched, ends, sizes, ids = next(stretches)
                    e = 0
                found = -2  # a character outside the vocabulary
                width = 1
                while ends[e] == end:
                    if found < 0:
                        left = piece[end - begin - sizes[e]]
                        pair = left * pieces + ids[e] if left >= 0 else ids[e] - pieces
                        good = apart.get(pair)
                        if good is None:
                            good = apart[pair] = self._stay_apart(left, ids[e])
                        if good:
                            found, width = ids[e], sizes[e]
                    e += 1
                piece.append(found)
                size.append(width)
            out, at = [], len(part)
            while at:
                if piece[at] >= 0:
                    out.append(number[piece[at]])
                else:
                    out.extend(reversed(self._bytes(part[at - 1])))
                at -= size[at]
            self.parts[part] = tuple(reversed(out))
            self.held_ids += len(out)
            begin += len(part) + 1

    def _bytes(self, letter: str) -> list[int]:
        return [self.bytes[b] for b in letter.encode()] if self.bytes else [self.unknown]

    def _cut(self, text: str) -> list[str]:
        """Parts between which no piece can stand."""
        crossed, out, first = self.crossed, [], 0
        for k in range(1, len(text)):
            if text[k - 1:k + 1] not in crossed:
                out.append(text[first:k])
                first = k
        return [*out, text[first:]]

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Piece ids of every text; an empty text has none."""
        if self.words.count > REMEMBERED or len(self.words.ids) > REMEMBERED_IDS:
            self.words = WordTable(20)
        if len(self.parts) > REMEMBERED_PARTS or self.held_ids > REMEMBERED_IDS:
            self.parts, self.held_ids = {}, 0
        if len(self.apart) > REMEMBERED_PARTS:
            self.apart = {}
        marked = [b" " + t if t else b"" for t in texts]
        text = Texts(marked)
        data = np.frombuffer(text.data, np.uint8)
        # A unit is a word with the white space before it; what follows a text's last word is one, too.
        limits = np.cumsum([len(t) + 1 for t in marked]) - 1
        ends_word, ends_text, cut = (np.zeros(len(data) + 1, bool) for _ in range(3))
        ends_word[text.ends] = ends_text[limits] = True
        cut[text.ends] = cut[limits] = cut[limits[:-1] + 1] = cut[0] = True
        cuts = np.flatnonzero(cut[:limits[-1] + 1])
        own = ~ends_text[cuts[:-1]]  # not the byte that joins two texts
        begins, ends = cuts[:-1][own], cuts[1:][own]
        has_word = ends_word[ends]
        word = np.cumsum(has_word) - has_word
        keys = np.zeros(len(begins), np.uint64)
        keys[has_word] = text.words[word[has_word]]
        plain = has_word.copy()
        plain[has_word] = (text.starts[word[has_word]] == begins[has_word] + 1) & (data[begins[has_word]] == 32)
        for k in np.flatnonzero(~plain).tolist():  # other white space than one space
            gap = text.data[begins[k]:text.starts[word[k]] if has_word[k] else ends[k]]
            keys[k] ^= np.uint64(hash_gap(gap))
        keys = mix(keys + np.uint64(1))
        place = self.words.find(keys)
        missing = np.flatnonzero(place < 0)
        if len(missing):
            new, first = np.unique(keys[missing], return_index=True)
            at = missing[first]
            units = [self._cut(text.data[b:e].decode().replace(" ", SPACE)) for b, e in zip(begins[at].tolist(), ends[at].tolist(), strict=True)]
            unseen = list({p for parts in units for p in parts if p not in self.parts})
            if unseen:
                self._learn(unseen)
            self.words.add(new, [[i for p in parts for i in self.parts[p]] for parts in units])
            place[missing] = self.words.find(keys[missing])
        ids, stops = self.words.values(place)
        stops = np.concatenate(([0], stops))
        bounds = stops[np.searchsorted(begins, np.concatenate(([0], limits + 1)))]
        return [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of piece ids, without the space that encoding puts first."""
        text = b"".join(map(self.output.__getitem__, ids.tolist()))
        return text[1:] if text[:1] == b" " else text


def hash_gap(gap: bytes) -> int:
    """A 64-bit hash of white space; runs are short or rare."""
    return int.from_bytes(blake2b(gap, digest_size=8).digest(), "little")


_loaded: dict[str, Pieces] = {}


def encode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Piece ids of every text, decoded again as a check.

    Returns one row per input row: doc_id, n_pieces, piece_ids (little-endian
    unsigned 32-bit integers) and lossless (decoding gives the text back; the
    character U+2581 comes back as a space). A null text has null values.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model_file not in _loaded:  # a worker keeps what it has learned for its next tasks
            _loaded[model_file] = Pieces(model_file)
        pieces = _loaded[model_file]
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            first, held = 0, 0
            for k, size in enumerate(pa.compute.binary_length(texts).fill_null(0).to_pylist()):
                held += size
                if held < BATCH_BYTES and k + 1 < len(texts):
                    continue
                part = texts.slice(first, k + 1 - first).to_pylist()
                found = pieces.encode([t or b"" for t in part])
                null = np.array([t is None for t in part])
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, len(part)), pa.array([len(f) for f in found], pa.int64(), mask=null),
                    pa.array([None if t is None else f.tobytes() for t, f in zip(part, found, strict=True)], pa.binary()),
                    pa.array([None if t is None else pieces.decode(f) == t for t, f in zip(part, found, strict=True)], pa.bool_())],
                    names=["doc_id", "n_pieces", "piece_ids", "lossless"])
                first, held = k + 1, 0

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        encode, "doc_id long, n_pieces long, piece_ids binary, lossless boolean")
