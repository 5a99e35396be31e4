"""Vectorised 64-bit hashes of words and of runs of words.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. Everything here works on UTF-8 bytes and
on whole arrays; memory beyond the text is about 24 bytes a word.
"""

from __future__ import annotations

import numpy as np

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
CHUNK = 1 << 18
_BYTES = np.random.PCG64(20).random_raw(256)
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """_BASE ** i and its inverse modulo 2 ** 64, for i < n at least."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << max(18, (n - 1).bit_length())
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        _powers = tuple(tables)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def hash_words(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end (byte offsets) of every word."""
    text = np.frombuffer(data, np.uint8)
    hashes, starts, ends, at = [], [], [], 0
    while at < len(text):
        end = min(len(text), at + CHUNK)
        while end < len(text):  # never cut a word
            gaps = np.flatnonzero(SPACES[text[end : end + CHUNK]])
            if len(gaps):
                end += int(gaps[0])
                break
            end = min(len(text), end + CHUNK)
        part = text[at:end]
        edges = np.flatnonzero(np.diff(SPACES[part], prepend=True, append=True))
        s, e = edges[::2], edges[1::2]
        powers, inverse = _power_tables(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTES[part] * powers[: len(part)], out=sums[1:])
        hashes.append(mix((sums[e] - sums[s]) * inverse[s] + (e - s).astype(np.uint64)))
        starts.append(s + at)
        ends.append(e + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(starts), np.concatenate(ends)


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of words[i : i + length] for every i where it fits, by doubling."""
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out, done, power, size = None, 0, words, 1
    while True:
        if length & size:
            part = power[done : done + count]
            out = part.copy() if out is None else mix(out * np.uint64(0xA0761D6478BD642F) + part)
            done += size
        size *= 2
        if size > length:
            return mix(out + np.uint64(length))
        power = mix(power[: -size // 2] * np.uint64(0xE7037ED1A0B428DB) + power[size // 2 :])


class Texts:
    """The words of several texts, one after another.

    first[i] is the first word of text i; first[-1] is the number of words.
    """

    def __init__(self, texts: list[bytes | None]):
        texts = [t or b"" for t in texts]
        self.data = b"\n".join(texts)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        self.words, self.starts, self.ends = hash_words(self.data)
        offsets = np.concatenate(([0], np.cumsum(sizes)))
        self.first = np.searchsorted(self.starts, offsets)

    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and first word of every run of `length` words inside one text."""
        hashes = hash_runs(self.words, length)
        last_starts = np.maximum(self.first[1:] - length + 1, self.first[:-1])
        inside = np.zeros(len(self.words) + 1, np.int32)
        np.add.at(inside, self.first[:-1], 1)
        np.add.at(inside, last_starts, -1)
        at = np.flatnonzero(np.cumsum(inside)[: len(hashes)])
        return hashes[at], at
