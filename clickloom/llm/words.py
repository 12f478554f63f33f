"""Words of Arrow text columns as NumPy arrays of 64-bit hashes.

A text's UTF-8 bytes are folded through a 256-entry table in which 0 marks a separator.  Words, their hashes and
hashes of runs of words then come from whole-array operations, without a Python string for each word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\x0b\x0c\r"
SLICE_BYTES = 1 << 18
SLICE_ROWS = 1 << 12
#: Bits of a shingle's hash that `distinct_shingles` keeps; the others name the row within its slice.
SET_BITS = 52


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def seeded(hashes: np.ndarray, seed: int) -> np.ndarray:
    """Another, independent hash of hashes for each seed."""
    return mix(hashes + np.uint64(0x9E3779B97F4A7C15 * (seed + 1) % 2**64))


#: Words longer than this many bytes are hashed one at a time.
LONG_WORD = 512
_KEEP = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
_STEP = np.uint64(0x2545F4914F6CDD1D)


def fold_table(separators: bytes = SPACES, lower: bool = False) -> np.ndarray:
    """Byte table that keeps every byte but ``separators``; ``lower`` folds A-Z to a-z."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    table[list(separators)] = 0
    table[0] = 0 if 0 in separators else 255  # U+0000 counts as a letter of its own; 255 never occurs in UTF-8
    return table


PLAIN, LOWER = fold_table(), fold_table(lower=True)


def slices(batch: pa.RecordBatch, column: str = "text", max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with about ``max_bytes`` of text each; a longer text comes alone."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0), dtype=np.int64)
    at, ends = 0, np.cumsum(sizes)
    while at < len(sizes):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        to = min(to, at + SLICE_ROWS)
        yield batch.slice(at, to - at)
        at = to


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column in a row, and where each text begins (one entry more than texts)."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Words of several texts in order: byte range, hash and the row of the text that holds each."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def counts(self) -> np.ndarray:
        """Number of words in each text."""
        return np.bincount(self.row, minlength=self.rows)

    def first(self) -> np.ndarray:
        """Index of each text's first word."""
        return np.concatenate([[0], np.cumsum(self.counts())[:-1]]).astype(np.int64)

    def word(self, i: int) -> str:
        return self.data[self.start[i]:self.end[i]].tobytes().decode()


def word_hashes(folded: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte range, taken eight bytes at a time."""
    padded = np.concatenate([folded, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(folded) + 1, dtype="<u8", buffer=padded, strides=(1,))
    hashes = mix(eights[start] & _KEEP[np.minimum(size, 8)] ^ size.astype(np.uint64) * _STEP)
    rest = np.flatnonzero((size > 8) & (size <= LONG_WORD))
    done = 8
    while len(rest):
        more = eights[start[rest] + done] & _KEEP[np.minimum(size[rest] - done, 8)]
        hashes[rest] = mix(hashes[rest] * _STEP + more)
        done += 8
        rest = rest[size[rest] > done]
    for i in np.flatnonzero(size > LONG_WORD):
        digest = hashlib.blake2b(folded[start[i]:start[i] + size[i]].tobytes(), digest_size=8).digest()
        hashes[i] = int.from_bytes(digest, "little")
    return hashes


def find_words(column: pa.Array, table: np.ndarray = PLAIN) -> Words:
    """Words of a text column under a byte table; null texts have none."""
    data, offsets = text_bytes(column)
    folded = table[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = folded != 0
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    starts_before = np.searchsorted(start, offsets)
    row = np.repeat(np.arange(len(column)), np.diff(starts_before))
    return Words(data, offsets, start, end, row, word_hashes(folded, start, end - start))


def windows(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``k`` consecutive words of one text, and the index of each window's first word."""
    n = len(words.hash) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.full(n, k, np.uint64)
    for j in range(k):
        total = total * _STEP + words.hash[j:j + n]
    at = np.flatnonzero(words.row[:n] == words.row[k - 1:])
    return mix(total[at]), at


def shingles(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every ``k``-word shingle; a text of fewer words is one shingle as a whole."""
    found, at = windows(words, k)
    hashes, rows = [found], [words.row[at]]
    counts = words.counts()
    for short in range(1, k):
        own = counts[words.row] == short
        if own.any():
            found, at = windows(Words(words.data, words.offsets, words.start[own], words.end[own], words.row[own],
                                      words.hash[own]), short)
            hashes.append(found)
            rows.append(words.row[own][at])
    return np.concatenate(hashes), np.concatenate(rows)


def distinct_shingles(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes (``SET_BITS`` wide) of each text, sorted by row and hash, and their rows."""
    hashes, rows = shingles(words, k)
    keys = np.sort(rows.astype(np.uint64) << np.uint64(SET_BITS) | hashes >> np.uint64(64 - SET_BITS))
    keys = keys[np.append(True, keys[1:] != keys[:-1])[:len(keys)]]
    return keys & np.uint64((1 << SET_BITS) - 1), (keys >> np.uint64(SET_BITS)).astype(np.int64)


def per_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive ``offsets``."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[offsets])
