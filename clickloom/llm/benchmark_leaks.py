"""Benchmark passages inside documents, by SimHash fingerprints of item-sized windows.

A document window as long as a benchmark item gets a SimHash fingerprint of its word shingles.  A multi-index of the
items' fingerprints finds every item within the Hamming radius: two fingerprints that differ in few bits differ in very
few bits of at least one block.  Weighted shingle similarity then confirms each candidate in full.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.words import LOWER, find_words, slices, windows

#: Texts of similarity 0.8 differ in about 10 of 64 bits, with a standard deviation of 3; unrelated ones in 32.
RADIUS = 19
#: Items are sent to the tasks in blocks of about so many bytes of text.
BLOCK_BYTES = 8_000_000
_BITS = np.arange(64, dtype=np.uint64)


def sim_hashes(shingles: np.ndarray, size: int) -> np.ndarray:
    """Fingerprint of every ``size`` consecutive shingles; a shingle weighs as often as it occurs."""
    signs = (shingles[:, None] >> _BITS & np.uint64(1)).astype(np.int32) * 2 - 1
    sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(signs, axis=0, dtype=np.int32)])
    return ((sums[size:] - sums[:-size] > 0).astype(np.uint64) << _BITS).sum(axis=1, dtype=np.uint64)


class HammingIndex:
    """Finds all fingerprints within ``radius`` bits of given ones.

    The 64 bits form four blocks of 16.  Fingerprints that differ in ``radius`` bits or fewer differ in at most a quarter
    of that in one block, so only those near in a block are compared in full.  A block has at most 65,536 different
    values, however many fingerprints there are.
    """

    def __init__(self, fingerprints: list[int], radius: int = RADIUS):
        self.fingerprints, self.radius = np.asarray(fingerprints, np.uint64), radius
        self.blocks = []
        for block in self.fingerprints.view(np.uint16).reshape(-1, 4).T:
            values, counts = np.unique(block, return_counts=True)
            self.blocks.append((values, np.argsort(block, kind="stable"), np.cumsum(counts) - counts, counts))

    def candidates(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``wanted`` and in the index of fingerprints that are near each other in at least one block."""
        found = []
        for part, (values, order, first, counts) in zip(wanted.view(np.uint16).reshape(-1, 4).T, self.blocks, strict=True):
            query, value = np.nonzero(np.bitwise_count(part[:, None] ^ values) <= self.radius // 4)
            n = counts[value]
            at = np.repeat(first[value] - np.cumsum(n) + n, n) + np.arange(n.sum())
            found.append(np.repeat(query, n) * len(self.fingerprints) + order[at])
        return np.divmod(np.unique(np.concatenate(found)), len(self.fingerprints))

    def near(self, wanted: np.ndarray) -> Iterator[tuple[int, int]]:
        """Places in ``wanted`` and in the index of fingerprints within the radius, in order."""
        step = 1_000_000 // len(self.fingerprints) + 1
        for lo in range(0, len(wanted), step):
            query, item = self.candidates(wanted[lo:lo + step])
            close = np.bitwise_count(self.fingerprints[item] ^ wanted[lo + query]) <= self.radius
            yield from zip((lo + query[close]).tolist(), item[close].tolist(), strict=True)


def weighted_similarity(a: Counter, b: Counter) -> float:
    """Shared weight over joint weight of two weighted sets."""
    return (a & b).total() / (a | b).total()


def _finder(items: list[tuple[int, str]], shingle_words: int, threshold: float):
    """Function that finds the given items in batches of documents."""
    by_width: dict[int, dict[int, list[tuple[int, np.ndarray]]]] = defaultdict(lambda: defaultdict(list))
    for item_id, text in items:
        words = find_words(pa.array([text], pa.string()), LOWER)
        if len(words.hash):
            width = min(shingle_words, len(words.hash))
            shingles, _ = windows(words, width)
            by_width[width][len(shingles)].append((item_id, shingles))
    plans = []
    for width, by_size in by_width.items():
        known = np.unique(np.concatenate([x for group in by_size.values() for _, x in group]))
        maybe = np.zeros(1 << 20, bool)
        maybe[known & np.uint64(len(maybe) - 1)] = True
        groups = [(size, HammingIndex([int(sim_hashes(x, size)[0]) for _, x in group]),
                   [(item_id, Counter(x.tolist())) for item_id, x in group]) for size, group in sorted(by_size.items())]
        plans.append((width, known, maybe, groups))

    def search(shingles: np.ndarray, hit: np.ndarray, groups) -> Iterator[tuple[int, float, int]]:
        hits = np.concatenate([[0], np.cumsum(hit)])
        for size, index, group in groups:
            least = math.ceil(threshold * size - 1e-9)
            if hits[-1] < least:
                break  # sizes ascend
            span = min(size, len(shingles))
            starts = np.flatnonzero(hits[span:] - hits[:-span] >= least)
            best: dict[int, tuple[float, int]] = {}
            if len(starts):
                first = starts[0]
                prints = sim_hashes(shingles[first:starts[-1] + span], span)
                for place, i in index.near(prints[starts - first]):
                    start = int(starts[place])
                    likeness = weighted_similarity(Counter(shingles[start:start + span].tolist()), group[i][1])
                    if likeness >= threshold and likeness > best.get(i, (0,))[0]:
                        best[i] = likeness, start
            yield from ((group[i][0], *found) for i, found in best.items())

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words, doc_ids = find_words(part["text"], LOWER), np.asarray(part["doc_id"])
                found = []
                for width, known, maybe, groups in plans:
                    shingles, at = windows(words, width)
                    hit = maybe[shingles & np.uint64(len(maybe) - 1)]
                    hit[hit] = np.isin(shingles[hit], known)
                    rows = words.row[at]
                    for row in np.unique(rows[hit]):
                        lo, hi = np.searchsorted(rows, [row, row + 1])
                        found += [(int(doc_ids[row]), *x) for x in search(shingles[lo:hi], hit[lo:hi], groups)]
                columns = list(zip(*found, strict=True)) or [[]] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, kind) for x, kind in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.int64()),
                                                          strict=True)], ["doc_id", "item_id", "similarity", "first_word"])
    return find


def benchmark_leaks(docs: DataFrame, items: DataFrame, shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Benchmark items that documents contain, in full or nearly so.

    Returns ``(doc_id, item_id, similarity, first_word)`` for each row of ``docs(doc_id, text)`` and each row of
    ``items(item_id, text)`` such that a stretch of the document as long as the item has a weighted word-shingle
    similarity of ``threshold`` or more; of several stretches the first of the best.  Letters A-Z are compared in
    lower case.  An item of fewer than ``shingle_words`` words is one shingle.  Null texts and texts without words
    match nothing; rows without an ``item_id`` are reported with a null.  Other columns are ignored.

    The documents are read once for each block of about 8 MB of items, and never shuffled.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")) \
        .where("text is not null")
    total = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    n_blocks = total // BLOCK_BYTES + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    return reduce(DataFrame.unionByName, [
        docs.mapInArrow(_finder([tuple(x) for x in items.where(block == i).collect()], shingle_words, threshold),
                        "doc_id long, item_id long, similarity double, first_word long")
        for i in range(n_blocks)])


def documents_with_benchmark_items(spark, data_dir: str) -> DataFrame:
    """Every (document, benchmark item) pair where the document holds the item's text."""
    return benchmark_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"),
                           spark.read.parquet(f"{data_dir}/benchmark.parquet"))
