"""Packing of tokenized documents into fixed windows, planned by non-negative least squares.

Documents longer than a window fill whole windows first.  For the rest lengths, all combinations of up to three of
them that fill a window are listed, and non-negative least squares finds how often to use each so that together they
use up the histogram of all rest lengths.  Tasks follow that plan in proportion to their share of the documents.
What the plan leaves over is cut to fill the gaps, so padding stays near zero while few documents are cut.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.tokenizer_files import read_tokenizer, text_encoder
from clickloom.llm.words import slices
from clickloom.session import Workspace

#: Rest lengths are planned in so many classes for each window.
CLASSES = 64


def combinations(classes: int = CLASSES) -> list[tuple[int, ...]]:
    """All ways to fill a window of ``classes`` units with one, two or three pieces."""
    return [(classes,)] + [(a, classes - a) for a in range(1, classes // 2 + 1)] + [
        (a, b, classes - a - b) for a in range(1, classes // 3 + 1) for b in range(a, (classes - a) // 2 + 1)]


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, sweeps: int = 300) -> np.ndarray:
    """The ``x >= 0`` that minimizes ``|a x - b|``, by exact steps along one coordinate after another."""
    x, left, norms = np.zeros(a.shape[1]), b.astype(float), (a * a).sum(axis=0)
    for _ in range(sweeps):
        for j in range(a.shape[1]):
            to = max(0.0, x[j] + a[:, j] @ left / norms[j])
            left -= a[:, j] * (to - x[j])
            x[j] = to
    return x


def plan(histogram: dict[int, int]) -> list[tuple[tuple[int, ...], float]]:
    """Combinations and how often each is used, for numbers of documents by length class."""
    ways = combinations()
    a = np.zeros((CLASSES, len(ways)))
    for j, way in enumerate(ways):
        for piece in way:
            a[piece - 1, j] += 1
    counts = non_negative_least_squares(a, np.array([histogram.get(i + 1, 0) for i in range(CLASSES)]))
    return [(ways[j], counts[j]) for j in np.argsort(-counts, kind="stable") if counts[j] > 1e-6]


def _tokenize(tokenizer: str, end_id: int):
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            for part in slices(batch, max_bytes=1 << 21):
                ids, bounds = encoder.encode(part["text"])
                ids = np.insert(ids, bounds[1:], end_id)
                bounds = bounds + np.arange(len(bounds))
                wide = ids.astype("<u2" if encoder.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
                data = pa.Array.from_buffers(pa.large_binary(), part.num_rows, [
                    None, pa.py_buffer(bounds * wide.itemsize), pa.py_buffer(wide)]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(np.diff(bounds)), data],
                                                 ["doc_id", "doc_tokens", "ids"])
    return tokenize


class _Packer:
    """Deals the pieces of one task to sequences."""

    def __init__(self, window: int, ways: list[tuple[tuple[int, ...], float]], task: int):
        self.window, self.ways, self.next_id = window, ways, task << 32
        self.spare: list[tuple] = []
        self.rows: list[tuple] = []

    def put(self, pieces: list[tuple]) -> None:
        """One sequence from ``pieces`` of (doc_id, doc_tokens, start, ids)."""
        offset = 0
        for doc_id, doc_tokens, start, ids in pieces:
            self.rows.append((doc_id, start, len(ids), ids.astype("<u4").tobytes(), doc_tokens, self.next_id, offset))
            offset += len(ids)
        self.next_id += 1

    def cut(self, size: int) -> list[tuple]:
        """Up to ``size`` tokens of the spare pieces; at most the last piece is cut."""
        taken = []
        while size and self.spare:
            doc_id, doc_tokens, start, ids = self.spare.pop()
            taken.append((doc_id, doc_tokens, start, ids[:size]))
            if len(ids) > size:
                self.spare.append((doc_id, doc_tokens, start + size, ids[size:]))
            size -= len(taken[-1][3])
        return taken

    def add(self, docs: list[tuple[int, np.ndarray]], share: float) -> None:
        """Pack a batch of documents; ``share`` is its part of all documents."""
        by_class = defaultdict(list)
        for doc_id, ids in docs:
            whole = len(ids) // self.window * self.window
            for start in range(0, whole, self.window):
                self.put([(doc_id, len(ids), start, ids[start:start + self.window])])
            if whole < len(ids):
                piece = (doc_id, len(ids), whole, ids[whole:])
                by_class[-(-len(piece[3]) * CLASSES // self.window)].append(piece)
        planned = []
        for way, count in self.ways:
            for _ in range(round(count * share)):
                if any(len(by_class[piece]) < way.count(piece) for piece in way):
                    break
                planned.append([by_class[piece].pop() for piece in way])
        self.spare += [piece for group in by_class.values() for piece in group]
        for pieces in planned:
            self.put(pieces + self.cut(self.window - sum(len(x[3]) for x in pieces)))
        while sum(len(x[3]) for x in self.spare) >= self.window:
            self.put(self.cut(self.window))

    def finish(self) -> None:
        """Deal out the last tokens in sequences whose lengths are powers of two, which need no padding."""
        while left := sum(len(x[3]) for x in self.spare):
            self.put(self.cut(1 << left.bit_length() - 1))

    def batch(self) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        columns = list(zip(*self.rows, strict=True)) or [[]] * len(kinds)
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)], [
            "doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])


def _pack(window: int, ways: list[tuple[tuple[int, ...], float]], total: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(window, ways, TaskContext.get().partitionId())
        for batch in batches:
            for part in slices(batch, "ids", max_bytes=1 << 23):
                docs = [(doc_id, np.frombuffer(ids, f"<u{len(ids) // n}"))
                        for doc_id, n, ids in zip(*(part[x].to_pylist() for x in ("doc_id", "doc_tokens", "ids")), strict=True)]
                packer.add(docs, part.num_rows / total)
                yield packer.batch()
        packer.finish()
        yield packer.batch()
    return pack


def pack_documents(docs: DataFrame, window: int = 4096, end_id: int = 2, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``window`` tokens.

    Each row of ``docs(doc_id, text)`` becomes its token ids and ``end_id``; a null or empty text is ``end_id`` alone.
    Returns one row for each piece of a document: ``(doc_id, start, length, ids, doc_tokens, sequence_id, offset)``.
    ``ids`` holds the piece's tokens as little-endian 32-bit integers, ``start`` the number of the document's tokens
    before it, and ``offset`` its place in the sequence.  Every token is in exactly one piece.  All sequences are full
    except a few at the end of each task, whose lengths are powers of two.  Other columns are ignored.
    ``window`` must be a power of two of at least 64.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    spark = docs.sparkSession
    path = Workspace(spark, "packing").sub("tokens")
    docs.mapInArrow(_tokenize(read_tokenizer(tokenizer_path), end_id), "doc_id long, doc_tokens long, ids binary") \
        .write.option("compression", "zstd").parquet(path)
    tokens = spark.read.parquet(path)
    rest = F.col("doc_tokens") % window
    histogram = {row[0]: row[1] for row in tokens.groupBy(F.ceil(rest * CLASSES / window)).count().collect()}
    total = max(1, sum(histogram.values()))
    return tokens.mapInArrow(
        _pack(window, plan(histogram), total),
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_documents(spark, data_dir: str) -> DataFrame:
    """Where each piece of each document went, with a checksum of its token ids."""
    return piece_table(pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet")))


def piece_table(pieces: DataFrame) -> DataFrame:
    """Packed pieces with a CRC-32 of their ids in place of the ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")
