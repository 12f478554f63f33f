"""Short codes for vectors: each part of a vector becomes the number of the nearest entry in that part's codebook.

Codebooks are learned by rounds of assigning parts to entries and moving entries to their parts' mean, in exact integer
arithmetic, so any number of tasks gives the same codes.  Most distances are never computed.  Each part's distances to a
few fixed pivots are taken once and stored with it.  In each round the distances between pivots and entries follow, and
the difference of the two is a lower bound for the distance between part and entry.  Entries are tried in the order of
their bounds, until the next bound is above the best distance found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.operators.distribution import checkpointed
from clickloom.operators.joins import bounded_broadcast
from clickloom.session import Workspace

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
PIVOTS = 4
#: Components that a task handles at a time.
SLICE_VALUES = 1 << 20


def to_integers(values: np.ndarray) -> np.ndarray:
    """Vectors (one per row) as integers ``floor(SCALE * x)``, held to where a squared distance still fits 63 bits."""
    limit = int(np.sqrt((2**63 - 1) / values.shape[1]) / 2) - 1
    return np.clip(np.floor(values * SCALE), -limit, limit).astype(np.int64)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between the last axes of two integer arrays."""
    apart = a - b
    return (apart * apart).sum(axis=-1)


def choose_pivots(codebooks: np.ndarray, n: int = PIVOTS) -> np.ndarray:
    """For each part ``n`` of its entries that are far apart, starting from the first one."""
    chosen = []
    for book in codebooks:
        picks = [0]
        while len(picks) < n:
            nearest = np.min([distances(book, book[i]) for i in picks], axis=0)
            picks.append(int(np.argmax(nearest)))
        chosen.append(book[picks])
    return np.array(chosen)


def nearest_entries(parts: np.ndarray, to_pivots: np.ndarray, book: np.ndarray,
                    pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Nearest entry of ``book`` for each part (the lowest of equal ones), its squared distance, and distances computed.

    ``to_pivots`` has the distances from each part to ``pivots``, in single precision.
    """
    between = np.sqrt(distances(pivots[:, None], book[None]).astype(float))
    near = to_pivots.astype(float)
    bound = np.zeros((len(parts), len(book)))
    for j in range(len(pivots)):
        # The last term covers the rounding of both distances.
        gap = np.abs(near[:, j, None] - between[j]) - 1e-6 * (near[:, j, None] + between[j])
        np.maximum(bound, gap, out=bound)
    order = np.argsort(bound, axis=1, kind="stable")
    best, entry = np.full(len(parts), 2**63 - 1), np.zeros(len(parts), np.int64)
    open_, computed = np.arange(len(parts)), 0
    for rank in range(len(book)):
        tried = order[open_, rank]
        possible = bound[open_, tried] <= np.sqrt(best[open_].astype(float)) * (1 + 1e-9)
        open_, tried = open_[possible], tried[possible]
        if not len(open_):
            break
        found = distances(parts[open_], book[tried])
        computed += len(open_)
        better = (found < best[open_]) | ((found == best[open_]) & (tried < entry[open_]))
        best[open_[better]], entry[open_[better]] = found[better], tried[better]
    return entry, best, computed


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(rows, -1)


def _measure(pivots: np.ndarray):
    """Integer vectors with the distances from each of their parts to that part's pivots."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, n, width = pivots.shape
        for batch in batches:
            step = max(1, SLICE_VALUES // (parts * width))
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                whole = to_integers(_matrix(part["embedding"], part.num_rows))
                away = np.sqrt(distances(whole.reshape(-1, parts, 1, width), pivots[None]).astype(float))
                lists = [pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(kind))
                         for x, kind in ((whole.astype(np.int32), pa.int32()),
                                         (away.reshape(len(whole), -1).astype(np.float32), pa.float32()))]
                yield pa.RecordBatch.from_arrays([part["vec_id"], part["label"], *lists],
                                                 ["vec_id", "label", "whole", "away"])
    return measure


def _assigned(batches: Iterator[pa.RecordBatch], books: np.ndarray, pivots: np.ndarray):
    """Each slice of the measured vectors with its integer parts, nearest entries and their squared distances."""
    parts, _, width = books.shape
    for batch in batches:
        step = max(1, SLICE_VALUES // (parts * width))
        for at in range(0, batch.num_rows, step):
            piece = batch.slice(at, step)
            whole = _matrix(piece["whole"], piece.num_rows).astype(np.int64).reshape(-1, parts, width)
            away = _matrix(piece["away"], piece.num_rows).reshape(len(whole), parts, -1)
            found = [nearest_entries(whole[:, p], away[:, p], books[p], pivots[p]) for p in range(parts)]
            yield piece, whole, np.stack([x[0] for x in found], axis=1), np.stack([x[1] for x in found], axis=1)


def _sums(books: np.ndarray, pivots: np.ndarray):
    """Per task, the sum of the parts of each entry and their number, by place in the flattened codebooks."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, width = books.shape
        total, count = np.zeros(books.shape, np.int64), np.zeros((parts, entries), np.int64)
        for _, whole, entry, _ in _assigned(batches, books, pivots):
            for p in range(parts):
                np.add.at(total[p], entry[:, p], whole[:, p])
                count[p] += np.bincount(entry[:, p], minlength=entries)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(books.size)), pa.array(total.ravel()), pa.array(np.repeat(count.ravel(), width))],
            ["place", "total", "count"])
    return add


def _codes(books: np.ndarray, pivots: np.ndarray):
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, _, entry, best in _assigned(batches, books, pivots):
            codes = pa.array([x.tobytes() for x in entry.astype(np.uint8)], pa.binary())
            yield pa.RecordBatch.from_arrays([piece["vec_id"], piece["label"], codes, pa.array(best.sum(axis=1))],
                                             ["vec_id", "label", "codes", "error"])
    return code


def _first_entries(vectors: DataFrame, parts: int, entries: int) -> np.ndarray:
    """Codebooks from the vectors with the smallest ids; of vectors with one id the least counts."""
    ids = [r[0] for r in vectors.select("vec_id").where("vec_id is not null").distinct().orderBy("vec_id")
           .limit(entries).collect()]
    rows = vectors.where(F.col("vec_id").isin(ids)).groupBy("vec_id").agg(F.min("embedding")).orderBy("vec_id").collect()
    width = len(rows[0][1]) if rows else 0
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    rows = [r[1] for r in rows if len(r[1]) == width]
    if not width:
        return np.zeros((parts, 0, 0), np.int64)
    return to_integers(np.array(rows)).reshape(len(rows), parts, -1).swapaxes(0, 1)


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                     rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of vectors, and the codebooks (part, entry, position) that they refer to.

    The first value has a row ``(vec_id, label, codes, error)`` for each row of ``vectors(vec_id, embedding, label)``:
    one byte for each part, and the squared distance between the vector and what its codes stand for.  Components count
    as ``floor(4096 * x)``.  Codebooks start from the vectors with the smallest ids and are learned from all vectors.
    At most 256 entries are possible.

    Vectors that are null or hold null or non-finite components get no row, nor do vectors whose length differs from
    that of the smallest id.  Components are held within some 2**30 / sqrt(length), since distances of larger ones do
    not fit 63 bits.  Repeated rows count each time.  A row without id is coded but starts no entry; without any id, or
    without rows, the result and the codebooks are empty.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    finite = "embedding is not null and forall(embedding, x -> x is not null and abs(x) < double('infinity'))"
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label",
                             F.col("embedding").cast("array<double>").alias("embedding")).where(finite)
    kind = vectors.schema["label"].dataType.simpleString()
    books = _first_entries(vectors, parts, entries)
    if not books.size:
        return spark.createDataFrame([], f"vec_id long, label {kind}, codes binary, error long"), books
    pivots = choose_pivots(books)
    path = Workspace(spark, "vectors").sub("measured")
    vectors.where(F.size("embedding") == parts * books.shape[2]) \
        .mapInArrow(_measure(pivots), f"vec_id long, label {kind}, whole array<int>, away array<float>") \
        .write.option("compression", "zstd").parquet(path)
    measured = spark.read.parquet(path)
    for _ in range(rounds):
        sums = measured.select("vec_id", "label", "whole", "away") \
            .mapInArrow(_sums(books, pivots), "place long, total long, count long") \
            .groupBy("place").agg(F.sum(F.col("total").cast("decimal(20,0)")), F.sum("count")).collect()
        flat = books.ravel().copy()
        for place, total, count in sums:
            if count:
                flat[place] = int(total) // count
        books = flat.reshape(books.shape)
    return measured.mapInArrow(_codes(books, pivots), f"vec_id long, label {kind}, codes binary, error long"), books


def vector_codes(spark, data_dir: str) -> DataFrame:
    """Code and error of each vector, the error of all vectors with its label, and a digest of the codebooks."""
    coded, books = compress_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    coded = checkpointed(coded)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    labels = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(bounded_broadcast(labels), F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
