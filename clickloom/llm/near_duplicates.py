"""Near-duplicate documents: SuperMinHash signatures, banding, exact confirmation and connected groups.

1. Every text becomes a set of word shingles.  Texts with equal sets form one class, so copies cost nothing later.
2. A class gets a SuperMinHash signature: each shingle visits the slots in a pseudo-random order of its own, and a
   slot keeps the lowest (rank, fraction) it saw.  Ranks are done one after another for all shingles at once, and a
   text is finished as soon as all its slots are filled.
3. Signatures are cut into bands.  In each bucket of equal bands the members are compared, in full, with the one
   that meets most others: in a family of edited copies that is the original or close to it.
4. Confirmed links are merged into components.  Only in buckets that still hold several groups are documents of
   different groups matched with each other, by the parity of their shingle counts in 1024 hash cells.  Two sets
   differ in at least as many shingles as in parities, so a pair whose parities differ too much cannot be a link, and
   only the few pairs that remain are compared in full.  The links found there merge whole groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.components import components
from clickloom.llm.words import LOWER, distinct_shingles, find_words, mix, seeded, slices
from clickloom.operators.distribution import checkpointed

SLOTS = 64
BAND_ROWS = 4
PARITY_WORDS = 16
PARITY = [f"parity_{i}" for i in range(PARITY_WORDS)]
_UNSET = np.uint64(0xFFFFFFFFFFFFFFFF)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def super_min_hash(hashes: np.ndarray, rows: np.ndarray, n_rows: int, slots: int = SLOTS) -> np.ndarray:
    """Signatures ``(n_rows, slots)`` of sets given as distinct hashes and their rows; empty sets stay unset."""
    signature = np.full(n_rows * slots, _UNSET)
    order = None
    for rank in range(slots):
        draw = seeded(hashes, rank)
        pick = rank + ((draw >> np.uint64(32)) % np.uint64(slots - rank)).astype(np.int64)
        if rank == 0:
            slot, first_pick = pick, pick
        else:
            each = np.arange(len(hashes))
            slot = order[each, pick]
            order[each, pick] = order[:, rank]
        at = rows * slots + slot
        value = np.uint64(rank) << np.uint64(56) | draw >> np.uint64(8)
        np.minimum.at(signature, at, value)
        open_rows = (signature.reshape(n_rows, slots) == _UNSET).any(axis=1)
        going = open_rows[rows]
        if not going.any():
            break
        hashes, rows = hashes[going], rows[going]
        if rank == 0:
            order = np.tile(np.arange(slots, dtype=np.uint8), (len(hashes), 1))
            order[np.arange(len(hashes)), first_pick[going]] = 0
        else:
            order = order[going]
    return signature.reshape(n_rows, slots)


def _signer(shingle_words: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                hashes, rows = distinct_shingles(find_words(part["text"], LOWER), shingle_words)
                size = np.bincount(rows, minlength=part.num_rows)
                totals = []
                for seed in (1, 2):
                    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(seeded(hashes, -seed))])
                    totals.append(np.diff(sums[np.concatenate([[0], np.cumsum(size)])]).view(np.int64))
                signature = super_min_hash(hashes, rows, part.num_rows)
                bands = np.zeros((part.num_rows, SLOTS // BAND_ROWS), np.uint64)
                for i in range(BAND_ROWS):
                    bands = mix(bands * _STEP + signature[:, i::BAND_ROWS])
                bands += np.arange(bands.shape[1], dtype=np.uint64)
                width = bands.shape[1]
                filled = np.concatenate([[0], np.cumsum(np.where(size > 0, width, 0))])
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"], pa.array(size.astype(np.int64)), pa.array(totals[0]), pa.array(totals[1]),
                    pa.ListArray.from_arrays(pa.array(filled, pa.int32()), pa.array(bands[size > 0].ravel().view(np.int64)))],
                    ["doc_id", "n_shingles", "set_1", "set_2", "bands"])
    return sign


def parities(hashes: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """For each set, whether an odd number of its hashes falls into each of 1024 cells, as ``(n_rows, 16)`` bit words."""
    cells = PARITY_WORDS * 64
    odd = np.bincount(rows * cells + (seeded(hashes, 0) % np.uint64(cells)).astype(np.int64), minlength=n_rows * cells) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view("<i8").reshape(n_rows, PARITY_WORDS)


def _set_maker(shingle_words: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                hashes, rows = distinct_shingles(find_words(part["text"], LOWER), shingle_words)
                offsets = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=part.num_rows))])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hashes.view(np.int64))),
                     *[pa.array(word) for word in parities(hashes, rows, part.num_rows).T]],
                    ["doc_id", "shingles", *PARITY])
    return sets


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs(a, b)`` whose full sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("shingles_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("shingles_b"))
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    union = F.size("shingles_a") + F.size("shingles_b") - common
    return pairs.join(right, "b").join(left, "a").where(common * 100 >= union * percent).select(pairs.columns)


def _pairs(met: DataFrame) -> DataFrame:
    """Distinct pairs ``(a, b)``, ``a < b``, of the documents ``id`` and ``other``."""
    return met.where("id <> other") \
        .select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def _in_split_buckets(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of those buckets that hold documents of several groups, with their group as ``component``."""
    members = members.join(groups.withColumnRenamed("node", "id"), "id", "left") \
        .withColumn("component", F.coalesce("component", "id"))
    split = members.groupBy("bucket").agg(F.min("component").alias("lo"), F.max("component").alias("hi")) \
        .where("lo < hi").select("bucket")
    return members.join(split, "bucket")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns ``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs(doc_id, text)``: the size of the
    set, the smallest ``doc_id`` reachable over links, and whether that is the document itself.  Letters A-Z are
    compared in lower case.  A text of fewer than ``shingle_words`` words is one shingle; a null text or one without
    words has none and links with nothing.  Rows that repeat a ``doc_id`` share its result.  Other columns are
    ignored.

    16 bands of 4 slots find a pair of similarity 0.85 with probability 0.99999 and one of 0.8 with 0.9998.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = checkpointed(docs.mapInArrow(
        _signer(shingle_words), "doc_id long, n_shingles long, set_1 long, set_2 long, bands array<long>"))
    with_words = signed.where("n_shingles > 0")
    classes = with_words.groupBy("set_1", "set_2").agg(
        F.min("doc_id").alias("first_id"), F.min("n_shingles").alias("size"), F.min("bands").alias("bands"))
    classes = checkpointed(classes)

    members = classes.select(F.explode("bands").alias("bucket"), F.col("first_id").alias("id"), "size")
    shared = members.groupBy("bucket").agg(F.count("*").alias("met")).where("met > 1")
    members = checkpointed(members.join(shared, "bucket"))
    met = members.groupBy("id").agg(F.sum("met").alias("met"))
    members = members.drop("met").join(met, "id")
    sets = checkpointed(docs.join(met.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
                        .dropDuplicates(["doc_id"])
                        .mapInArrow(_set_maker(shingle_words), "doc_id long, shingles array<long>, " + ", ".join(f"{p} long" for p in PARITY)))

    central = members.groupBy("bucket").agg(F.max_by(F.struct("id", "size"), F.struct("met", "id")).alias("other")) \
        .select("bucket", F.col("other.id").alias("other"), F.col("other.size").alias("other_size"))
    near = F.least("size", "other_size") * 100 >= F.greatest("size", "other_size") * percent
    links = checkpointed(_confirmed(_pairs(members.join(central, "bucket").where(near)), sets, percent))
    groups = components(links)

    split = checkpointed(_in_split_buckets(members.select("bucket", "id", "size"), groups)
                         .join(sets.select(F.col("doc_id").alias("id"), *PARITY), "id"))
    others = split.select("bucket", *[F.col(c).alias(f"other_{c}") for c in split.columns if c != "bucket"])
    differing = sum(F.bit_count(F.col(p).bitwiseXOR(F.col(f"other_{p}"))) for p in PARITY)
    possible = differing * (100 + percent) <= (F.col("size") + F.col("other_size")) * (100 - percent)
    pairs = split.join(others, "bucket").where("id < other_id and component <> other_component").where(possible) \
        .select(F.col("id").alias("a"), F.col("other_id").alias("b"), "component", "other_component").distinct()
    merged = components(_confirmed(pairs, sets, percent).select(F.col("component").alias("a"), F.col("other_component").alias("b"))) \
        .select(F.col("node").alias("group"), F.col("component").alias("merged"))

    named = classes.select("set_1", "set_2", "first_id") \
        .join(groups.withColumnRenamed("node", "first_id"), "first_id", "left") \
        .withColumn("group", F.coalesce("component", "first_id")).join(merged, "group", "left") \
        .select("set_1", "set_2", F.coalesce("merged", "group").alias("component_id"))
    grouped = with_words.select("doc_id", "n_shingles", "set_1", "set_2").join(named, ["set_1", "set_2"]) \
        .select("doc_id", "n_shingles", "component_id")
    alone = signed.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return grouped.unionByName(alone).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def near_duplicate_groups(spark, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table: three-word shingles, similarity of 0.85 or more."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_words=3, percent=85)
