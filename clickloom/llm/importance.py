"""Importance resampling: draw the part of a corpus that looks most like a target set.

Two generative models of hashed word n-grams are counted, one over target texts and one over all texts.  A document's
importance is the likelihood ratio of the two.  Adding Gumbel noise and keeping the top k is a draw without
replacement in proportion to importance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.words import Words, find_words, slices, windows
from clickloom.operators.distribution import checkpointed

BUCKETS = 1 << 14
#: Most target texts that the target model is fitted on.
TARGET_TEXTS = 20_000
#: Log-likelihood ratios are averages for each n-gram times this many, so that long texts do not win by length.
SHARPNESS = 50.0


def _buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs, and their rows."""
    pairs, at = windows(words, 2)
    grams = np.concatenate([words.hash, pairs])
    return (grams >> np.uint64(50)).astype(np.int64), np.concatenate([words.row, words.row[at]])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for part in slices(batch):
            counts += np.bincount(_buckets(find_words(part["text"]))[0], minlength=BUCKETS)
    found = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["bucket", "n"])


def gram_model(docs: DataFrame) -> np.ndarray:
    """Log probability of each n-gram bucket over all of ``docs(text)``, smoothed by one half."""
    counts = np.full(BUCKETS, 0.5)
    for row in docs.select("text").mapInArrow(_count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[row[0]] += row[1]
    return np.log(counts / counts.sum())


def _weigh(ratio: np.ndarray):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                buckets, rows = _buckets(find_words(part["text"]))
                total = np.bincount(rows, weights=ratio[buckets], minlength=part.num_rows)
                grams = np.bincount(rows, minlength=part.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(SHARPNESS * total / np.maximum(1, grams))], ["doc_id", "log_weight"])
    return weigh


def top_k_bound(rows: DataFrame, value: str, key: str, k: int, few: int = 10_000) -> Column:
    """Condition that holds for exactly the ``k`` rows of greatest ``(value, key)``, if those are distinct.

    The range of values around the k-th is narrowed by counting until few rows are left in it, so no sort or limit
    over all rows is needed.
    """
    low, high, n = rows.agg(F.min(value), F.max(value), F.count("*")).first()
    if k >= n:
        return F.lit(True)
    if k <= 0:
        return F.lit(False)
    inside, above = rows, 0
    while n > few and low < high:
        step = (high - low) / 1000
        place = F.least(F.lit(999), F.greatest(F.lit(0), F.floor((F.col(value) - low) / step))).cast("int")
        bins = inside.groupBy(place.alias("place")).agg(F.count("*"), F.min(value), F.max(value)).collect()
        for _, n_in, low_in, high_in in sorted(bins, reverse=True):
            if above + n_in >= k:
                break
            above += n_in
        if n_in == n:
            break
        low, high, n = low_in, high_in, n_in
        inside = rows.where(F.col(value).between(low, high))
    last = inside.select(value, key).orderBy(F.desc(value), F.desc(key)).limit(k - above).agg(
        F.min(F.struct(value, key))).first()[0]
    return (F.col(value) > last[0]) | (F.col(value) == last[0]) & (F.col(key) >= last[1])


def importance_sample(docs: DataFrame, target: DataFrame, share: float = 0.8, seed: int = 0) -> DataFrame:
    """Draw ``share`` of ``docs(doc_id, text)`` in proportion to how likely its n-grams are in ``target(text)``.

    Returns ``(doc_id, log_weight, kept)`` for every row.  The same seed draws the same documents.  Null and empty
    texts have log weight 0 and take part.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ratio = gram_model(target) - gram_model(docs)
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    weighed = checkpointed(docs.mapInArrow(_weigh(ratio), "doc_id long, log_weight double")
                           .withColumn("drawn", F.col("log_weight") - F.log(-F.log(uniform))))
    kept = top_k_bound(weighed, "drawn", "doc_id", round(share * weighed.count()))
    return weighed.select("doc_id", "log_weight", kept.alias("kept"))


def good_documents(labels: DataFrame, docs: DataFrame, most: int = TARGET_TEXTS) -> DataFrame:
    """Texts of at most ``most`` documents labelled as good, those whose ids have the smallest hashes."""
    chosen = labels.where("quality = 1").select("doc_id").orderBy(F.xxhash64("doc_id")).limit(most)
    return docs.join(F.broadcast(chosen), "doc_id", "left_semi").select("text")


def quality_sample(spark, data_dir: str) -> DataFrame:
    """Four fifths of all documents, drawn by likeness to those labelled as good."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return importance_sample(docs, good_documents(labels, docs))
