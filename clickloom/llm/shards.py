"""Division of a corpus into shards of near equal size that never separate equal texts.

Texts are put in order by hash and counted in ``RANGES`` ranges of hash values; equal texts are always in one range.
A binary search finds the smallest capacity with which the ranges, in order, fit into the given number of shards.
Each trial fills one shard after another as far as the capacity allows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.operators.distribution import checkpointed
from clickloom.operators.joins import bounded_broadcast
from clickloom.session import Workspace

#: Hash ranges whose sizes the driver sees, whatever the number of documents.
RANGES = 1 << 16


def fill(ends: np.ndarray, capacity: int, shards: int) -> list[int] | None:
    """Cuts that fill each shard up to ``capacity`` in turn, or None if the shards do not suffice.

    ``ends`` has the running total of the sizes; a cut is the number of sizes before it.
    """
    cuts, at = [], 0
    for _ in range(shards):
        at = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + capacity, side="right"))
        cuts.append(at)
    return cuts if at == len(ends) else None


def minimax_cuts(sizes: np.ndarray, shards: int) -> list[int]:
    """Cuts of ``sizes`` into consecutive shards of which the largest is as small as possible.

    Where several cuts keep to that capacity, the one nearest to an even split of the rest is taken.
    """
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    low, high = -(-total // shards), total
    while low < high:
        middle = (low + high) // 2
        if fill(ends, middle, shards):
            high = middle
        else:
            low = middle + 1
    # Filling the shards from the last one backwards gives the earliest place for each cut.
    earliest = [len(sizes) - x for x in fill(np.cumsum(sizes[::-1]), low, shards)][::-1][1:] + [len(sizes)]
    cuts, at = [], 0
    for k in range(shards):
        before = int(ends[at - 1]) if at else 0
        latest = int(np.searchsorted(ends, before + low, side="right"))
        even = before + (total - before) / (shards - k)
        near = int(np.searchsorted(ends, even))
        near += near < len(ends) and ends[near] - even < even - (ends[near - 1] if near else 0)
        at = min(max(near, earliest[k], at), latest)
        cuts.append(at)
    return cuts


def shard_of_each(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each range.  A range larger than an even share of what is left gets a shard of its own."""
    result, left = np.zeros(len(sizes), np.int32), int(sizes.sum())
    heavy = []
    for i in np.argsort(-sizes, kind="stable")[:shards - 1]:
        if sizes[i] * (shards - len(heavy)) <= left:
            break
        heavy.append(i)
        left -= int(sizes[i])
    rest = np.setdiff1d(np.arange(len(sizes)), heavy)
    cuts = minimax_cuts(sizes[rest], shards - len(heavy))
    result[heavy] = np.arange(len(heavy))
    result[rest] = len(heavy) + np.searchsorted(cuts, np.arange(len(rest)), side="right")
    return result


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Deal documents into ``shards`` shards of near equal size.

    Returns ``(doc_id, text, size, shard, slot)`` for every row of ``docs(doc_id, text)``.  ``size`` is the text's
    number of UTF-8 bytes and one more; a null text counts as empty.  Rows with equal texts are in one shard, also
    where such a group alone is larger than an even share; the other shards then divide the rest evenly.  ``slot``
    numbers the rows of a shard from 0 without gaps.  Shards are numbered from 0; with fewer different texts than
    shards some stay empty.  Repeated rows each get a slot; other columns are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.pmod(F.xxhash64(text), F.lit(RANGES)).cast("int").alias("range"))
    sizes = docs.groupBy("range").agg(F.sum("size").alias("size")).orderBy("range").toArrow()
    ranges = np.asarray(sizes["range"])
    dealt = shard_of_each(np.asarray(sizes["size"]), shards)
    shard_of_range = spark.createDataFrame(pa.table({"range": ranges, "shard": dealt}))
    path = Workspace(spark, "shards").sub("numbered")
    # Sorted by shard, the rows of a shard have consecutive numbers within each task.
    docs.join(F.broadcast(shard_of_range), "range").drop("range").sortWithinPartitions("shard") \
        .withColumn("row", F.monotonically_increasing_id()) \
        .write.option("compression", "zstd").parquet(path)
    numbered = spark.read.parquet(path).withColumn("task", F.shiftright("row", 33))
    # A task's rows of a shard follow those of the tasks before it.
    of_tasks = checkpointed(numbered.groupBy("shard", "task").agg(F.min("row").alias("first"), F.count("*").alias("rows")))
    moved = of_tasks.selectExpr(
        "shard", "task", "sum(rows) over (partition by shard order by task) - rows - first as moved")
    return numbered.join(bounded_broadcast(moved), ["shard", "task"]) \
        .select("doc_id", "text", "size", "shard", (F.col("row") + F.col("moved")).alias("slot"))


def sharded_documents(spark, data_dir: str) -> DataFrame:
    """Shard and place of each document, with its size and a checksum of its text."""
    docs = shard_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return docs.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                       F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
