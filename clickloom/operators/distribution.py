"""Where rows live: partition counts, key placement, per-partition logic and durable intermediates.

Results never depend on these calls; they change how work is spread and
whether a later step recomputes or re-reads an intermediate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.session import ensure_checkpoint_dir


def resize_partitions(df: DataFrame, n: int, shuffle: bool = False) -> DataFrame:
    """Change the partition count: merge neighbouring partitions without a shuffle, or rebalance with one."""
    return df.repartition(n) if shuffle else df.coalesce(n)


def partition_by_key(df: DataFrame, n: int, *keys: str) -> DataFrame:
    """Put equal keys in the same partition (hash placement; only co-location is promised)."""
    return df.repartition(n, *keys)


def keep_partition(df: DataFrame, index: int) -> DataFrame:
    """Only the rows read in input partition ``index``."""
    return df.where(F.spark_partition_id() == F.lit(index))


def map_partitions(df: DataFrame, fn: Callable[[Iterator], Iterator], schema, arrow: bool = True) -> DataFrame:
    """Apply ``fn`` once per partition to an iterator of Arrow record batches (or pandas frames).

    For per-partition logic that column expressions cannot state; batches
    cross the JVM boundary in Arrow format, never row by row.
    """
    return df.mapInArrow(fn, schema) if arrow else df.mapInPandas(fn, schema)


def shared(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    """Keep ``df`` at ``level`` so several following actions reuse it; call ``unpersist`` when done.

    A lost executor's cached blocks are recomputed from lineage; use
    ``checkpointed`` when that recomputation is too expensive.
    """
    return df.persist(level)


def checkpointed(df: DataFrame) -> DataFrame:
    """Save ``df`` to the shared checkpoint directory and continue from the saved copy (lineage cut)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def shard_arrays(df: DataFrame, value: str, shard_col: str = "shard") -> DataFrame:
    """Each shard's values gathered into one sorted array.

    Only for shards of bounded size: a shard's array is built in one task.
    """
    return df.groupBy(shard_col).agg(F.sort_array(F.collect_list(value)).alias("values"))
