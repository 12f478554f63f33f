"""Set operations with the multiset semantics the jobs need, and positional zip."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def intersect_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows present in both inputs."""
    return a.intersect(b)


def subtract_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of ``a`` equal to no row of ``b``, keeping ``a``'s duplicates; NULLs compare equal."""
    cond = reduce(lambda x, y: x & y, [a[c].eqNullSafe(b[c]) for c in a.columns])
    return a.join(b, cond, "left_anti")


def with_position(df: DataFrame, pos_col: str = "pos") -> DataFrame:
    """Number rows 0, 1, 2, ... in their stored order (partition by partition).

    Per-partition row counts (one small row per partition) give each partition
    its starting offset; no window ever holds more than those counts.
    """
    tagged = df.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0)))
    return (tagged.join(F.broadcast(offsets.select("_pid", "_offset", "_first")), "_pid")
                  .withColumn(pos_col, F.col("_offset") + F.col("_mid") - F.col("_first"))
                  .drop("_pid", "_mid", "_offset", "_first"))


def zip_rows(a: DataFrame, b: DataFrame, a_prefix: str = "left_", b_prefix: str = "right_") -> DataFrame:
    """Pair the i-th row of ``a`` with the i-th row of ``b``; unequal row counts raise an error.

    Columns are prefixed to keep both sides' names apart; ``pos`` is the
    0-based position.  The check runs as a filter, so it fails the job as soon
    as a row without a partner is met.
    """
    left = with_position(a.select([F.col(c).alias(a_prefix + c) for c in a.columns]), "pos") \
        .withColumn("_in_left", F.lit(True))
    right = with_position(b.select([F.col(c).alias(b_prefix + c) for c in b.columns]), "pos") \
        .withColumn("_in_right", F.lit(True))
    both = left.join(right, "pos", "full_outer")
    partnered = F.when(F.col("_in_left").isNull() | F.col("_in_right").isNull(),
                       F.raise_error(F.lit("zip_rows: inputs have different row counts"))).otherwise(F.lit(True))
    return both.where(partnered).drop("_in_left", "_in_right")
