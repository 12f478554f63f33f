"""Aggregations: two-stage salted sums, partition-aware folds and frequency maps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_salt(df: DataFrame, n: int) -> Column:
    """A salt in ``[0, n)`` derived from the row's content (stable under task retries)."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(n)).cast("int")


def salted_sum(df: DataFrame, key: str, value: Column, salts: int = 6,
               out_col: str = "total") -> DataFrame:
    """Sum ``value`` per ``key`` in two stages: per (key, salt), then per key.

    The first stage spreads a hot key over ``salts`` reducers; the second adds
    at most ``salts`` partial sums per key.  NULL values are skipped, and a key
    with no non-NULL value gets NULL, as a plain ``sum`` does.
    """
    first = (df.withColumn("_salt", row_salt(df, salts))
               .groupBy(key, "_salt").agg(F.sum(value).alias("_partial")))
    return first.groupBy(key).agg(F.sum("_partial").alias(out_col))


def shard_of_partition(df: DataFrame, shard_col: str = "shard") -> DataFrame:
    """Tag each row with the index of the input partition it was read in."""
    return df.withColumn(shard_col, F.spark_partition_id())


def two_level_aggregate(df: DataFrame, key: str, value: str, shard_col: str = "shard",
                        zero: int = 0, out_col: str = "total") -> DataFrame:
    """Per key: the maximum of ``value`` within each shard, floored at ``zero``, summed over shards.

    ``zero`` enters once per (key, shard) that holds the key, as a per-partition
    seed does.
    """
    per_shard = df.groupBy(key, shard_col).agg(F.greatest(F.lit(zero), F.max(value)).alias("_m"))
    return per_shard.groupBy(key).agg(F.sum("_m").alias(out_col))


def seeded_fold_sum(df: DataFrame, value: str, n_shards: int, zero: int = 0,
                    out_col: str = "total") -> DataFrame:
    """Sum with a seed added once per shard (empty shards included) and once more at the merge."""
    return df.agg((F.coalesce(F.sum(value), F.lit(0)) + F.lit(zero) * F.lit(n_shards + 1)).alias(out_col))


def shard_maxima(df: DataFrame, value: str, shard_col: str = "shard") -> DataFrame:
    """The maximum of ``value`` per shard, with the sum of all shard maxima on every row."""
    from pyspark.sql import Window
    per_shard = df.groupBy(shard_col).agg(F.max(value).alias("max_value"))
    return per_shard.withColumn("maxima_sum", F.sum("max_value").over(Window.partitionBy()))


def frequency_map(df: DataFrame, group_cols: Sequence[str], item: str,
                  out_col: str = "counts") -> DataFrame:
    """Per group, a map from each item to its number of rows.

    Counting happens first in a regular (partially combined) aggregation; the
    map then gathers one entry per distinct item of the group.
    """
    counted = df.groupBy(*group_cols, item).agg(F.count(F.lit(1)).alias("_n"))
    return counted.groupBy(*group_cols).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(item), F.col("_n")))).alias(out_col))


def reduce_by_key(df: DataFrame, keys: Sequence[str], value: str, out_col: str = "total") -> DataFrame:
    """Sum ``value`` per key, combined within each task before the shuffle."""
    return df.groupBy(*keys).agg(F.sum(value).alias(out_col))


def count_by(df: DataFrame, cols: Sequence[str], out_col: str = "count") -> DataFrame:
    """Frequency of each key (or of whole rows when ``cols`` are all columns)."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(out_col))


def mean_by_key(df: DataFrame, keys: Sequence[str], value: str, out_col: str = "mean") -> DataFrame:
    """Per key, the truncated mean of the non-NULL values: (sum, count) combined per task, then divided."""
    return df.groupBy(*keys).agg(F.expr(f"sum(`{value}`) div nullif(count(`{value}`), 0)").cast("bigint")
                                 .alias(out_col))


def group_values(df: DataFrame, key: Column | str, value: str, out_col: str = "values") -> DataFrame:
    """Per key (a column or a computed expression), the sorted list of its values.

    Only for keys whose value lists are bounded; ranking or counting per key
    should use ``ranking`` or ``count_by`` instead of a list.
    """
    k = F.col(key) if isinstance(key, str) else key
    return df.groupBy(k.alias("key")).agg(F.sort_array(F.collect_list(value)).alias(out_col))


def cogroup(frames: Sequence[DataFrame], key: str, value: str) -> DataFrame:
    """For each key present in any input, the list of values from each input (empty when absent).

    The inputs are tagged and unioned, then one aggregation builds a list per
    input, so there is a single shuffle whatever the number of inputs.  Value
    lists are gathered per key, so keys must have bounded lists.
    """
    tagged = None
    for i, f in enumerate(frames):
        part = f.select(F.col(key).alias("key"), F.col(value).alias("_v"), F.lit(i).alias("_side"))
        tagged = part if tagged is None else tagged.unionByName(part)
    lists = [F.sort_array(F.collect_list(F.when(F.col("_side") == i, F.col("_v")))).alias(f"values_{i}")
             for i in range(len(frames))]
    return tagged.groupBy("key").agg(*lists)
