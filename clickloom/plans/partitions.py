"""Partition-aware aggregates and row sampling over the action log.

Some classic fold operators give results that depend on how rows are split
into partitions (a seed added per partition, a maximum taken per partition).
Here the split is explicit: a row's shard is the input partition it was read
in, so the answer is reproducible for the same stored input and settings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.operators.aggregates import seeded_fold_sum, shard_maxima, shard_of_partition, two_level_aggregate
from clickloom.operators.sampling import poisson_sample, stored_row_sample
from clickloom.sources.tables import read_table

SAMPLE_COLUMNS = ("session_id", "action_time", "page_id", "user_id")


def user_page_two_level(actions: DataFrame, zero: int = 0) -> DataFrame:
    """Per user: the largest page id of each input partition, floored at ``zero``, summed over partitions."""
    sharded = shard_of_partition(actions.select("user_id", "page_id"))
    return two_level_aggregate(sharded, "user_id", "page_id", "shard", zero, "page_total")


def page_seeded_fold(actions: DataFrame, zero: int = 10) -> DataFrame:
    """Sum of page ids plus ``zero`` once per input partition and once more at the merge."""
    pages = actions.select("page_id")
    n = pages.rdd.getNumPartitions()
    return seeded_fold_sum(pages, "page_id", n, zero, "page_total").select(
        "page_total", F.lit(n).alias("partitions"), F.lit(zero).alias("seed"))


def page_shard_maxima(actions: DataFrame) -> DataFrame:
    """Largest page id of each input partition, and the sum of those maxima."""
    sharded = shard_of_partition(actions.select("page_id"))
    return shard_maxima(sharded, "page_id").select(
        F.col("shard").cast("int"), F.col("max_value").alias("max_page_id"), "maxima_sum")


def two_level_aggregate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_page_two_level(read_table(spark, data_dir, "user_actions"))


def seeded_fold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_seeded_fold(read_table(spark, data_dir, "user_actions"))


def shard_maxima_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_shard_maxima(read_table(spark, data_dir, "user_actions"))


def sample_actions_job(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    actions = read_table(spark, data_dir, "user_actions")
    return stored_row_sample(actions, fraction, seed).select(*SAMPLE_COLUMNS)


def sample_with_replacement_job(spark: SparkSession, data_dir: str, fraction: float = 2.0,
                                seed: int = 42) -> DataFrame:
    actions = read_table(spark, data_dir, "user_actions").select(*SAMPLE_COLUMNS)
    return poisson_sample(actions, fraction, seed)
