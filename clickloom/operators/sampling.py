"""Row sampling: Bernoulli and Poisson samples, and sampled hot-key detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row at most once, independently with probability ``fraction``.

    The same seed over the same stored input gives the same rows, also when a
    lost task is recomputed.
    """
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def stored_row_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row of a table read from files with probability ``fraction``.

    Each row is decided by a hash of the seed, its file and its place in the file, so the same seed gives the same rows
    however the files are split over tasks.  ``df`` must come straight from a Parquet read.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return df.where(F.pmod(place, F.lit(1 << 40)) < int(fraction * (1 << 40)))


def poisson_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Repeat each row k times, k drawn from a Poisson distribution with mean ``fraction``."""
    return df.sample(withReplacement=True, fraction=fraction, seed=seed)


def sampled_hot_keys(df: DataFrame, key: str, fraction: float = 0.1, top: int = 10,
                     seed: int = 17, count_col: str = "sampled_count") -> DataFrame:
    """The ``top`` most frequent keys in a Bernoulli sample, with their (unscaled) sample counts.

    Ties are broken by ascending key.  Used to find the keys worth salting
    before a skewed join.
    """
    counts = bernoulli_sample(df.select(key), fraction, seed).groupBy(key).agg(F.count(F.lit(1)).alias(count_col))
    return counts.orderBy(F.desc(count_col), F.asc(key)).limit(top)
