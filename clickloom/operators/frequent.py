"""Frequent values of columns by mergeable sketches, and joins that spread the frequent keys they find."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.operators.joins import salted_join

#: Values that a sketch tracks.  Its counts are off by at most about 0.02% of the rows.
TRACKED = 16_000
#: Sketches are first merged in so many groups, so that no task merges those of all partitions.
GROUPS = 64


def frequent_values(df: DataFrame, columns: Sequence[str], share: float = 0.01) -> DataFrame:
    """Values that hold at least ``share`` of the rows: ``(column_name, key_value, row_count)``.

    Every value with that share is found, and none with less than 0.8 of it, in one pass over all rows.  NULL is a
    value like any other; ``key_value`` is text.  ``row_count`` is an estimate, off by at most 0.1% of all rows.
    Memory depends on the number of columns and not on that of their values.
    """
    least = 0.9 * share
    parts = df.groupBy(F.pmod(F.spark_partition_id(), F.lit(GROUPS))).agg(F.count(F.lit(1)).alias("n"), *[
        F.expr(f"approx_top_k_accumulate(cast(`{c}` as string), {TRACKED})").alias(f"s{i}") for i, c in enumerate(columns)])
    # The group of all rows is absent without rows, which the sketches can't merge.
    merged = parts.groupBy(F.lit(True).alias("all")).agg(F.sum("n").alias("n"), *[
        F.expr(f"approx_top_k_combine(s{i}, {TRACKED})").alias(f"s{i}") for i in range(len(columns))])
    most = math.ceil(1 / least) + 1
    found = F.array(*[F.struct(F.lit(c).alias("column_name"), F.expr(f"approx_top_k_estimate(s{i}, {most})").alias("top"))
                      for i, c in enumerate(columns)])
    return merged.select("n", F.inline(found)).select("n", "column_name", F.inline("top")) \
        .where(F.col("count") >= least * F.col("n")) \
        .select("column_name", F.col("item").alias("key_value"), F.col("count").alias("row_count"))


def skew_join(fact: DataFrame, dim: DataFrame, keys: Sequence[str], share: float = 0.01, fanout: int = 36,
              how: str = "left") -> DataFrame:
    """The plain equi-join, with the frequent values of ``keys[0]`` found in ``fact`` and spread over ``fanout`` tasks."""
    hot = [r.key_value for r in frequent_values(fact, keys[:1], share).where("key_value is not null").collect()]
    kind = fact.schema[keys[0]].dataType
    return salted_join(fact, dim, keys, [F.lit(x).cast(kind) for x in hot], fanout, how)
