"""Column profiles: counts, nulls, distinct values, extremes and lengths in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _per_column(agg_row: DataFrame, cols: list[str], fields: dict[str, str]) -> DataFrame:
    """Turn a one-row aggregate with ``<col>__<stat>`` columns into one row per column."""
    entries = [F.struct(F.lit(c).alias("column_name"), *[F.col(f"{c}__{k}").alias(v) for k, v in fields.items()])
               for c in cols]
    return agg_row.select(F.inline(F.array(*entries)))


def profile_columns(df: DataFrame, exact: bool = True, rsd: float = 0.02) -> DataFrame:
    """One row per column: row_count, null_count, distinct count, min, max (as text) and max length.

    Numbers compare numerically and strings by code point, as their types do.
    Counts, extremes and lengths come from one aggregation; exact distinct
    counts from a second one, kept apart because distinct aggregation expands
    every row once per column and would otherwise drag the extremes through a
    sort-based plan.  Each part yields one row per column and they are joined
    on the column name.  With ``exact=False`` only counts and a HyperLogLog++
    estimate (``approx_distinct``, relative standard deviation ``rsd``) are
    computed, in a single pass.
    """
    cols = df.columns

    def q(c):
        return F.col(f"`{c}`")

    counts = [F.count(F.lit(1)).alias("__rows")] + [F.count(q(c)).alias(f"{c}__nn") for c in cols]
    rows_and_nulls = {"rows": "row_count", "nulls": "null_count"}
    if not exact:
        agg = df.agg(*counts, *[F.approx_count_distinct(q(c), rsd).alias(f"{c}__d") for c in cols])
        agg = agg.select(*[F.col("__rows").alias(f"{c}__rows") for c in cols],
                         *[(F.col("__rows") - F.col(f"{c}__nn")).alias(f"{c}__nulls") for c in cols],
                         *[F.col(f"{c}__d").cast("bigint").alias(f"{c}__d") for c in cols])
        return _per_column(agg, cols, {**rows_and_nulls, "d": "approx_distinct"})
    extremes = df.agg(*counts, *[F.min(q(c)).cast("string").alias(f"{c}__min") for c in cols],
                      *[F.max(q(c)).cast("string").alias(f"{c}__max") for c in cols],
                      *[F.max(F.length(q(c).cast("string"))).cast(T.IntegerType()).alias(f"{c}__len") for c in cols])
    extremes = extremes.select(*[F.col("__rows").alias(f"{c}__rows") for c in cols],
                               *[(F.col("__rows") - F.col(f"{c}__nn")).alias(f"{c}__nulls") for c in cols],
                               *[F.col(f"{c}__{k}") for c in cols for k in ("min", "max", "len")])
    stats = _per_column(extremes, cols, {**rows_and_nulls, "min": "min_value", "max": "max_value", "len": "max_length"})
    distinct = _per_column(df.agg(*[F.count_distinct(q(c)).alias(f"{c}__d") for c in cols]), cols,
                           {"d": "distinct_count"})
    return stats.join(distinct, "column_name").select(
        "column_name", "row_count", "null_count", "distinct_count", "min_value", "max_value", "max_length")
