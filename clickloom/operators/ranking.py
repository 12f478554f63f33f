"""Top-N per group, rank with ties, and global top-K.

Per-group limits are written as ``row_number``/``rank`` filters over a window;
Spark plans them with a partial ``WindowGroupLimit`` before the shuffle, so a
group with millions of candidates sends only its N best rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.operators.distribution import checkpointed


def top_n_per_group(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column],
                    n: int, rank_col: str = "rank") -> DataFrame:
    """At most ``n`` rows per group, numbered 1..n; ``order_cols`` must include a tie-break."""
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def rank_per_group(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column],
                   n: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose ``rank()`` within the group is at most ``n``; equal values share a rank,
    so more than ``n`` rows may come back."""
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.rank().over(w)).where(F.col(rank_col) <= n)


def top_k(df: DataFrame, order_cols: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in the given total order, numbered 1..k.

    ``limit`` after ``orderBy`` is planned as a per-task top-K followed by one
    merge of at most ``k`` rows per task; the numbering window then sees only
    those ``k`` rows.
    """
    limited = df.orderBy(*order_cols).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_cols)))


def count_smaller(df: DataFrame, value: str, out_col: str = "smaller") -> DataFrame:
    """Each distinct value of a column with the number of rows that have a strictly smaller one; NULLs are left out.

    This is the rank of every row in a total order.  Values are counted, then sorted in ranges, one per task.  A
    running total within each range and the totals of the ranges before it give the ranks, so no task sees them all.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    ranged = checkpointed(counts.repartitionByRange(value).withColumn("_range", F.spark_partition_id()))
    totals = ranged.groupBy("_range").agg(F.sum("_n").alias("_total"))
    before = totals.select("_range", (F.sum("_total").over(Window.orderBy("_range")) - F.col("_total")).alias("_before"))
    within = F.sum("_n").over(Window.partitionBy("_range").orderBy(value)) - F.col("_n")
    return ranged.withColumn("_within", within).join(F.broadcast(before), "_range") \
        .select(value, (F.col("_before") + F.col("_within")).alias(out_col))


def equal_parts_score(df: DataFrame, value: str, parts: int = 5) -> Column:
    """Score from 1 to ``parts``: one more for each full ``1 / parts`` of the rows that have a smaller value.

    Only the least value of each score comes to the driver, so scoring the rows needs no join.
    """
    ranks = count_smaller(df, value)
    n = df.where(F.col(value).isNotNull()).count()
    score = F.floor(F.lit(parts) * F.col("smaller") / F.lit(max(n, 1)))
    steps = ranks.groupBy(score.alias("score")).agg(F.min(value).alias("least")).orderBy(F.desc("score")).collect()
    kind = df.schema[value].dataType
    return F.coalesce(*[F.when(F.col(value) >= F.lit(r.least).cast(kind), F.lit(r.score + 1)) for r in steps],
                      F.lit(None)).cast("int")
