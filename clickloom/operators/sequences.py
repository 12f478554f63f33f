"""Consecutive pairs within ordered sequences (for example page moves in a session).

A plain ``lead`` over ``Window.partitionBy(sequence)`` puts a whole sequence in
one task.  Here each sequence is cut into time buckets: ``lead`` runs within a
(sequence, bucket) window, and the pair that crosses from one bucket into the
next is found from a per-bucket summary of first and last elements.  A single
task therefore holds one bucket of one sequence at most, however long the
sequence is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def consecutive_pairs(df: DataFrame, sequence_col: str, order_cols: Sequence[Column],
                      value_col: str, bucket: Column) -> DataFrame:
    """Every (value, next_value) pair of rows adjacent in ``order_cols`` within a sequence.

    ``bucket`` must be non-decreasing along ``order_cols`` (a time bucket of the
    first order column).  Output columns: ``sequence_col``, ``value``,
    ``next_value``.  Rows that are equal in all order columns and ``value`` are
    interchangeable, so ties among them do not change the pairs.
    """
    keyed = df.select(F.col(sequence_col), bucket.alias("_bucket"),
                      F.struct(*[c for c in order_cols]).alias("_ord"), F.col(value_col).alias("value"))
    w = Window.partitionBy(sequence_col, "_bucket").orderBy("_ord")
    inner = (keyed.withColumn("next_value", F.lead("value").over(w))
                  .withColumn("_last", F.lead(F.lit(True)).over(w).isNull()))
    within = inner.where(~F.col("_last")).select(sequence_col, "value", "next_value")

    edges = keyed.groupBy(sequence_col, "_bucket").agg(
        F.min_by("value", "_ord").alias("first_value"),
        F.max_by("value", "_ord").alias("last_value"))
    wb = Window.partitionBy(sequence_col).orderBy("_bucket")
    crossing = (edges.withColumn("next_value", F.lead("first_value").over(wb))
                     .withColumn("_has_next", F.lead(F.lit(True)).over(wb).isNotNull())
                     .where(F.col("_has_next"))
                     .select(sequence_col, F.col("last_value").alias("value"), "next_value"))
    return within.unionByName(crossing)


def prefix_max_before(df: DataFrame, order_col: Column, value_col: str, coarse_key: Column,
                      out_col: str = "max_before", buckets: int | None = None) -> DataFrame:
    """Each row with the maximum of ``value_col`` over all rows strictly earlier in ``order_col``.

    Rows equal in ``order_col`` do not see each other.  ``coarse_key`` is a
    numeric column that never decreases along ``order_col`` (for example the
    first timestamp of the order, in microseconds).  The running maximum never
    gathers the table in one task: distinct order values are cut into
    ``buckets`` ranges at quantiles of ``coarse_key`` (computed once, so every
    branch of the plan sees the same ranges), each range computes its own
    running maximum, and a table of one row per range supplies what came
    before it.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumn("_ord", order_col)
    marks = keyed.groupBy("_ord").agg(F.max(value_col).alias("_m"), F.first(coarse_key).alias("_coarse"))
    bounds = sorted(set(marks.approxQuantile("_coarse", [i / n for i in range(1, n)], 0.001))) if n > 1 else []
    bucket = (F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b < F.col("_coarse")))
              if bounds else F.lit(0))
    ranged = marks.withColumn("_bucket", bucket)
    local = ranged.withColumn(
        "_local_before",
        F.max("_m").over(Window.partitionBy("_bucket").orderBy("_ord").rowsBetween(Window.unboundedPreceding, -1)))
    per_range = ranged.groupBy("_bucket").agg(F.max("_m").alias("_range_max"))
    earlier = per_range.withColumn(
        "_ranges_before",
        F.max("_range_max").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)))
    marked = (local.join(F.broadcast(earlier.select("_bucket", "_ranges_before")), "_bucket")
                   .select("_ord", F.greatest("_local_before", "_ranges_before").alias(out_col)))
    return keyed.join(marked, "_ord").drop("_ord")


def last_known(df: DataFrame, sequence_col: str, order_cols: Sequence[Column], value_col: str, bucket: Column,
               out_col: str = "last_known") -> DataFrame:
    """Each row with the last non-NULL ``value_col`` of its sequence, its own included.

    As in ``consecutive_pairs``, ``bucket`` must be non-decreasing along ``order_cols`` and cuts long sequences.  A
    bucket's rows carry values forward among themselves; before its first value they take the last one of an earlier
    bucket, from a table with one row per sequence and bucket.
    """
    keyed = df.withColumns({"_bucket": bucket, "_ord": F.struct(*order_cols)})
    within = Window.partitionBy(sequence_col, "_bucket").orderBy("_ord").rowsBetween(Window.unboundedPreceding, 0)
    value = F.col(value_col)
    ends = keyed.groupBy(sequence_col, "_bucket").agg(
        F.max_by(value, F.when(value.isNotNull(), F.col("_ord"))).alias("_end"))
    earlier = Window.partitionBy(sequence_col).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(F.col(sequence_col).alias("_sequence"), F.col("_bucket").alias("_of"),
                          F.last("_end", ignorenulls=True).over(earlier).alias("_carried"))
    found = keyed.withColumn("_own", F.last(value, ignorenulls=True).over(within))
    same = F.col(sequence_col).eqNullSafe(F.col("_sequence")) & (F.col("_bucket") == F.col("_of"))
    return found.join(carried, same).withColumn(out_col, F.coalesce("_own", "_carried")).select(*df.columns, out_col)
