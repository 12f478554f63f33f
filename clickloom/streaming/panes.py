"""Sliding windows put together from panes: short windows, as long as the slide, in which each row is counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_panes(panes: DataFrame, keys: list[str], sums: list[str], size_seconds: int, slide_seconds: int) -> DataFrame:
    """Sums over windows of ``size_seconds``, one starting every ``slide_seconds``, from sums over panes.

    ``panes`` has ``window_start``, the ``keys`` and the ``sums``, with panes of ``slide_seconds`` aligned to the epoch;
    several rows of one pane and key add up.  A window that holds a pane has a row, also if its sums are 0.  The work
    grows with the number of panes that have data, however many rows were counted in them.
    """
    if size_seconds % slide_seconds:
        raise ValueError(f"windows of {size_seconds} s are not made of whole panes of {slide_seconds} s")
    panes = panes.groupBy("window_start", *keys).agg(*[F.sum(x).alias(x) for x in sums])
    last = F.unix_seconds("window_start")
    start = F.explode(F.sequence(last - size_seconds + slide_seconds, last, F.lit(slide_seconds).cast("bigint")))
    return panes.select(start.alias("_start"), *keys, *sums) \
        .groupBy("_start", *keys).agg(*[F.sum(x).alias(x) for x in sums]) \
        .select(F.timestamp_seconds("_start").alias("window_start"),
                F.timestamp_seconds(F.col("_start") + size_seconds).alias("window_end"), *keys, *sums)
