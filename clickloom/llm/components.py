"""Connected components of a link table, by union-find inside tasks and star contraction between them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.operators.distribution import checkpointed


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each batch of links by links from every node to the smallest node it is joined with."""
    for batch in batches:
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            while (up := parent.setdefault(x, x)) != x:
                parent[x] = parent[up]
                x = parent[x]
            return x

        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
        links = [(root(x), x) for x in parent]
        links = [(a, b) for a, b in links if a != b]
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])


def _to_smallest(links: DataFrame, whole: bool) -> DataFrame:
    """Link each node's neighbours to the smallest one around it: the larger ones (``whole``), or the smaller ones."""
    if whole:
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    least = around.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    joined = around.join(least, "a")
    if whole:
        moved = joined.where(F.col("b") > F.col("a")).select(F.col("least").alias("a"), "b")
    else:
        moved = joined.select(F.col("least").alias("a"), "b") \
            .unionByName(least.select(F.col("least").alias("a"), F.col("a").alias("b")))
    return moved.where("a < b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Rows ``(node, component)`` for every node of ``links(a, b)``; the component is its smallest node.

    Links are bigint pairs in any direction; repeated links and links from a node to itself change nothing, and a
    node that only has the latter gets no row.  The tasks first replace their links by spanning stars.  Rounds then
    move every link towards the smallest node nearby until nothing changes, which takes about the logarithm of the
    longest chain.  A node with very many links is only ever the key of a pre-aggregated minimum and of a join.
    """
    links = links.select(F.least("a", "b").cast("long").alias("a"), F.greatest("a", "b").cast("long").alias("b")) \
        .where("a < b").mapInArrow(_forest, "a long, b long")
    links, before = checkpointed(links.distinct()), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("b").alias("node"), F.col("a").alias("component")) \
                .unionByName(links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
        links, before = checkpointed(_to_smallest(_to_smallest(links, True), False)), state
