"""Durable writes of intermediate and result tables.

Every writer targets a path or catalog name it is given; jobs pass locations
inside their own ``Workspace``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def durable(spark: SparkSession, df: DataFrame, path: str, schema=None) -> DataFrame:
    """Write ``df`` to ``path`` and return the table read back.

    Later steps read the stored files, so they neither recompute ``df`` nor
    depend on its lineage; a lost executor costs a re-read, not a re-run.
    """
    df.write.parquet(path)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
