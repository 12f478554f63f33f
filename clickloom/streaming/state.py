"""State kept between micro-batches as batch-versioned tables, and stream running helpers.

A ``foreachBatch`` job that carries state reads the newest version written
before its batch id and writes a new version under its own batch id.  A
retried or re-delivered batch therefore recomputes the same version from the
same input, and no batch ever overwrites the data it reads.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickloom.session import Workspace


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


class VersionedTable:
    """A table stored as one complete Parquet snapshot per batch id: ``<path>/v=<batch_id>``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def versions(self) -> list[int]:
        fs, hpath, jvm = _fs(self.spark, self.path)
        if not fs.exists(hpath):
            return []
        found = []
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(name[2:]))
        return sorted(found)

    def _read(self, version: int | None) -> DataFrame:
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/v={version}")

    def before(self, batch_id: int) -> DataFrame:
        """The newest complete version older than ``batch_id`` (empty if none)."""
        older = [v for v in self.versions() if v < batch_id]
        return self._read(older[-1] if older else None)

    def latest(self) -> DataFrame:
        versions = self.versions()
        return self._read(versions[-1] if versions else None)

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.path}/v={batch_id}")

    def history(self) -> DataFrame:
        """Every complete version, with its batch id in column ``version``."""
        versions = self.versions()
        if not versions:
            return self.spark.createDataFrame([], T.StructType([*self.schema.fields,
                                                                 T.StructField("version", T.LongType())]))
        paths = [f"{self.path}/v={v}" for v in versions]
        return (self.spark.read.schema(self.schema).option("basePath", self.path).parquet(*paths)
                .withColumnRenamed("v", "version"))


class PartitionedVersionedTable:
    """State split into partitions (one per day, say) where a batch rewrites only the partitions it touches.

    Layout: ``<path>/v=<batch_id>/<part_col>=<value>/``.  A partition's content
    as of a batch is its copy in the newest complete version older than that
    batch that wrote it.  Each batch costs the size of the partitions it
    touches, not the size of the whole state, and a retried batch rewrites its
    own version only.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, part_col: str):
        self.spark, self.path, self.schema, self.part_col = spark, path.rstrip("/"), schema, part_col

    def index(self) -> dict[str, list[int]]:
        """Partition value -> sorted complete versions holding it."""
        from urllib.parse import unquote
        fs, hpath, jvm = _fs(self.spark, self.path)
        found: dict[str, list[int]] = {}
        if not fs.exists(hpath):
            return found
        prefix = f"{self.part_col}="
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if not name.startswith("v=") or not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                continue
            for part in fs.listStatus(status.getPath()):
                pname = part.getPath().getName()
                if part.isDirectory() and pname.startswith(prefix):
                    found.setdefault(unquote(pname[len(prefix):]), []).append(int(name[2:]))
        return {k: sorted(v) for k, v in found.items()}

    def read(self, before: int | None = None, parts: list[str] | None = None) -> DataFrame:
        """Current content of ``parts`` (all when None) as of batch ``before`` (newest when None)."""
        from urllib.parse import quote
        chosen = []
        for value, versions in self.index().items():
            if parts is not None and value not in parts:
                continue
            usable = [v for v in versions if before is None or v < before]
            if usable:
                chosen.append(f"{self.path}/v={usable[-1]}/{self.part_col}={quote(value, safe='')}")
        if not chosen:
            return self.spark.createDataFrame([], self.schema)
        full = T.StructType([*self.schema.fields, T.StructField("v", T.LongType())])
        return (self.spark.read.schema(full).option("basePath", self.path).parquet(*chosen)
                .select(*self.schema.fieldNames()))

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Store the new content of every partition present in ``df`` as version ``batch_id``."""
        (df.select(*self.schema.fieldNames()).write.mode("overwrite").partitionBy(self.part_col)
           .parquet(f"{self.path}/v={batch_id}"))


def key_bucket(*cols: str, buckets: int = 64):
    """A stable bucket (as text) of a key, for partitioning keyed state; NULL keys get a bucket too."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets)).cast("string")


def touched_parts(df: DataFrame, part_col: str) -> list[str]:
    """The distinct partition values present in a batch (at most the number of buckets or days)."""
    return [r[0] for r in df.select(part_col).distinct().collect()]


class BatchLog:
    """Append-only output written per batch id (``<path>/batch=<id>``); a retry replaces its own batch."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def read(self) -> DataFrame:
        fs, hpath, _ = _fs(self.spark, self.path)
        if not fs.exists(hpath):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).option("basePath", self.path).parquet(self.path).select(
            *self.schema.fieldNames())


#: Joins keep both of their sides in one store per partition in place of four.  Stores don't count their rows, for which
#: every write would first look up its key, and reserve no disk space in advance, as a stream has many small ones.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.join.stateFormatVersion": "3",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB: on the executors' disks, with changes saved per batch.

    The state may thus outgrow the executors' memory.  A stream that goes on from a checkpoint keeps the store and the
    format that it was started with.
    """
    before = {key: spark.conf.get(key, None) for key in DISK_STATE}
    for key, value in DISK_STATE.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def drain_fresh(messages: DataFrame, fn: Callable[[DataFrame, int], None], ws: Workspace,
                name: str = "messages") -> StreamingQuery:
    """Run ``fn(batch_df, batch_id)`` on the messages of every micro-batch that were not handled before.

    Spark's state store remembers every offset, so a message that is delivered again is dropped however late it comes.
    ``name`` tells several streams of one workspace apart.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.persist()
        fn(fresh, batch_id)
        fresh.unpersist()

    with state_on_disk(messages.sparkSession):
        return drain_with_batches(messages.dropDuplicates(["msg_offset"]), apply, ws.sub(f"{name}_checkpoint"))


def run_until_drained(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to process everything available, then stop it."""
    query.awaitTermination()
    query.stop()
    exc = query.exception()
    if exc is not None:
        raise exc
    return query


def drain_with_batches(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                       output_mode: str = "append") -> StreamingQuery:
    """Run ``fn(batch_df, batch_id)`` on every micro-batch of everything available, checkpointed."""
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(fn)
                   .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return run_until_drained(query)


def transform_each_batch(stream: DataFrame, transform: Callable[[DataFrame], DataFrame], path: str,
                         checkpoint: str, schema: T.StructType) -> "BatchLog":
    """Apply any batch transform to each micro-batch and log its result per batch id."""
    log = BatchLog(stream.sparkSession, path, schema)
    drain_with_batches(stream, lambda df, batch_id: log.write(transform(df), batch_id), checkpoint)
    return log
