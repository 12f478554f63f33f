"""Streaming jobs over card transactions (``account_txns``): keyed alerts, alerts on card probes, and top-2 changes."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from clickloom.operators.ranking import top_n_per_group
from clickloom.session import Workspace
from clickloom.sources.tables import read_table_stream
from clickloom.streaming.state import (BatchLog, PartitionedVersionedTable, drain_with_batches, key_bucket,
                                      run_until_drained, state_on_disk, touched_parts)


def alerts(txns: DataFrame, rule: Column | None = None) -> DataFrame:
    """One alert (account_id, txn_id) per transaction matching ``rule``; by default every transaction."""
    matched = txns if rule is None else txns.where(rule)
    return matched.select("account_id", "txn_id")


def write_alerts(spark: SparkSession, txns_stream: DataFrame, ws: Workspace, rule: Column | None = None) -> DataFrame:
    """Stream alerts into a Parquet alert sink (exactly once through its checkpoint) and read them back."""
    query = (alerts(txns_stream, rule).writeStream.format("parquet").option("path", ws.sub("alerts"))
             .option("checkpointLocation", ws.sub("checkpoint")).trigger(availableNow=True).start())
    run_until_drained(query)
    return spark.read.schema("account_id bigint, txn_id bigint").parquet(ws.sub("alerts"))


# ---------------------------------------------------------------------------
# A tiny charge followed at once by a large one
# ---------------------------------------------------------------------------

#: An account's transactions are watched in stretches of this many seconds, so no account has to fit in one task.
STRETCH_SECONDS = 3600
#: Amounts between zero and this one may be test charges.
TINY_AMOUNT = 1.0
PROBE_SCHEMA = "account_id bigint, txn_id bigint, probe_txn_id bigint, is_add boolean"


def probe_pairs(txns: dict[int, tuple[int, float | None]], begin: int, small: float = TINY_AMOUNT,
                large: float = 500.0, within_seconds: int = 60) -> set[tuple[int, int]]:
    """Pairs (large, small) of neighbouring transactions of one account, the large one at ``begin`` or later.

    ``txns`` has the time in microseconds and the amount of each transaction by id.  Neighbours are told by time, then
    id; an unknown amount is neither small nor large but stands between its neighbours all the same.
    """
    found, order = set(), sorted((ts, txn, amount) for txn, (ts, amount) in txns.items())
    for (probe_ts, probe, tiny), (ts, txn, amount) in zip(order, order[1:], strict=False):
        if begin <= ts <= probe_ts + within_seconds * 1_000_000 and 0 < (tiny or 0) < small and (amount or 0) > large:
            found.add((txn, probe))
    return found


class ProbeWatcher(StatefulProcessor):
    """Keeps the transactions of one account and stretch of time, and reports how its alerts change.

    A delayed transaction may stand between two others, which takes their alert back, or complete a new pair.
    """

    def __init__(self, keep_hours: int | None):
        self.keep_ms = keep_hours and keep_hours * 3_600_000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.txns = handle.getListState("txns", "txn_id bigint, ts bigint, amount double", self.keep_ms)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        account, stretch = key
        known = {txn: (ts, amount) for txn, ts, amount in self.txns.get()}
        new = {r.txn_id: (r.ts, r.amount) for r in rows if r.txn_id not in known}
        if new:
            self.txns.appendList([(txn, ts, amount) for txn, (ts, amount) in new.items()])
        begin = stretch * STRETCH_SECONDS * 1_000_000
        before, after = probe_pairs(known, begin), probe_pairs(known | new, begin)
        for pairs, is_add in ((before - after, False), (after - before, True)):
            for txn, probe in sorted(pairs):
                yield Row(account_id=account, txn_id=txn, probe_txn_id=probe, is_add=is_add)


def with_tiny_charge(rows: DataFrame) -> DataFrame:
    """Transactions from the stretches in which their account has a tiny charge, whichever arrives first.

    No other stretch can have an alert.  The join keeps all transactions, as a tiny charge may still arrive beside them.
    """
    tiny = rows.where((F.col("amount") > 0) & (F.col("amount") < TINY_AMOUNT)).select(
        F.col("account_id").alias("tiny_account"), F.col("stretch").alias("tiny_stretch")).dropDuplicates()
    return rows.join(tiny, F.col("account_id").eqNullSafe(F.col("tiny_account"))
                     & (F.col("stretch") == F.col("tiny_stretch"))).select(*rows.columns)


def probe_changes(txns: DataFrame, keep_hours: int | None = None) -> DataFrame:
    """Stream of new alerts and of alerts taken back, for a stream of transactions in any order.

    The state has every transaction, as a delayed one may change alerts of any age.  Only stretches with a tiny charge
    are watched.  With ``keep_hours`` all are, as the join that finds these can't forget: the state then forgets each
    transaction so long after its arrival, and delays beyond that may leave a wrong alert or miss one.
    """
    ts = F.unix_micros("txn_ts")
    stretch = F.floor(ts / F.lit(STRETCH_SECONDS * 1_000_000))
    # The last minute of a stretch also belongs to the next one, whose first transactions it may precede.
    beside = F.floor((ts + 60_000_000) / F.lit(STRETCH_SECONDS * 1_000_000))
    rows = txns.where("txn_ts is not null").select(
        "account_id", F.explode(F.array_distinct(F.array(stretch, beside))).alias("stretch"), "txn_id", ts.alias("ts"),
        F.col("amount").cast("double").alias("amount"))
    if not keep_hours:
        rows = with_tiny_charge(rows)
    return rows.groupBy("account_id", "stretch").transformWithState(
        ProbeWatcher(keep_hours), PROBE_SCHEMA, "Append", "ProcessingTime" if keep_hours else "None")


def write_probe_alerts(spark: SparkSession, txns_stream: DataFrame, ws: Workspace,
                       keep_hours: int | None = None) -> DataFrame:
    """Write the changes of each micro-batch to a Parquet alert sink; return the alerts that hold."""
    with state_on_disk(spark):
        query = (probe_changes(txns_stream, keep_hours).writeStream.format("parquet").option("path", ws.sub("alerts"))
                 .option("checkpointLocation", ws.sub("checkpoint")).trigger(availableNow=True).start())
        run_until_drained(query)
    changes = spark.read.schema(PROBE_SCHEMA).parquet(ws.sub("alerts"))
    return changes.groupBy("account_id", "txn_id", "probe_txn_id") \
        .agg(F.sum(F.when(F.col("is_add"), 1).otherwise(-1)).alias("n")).where("n > 0").drop("n")


# ---------------------------------------------------------------------------
# The two largest amounts of each account
# ---------------------------------------------------------------------------

TOP_SCHEMA = T.StructType([T.StructField("bucket", T.StringType()), T.StructField("account_id", T.LongType()),
                           T.StructField("rank", T.IntegerType()), T.StructField("amount", T.DoubleType())])
CHANGE_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("account_id", T.LongType()),
                              T.StructField("rank", T.IntegerType()), T.StructField("amount", T.DoubleType()),
                              T.StructField("is_add", T.BooleanType())])


def top2_step(batch: DataFrame, state: DataFrame, batch_id: int, n: int = 2) -> tuple[DataFrame, DataFrame]:
    """New per-account top ``n`` amounts after a batch, and the changes: for every rank whose
    value changed, a retraction of the old value (if any) and an addition of the new one.

    Only each account's top ``n`` of the batch meet the stored top ``n``, so a
    busy account contributes ``n`` rows to the merge however many it sent.
    """
    amounts = batch.where(F.col("amount").isNotNull()).select("account_id", "amount")
    batch_top = top_n_per_group(amounts, ["account_id"], [F.desc("amount")], n).select("account_id", "amount")
    merged = top_n_per_group(state.select("account_id", "amount").unionByName(batch_top), ["account_id"],
                             [F.desc("amount")], n).select("account_id", F.col("rank").cast("int"), "amount")
    old, new = state.alias("o"), merged.alias("n")
    both = old.join(new, ["account_id", "rank"], "full_outer").where(~F.col("o.amount").eqNullSafe(F.col("n.amount")))
    retract = both.where(F.col("o.amount").isNotNull()).select(
        "account_id", "rank", F.col("o.amount").alias("amount"), F.lit(False).alias("is_add"))
    add = both.where(F.col("n.amount").isNotNull()).select(
        "account_id", "rank", F.col("n.amount").alias("amount"), F.lit(True).alias("is_add"))
    changes = retract.unionByName(add).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    return changes, merged.withColumn("bucket", key_bucket("account_id"))


def run_top2(spark: SparkSession, txns_stream: DataFrame, ws: Workspace) -> BatchLog:
    """Top-2 changes per batch; the state is bucketed by account, and a batch rewrites only its buckets."""
    changes = BatchLog(spark, ws.sub("changes"), CHANGE_SCHEMA)
    state = PartitionedVersionedTable(spark, ws.sub("top2"), TOP_SCHEMA, "bucket")

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("bucket", key_bucket("account_id")).persist()
        prev = state.read(before=batch_id, parts=touched_parts(batch, "bucket")).persist()
        emitted, new_state = top2_step(batch, prev, batch_id)
        new_state = new_state.persist()
        changes.write(emitted, batch_id)
        state.write(new_state, batch_id)
        new_state.unpersist()
        prev.unpersist()
        batch.unpersist()

    drain_with_batches(txns_stream, apply, ws.sub("checkpoint"))
    return changes


def stream_keyed_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace(spark, "stream_keyed_alerts")
    return write_alerts(spark, read_table_stream(spark, data_dir, "account_txns"), ws)


def stream_top2_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace(spark, "stream_top2_changes")
    return run_top2(spark, read_table_stream(spark, data_dir, "account_txns"), ws).read()


def stream_probe_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Large payments that directly follow a tiny one of the same account within a minute."""
    ws = Workspace(spark, "stream_probe_alerts")
    return write_probe_alerts(spark, read_table_stream(spark, data_dir, "account_txns"), ws)
