"""Streaming jobs over browser page-open events (``web_visits``).

``open_time`` is the event time and ``received_at`` the arrival (processing)
time.  A NULL browser is a group of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickloom.operators.sequences import prefix_max_before
from clickloom.session import Workspace, use_utc
from clickloom.sources.tables import read_table_stream
from clickloom.streaming.ads import run_updates
from clickloom.streaming.panes import sum_panes
from clickloom.streaming.state import (BatchLog, PartitionedVersionedTable, VersionedTable, drain_with_batches,
                                      key_bucket, touched_parts)

HOP_SCHEMA = T.StructType([T.StructField("browser", T.StringType()), T.StructField("window_start", T.TimestampType()),
                           T.StructField("window_end", T.TimestampType()), T.StructField("views", T.LongType())])


def pane_view_counts(visits: DataFrame, time_col: str, slide_seconds: int = 1) -> DataFrame:
    """Non-NULL page views per (browser, pane) of ``time_col``; every row counts, however late."""
    return visits.groupBy("browser", F.window(time_col, f"{slide_seconds} seconds").alias("w")).agg(
        F.count("page_url").alias("views")).select(
        "browser", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "views")


def run_hop_view_counts(spark: SparkSession, visits_stream: DataFrame, time_col: str, ws: Workspace,
                        size_seconds: int = 10, slide_seconds: int = 1) -> DataFrame:
    """Non-NULL page views per (browser, sliding window); the stream's state has one row for each browser and pane."""
    panes = run_updates(spark, pane_view_counts(visits_stream, time_col, slide_seconds), ["browser", "window_start"],
                        ws, HOP_SCHEMA)
    return sum_panes(panes, ["browser"], ["views"], size_seconds, slide_seconds).select(*HOP_SCHEMA.fieldNames())


# ---------------------------------------------------------------------------
# Per-row watermark: late rows dropped exactly as an in-order, row-at-a-time engine would
# ---------------------------------------------------------------------------

# Per batch: the largest event time seen so far and the number of rows dropped as late in that batch.
STATE_SCHEMA = T.StructType([T.StructField("max_event", T.TimestampType()), T.StructField("late_rows", T.LongType())])


def drop_late_rows(batch: DataFrame, carried_max, order_col: F.Column, coarse_key: F.Column, event_col: str,
                   window_end: F.Column, delay_seconds: int) -> DataFrame:
    """Flag rows whose window ends at or before the watermark in force when they arrive.

    The watermark before a row is the largest event time of all rows strictly
    earlier in ``order_col`` (this batch, and ``carried_max`` from earlier batches)
    minus ``delay_seconds``.  Adds boolean ``is_late``.
    """
    before = prefix_max_before(batch, order_col, event_col, coarse_key, "_max_before")
    with_wm = before.withColumn(
        "_wm", F.greatest("_max_before", F.lit(carried_max).cast("timestamp"))
        - F.expr(f"INTERVAL {delay_seconds} SECONDS"))
    return with_wm.withColumn("is_late", F.coalesce(window_end <= F.col("_wm"), F.lit(False))).drop(
        "_max_before", "_wm")


def run_late_filter(spark: SparkSession, stream: DataFrame, ws: Workspace, order_col: F.Column, coarse_key: F.Column,
                    event_col: str, window_end: F.Column, delay_seconds: int,
                    kept_schema: T.StructType) -> tuple[BatchLog, VersionedTable]:
    """Per micro-batch: flag late rows and log the kept ones; the versioned state carries the
    largest event time and records the batch's late-row count."""
    kept = BatchLog(spark, ws.sub("kept"), kept_schema)
    state = VersionedTable(spark, ws.sub("watermark"), STATE_SCHEMA)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        carried_max = state.before(batch_id).agg(F.max("max_event")).first()[0]
        flagged = drop_late_rows(batch, carried_max, order_col, coarse_key, event_col, window_end,
                                 delay_seconds).persist()
        kept.write(flagged.where(~F.col("is_late")), batch_id)
        summary = flagged.agg(F.greatest(F.max(event_col), F.lit(carried_max).cast("timestamp")).alias("max_event"),
                              F.count_if("is_late").alias("late_rows"))
        state.write(summary, batch_id)
        flagged.unpersist()
        batch.unpersist()

    drain_with_batches(stream, apply, ws.sub("checkpoint"))
    return kept, state


def dropped_rows(state: VersionedTable) -> DataFrame:
    """Total rows dropped as late over all batches (one row)."""
    return state.history().agg(F.coalesce(F.sum("late_rows"), F.lit(0)).cast("bigint").alias("late_rows"))


# ---------------------------------------------------------------------------
# Running counts as a changelog of retractions and additions
# ---------------------------------------------------------------------------

CHANGE_SCHEMA = T.StructType([T.StructField("browser", T.StringType()), T.StructField("visit_count", T.LongType()),
                              T.StructField("is_add", T.BooleanType())])
COUNT_STATE_SCHEMA = T.StructType([T.StructField("bucket", T.StringType()), T.StructField("browser", T.StringType()),
                                   T.StructField("n", T.LongType())])


def retract_changes(batch_counts: DataFrame, state: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Changes emitted when each browser's count grows from ``n`` by ``m`` rows, and the new state.

    Each row raising the count to k emits (false, k-1) then (true, k); the
    first row of a browser emits only (true, 1).  Only per-browser counts are
    needed, so no browser's rows are ever gathered.
    """
    joined = batch_counts.join(state, batch_counts.browser.eqNullSafe(state.browser), "left").select(
        batch_counts.browser, "m", F.coalesce(state.n, F.lit(0)).alias("n"))
    adds = joined.select("browser", F.explode(F.sequence(F.col("n") + 1, F.col("n") + F.col("m"))).alias("visit_count"),
                         F.lit(True).alias("is_add"))
    retracts = joined.where(F.col("n") + F.col("m") > 1).select(
        "browser", F.explode(F.sequence(F.greatest(F.col("n"), F.lit(1)), F.col("n") + F.col("m") - 1)).alias(
            "visit_count"), F.lit(False).alias("is_add"))
    untouched = state.join(batch_counts, state.browser.eqNullSafe(batch_counts.browser), "left_anti")
    new_state = untouched.select("browser", "n").unionByName(
        joined.select("browser", (F.col("n") + F.col("m")).alias("n")))
    return adds.unionByName(retracts), new_state.withColumn("bucket", key_bucket("browser"))


def run_retract_counts(spark: SparkSession, visits_stream: DataFrame, ws: Workspace) -> BatchLog:
    """Changelog of running counts; the counts are bucketed by browser, and a batch rewrites only its buckets."""
    changes = BatchLog(spark, ws.sub("changes"), CHANGE_SCHEMA)
    state = PartitionedVersionedTable(spark, ws.sub("counts"), COUNT_STATE_SCHEMA, "bucket")

    def apply(batch: DataFrame, batch_id: int) -> None:
        counts = (batch.groupBy("browser").agg(F.count(F.lit(1)).alias("m"))
                       .withColumn("bucket", key_bucket("browser")).persist())
        prev = state.read(before=batch_id, parts=touched_parts(counts, "bucket"))
        emitted, new_state = retract_changes(counts.drop("bucket"), prev.drop("bucket"))
        changes.write(emitted, batch_id)
        state.write(new_state, batch_id)
        counts.unpersist()

    drain_with_batches(visits_stream, apply, ws.sub("checkpoint"))
    return changes


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------

def _visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_stream(spark, data_dir, "web_visits")


def stream_browser_hop_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace(spark, "stream_browser_hop_counts")
    return run_hop_view_counts(spark, _visits(spark, data_dir), "open_time", ws)


def stream_browser_hop_proctime_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace(spark, "stream_browser_hop_proctime")
    return run_hop_view_counts(spark, _visits(spark, data_dir), "received_at", ws)


def stream_late_visits_job(spark: SparkSession, data_dir: str, delay_seconds: int = 2,
                           window_seconds: int = 10) -> DataFrame:
    """Per-browser visits in tumbling event-time windows, rows behind the watermark dropped.

    The number of dropped rows is saved under the workspace's ``dropped_late`` folder.
    """
    use_utc(spark)
    ws = Workspace(spark, "stream_late_visits")
    w = F.window("open_time", f"{window_seconds} seconds")
    stream = _visits(spark, data_dir).select("browser", "open_time", "received_at",
                                             w.start.alias("window_start"), w.end.alias("window_end"))
    schema = T.StructType([T.StructField("browser", T.StringType()), T.StructField("window_start", T.TimestampType()),
                           T.StructField("window_end", T.TimestampType())])
    kept, state = run_late_filter(spark, stream, ws, F.col("received_at"), F.unix_micros("received_at"),
                                  "open_time", F.col("window_end"), delay_seconds, schema)
    dropped_rows(state).write.parquet(ws.sub("dropped_late"))
    return kept.read().groupBy("browser", "window_start", "window_end").agg(F.count(F.lit(1)).alias("visits"))


def stream_browser_retract_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace(spark, "stream_browser_retract_counts")
    return run_retract_counts(spark, _visits(spark, data_dir), ws).read()
