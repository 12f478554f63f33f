"""Streaming jobs over app-log JSON messages (``page_log_messages``) and their join with ad clicks.

A message is valid when its text parses as a JSON object.  Fields are read
from Spark's variant representation, so a JSON null, a missing field and a
non-string value can be told apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickloom.functions.parsing import INTEGER_TEXT
from clickloom.session import Workspace, use_utc
from clickloom.sources.tables import read_table_stream
from clickloom.streaming.ads import click_stream, run_updates
from clickloom.streaming.state import BatchLog, VersionedTable, drain_fresh, drain_with_batches, state_on_disk
from clickloom.streaming.visits import dropped_rows, run_late_filter

# The text fields of an app-log message, in document order.
LOG_FIELDS = ("ext", "os", "agent_id", "openid", "ctx", "ip", "network", "uid", "admin_id", "host", "referral_id",
              "theme", "tag", "page", "track", "channel_id", "map_json", "vt", "ua", "domain")


def _variant() -> Column:
    return F.expr("try_parse_json(value)")


def field_text(v: Column, name: str) -> Column:
    """A field as text: strings as they are, other JSON values as their JSON text, JSON null or missing as NULL."""
    return F.try_variant_get(v, f"$.{name}", "string")


def field_integer(v: Column, name: str) -> Column:
    """A field holding a JSON integer as bigint; any other JSON value, null or a missing field gives NULL."""
    inner = F.variant_get(v, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(inner) == F.lit("BIGINT"), F.try_variant_get(v, f"$.{name}", "bigint"))


def field_is_string(v: Column, name: str) -> Column:
    return F.coalesce(F.schema_of_variant(F.variant_get(v, f"$.{name}", "variant")) == F.lit("STRING"), F.lit(False))


def parse_page_log(messages: DataFrame) -> DataFrame:
    """Messages with ``is_valid`` (JSON object), the 20 text fields, ``reqtime`` and ``event_ts``."""
    with_v = messages.select("msg_offset", "published_at", "value", _variant().alias("_v"))
    v = F.col("_v")
    valid = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    reqtime = field_integer(v, "reqtime")
    return with_v.select(
        "msg_offset", "published_at", "value", valid.alias("is_valid"),
        *[field_text(v, f).alias(f) for f in LOG_FIELDS],
        reqtime.alias("reqtime"), F.timestamp_seconds(F.floor(reqtime / 1000)).alias("event_ts"),
        field_is_string(v, "uid").alias("uid_is_string"))


def page_log_stream(spark: SparkSession, data_dir: str, keep_invalid: bool = False) -> DataFrame:
    parsed = parse_page_log(read_table_stream(spark, data_dir, "page_log_messages"))
    if not keep_invalid:
        parsed = parsed.where("is_valid")
    return parsed


def without_copies(messages: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Each message of a stream in publish order once; copies share an offset and a publish time."""
    return messages.withWatermark("published_at", delay).dropDuplicates(["msg_offset", "published_at"])


TABLE_SCHEMA = T.StructType([T.StructField("msg_offset", T.LongType()), T.StructField("published_at", T.TimestampType()),
                             *[T.StructField(f, T.StringType()) for f in LOG_FIELDS],
                             T.StructField("reqtime", T.LongType()), T.StructField("event_ts", T.TimestampType())])
RAW_SCHEMA = T.StructType([T.StructField("msg_offset", T.LongType()), T.StructField("value", T.StringType())])


def run_page_log_table(spark: SparkSession, stream: DataFrame, ws: Workspace) -> tuple[BatchLog, BatchLog]:
    table = BatchLog(spark, ws.sub("page_log"), TABLE_SCHEMA)
    quarantine = BatchLog(spark, ws.sub("quarantine"), RAW_SCHEMA)

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.write(batch.where("is_valid"), batch_id)
        quarantine.write(batch.where(~F.col("is_valid")), batch_id)

    drain_fresh(stream, apply, ws)
    return table, quarantine


# ---------------------------------------------------------------------------
# Latest document per user, upserted by uid
# ---------------------------------------------------------------------------

DOC_SCHEMA = T.StructType([T.StructField("uid", T.StringType()), T.StructField("reqtime", T.LongType()),
                           T.StructField("msg_offset", T.LongType()), T.StructField("doc", T.StringType())])
_LOWEST = -(2 ** 63)


def latest_docs(rows: DataFrame) -> DataFrame:
    """Per uid, the row with the greatest (reqtime, msg_offset); a missing reqtime ranks lowest."""
    rank_key = F.struct(F.coalesce("reqtime", F.lit(_LOWEST)).alias("r"), F.col("msg_offset").alias("o"))
    best = rows.groupBy("uid").agg(F.max_by(F.struct("reqtime", "msg_offset", "doc"), rank_key).alias("b"))
    return best.select("uid", "b.reqtime", "b.msg_offset", "b.doc")


def run_latest_docs(spark: SparkSession, stream: DataFrame, ws: Workspace) -> DataFrame:
    """Keep the latest document per uid in the stream's own aggregation state and log each batch's changes.

    Each micro-batch emits only the uids whose document changed; the keyed
    store is the newest emitted row per uid, so a batch costs its own changes,
    not a rewrite of every document.
    """
    docs = stream.where(F.col("uid_is_string") & (F.col("uid") != F.lit(""))).select(
        "uid", "reqtime", "msg_offset", F.col("value").alias("doc"))
    return run_updates(spark, latest_docs(docs), ["uid"], ws, DOC_SCHEMA)


# ---------------------------------------------------------------------------
# Page views and unique visitors per window with a per-message watermark
# ---------------------------------------------------------------------------

def pv_uv(kept: DataFrame) -> DataFrame:
    """Per window: messages with a uid (pv) and distinct uid texts (uv), window start as yyyyMMddHHmm."""
    has_uid = F.col("uid").isNotNull()
    return kept.groupBy("window_start").agg(
        F.count_if(has_uid).alias("pv"), F.count_distinct(F.when(has_uid, F.col("uid"))).alias("uv")).select(
        F.date_format("window_start", "yyyyMMddHHmm").alias("ts"), F.lit("all").alias("channel_id"), "pv", "uv")


def run_pv_uv(spark: SparkSession, stream: DataFrame, ws: Workspace, window_minutes: int = 10,
              delay_seconds: int = 5) -> tuple[DataFrame, VersionedTable]:
    w = F.window("event_ts", f"{window_minutes} minutes")
    rows = stream.where(F.col("reqtime").isNotNull()).select(
        "msg_offset", "published_at", "event_ts", "uid", w.start.alias("window_start"), w.end.alias("window_end"))
    schema = T.StructType([T.StructField("uid", T.StringType()), T.StructField("window_start", T.TimestampType())])
    kept, state = run_late_filter(spark, rows, ws, F.struct("published_at", "msg_offset"),
                                 F.unix_micros("published_at"), "event_ts", F.col("window_end"), delay_seconds, schema)
    return pv_uv(kept.read()), state


# ---------------------------------------------------------------------------
# Clicks joined with app-log messages of the same user in the same 5 s window
# ---------------------------------------------------------------------------

PAIR_SCHEMA = T.StructType([T.StructField("window_start", T.TimestampType()), T.StructField("user_id", T.LongType()),
                            T.StructField("ad_id", T.LongType()), T.StructField("click_offset", T.LongType()),
                            T.StructField("log_offset", T.LongType())])


def window_rows(rows: DataFrame, time_ms: str, window_ms: int = 5000) -> DataFrame:
    """User, epoch-aligned event-time window, offset and ad of messages."""
    return rows.select("user_id", (F.floor(F.col(time_ms) / window_ms) * window_ms).alias("w_ms"), "msg_offset", "ad_id")


def user_logs(logs: DataFrame) -> DataFrame:
    """App-log messages with a time and an integer text as uid."""
    return logs.where(F.col("reqtime").isNotNull() & F.col("uid_is_string") & F.col("uid").rlike(INTEGER_TEXT)).select(
        "msg_offset", "reqtime", F.col("uid").try_cast("bigint").alias("user_id"),
        F.lit(None).cast("bigint").alias("ad_id")).where(F.col("user_id").isNotNull())


def run_click_view_join(spark: SparkSession, clicks: DataFrame, logs: DataFrame, ws: Workspace) -> BatchLog:
    """Pairs of clicks and app-log messages of one user in one 5-second window, however far apart they arrive.

    Each micro-batch joins its new clicks with all messages so far and its new messages with all clicks so far, and
    logs the new pairs.  Both sides stay in the state store, by user and window, as any of them may still meet a delayed
    partner.  A message that is delivered again makes no new pairs.
    """
    clicks = window_rows(clicks.dropDuplicates(["msg_offset"]), "event_ms").withColumnRenamed(
        "msg_offset", "click_offset")
    views = window_rows(user_logs(logs.dropDuplicates(["msg_offset"])), "reqtime").select(
        "user_id", "w_ms", F.col("msg_offset").alias("log_offset"))
    pairs = clicks.join(views, ["user_id", "w_ms"]).withColumn("window_start", F.timestamp_millis("w_ms"))
    log = BatchLog(spark, ws.sub("pairs"), PAIR_SCHEMA)
    with state_on_disk(spark):
        drain_with_batches(pairs, log.write, ws.sub("checkpoint"))
    return log


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------

def stream_page_log_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    ws = Workspace(spark, "stream_page_log_table")
    table, _ = run_page_log_table(spark, page_log_stream(spark, data_dir, keep_invalid=True), ws)
    return table.read()


def stream_latest_user_doc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace(spark, "stream_latest_user_doc")
    return run_latest_docs(spark, page_log_stream(spark, data_dir), ws)


def stream_pv_uv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and unique visitors per 10-minute window; the late-message count is saved beside it."""
    use_utc(spark)
    ws = Workspace(spark, "stream_pv_uv")
    result, state = run_pv_uv(spark, without_copies(page_log_stream(spark, data_dir)), ws)
    dropped_rows(state).write.parquet(ws.sub("dropped_late"))
    return result


def stream_click_view_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    ws = Workspace(spark, "stream_click_view_join")
    return run_click_view_join(spark, click_stream(spark, data_dir), page_log_stream(spark, data_dir), ws).read()
