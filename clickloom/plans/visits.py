"""Web-visit reports over ``web_visits`` (batch side; the streaming jobs are in ``clickloom.streaming``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickloom.session import use_utc
from clickloom.sources.tables import read_table


def approx_daily_visitors(visits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact visits and a HyperLogLog++ estimate of distinct cookies.

    The estimate keeps a fixed-size sketch per day and task, so the shuffle
    carries sketches, not cookie ids.
    """
    return visits.groupBy(F.to_date("open_time").alias("visit_date")).agg(
        F.count(F.lit(1)).alias("visits"), F.approx_count_distinct("cookie_id", rsd).alias("approx_cookies"))


def visit_sessions(visits: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each cookie: a new one begins after more than ``gap_minutes`` without a page.

    Returns start, end, views, distinct pages and the first page of each session; exact copies of a row count once.
    Visits within one slot of ``gap_minutes`` always belong together, so sessions are found on one row for each cookie
    and slot.  The work in one task thus grows with the time a cookie is active, not with its visits.
    """
    width = F.expr(f"INTERVAL {gap_minutes} MINUTES")
    slot = F.floor(F.unix_micros("open_time") / F.lit(gap_minutes * 60_000_000))
    pages = visits.distinct().groupBy("cookie_id", slot.alias("slot"), "page_url").agg(
        F.count(F.lit(1)).alias("views"), F.min("open_time").alias("first"), F.max("open_time").alias("last"))
    cookie = Window.partitionBy("cookie_id").orderBy("slot")
    slots = pages.groupBy("cookie_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    begins = F.coalesce(F.col("first") > F.lag("last").over(cookie) + width, F.lit(True))
    started = slots.withColumn("begins", F.when(begins, F.col("first"))).select(
        "cookie_id", "slot", F.last("begins", ignorenulls=True).over(cookie).alias("session_start"))
    entry = F.min(F.when(F.col("page_url").isNotNull(), F.struct("first", "page_url")))
    return pages.join(started, ["cookie_id", "slot"]).groupBy("cookie_id", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("views").alias("views"), F.count_distinct("page_url").alias("pages"),
        entry["page_url"].alias("entry_page"))


def visit_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return visit_sessions(read_table(spark, data_dir, "web_visits"))


def approx_daily_visitors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return approx_daily_visitors(read_table(spark, data_dir, "web_visits"))
