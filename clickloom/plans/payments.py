"""How long customers take to pay, from one quantile sketch for each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.parsing import parse_action_time
from clickloom.session import Workspace, use_utc
from clickloom.sources.tables import read_table

PERCENTILES = (50, 90, 99)
#: Size of a sketch; the rank of an estimate is off by about 0.3% of the delays.
SKETCH_SIZE = 1000


def payment_delays(cart: DataFrame, payments: DataFrame) -> DataFrame:
    """Day of each order and the seconds between its first cart line and its first payment."""
    def first(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("orderid").agg(F.min(parse_action_time("createtime")).alias(name)).where(f"{name} is not null")

    both = first(cart, "begun").join(first(payments, "paid"), "orderid")
    return both.select(F.to_date("begun").alias("day"),
                       (F.unix_seconds("paid") - F.unix_seconds("begun")).alias("delay"))


def daily_summaries(delays: DataFrame) -> DataFrame:
    """Number of orders and a sketch of their delays for each day."""
    return delays.groupBy("day").agg(F.count(F.lit(1)).alias("orders"),
                                     F.kll_sketch_agg_bigint("delay", SKETCH_SIZE).alias("sketch"))


def merged_summary(summaries: DataFrame) -> DataFrame:
    """The summary of a whole period from those of its days, under a NULL day; no row without days."""
    return summaries.groupBy(F.lit(None).cast("date").alias("day")).agg(
        F.sum("orders").alias("orders"), F.kll_merge_agg_bigint("sketch").alias("sketch"))


def delay_percentiles(summaries: DataFrame) -> DataFrame:
    """One row for each summary and percentile."""
    values = F.array(*[F.struct(F.lit(p).alias("percentile"), F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit(p / 100)).alias("delay_seconds")) for p in PERCENTILES])
    return summaries.select("day", "orders", F.inline(values)).select("day", "percentile", "orders", "delay_seconds")


def payment_delay_percentiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the daily summaries, and report each day and all days from what was saved."""
    use_utc(spark)
    path = Workspace(spark, "payment_delays").sub("daily")
    delays = payment_delays(read_table(spark, data_dir, "cart_lines"), read_table(spark, data_dir, "course_payments"))
    daily_summaries(delays).write.parquet(path)
    daily = spark.read.parquet(path)
    return delay_percentiles(daily.unionByName(merged_summary(daily)))
