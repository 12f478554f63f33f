"""Shop payments credited to the ads that were clicked last before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.parsing import ad_message, is_null_sentinel, parse_action_time
from clickloom.operators.sequences import last_known
from clickloom.session import use_utc
from clickloom.sources.tables import read_table

DAY_MS = 86_400_000


def ad_payment_attribution(messages: DataFrame, actions: DataFrame) -> DataFrame:
    """Clicks of each ad and payments credited to it; payments without an earlier click are credited to a NULL ad.

    Clicks and payments of a user are merged in time order, and the last ad is carried forward to each payment, day by
    day.  Payments of one user and second travel as one row.
    """
    clicks = messages.dropDuplicates(["msg_offset"]).select("msg_offset", ad_message("value").alias("m")) \
        .where("m.is_valid").select("msg_offset", "m.event_ms", "m.user_id", "m.ad_id")
    paid = actions.where(~is_null_sentinel("pay_category_ids")).select(
        "user_id", F.unix_millis(parse_action_time("action_time")).alias("event_ms")) \
        .where("event_ms is not null").groupBy("user_id", "event_ms").agg(F.count(F.lit(1)).alias("paid"))
    # A click in the millisecond of a payment comes before it.
    events = clicks.withColumn("paid", F.lit(0).cast("bigint")).unionByName(paid, allowMissingColumns=True)
    order = [F.col("event_ms"), F.col("paid") > 0, F.col("msg_offset")]
    credited = last_known(events, "user_id", [x.alias(f"o{i}") for i, x in enumerate(order)], "ad_id",
                          F.floor(F.col("event_ms") / DAY_MS), "credited_ad")
    return credited.groupBy(F.col("credited_ad").alias("ad_id")).agg(
        F.count_if(F.col("paid") == 0).alias("clicks"), F.sum("paid").alias("payments"))


def ad_payment_attribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return ad_payment_attribution(read_table(spark, data_dir, "ad_click_messages"),
                                  read_table(spark, data_dir, "user_actions"))
