"""Scores of paying shop users by how recently, how often and how much they bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.parsing import id_list, parse_action_time
from clickloom.operators.distribution import checkpointed
from clickloom.operators.ranking import equal_parts_score
from clickloom.session import use_utc
from clickloom.sources.tables import read_table


def customer_values(actions: DataFrame) -> DataFrame:
    """Per user with a payment: time of the last one, number of payments and of products paid."""
    paid = actions.select("user_id", parse_action_time("action_time").alias("at"),
                          F.size(F.coalesce(id_list("pay_product_ids"), F.array().cast("array<bigint>"))).alias("n"))
    return paid.where("at is not null and n > 0").groupBy("user_id").agg(
        F.max("at").alias("last_paid"), F.count(F.lit(1)).alias("payments"), F.sum("n").alias("products"))


def customer_value_scores(actions: DataFrame) -> DataFrame:
    """Customers with a score from 1 to 5 for each value, by how many of them have a smaller one."""
    users = checkpointed(customer_values(actions))
    scores = {"recency_score": "last_paid", "frequency_score": "payments", "volume_score": "products"}
    return users.select("*", *[equal_parts_score(users, value).alias(score) for score, value in scores.items()])


def customer_value_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return customer_value_scores(read_table(spark, data_dir, "user_actions"))
