"""Course orders as documents for a store outside Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.parsing import money
from clickloom.session import Workspace
from clickloom.sources.document_store import deliver, delivered
from clickloom.sources.tables import read_table

LINE = ("createtime", "courseid", "coursename", "discount", "sellmoney", "dt", "dn")
PAYMENT = ("createtime", "discount", "paymoney", "dt", "dn")


def order_documents(cart: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per order with its distinct cart lines and payments, sorted; both tables share one shuffle."""
    rows = cart.select("orderid", F.struct(*LINE).alias("line")).unionByName(
        payments.select("orderid", F.struct(*PAYMENT).alias("payment")), allowMissingColumns=True)
    return rows.groupBy("orderid").agg(F.sort_array(F.collect_set("line")).alias("lines"),
                                       F.sort_array(F.collect_set("payment")).alias("payments"))


def order_reconciliation(cart: DataFrame, payments: DataFrame) -> DataFrame:
    """One row for each order of either table: its distinct lines and payments, their totals, and what is amiss.

    ``status`` is ``no_cart``, ``unpaid``, ``paid_again`` (more than one payment) or ``paid``.  Both tables go through one
    aggregation in place of a full join.
    """
    rows = cart.distinct().select("orderid", F.lit(1).alias("line"), money("sellmoney").alias("sold")).unionByName(
        payments.distinct().select("orderid", F.lit(1).alias("payment"), money("paymoney").alias("paid")),
        allowMissingColumns=True)
    status = F.when(F.col("lines") == 0, "no_cart").when(F.col("payments") == 0, "unpaid") \
        .when(F.col("payments") > 1, "paid_again").otherwise("paid")
    return rows.groupBy("orderid").agg(
        F.count("line").alias("lines"), F.count("payment").alias("payments"),
        F.sum("sold").cast("decimal(20,2)").alias("cart_total"),
        F.sum("paid").cast("decimal(20,2)").alias("pay_total")).withColumn("status", status)


def order_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_reconciliation(read_table(spark, data_dir, "cart_lines"), read_table(spark, data_dir, "course_payments"))


def order_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver every order as one JSON text and return what the store has then."""
    store = Workspace(spark, "order_documents").sub("store")
    orders = order_documents(read_table(spark, data_dir, "cart_lines"), read_table(spark, data_dir, "course_payments"))
    deliver(orders.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"})), store)
    order = F.from_json("document", orders.schema)
    return delivered(spark, store).select(order.alias("order")).select("order.*")
