"""Which join keys of the shop and sales tables are so frequent that joins must spread them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.operators.frequent import frequent_values
from clickloom.session import Workspace
from clickloom.sources.tables import read_table

JOIN_KEYS = {"user_actions": ["user_id", "session_id", "click_product_id", "city_id"],
             "cart_lines": ["courseid", "orderid"], "course_payments": ["orderid"]}


def join_key_skew(tables: dict[str, DataFrame], share: float = 0.01) -> DataFrame:
    """Frequent values of the join keys of several tables, with their estimated numbers of rows."""
    found = [frequent_values(table, JOIN_KEYS[name], share).select(F.lit(name).alias("table_name"), "*")
             for name, table in tables.items()]
    return reduce(DataFrame.unionByName, found)


def join_key_skew_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the list as a table, from which joins take the keys to spread, and return it."""
    table = Workspace(spark, "join_key_skew").table("frequent_keys")
    join_key_skew({name: read_table(spark, data_dir, name) for name in JOIN_KEYS}).write.saveAsTable(table)
    return spark.table(table)
