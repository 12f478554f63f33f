"""User-profile jobs over ``site_users`` and typed functions over ``account_txns``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickloom.functions.text import prefixed, scaled_hash
from clickloom.session import Workspace, use_utc
from clickloom.sources.files import read_json_lines, write_json_lines
from clickloom.sources.tables import read_table


def integer_average(df: DataFrame, col: str, out_col: str = "avg") -> DataFrame:
    """Truncated mean of the non-NULL values of ``col``; NULL when there are none."""
    return df.agg(F.expr(f"sum(`{col}`) div nullif(count(`{col}`), 0)").cast("bigint").alias(out_col))


def weighted_average(df: DataFrame, group_cols: list[str], value: str, weight: str, sign: str | None = None,
                     out_col: str = "avg") -> DataFrame:
    """Truncated ``sum(v * w) / sum(w)`` per group, NULL when the weights sum to 0.

    With ``sign`` (+1 adds a row, -1 retracts it) the same expression folds a
    changelog of additions and retractions.
    """
    s = F.col(sign) if sign else F.lit(1)
    sums = df.groupBy(*group_cols).agg(F.sum(s * F.col(value) * F.col(weight)).alias("_vw"),
                                       F.sum(s * F.col(weight)).alias("_w"))
    return sums.select(*group_cols, F.expr("_vw div nullif(_w, 0)").cast("bigint").alias(out_col))


def typed_overload(df: DataFrame, *cols: str) -> Column:
    """A function whose result type follows its argument types in ``df``'s schema.

    Two longs give their sum; two doubles give their sum as DECIMAL(12,3); one
    int gives (its text, that many seconds after the epoch).
    """
    types = [type(df.schema[c].dataType) for c in cols]
    if types == [T.LongType, T.LongType]:
        return F.col(cols[0]) + F.col(cols[1])
    if types == [T.DoubleType, T.DoubleType]:
        return (F.col(cols[0]) + F.col(cols[1])).cast(T.DecimalType(12, 3))
    if types == [T.IntegerType]:
        return F.struct(F.col(cols[0]).cast("string").alias("text"),
                        F.timestamp_seconds(F.col(cols[0])).alias("time"))
    raise TypeError(f"no overload for {[t.__name__ for t in types]}")


def typed_overloads(txns: DataFrame) -> DataFrame:
    """Apply each overload to a transaction: (long, long), (double, double) and (int)."""
    base = txns.select("txn_id", "account_id", "amount",
                       F.pmod(F.col("txn_id"), F.lit(2 ** 31)).cast("int").alias("x"))
    return base.select("txn_id", typed_overload(base, "txn_id", "account_id").alias("long_sum"),
                       typed_overload(base, "amount", "amount").alias("dec_sum"),
                       typed_overload(base, "x").alias("o")).select(
        "txn_id", "long_sum", "dec_sum", F.col("o.text").alias("id_text"), F.col("o.time").alias("id_time"))


USER_JSON_SCHEMA = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("username", T.StringType()),
                                 T.StructField("age", T.LongType())])


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append rows to a database table (created on first write)."""
    df.write.jdbc(url, table, mode="append", properties=properties or {})


def jdbc_read_ranges(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
                     partitions: int, properties: dict | None = None) -> DataFrame:
    """Read a database table in ``partitions`` parallel ranges of a numeric column."""
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------

def integer_average_age_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return integer_average(read_table(spark, data_dir, "site_users"), "age", "avg_age")


def prefix_user_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    users = read_table(spark, data_dir, "site_users")
    return users.select("user_id", prefixed("username").alias("greeting"))


def username_hash_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    users = read_table(spark, data_dir, "site_users")
    return users.select("user_id", "username", scaled_hash("username", 12).alias("name_key"))


def typed_overloads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return typed_overloads(read_table(spark, data_dir, "account_txns"))


def users_json_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the profiles as JSON lines (NULL fields left out) and read them back with inference."""
    ws = Workspace(spark, "users_json_roundtrip")
    write_json_lines(read_table(spark, data_dir, "site_users"), ws.sub("users_json"))
    back = read_json_lines(spark, ws.sub("users_json"))
    cols = [F.col(c).cast(USER_JSON_SCHEMA[c].dataType).alias(c) if c in back.columns
            else F.lit(None).cast(USER_JSON_SCHEMA[c].dataType).alias(c) for c in USER_JSON_SCHEMA.fieldNames()]
    return back.select(*cols)
