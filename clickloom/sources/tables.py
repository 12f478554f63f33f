"""Declared schemas of the input tables and readers for batch and streaming use.

Each table is stored as Parquet under ``<data_dir>/<name>.parquet`` (one file,
or a folder of part files).  Readers declare the schema instead of inferring
it, so a streaming read and a batch read of the same table agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _S, _I, _D, _TS = T.LongType(), T.StringType(), T.IntegerType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "user_actions": _schema(
        ("action_date", _S), ("user_id", _L), ("session_id", _S), ("page_id", _L), ("action_time", _S),
        ("search_keyword", _S), ("click_category_id", _L), ("click_product_id", _L),
        ("order_category_ids", _S), ("order_product_ids", _S), ("pay_category_ids", _S),
        ("pay_product_ids", _S), ("city_id", _L)),
    "products": _schema(("product_id", _L), ("product_name", _S), ("extend_info", _S)),
    "cities": _schema(("city_id", _L), ("city_name", _S), ("area", _S)),
    "ad_click_messages": _schema(
        ("msg_offset", _L), ("topic", _S), ("kafka_partition", _I), ("published_at", _TS), ("value", _S)),
    "web_visits": _schema(
        ("browser", _S), ("cookie_id", _S), ("open_time", _TS), ("page_url", _S), ("ip", _S),
        ("open_timestamp", _L), ("received_at", _TS)),
    "page_log_messages": _schema(
        ("msg_offset", _L), ("kafka_partition", _I), ("published_at", _TS), ("value", _S)),
    "course_catalog": _schema(
        ("courseid", _L), ("coursename", _S), ("status", _S), ("pointlistid", _L), ("majorid", _L),
        ("chapterid", _L), ("chaptername", _S), ("edusubjectid", _L), ("edusubjectname", _S),
        ("teacherid", _L), ("teachername", _S), ("coursemanager", _S), ("money", _S), ("dt", _S), ("dn", _S)),
    "cart_lines": _schema(
        ("courseid", _L), ("orderid", _S), ("coursename", _S), ("discount", _S), ("sellmoney", _S),
        ("createtime", _S), ("dt", _S), ("dn", _S)),
    "course_payments": _schema(
        ("orderid", _S), ("discount", _S), ("paymoney", _S), ("createtime", _S), ("dt", _S), ("dn", _S)),
    "access_log_lines": _schema(("log_file", _S), ("line", _S)),
    "account_txns": _schema(("txn_id", _L), ("account_id", _L), ("txn_ts", _TS), ("amount", _D)),
    "site_users": _schema(("user_id", _L), ("username", _S), ("age", _L)),
    "documents": _schema(("doc_id", _L), ("text", _S), ("lang", _S), ("source", _S), ("n_chars", _L)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one input table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_table_stream(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one input table: every file already there, then every new one.

    A table stored as a folder of part files is watched as that folder; a table
    stored as a single file is watched through its parent folder, filtered to
    the file name.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))


def read_stream_folder(spark: SparkSession, folder: str, schema: T.StructType,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a folder of Parquet files that arrive over time."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_text_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files arriving in ``folder`` as a stream (``value`` column)."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder)


def read_kafka_values(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """Subscribe to a topic and take each message value as text, with its offset and publish time.

    Needs the Kafka connector on the cluster's classpath.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic).load())
    from pyspark.sql import functions as F
    return raw.select(F.col("offset").alias("msg_offset"), "topic", F.col("partition").alias("kafka_partition"),
                      F.col("timestamp").alias("published_at"), F.col("value").cast("string").alias("value"))
