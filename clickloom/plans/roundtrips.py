"""Storage round trips: delimited text, typed Parquet, key-value files and delimited catalog tables.

Each job writes through one storage path and reads the data back, returning
what was read, so a difference from the input shows up in the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickloom.plans.clickstream import TYPED_ACTIONS_SCHEMA, typed_actions
from clickloom.session import Workspace, use_utc
from clickloom.sources.files import read_delimited, read_key_value_file, write_delimited, write_key_value_file
from clickloom.sources.tables import SCHEMAS, read_table

ACTION_TEXT_COLUMNS = ("action_date", "session_id", "action_time", "search_keyword", "order_category_ids",
                       "order_product_ids", "pay_category_ids", "pay_product_ids")
ACTION_ID_COLUMNS = ("user_id", "page_id", "click_category_id", "click_product_id", "city_id")


def _clean_text(cols, forbidden: str) -> F.Column:
    ok = F.lit(True)
    for c in cols:
        ok = ok & ~F.coalesce(F.col(c).rlike(forbidden), F.lit(False))
    return ok


def actions_as_lines(actions: DataFrame, sep: str = "_") -> tuple[DataFrame, DataFrame]:
    """Split actions into rows that can be written as ``sep``-joined lines and rows that cannot.

    Writable rows have no separator or line break in their text fields; NULL
    keywords are written as ``null`` and NULL ids as -1.
    """
    import re
    ok = _clean_text(ACTION_TEXT_COLUMNS, f"[{re.escape(sep)}\r\n]")
    filled = actions.select(*[
        F.coalesce(F.col(c), F.lit(-1).cast("bigint")).alias(c) if c in ACTION_ID_COLUMNS
        else F.coalesce(F.col(c), F.lit("null")).alias(c) if c == "search_keyword" else F.col(c)
        for c in actions.columns])
    return filled.where(ok), actions.where(~ok)


def actions_text_roundtrip(spark: SparkSession, actions: DataFrame, folder: str, reject_folder: str,
                           sep: str = "_") -> DataFrame:
    """Write actions as delimited lines (one file per partition), list rejects, and parse the lines back."""
    writable, rejects = actions_as_lines(actions, sep)
    write_delimited(writable, folder, sep)
    rejects.write.parquet(reject_folder)
    return read_delimited(spark, folder, sep, SCHEMAS["user_actions"])


def typed_record_roundtrip(spark: SparkSession, actions: DataFrame, folder: str) -> DataFrame:
    """Save typed actions (arrays, dates, timestamps) and reload them with the declared schema."""
    typed_actions(actions).write.parquet(folder)
    return spark.read.schema(TYPED_ACTIONS_SCHEMA).parquet(folder)


def cities_key_value_roundtrip(spark: SparkSession, cities: DataFrame, folder: str) -> DataFrame:
    """Save cities as (city_id, 'name<TAB>area') in a SequenceFile and split them again on load."""
    pairs = cities.select("city_id", F.concat_ws("\t", "city_name", "area").alias("v"))
    write_key_value_file(pairs, "city_id", "v", folder)
    back = read_key_value_file(spark, folder, "city_id", "v")
    parts = F.split("v", "\t", 2)
    return back.select("city_id", F.get(parts, 0).alias("city_name"), F.get(parts, 1).alias("area"))


def load_delimited_tables(spark: SparkSession, ws: Workspace, inputs: dict[str, DataFrame]) -> DataFrame:
    """Write each input as tab-delimited text, declare a catalog table over it, and count its rows.

    Rows whose text fields hold a tab or line break are skipped, since they
    cannot be stored in this format.  NULL is written as an empty field.
    """
    counts = []
    for name, df in inputs.items():
        text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        folder = ws.sub(f"text/{name}")
        write_delimited(df.where(_clean_text(text_cols, "[\t\r\n]")), folder, "\t")
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        table = ws.table(name)
        spark.sql(f"CREATE TABLE {table} ({ddl}) USING csv "
                  f"OPTIONS (path '{folder}', sep '\t', quote '\u0000', escape '\u0000', header 'false')")
        counts.append(spark.table(table).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------

def actions_text_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace(spark, "actions_text_roundtrip")
    return actions_text_roundtrip(spark, read_table(spark, data_dir, "user_actions"), ws.sub("lines"),
                                  ws.sub("rejects"))


def typed_record_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    ws = Workspace(spark, "typed_record_roundtrip")
    return typed_record_roundtrip(spark, read_table(spark, data_dir, "user_actions"), ws.sub("typed"))


def sequence_file_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace(spark, "sequence_file_roundtrip")
    return cities_key_value_roundtrip(spark, read_table(spark, data_dir, "cities"), ws.sub("cities_seq"))


def load_visit_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace(spark, "load_visit_tables")
    inputs = {"user_visit_action": read_table(spark, data_dir, "user_actions"),
              "product_info": read_table(spark, data_dir, "products"),
              "city_info": read_table(spark, data_dir, "cities")}
    return load_delimited_tables(spark, ws, inputs)
