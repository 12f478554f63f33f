"""Online-course sales: catalog, cart lines and payments.

``course_catalog`` is a dimension (one row per course, day ``dt`` and site
``dn``), ``cart_lines`` and ``course_payments`` grow with the business.  Money
arrives as text and is read as a decimal; text that is not a number is
skipped.  The jobs cover the wide sales table in its variants, skew remedies
for the hot courses, table layouts (partitioned, bucketed, compacted) and
summary reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickloom.functions.parsing import money
from clickloom.operators.aggregates import row_salt, salted_sum
from clickloom.operators.joins import bounded_broadcast, salted_join, small_preserving_left_join
from clickloom.operators.profile import profile_columns
from clickloom.operators.ranking import top_k, top_n_per_group
from clickloom.operators.sampling import sampled_hot_keys
from clickloom.session import Workspace
from clickloom.sources.tables import SCHEMAS, read_table

# About 200 bytes per catalog row: at most ~100 MB is ever broadcast; larger catalogs are shuffle-joined.
CATALOG_ROWS = 500_000
HOT_COURSES = (101, 103)

CATALOG_COLUMNS = ("courseid", "coursename", "status", "pointlistid", "majorid", "chapterid", "chaptername",
                   "edusubjectid", "edusubjectname", "teacherid", "teachername", "coursemanager", "money")
DETAIL_COLUMNS = (*CATALOG_COLUMNS, "orderid", "cart_discount", "sellmoney", "cart_createtime",
                  "pay_discount", "paymoney", "pay_createtime", "dt", "dn")


def _cart(cart: DataFrame) -> DataFrame:
    return cart.select("courseid", "orderid", F.col("discount").alias("cart_discount"), "sellmoney",
                       F.col("createtime").alias("cart_createtime"), "dt", "dn")


def _pay(pay: DataFrame) -> DataFrame:
    return pay.select("orderid", F.col("discount").alias("pay_discount"), "paymoney",
                      F.col("createtime").alias("pay_createtime"), "dt", "dn")


def _catalog(catalog: DataFrame) -> DataFrame:
    return catalog.select(*CATALOG_COLUMNS, "dt", "dn")


def sales_detail(cart: DataFrame, catalog: DataFrame, pay: DataFrame) -> DataFrame:
    """Every cart line with its course on (courseid, dt, dn) and its payment on (orderid, dt, dn).

    The catalog is a dimension: broadcast after a row-count check, so cart
    lines are never shuffled for it.  Payments join by sort-merge on the
    order key, which spreads even the busiest day and site.
    """
    with_course = _cart(cart).join(bounded_broadcast(_catalog(catalog), CATALOG_ROWS),
                                   ["courseid", "dt", "dn"], "left")
    return with_course.join(_pay(pay), ["orderid", "dt", "dn"], "left").select(*DETAIL_COLUMNS)


def salted_sales_detail(cart: DataFrame, catalog: DataFrame, pay: DataFrame,
                        hot_courses: Sequence[int] = HOT_COURSES, fanout: int = 36) -> DataFrame:
    """``sales_detail`` with the course join shuffled and the hot courses spread ``fanout`` ways.

    For when the catalog is too large to broadcast: cart lines of a hot course
    get a content-derived salt, the course's catalog rows are copied once per
    salt, and the join includes the salt.  The result equals ``sales_detail``.
    """
    with_course = salted_join(_cart(cart), _catalog(catalog), ["courseid", "dt", "dn"], hot_courses, fanout, "left")
    return with_course.join(_pay(pay), ["orderid", "dt", "dn"], "left").select(*DETAIL_COLUMNS)


def sales_detail_by_course(catalog: DataFrame, cart: DataFrame, pay: DataFrame) -> DataFrame:
    """Every catalog row with its cart lines on courseid only, then payments on orderid only.

    Cart lines meet their payments first, while each line is a single narrow
    row: a course has a catalog row per day and site, so every line is repeated
    once it has its course.  The join from the catalog preserves the small
    side, so it runs as matches against the broadcast catalog plus catalog rows
    without cart lines; cart lines are never shuffled by their (skewed) course.
    """
    paid_lines = _cart(cart).drop("dt", "dn").join(_pay(pay).drop("dt", "dn"), "orderid", "left")
    return small_preserving_left_join(_catalog(catalog), paid_lines, ["courseid"],
                                      max_rows=CATALOG_ROWS).select(*DETAIL_COLUMNS)


def bucketed_sales_detail(cart_bucketed: DataFrame, pay_bucketed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Cart lines with payments on orderid only (bucket-aligned, no exchange), then courses on id only.

    Both inputs must be tables bucketed alike on ``orderid``; ``dt`` and ``dn``
    come from the catalog (NULL when no course matches).
    """
    lines = _cart(cart_bucketed).drop("dt", "dn")
    paid = lines.join(_pay(pay_bucketed).drop("dt", "dn"), "orderid", "left")
    return paid.join(bounded_broadcast(_catalog(catalog), CATALOG_ROWS), "courseid", "left").select(*DETAIL_COLUMNS)


def course_revenue(cart: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sum of line money per course over cart lines matching a catalog row on (courseid, dt, dn)."""
    cat = bounded_broadcast(catalog.select("courseid", "coursename", "dt", "dn"), CATALOG_ROWS)
    joined = cart.select("courseid", "sellmoney", "dt", "dn").join(cat, ["courseid", "dt", "dn"])
    return joined.groupBy("courseid", "coursename").agg(
        F.sum(money("sellmoney")).cast(T.DecimalType(20, 2)).alias("totalsell"))


def order_course_payments(cart: DataFrame, pay: DataFrame, orderid: str = "odid-1000000") -> DataFrame:
    """Payment money per course for one order; a payment counts once per cart line of the course."""
    lines = cart.where(F.col("orderid") == orderid).select("courseid", "orderid")
    pays = pay.where(F.col("orderid") == orderid).select("orderid", "paymoney")
    return lines.join(pays, "orderid").groupBy("courseid").agg(
        F.sum(money("paymoney")).cast(T.DecimalType(20, 2)).alias("coursepay"))


def salted_course_sum(cart: DataFrame, salts: int = 6) -> DataFrame:
    """Sales money per course, summed first per (course, salt) and then per course."""
    valued = cart.select("courseid", money("sellmoney").alias("amount"), "orderid", "createtime")
    return salted_sum(valued, "courseid", F.col("amount"), salts, "totalsell").select(
        "courseid", F.col("totalsell").cast(T.DecimalType(20, 2)))


def salt_unsalt(cart: DataFrame, n: int = 6) -> DataFrame:
    """Prefix each course id with ``<salt>_`` and strip it again; the round trip returns the id."""
    salted = cart.select("courseid", row_salt(cart, n).alias("salt"))
    text = F.concat_ws("_", F.col("salt").cast("string"), F.col("courseid").cast("string"))
    return salted.select("courseid", "salt", text.alias("salted"),
                         F.get(F.split(text, "_", 2), 1).cast("bigint").alias("unsalted"))


def unpaid_cart_lines(cart: DataFrame, pay: DataFrame) -> DataFrame:
    """Cart lines (repeats kept) whose order has no payment on any day or site."""
    return cart.join(pay.select("orderid").distinct(), "orderid", "left_anti").select(*cart.columns)


def order_range_payment_join(pay: DataFrame, cart: DataFrame, low: str = "odid-9999000",
                             high: str = "odid-9999999") -> DataFrame:
    """Payments of an order-id range (text order) right-joined to every cart line on orderid.

    The range is broadcast if it is small, so the cart is not shuffled for it.
    """
    p = pay.where(F.col("orderid").between(low, high)).select(
        "orderid", "paymoney", F.col("createtime").alias("pay_createtime"), F.col("dt").alias("pay_dt"),
        F.col("dn").alias("pay_dn"))
    c = cart.select("orderid", "courseid", "sellmoney", F.col("dt").alias("cart_dt"), F.col("dn").alias("cart_dn"))
    return bounded_broadcast(p).join(c, "orderid", "right").select("orderid", "courseid", "sellmoney", "cart_dt", "cart_dn",
                                                "paymoney", "pay_createtime", "pay_dt", "pay_dn")


def join_predicate_placement(catalog: DataFrame, cart: DataFrame) -> DataFrame:
    """Six catalog-to-cart joins on (courseid, dt, dn), showing a filter in ON versus WHERE.

    In a left join, a filter in ON keeps every catalog row and only limits the
    matches; the same filter in WHERE drops rows.  A filter on the cart's
    course id in ON equals one on the catalog's, since matched rows share it.

    All six come from one join.  Every variant that shows a cart line wants a
    course below 5, so only those lines are read.  Equal lines are counted
    before the join, for each input partition, so a hot course brings few rows
    to it.  Each catalog row stands twice: once to be matched, and once alone
    for the variants whose ON rules its matches out.
    """
    keys = ["courseid", "dt", "dn"]
    lines = cart.where(F.col("courseid") < 5).select(*keys, F.col("coursename").alias("r_coursename"),
                                                     F.spark_partition_id().alias("source")) \
        .groupBy(*keys, "r_coursename", "source").agg(F.count(F.lit(1)).alias("n")) \
        .select(*keys, F.col("courseid").alias("r_courseid"), "r_coursename", "n", F.lit(True).alias("to_match"))
    courses = catalog.select(*keys, F.col("courseid").alias("l_courseid"), F.col("coursename").alias("l_coursename"),
                             F.explode(F.array(F.lit(True), F.lit(False))).alias("to_match"))
    in_on, found = F.coalesce(F.col("l_courseid") < 2, F.lit(False)), F.col("r_courseid").isNotNull()
    shown = {
        "inner_on": in_on & found,
        "inner_where": in_on & found,
        "left_on_left": in_on == F.col("to_match"),
        "left_where_left": in_on & F.col("to_match"),
        "left_on_right": in_on == F.col("to_match"),
        "left_where_right": found,
    }
    variants = F.array_compact(F.array(*[F.when(condition, F.lit(name)) for name, condition in shown.items()]))
    return courses.join(lines, [*keys, "to_match"], "left") \
        .withColumn("variant", F.explode(variants)) \
        .withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.coalesce("n", F.lit(1)).cast("int")))) \
        .select("variant", "l_courseid", "l_coursename", "r_courseid", "r_coursename")


def largest_payments(pay: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest payments (money descending, then orderid and createtime), ranked 1..n."""
    valued = pay.select("orderid", money("paymoney").alias("paymoney"), "createtime", "dt", "dn") \
        .where(F.col("paymoney").isNotNull())
    ranked = top_k(valued, [F.desc("paymoney"), F.asc("orderid"), F.asc("createtime")], n)
    return ranked.select(F.col("rank").cast("int"), "orderid", "paymoney", "createtime", "dt", "dn")


def top2_sales_per_course(cart: DataFrame) -> DataFrame:
    """The two largest valid line amounts of every course, ranks 1 and 2 (equal values take both)."""
    valued = cart.select("courseid", money("sellmoney").alias("sellmoney")).where(F.col("sellmoney").isNotNull())
    ranked = top_n_per_group(valued, ["courseid"], [F.desc("sellmoney")], 2)
    return ranked.select("courseid", F.col("rank").cast("int"), "sellmoney")


def weighted_average_price(cart: DataFrame) -> DataFrame:
    """Per course, truncated sum(v * w) / sum(w): v = whole part of the price, w = discount x 100 rounded.

    NULL when no line has both numbers or the weights sum to zero.
    """
    amount = money("sellmoney", 30, 6)
    discount = money("discount", 30, 6)
    v = amount.cast("bigint")
    w = F.round(discount * 100, 0).cast("bigint")
    lines = cart.select("courseid", v.alias("v"), w.alias("w")).where(F.col("v").isNotNull() & F.col("w").isNotNull())
    sums = lines.groupBy("courseid").agg(F.sum(F.col("v") * F.col("w")).alias("vw"), F.sum("w").alias("sw"))
    all_courses = cart.select("courseid").distinct()
    avg = F.when(F.col("sw") != 0, F.expr("vw div sw"))
    return all_courses.join(sums, "courseid", "left").select("courseid", avg.cast("bigint").alias("avg_price"))


def daily_sales_summary(cart: DataFrame, pay: DataFrame) -> DataFrame:
    """Per (dt, dn) of either table: cart lines, orders, paid orders, sales and payment totals.

    Cart lines are first reduced to one row per (orderid, dt, dn), which both
    the order counts and the paid-order check need; the distinct payment keys
    are grouped on the same columns, so the paid flag joins without another
    shuffle.  The busiest day and site is spread by order id throughout.
    """
    dec = T.DecimalType(20, 2)
    keys = ["orderid", "dt", "dn"]
    orders = cart.groupBy(*keys).agg(F.count(F.lit(1)).alias("_lines"), F.sum(money("sellmoney")).alias("_sell"))
    paid_keys = pay.groupBy(*keys).agg(F.lit(True).alias("_paid"))
    flagged = orders.join(paid_keys, keys, "left")
    cart_side = flagged.groupBy("dt", "dn").agg(
        F.sum("_lines").alias("cart_lines_count"), F.count(F.lit(1)).alias("orders"),
        F.count_if(F.coalesce("_paid", F.lit(False))).alias("paid_orders"), F.sum("_sell").cast(dec).alias("sell_total"))
    pay_side = pay.groupBy("dt", "dn").agg(F.sum(money("paymoney")).cast(dec).alias("pay_total"))
    joined = cart_side.join(pay_side, ["dt", "dn"], "full_outer")
    zero = F.lit(0).cast("bigint")
    return joined.select("dt", "dn", F.coalesce("cart_lines_count", zero).cast("bigint").alias("cart_lines_count"),
                         F.coalesce("orders", zero).alias("orders"), F.coalesce("paid_orders", zero).alias("paid_orders"),
                         "sell_total", "pay_total")


def top_courses_per_day(cart: DataFrame, n: int = 3) -> DataFrame:
    """Per (dt, dn), the ``n`` courses with the most valid line money, ties by course id, ranked 1..n."""
    sums = cart.groupBy("dt", "dn", "courseid").agg(
        F.sum(money("sellmoney")).cast(T.DecimalType(20, 2)).alias("sales")).where(F.col("sales").isNotNull())
    ranked = top_n_per_group(sums, ["dt", "dn"], [F.desc("sales"), F.asc("courseid")], n)
    return ranked.select("dt", "dn", "courseid", "sales", F.col("rank").cast("int"))


# ---------------------------------------------------------------------------
# Table layouts
# ---------------------------------------------------------------------------

def partition_counts(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Rows per (dt, dn) of stored tables, as (table_name, dt, dn, row_count)."""
    parts = [spark.table(qualified).groupBy("dt", "dn").agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(label).alias("table_name"), "dt", "dn", "row_count") for label, qualified in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def save_partitioned(df: DataFrame, table: str, compression: str = "zstd") -> None:
    """Replace ``table`` with ``df`` as compressed Parquet partitioned by (dt, dn).

    Rows are first brought together by partition, in shares of about the advisory size of adaptive execution.  The
    number of files thus follows the amount of data and not the number of tasks.
    """
    df.hint("rebalance", "dt", "dn").write.mode("overwrite").format("parquet").option("compression", compression) \
        .partitionBy("dt", "dn").saveAsTable(table)


def save_bucketed(df: DataFrame, table: str, buckets: int = 5, key: str = "orderid") -> None:
    """Replace ``table`` with ``df`` partitioned by (dt, dn), in ``buckets`` buckets hashed and sorted on ``key``.

    As in ``save_partitioned``, the number of files does not grow with the number of tasks.
    """
    bucket = F.pmod(F.hash(key), F.lit(buckets))
    df.withColumn("_bucket", bucket).hint("rebalance", "dt", "dn", "_bucket").drop("_bucket").write.mode("overwrite").format("parquet").partitionBy("dt", "dn") \
        .bucketBy(buckets, key).sortBy(key).saveAsTable(table)


def skew_aware_partition_write(cart: DataFrame, path: str, hot: tuple[str, str] = ("20240302", "webA"),
                               hot_files: int = 5, partitions: int | None = None) -> None:
    """Write rows into (dt, dn) folders: one writer per ordinary partition, up to ``hot_files`` for the hot one.

    Rows of the hot partition get a content-derived salt in [0, hot_files);
    the shuffle on (dt, dn, salt) gives each salt its own writer.  Only the
    partitions present in ``cart`` are replaced.
    """
    is_hot = (F.col("dt") == hot[0]) & (F.col("dn") == hot[1])
    salted = cart.withColumn("_salt", F.when(is_hot, row_salt(cart, hot_files)).otherwise(F.lit(0)))
    n = partitions or max(cart.sparkSession.sparkContext.defaultParallelism, hot_files)
    (salted.repartition(n, "dt", "dn", "_salt").drop("_salt")
           .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dt", "dn").parquet(path))


def _data_bytes(spark: SparkSession, path: str) -> int:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength())


def compact_files(spark: SparkSession, source: str, target: str, target_file_bytes: int = 128 * 1024 * 1024) -> int:
    """Rewrite the Parquet table at ``source`` into ``target`` as at most one file per ``target_file_bytes``.

    The file count comes from the stored size.  Each writer reads its share of
    the stored files itself, so it never handles much more than one target
    file, however well its rows are compressed.  Returns the number of files
    requested.
    """
    files = max(1, -(-_data_bytes(spark, source) // target_file_bytes))
    spark.read.parquet(source).coalesce(files).write.parquet(target)
    return files


def insert_overwrite_table(df: DataFrame, table: str) -> None:
    """Overwrite an existing table's rows with ``df``, matching columns by position."""
    df.write.insertInto(table, overwrite=True)


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------

def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def sales_detail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide sales table, saved as a catalog table in this run's database."""
    cart, catalog, pay = _tables(spark, data_dir, "cart_lines", "course_catalog", "course_payments")
    ws = Workspace(spark, "sales_detail")
    name = ws.table("sales_detail")
    sales_detail(cart, catalog, pay).write.mode("overwrite").saveAsTable(name)
    return spark.table(name)


def sales_detail_by_course_job(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog, cart, pay = _tables(spark, data_dir, "course_catalog", "cart_lines", "course_payments")
    ws = Workspace(spark, "sales_detail_by_course")
    name = ws.table("sales_detail_by_course")
    sales_detail_by_course(catalog, cart, pay).write.mode("overwrite").saveAsTable(name)
    return spark.table(name)


def write_bucketed_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    cart, pay = _tables(spark, data_dir, "cart_lines", "course_payments")
    ws = Workspace(spark, "write_bucketed_sales")
    names = {"cart_lines": ws.table("cart_bucketed"), "course_payments": ws.table("pay_bucketed")}
    save_bucketed(cart, names["cart_lines"])
    save_bucketed(pay, names["course_payments"])
    return partition_counts(spark, names)


def bucketed_sales_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    cart, pay, catalog = _tables(spark, data_dir, "cart_lines", "course_payments", "course_catalog")
    ws = Workspace(spark, "bucketed_sales_join")
    cart_t, pay_t, out_t = ws.table("cart_bucketed"), ws.table("pay_bucketed"), ws.table("sales_detail_bucketed")
    save_bucketed(cart, cart_t)
    save_bucketed(pay, pay_t)
    bucketed_sales_detail(spark.table(cart_t), spark.table(pay_t), catalog).write.mode("overwrite").saveAsTable(out_t)
    return spark.table(out_t)


def ingest_sales_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace(spark, "ingest_sales_tables")
    names = {}
    for src in ("course_catalog", "cart_lines", "course_payments"):
        names[src] = ws.table(src)
        save_partitioned(read_table(spark, data_dir, src), names[src])
    return partition_counts(spark, names)


def course_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    cart, catalog = _tables(spark, data_dir, "cart_lines", "course_catalog")
    return course_revenue(cart, catalog)


def order_course_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    cart, pay = _tables(spark, data_dir, "cart_lines", "course_payments")
    return order_course_payments(cart, pay)


def salted_sales_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    cart, catalog, pay = _tables(spark, data_dir, "cart_lines", "course_catalog", "course_payments")
    return salted_sales_detail(cart, catalog, pay)


def salted_course_sum_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return salted_course_sum(read_table(spark, data_dir, "cart_lines"))


def salt_unsalt_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return salt_unsalt(read_table(spark, data_dir, "cart_lines"))


def skew_aware_partition_write_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace(spark, "skew_aware_partition_write")
    skew_aware_partition_write(read_table(spark, data_dir, "cart_lines"), ws.sub("cart_by_day"))
    stored = spark.read.schema(SCHEMAS["cart_lines"]).parquet(ws.sub("cart_by_day"))
    return stored.groupBy("dt", "dn").agg(F.count(F.lit(1)).alias("row_count"))


def dedupe_cart_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cart_lines").distinct()


def unpaid_cart_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    cart, pay = _tables(spark, data_dir, "cart_lines", "course_payments")
    return unpaid_cart_lines(cart, pay)


def order_range_payment_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    pay, cart = _tables(spark, data_dir, "course_payments", "cart_lines")
    return order_range_payment_join(pay, cart)


def join_predicate_placement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog, cart = _tables(spark, data_dir, "course_catalog", "cart_lines")
    return join_predicate_placement(catalog, cart)


def profile_cart_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_columns(read_table(spark, data_dir, "cart_lines"), exact=True)


def approx_distinct_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_columns(read_table(spark, data_dir, "cart_lines"), exact=False)


def hot_course_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampled_hot_keys(read_table(spark, data_dir, "cart_lines"), "courseid", 0.1, 10)


def largest_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return largest_payments(read_table(spark, data_dir, "course_payments"))


def top2_sales_per_course_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top2_sales_per_course(read_table(spark, data_dir, "cart_lines"))


def weighted_average_price_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weighted_average_price(read_table(spark, data_dir, "cart_lines"))


def daily_sales_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    cart, pay = _tables(spark, data_dir, "cart_lines", "course_payments")
    return daily_sales_summary(cart, pay)


def top_courses_per_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_courses_per_day(read_table(spark, data_dir, "cart_lines"))
