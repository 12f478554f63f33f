"""Table layouts and their plans: bucketed joins without exchanges, file counts per partition,
compaction, dynamic partition overwrite and pruning, and the remaining small operators."""

import glob
import os
import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import types as T
from clickloom.functions.text import register_sql_functions
from clickloom.plans import sales
from clickloom.session import Workspace
from clickloom.sources.tables import read_table
from tests.oracle import data_dir


def local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_bucketed_join_needs_no_exchange(spark):
    folder = data_dir("sf0.001")
    ws = Workspace(spark, "test_buckets")
    cart_t, pay_t = ws.table("cart_b"), ws.table("pay_b")
    sales.save_bucketed(read_table(spark, folder, "cart_lines"), cart_t)
    sales.save_bucketed(read_table(spark, folder, "course_payments"), pay_t)
    joined = spark.table(cart_t).join(spark.table(pay_t), "orderid", "left")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(joined)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_skew_aware_write_file_counts(spark):
    folder = data_dir("sf0.01")
    ws = Workspace(spark, "test_skew_write")
    cart = read_table(spark, folder, "cart_lines")
    sales.skew_aware_partition_write(cart, ws.sub("out"))
    root = local(ws.sub("out"))
    for part in glob.glob(os.path.join(root, "dt=*", "dn=*")):
        files = glob.glob(os.path.join(part, "*.parquet"))
        if part.endswith(os.path.join("dt=20240302", "dn=webA")):
            assert 1 <= len(files) <= 5
        else:
            assert len(files) == 1
    assert spark.read.parquet(ws.sub("out")).count() == cart.count()
    # A second write of one partition replaces only that partition.
    one = cart.where("dt = '20240301' AND dn = 'webB'")
    sales.skew_aware_partition_write(one, ws.sub("out"))
    assert spark.read.parquet(ws.sub("out")).count() == cart.count()


def test_compaction_writes_few_files(spark):
    folder = data_dir("sf0.01")
    ws = Workspace(spark, "test_compact")
    cart = read_table(spark, folder, "cart_lines")
    cart.repartition(40).write.parquet(ws.sub("small"))
    assert sales.compact_files(spark, ws.sub("small"), ws.sub("big")) == 1
    assert len(glob.glob(os.path.join(local(ws.sub("big")), "*.parquet"))) == 1
    assert spark.read.parquet(ws.sub("big")).count() == cart.count()


def test_compaction_reads_stored_files_without_a_shuffle(spark, monkeypatch):
    ws = Workspace(spark, "test_compact_many")
    rows = spark.range(40_000, numPartitions=40).selectExpr("id", "sha2(id::string, 256) AS text")
    rows.write.parquet(ws.sub("small"))
    stored = sum(map(os.path.getsize, glob.glob(os.path.join(local(ws.sub("small")), "*.parquet"))))
    monkeypatch.delattr(type(rows), "repartition")
    assert sales.compact_files(spark, ws.sub("small"), ws.sub("big"), -(-stored // 3)) == 3
    assert 1 < len(glob.glob(os.path.join(local(ws.sub("big")), "*.parquet"))) <= 3
    assert spark.read.parquet(ws.sub("big")).exceptAll(rows).isEmpty() and spark.read.parquet(ws.sub("big")).count() == 40_000


def test_number_of_files_does_not_grow_with_tasks(spark):
    folder = data_dir("sf0.01")
    ws = Workspace(spark, "test_files")
    cart = read_table(spark, folder, "cart_lines")
    parts = cart.select("dt", "dn").distinct().count()
    for tasks in (2, 40):
        spread = cart.repartition(tasks)
        sales.save_partitioned(spread, ws.table(f"plain_{tasks}"))
        sales.save_bucketed(spread, ws.table(f"bucketed_{tasks}"))
        assert len(spark.table(ws.table(f"plain_{tasks}")).inputFiles()) == parts
        assert len(spark.table(ws.table(f"bucketed_{tasks}")).inputFiles()) <= 5 * parts


def test_payments_of_a_range_do_not_shuffle_the_cart(spark):
    cart, pay = (read_table(spark, data_dir("sf0.001"), x) for x in ("cart_lines", "course_payments"))
    plan = plan_of(sales.order_range_payment_join(pay, cart))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_payments_join_before_lines_repeat_per_catalog_row(spark, capsys):
    def table(name, *found):
        return spark.createDataFrame(found, sales.SCHEMAS[name])

    # Course 1 is on two days, 2 has no line and one course no id; an order without id has a payment without id.
    catalog = table("course_catalog", *[(c, *[None] * 12, day, "a") for c, day in (
        (1, "d1"), (1, "d2"), (2, "d1"), (None, "d1"))])
    cart = table("cart_lines", *[(c, o, None, "1", "9", "t", "d1", "b") for c, o in (
        (1, "x"), (1, "x"), (1, "y"), (1, None), (3, "x"), (None, "x"))])
    pay = table("course_payments", *[(o, "0", m, "t", "d3", "c") for o, m in (
        ("x", "5"), ("x", "5"), ("x", None), (None, "7"))])
    got = sales.sales_detail_by_course(catalog, cart, pay)
    plain = catalog.join(cart.select("courseid", "orderid"), "courseid", "left").join(
        pay.select("orderid", "paymoney"), "orderid", "left").select("courseid", "dt", "orderid", "paymoney")
    assert got.count() == 18
    assert sorted(map(str, got.select(*plain.columns).collect())) == sorted(map(str, plain.collect()))

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        sales.sales_detail_by_course(catalog, cart, pay).explain("formatted")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    shuffled = re.findall(r"Input \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\(orderid", capsys.readouterr().out)
    assert len(shuffled) == 2 and not any("coursename" in columns for columns in shuffled)


def test_sql_functions(spark):
    register_sql_functions(spark)
    got = spark.sql("SELECT prefix_name('ann'), prefix_name(NULL), substring_range('héllo wörld', 0, 5), "
                    "substring_range('ab', 3, 1), substring_range(NULL, 0, 2)").first()
    assert tuple(got) == ("Name: ann", "Name: null", "héllo", "", None)
