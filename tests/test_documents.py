"""Documents delivered as a whole, and the order documents."""

import glob

import pytest
from pyspark.sql import functions as F

from clickloom.plans.orders import LINE, PAYMENT, order_documents_job
from clickloom.session import Workspace
from clickloom.sources.document_store import deliver, delivered
from tests.oracle import data_dir, duckdb_rows


def test_failed_and_repeated_deliveries(spark):
    store = Workspace(spark, "test_store").sub("store")
    documents = spark.range(100, numPartitions=4).select(F.to_json(F.struct("id")).alias("text"))
    for _ in range(2):
        deliver(documents, store)
        assert delivered(spark, store).distinct().count() == delivered(spark, store).count() == 100
    files = set(glob.glob(f"{store.removeprefix('file:')}/*/*.jsonl"))
    broken = spark.range(100, numPartitions=4).select(
        F.when(F.col("id") < 90, "{}").otherwise(F.raise_error(F.lit("made up for this test"))).alias("text"))
    with pytest.raises(Exception, match="made up for this test"):
        deliver(broken, store)
    assert delivered(spark, store).distinct().count() == 100
    assert set(glob.glob(f"{store.removeprefix('file:')}/*/*.jsonl")) == files
    deliver(documents.limit(0), store)
    assert delivered(spark, store).count() == 0


def test_orders_hold_their_lines_and_payments(spark):
    for folder in (data_dir("sf0.001"), data_dir("odd")):
        expected = {}
        for i, (table, columns) in enumerate((("cart_lines", LINE), ("course_payments", PAYMENT))):
            for order, *entry in duckdb_rows(f"SELECT DISTINCT orderid, {', '.join(columns)} FROM {table}", folder):
                expected.setdefault(order, ([], []))[i].append(tuple(entry))
        for sides in expected.values():
            for side in sides:
                side.sort(key=lambda entry: [(x is not None, x if x is not None else 0) for x in entry])
        got = order_documents_job(spark, folder).collect()
        assert len(got) == len(expected)
        assert {r.orderid: (list(map(tuple, r.lines)), list(map(tuple, r.payments))) for r in got} == expected
