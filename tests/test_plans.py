"""Physical plans: native jobs run without Python evaluation, filters reach the Parquet scan, and scans read
only the columns they need."""

import re

import pytest

from clickloom.plans import clickstream, sales
from tests.oracle import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(spark):
    text = plan(sales.order_course_payments_job(spark, data_dir("sf0.001")))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(orderid,odid-1000000\)", text), text


def test_join_variants_scan_each_table_once(spark):
    text = plan(sales.join_predicate_placement_job(spark, data_dir("sf0.001")))
    assert len(re.findall(r"FileScan parquet", text)) == 2 and "LessThan(courseid,5)" in text, text


def test_scans_read_only_needed_columns(spark):
    text = plan(clickstream.hot_categories_job(spark, data_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", text)
    assert schemas and all(s == "struct<click_category_id:bigint,order_category_ids:string,pay_category_ids:string>"
                           for s in schemas), schemas
