"""Each job with a plain-SQL statement equals it, on the small tables and on the odd-rows copy."""

import pytest

from clickloom.plans import clickstream, orders, partitions, sales
from clickloom.plans import visits
from clickloom.streaming import txns
from tests.oracle import data_dir


def test_approx_daily_visitors_within_five_percent(spark):
    folder = data_dir("sf0.01")
    from tests.oracle import duckdb_rows
    exact = {d: (c, v) for d, c, v in duckdb_rows(
        "SELECT CAST(open_time AT TIME ZONE 'UTC' AS DATE), count(DISTINCT cookie_id), count(*) "
        "FROM web_visits GROUP BY 1", folder)}
    got = visits.approx_daily_visitors_job(spark, folder).collect()
    assert len(got) == len(exact)
    for r in got:
        distinct, total = exact[r["visit_date"]]
        assert r["visits"] == total
        assert abs(r["approx_cookies"] - distinct) <= 0.05 * distinct


def test_hot_course_keys_sample_counts(spark):
    folder = data_dir("sf0.01")
    from tests.oracle import duckdb_rows
    true_counts = dict(duckdb_rows("SELECT courseid, count(*) FROM cart_lines GROUP BY 1", folder))
    got = sales.hot_course_keys_job(spark, folder).collect()
    assert [r["courseid"] for r in got[:2]] == [101, 103]
    for r in got[:2]:
        n = true_counts[r["courseid"]]
        assert abs(r["sampled_count"] - 0.1 * n) <= 3 * (0.09 * n) ** 0.5
    # Lower ranks are chosen for their high sample counts, so only bound them by the true counts.
    assert all(0 < r["sampled_count"] <= true_counts[r["courseid"]] for r in got)


def test_samples_are_input_rows_within_tolerance(spark):
    folder = data_dir("sf0.01")
    from tests.oracle import duckdb_rows
    n = duckdb_rows("SELECT count(*) FROM user_actions", folder)[0][0]
    s = partitions.sample_actions_job(spark, folder)
    assert abs(s.count() - 0.1 * n) <= 4 * (n * 0.1 * 0.9) ** 0.5
    assert s.subtract(clickstream.read_table(spark, folder, "user_actions").select(*s.columns)).count() == 0
    r = partitions.sample_with_replacement_job(spark, folder)
    assert abs(r.count() - 2.0 * n) <= 4 * (2.0 * n) ** 0.5


def test_ingest_splits_every_row_once(spark):
    from clickloom.session import Workspace
    folder = data_dir("odd")
    raw = clickstream.read_table(spark, folder, "user_actions")
    ws = Workspace(spark, "test_ingest")
    typed = clickstream.ingest_user_actions(spark, raw, ws.sub("t"), ws.sub("q"))
    quarantined = spark.read.parquet(ws.sub("q"))
    assert typed.count() + quarantined.count() == raw.count()
    assert quarantined.where("reason IS NULL").count() == 0


def test_partition_aware_jobs_follow_input_partitions(spark):
    folder = data_dir("sf0.01")
    actions = clickstream.read_table(spark, folder, "user_actions")
    n = actions.rdd.getNumPartitions()
    total = actions.agg({"page_id": "sum"}).first()[0]
    assert partitions.page_seeded_fold(actions, 10).first()["page_total"] == total + 10 * (n + 1)
    maxima = partitions.page_shard_maxima(actions).collect()
    assert len(maxima) <= n and all(r["maxima_sum"] == sum(m["max_page_id"] for m in maxima) for r in maxima)
