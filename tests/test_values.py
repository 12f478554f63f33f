"""Frequent values, ranks, sketches and values carried forward, and the jobs that use them."""

import random
from collections import Counter

from pyspark.sql import functions as F

from clickloom.operators.frequent import frequent_values, skew_join
from clickloom.operators.ranking import count_smaller, equal_parts_score
from clickloom.operators.sequences import last_known
from clickloom.plans import job_sql
from clickloom.plans.attribution import ad_payment_attribution_job
from clickloom.plans.audience import channel_audience_overlap_job
from clickloom.plans.customers import customer_value_scores_job
from clickloom.plans.payments import payment_delay_percentiles_job
from clickloom.plans.searches import search_word_success, search_word_success_job
from clickloom.plans.skew import JOIN_KEYS, join_key_skew_job
from tests.oracle import assert_same_rows, data_dir, duckdb_rows


def test_every_frequent_value_is_found(spark):
    rng = random.Random(1)
    values = [7] * 3000 + [None] * 900 + [8] * 420 + [9] * 230 + [1000 + rng.randrange(60_000) for _ in range(30_000)]
    df = spark.createDataFrame([(v, "x") for v in values], "k long, other string").repartition(9)
    got = {(r.column_name, r.key_value): r.row_count for r in frequent_values(df, ["k", "other"]).collect()}
    n, true = len(values), Counter(values)
    assert set(got) == {("k", "7"), ("k", None), ("k", "8"), ("other", "x")}
    assert all(abs(got["k", str(v) if v else v] - true[v]) <= n / 1000 for v in (7, None, 8))
    assert frequent_values(df.limit(0), ["k"]).count() == 0


def test_join_finds_its_hot_keys(spark):
    fact = spark.range(3000).select(F.expr("if(id % 3 = 0, 5, id % 400)").alias("k"), "id")
    dim = spark.range(0, 300).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    for how in ("left", "inner"):
        assert sorted(map(str, skew_join(fact, dim, ["k"], how=how).collect())) == sorted(
            map(str, fact.join(dim, "k", how).collect()))


def test_join_key_skew_within_its_bounds(spark):
    for folder in (data_dir("sf0.01"), data_dir("odd")):
        got = {(r.table_name, r.column_name, r.key_value): r.row_count for r in join_key_skew_job(spark, folder).collect()}
        for table, columns in JOIN_KEYS.items():
            n = duckdb_rows(f"SELECT count(*) FROM {table}", folder)[0][0]
            for column in columns:
                true = dict(duckdb_rows(f"SELECT {column}::VARCHAR, count(*) FROM {table} GROUP BY 1", folder))
                found = {v: c for (t, k, v), c in got.items() if (t, k) == (table, column)}
                assert {v for v, c in true.items() if c >= 0.01 * n} <= set(found)
                assert all(true[v] >= 0.008 * n and abs(c - true[v]) <= 0.001 * n for v, c in found.items())


def test_ranks_over_ranges(spark):
    rng = random.Random(2)
    values = [rng.choice([1, 1, 1, 2, rng.randrange(500), None]) for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    known = [v for v in values if v is not None]
    assert {r.v: r.smaller for r in count_smaller(df, "v").collect()} == {v: sum(x < v for x in known) for v in known}
    scored = df.select("v", equal_parts_score(df, "v", 4).alias("s")).distinct().collect()
    assert {r.v: r.s for r in scored} == {None: None} | {v: 1 + 4 * sum(x < v for x in known) // len(known) for v in known}
    none = df.limit(0)
    assert none.select(equal_parts_score(none, "v")).count() == 0


def test_customer_scores_equal_sql(spark):
    for folder in (data_dir("sf0.01"), data_dir("odd")):
        assert_same_rows(customer_value_scores_job(spark, folder), job_sql("customer_value_scores"), folder)


def test_search_words_equal_sql(spark):
    for folder in (data_dir("sf0.01"), data_dir("odd")):
        assert_same_rows(search_word_success_job(spark, folder), job_sql("search_word_success"), folder)


def test_a_search_succeeds_before_the_next_one(spark):
    # Made-up actions of one session: a click in the second of the second search belongs to both searches of it.
    rows = [("s", "2024-03-01 10:00:00", "Red  shoes red", -1), ("s", "2024-03-01 10:00:05", "shoes", -1),
            ("s", "2024-03-01 10:00:05", "null", 3), ("s", "2024-03-01 10:00:05", "hat", None),
            ("s", "2024/03/01 10:00:01", "null", 3), ("t", "2024-03-01 10:00:00", "red", 4)]
    actions = spark.createDataFrame(rows, "session_id string, action_time string, search_keyword string, click_category_id long")
    got = {r.word: (r.searches, r.successes) for r in search_word_success(actions).collect()}
    assert got == {"red": (2, 1), "shoes": (2, 1), "hat": (1, 1)}
    assert spark.sql("SELECT * FROM search_words(' A b a')").count() == 2


def test_last_value_is_carried_over_buckets(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", None]), i, rng.choice([None, None, None, i])) for i in range(300)]
    got = last_known(spark.createDataFrame(rows, "k string, t long, v long"), "k", [F.col("t")], "v",
                     F.floor(F.col("t") / 7)).collect()
    last, expected = {}, []
    for k, t, v in rows:
        last[k] = last.get(k) if v is None else v
        expected.append((k, t, v, last[k]))
    assert sorted(map(tuple, got), key=lambda r: r[1]) == expected


def test_ad_attribution_equals_sql(spark):
    for folder in (data_dir("sf0.01"), data_dir("odd")):
        assert_same_rows(ad_payment_attribution_job(spark, folder), job_sql("ad_payment_attribution"), folder)


def test_audience_overlap_within_five_percent(spark):
    users = """SELECT DISTINCT value->>'$.channel_id' AS channel, value->>'$.uid' AS uid FROM page_log_messages
               WHERE json_valid(value) AND json_type(value, '$.uid') = 'VARCHAR' AND value->>'$.uid' <> ''
                 AND json_type(value, '$.channel_id') = 'VARCHAR' AND value->>'$.channel_id' <> ''"""
    for folder in (data_dir("sf0.1"), data_dir("odd")):
        members = {}
        for channel, uid in duckdb_rows(users, folder):
            members.setdefault(channel, set()).add(uid)
        got = {(r.channel_a, r.channel_b): r for r in channel_audience_overlap_job(spark, folder).collect()}
        assert set(got) == {(a, b) for a in members for b in members if a < b}
        for (a, b), r in got.items():
            assert abs(r.users_a - len(members[a])) <= 0.05 * len(members[a])
            assert abs(r.users_b - len(members[b])) <= 0.05 * len(members[b])
            assert abs(r.common_users - len(members[a] & members[b])) <= 0.05 * len(members[a] | members[b])


def test_payment_delays_within_one_percent(spark):
    delays = """WITH c AS (SELECT orderid, min(try_strptime(createtime, '%Y-%m-%d %H:%M:%S')) AS t FROM cart_lines GROUP BY 1),
                     p AS (SELECT orderid, min(try_strptime(createtime, '%Y-%m-%d %H:%M:%S')) AS t FROM course_payments
                           GROUP BY 1)
                SELECT c.t::DATE, epoch(p.t - c.t)::BIGINT FROM c JOIN p USING (orderid) WHERE p.t - c.t IS NOT NULL"""
    for folder in (data_dir("sf0.1"), data_dir("odd")):
        by_day = {None: []}
        for day, delay in duckdb_rows(delays, folder):
            by_day.setdefault(day, []).append(delay)
            by_day[None].append(delay)
        got = payment_delay_percentiles_job(spark, folder).collect()
        assert {(r.day, r.percentile) for r in got} == {(day, p) for day in by_day for p in (50, 90, 99)}
        for r in got:
            true = by_day[r.day]
            assert r.orders == len(true)
            assert sum(x < r.delay_seconds for x in true) <= (r.percentile + 1) / 100 * len(true)
            assert sum(x <= r.delay_seconds for x in true) >= (r.percentile - 1) / 100 * len(true)


def test_session_ends_only_after_more_than_the_gap(spark):
    from clickloom.plans.visits import visit_sessions
    times = [("a", "00:29:00", "/late"), ("a", "00:01:00", None), ("a", "00:59:00", "/b"), ("a", "00:59:00", "/b"),
             ("a", "01:29:00.001", "/c"), ("b", "00:00:00", None)]
    visits = spark.createDataFrame(times, "cookie_id string, at string, page_url string") \
        .selectExpr("cookie_id", "timestamp('2024-03-01 ' || at) AS open_time", "page_url")
    got = visit_sessions(visits).selectExpr("cookie_id", "date_format(session_start, 'HH:mm')", "date_format(session_end, 'HH:mm')",
                                            "views", "pages", "entry_page").collect()
    assert sorted(map(tuple, got)) == [("a", "00:01", "00:59", 3, 2, "/late"), ("a", "01:29", "01:29", 1, 1, "/c"),
                                       ("b", "00:00", "00:00", 1, 0, None)]


def test_order_states(spark):
    from clickloom.plans.orders import order_reconciliation
    cart = spark.createDataFrame([("a", "1.50"), ("a", "1.50"), ("a", "N/A"), ("b", "2"), ("c", None)], "orderid string, sellmoney string")
    paid = spark.createDataFrame([("a", "1"), ("b", "1"), ("b", "2"), ("d", "")], "orderid string, paymoney string")
    got = {r.orderid: (r.lines, r.payments, str(r.cart_total), str(r.pay_total), r.status)
           for r in order_reconciliation(cart, paid).collect()}
    assert got == {"a": (2, 1, "1.50", "1.00", "paid"), "b": (1, 2, "2.00", "3.00", "paid_again"),
                   "c": (1, 0, "None", "None", "unpaid"), "d": (0, 1, "None", "None", "no_cart")}
