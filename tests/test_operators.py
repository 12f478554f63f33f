"""Generic operators: golden cases and equivalence with brute-force versions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickloom.operators.aggregates import (frequency_map, salted_sum, seeded_fold_sum, shard_maxima,
                                            two_level_aggregate)
from clickloom.operators.joins import bounded_broadcast, hinted_join, salted_join
from clickloom.operators.profile import profile_columns
from clickloom.operators.ranking import rank_per_group, top_k, top_n_per_group
from clickloom.operators.sampling import bernoulli_sample, poisson_sample, sampled_hot_keys
from clickloom.operators.sequences import consecutive_pairs, prefix_max_before
from clickloom.operators.sets import intersect_rows, subtract_rows, union_all, with_position, zip_rows
from clickloom.plans.clickstream import city_share_remark
from clickloom.plans.users import weighted_average


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, x) for x in t))


def test_two_level_aggregate_golden(spark):
    df = spark.createDataFrame([("a", 1, 0), ("a", 2, 0), ("a", 3, 1), ("a", 4, 1)], "k string, v int, shard int")
    assert rows(two_level_aggregate(df, "k", "v", zero=0)) == [("a", 6)]
    df2 = spark.createDataFrame([("a", 1, 0), ("a", 2, 0), ("b", 3, 0), ("b", 4, 1), ("b", 5, 1), ("a", 6, 1)],
                                "k string, v int, shard int")
    assert rows(two_level_aggregate(df2, "k", "v", zero=5)) == [("a", 11), ("b", 10)]


def test_seeded_fold_and_shard_maxima_golden(spark):
    df = spark.createDataFrame([(1, 0), (2, 0), (3, 1), (4, 1)], "v int, shard int")
    assert seeded_fold_sum(df, "v", n_shards=2, zero=10).first()[0] == 40
    assert rows(shard_maxima(df, "v")) == [(0, 2, 6), (1, 4, 6)]


def test_set_operations_golden(spark):
    a = spark.createDataFrame([(i,) for i in (1, 2, 3, 4)], "x int")
    b = spark.createDataFrame([(i,) for i in (3, 4, 5, 6)], "x int")
    assert sorted(r[0] for r in union_all(a, b).collect()) == [1, 2, 3, 3, 4, 4, 5, 6]
    assert rows(intersect_rows(a, b)) == [(3,), (4,)]
    assert rows(subtract_rows(a, b)) == [(1,), (2,)]
    dup = spark.createDataFrame([(1,), (1,), (2,), (2,), (None,)], "x int")
    assert rows(subtract_rows(dup, spark.createDataFrame([(2,)], "x int"))) == [(1,), (1,), (None,)]
    assert rows(subtract_rows(dup, spark.createDataFrame([(None,)], "x int"))) == [(1,), (1,), (2,), (2,)]
    zipped = zip_rows(a.repartition(1), b.repartition(1))
    assert sorted((r["left_x"], r["right_x"]) for r in zipped.collect()) == [(1, 3), (2, 4), (3, 5), (4, 6)]


def test_zip_rows_rejects_unequal_sizes(spark):
    a = spark.createDataFrame([(1,), (2,), (3,)], "x int")
    b = spark.createDataFrame([(1,), (2,)], "x int")
    with pytest.raises(Exception, match="different row counts"):
        zip_rows(a, b).collect()


def test_with_position_numbers_rows_in_stored_order(spark):
    df = spark.range(0, 1000, numPartitions=7).withColumnRenamed("id", "x")
    got = sorted((r["pos"], r["x"]) for r in with_position(df).collect())
    assert got == [(i, i) for i in range(1000)]


def test_ranking_golden(spark):
    df = spark.createDataFrame([("g", 5), ("g", 5), ("g", 3), ("h", 1)], "g string, v int")
    top2 = top_n_per_group(df, ["g"], [F.desc("v")], 2)
    assert rows(top2.select("g", "v", "rank")) == [("g", 5, 1), ("g", 5, 2), ("h", 1, 1)]
    ranked = rank_per_group(df, ["g"], [F.desc("v")], 1)
    assert rows(ranked.select("g", "v", "rank")) == [("g", 5, 1), ("g", 5, 1), ("h", 1, 1)]
    assert [r["v"] for r in top_k(df, [F.asc("v")], 2).orderBy("rank").collect()] == [1, 3]


def test_city_remark_golden(spark):
    df = spark.createDataFrame([("p", "A", 3), ("p", "B", 2), ("p", "C", 1), ("q", "A", 2), ("q", "B", 1)],
                               "g string, city_name string, clicks bigint")
    got = dict((r["g"], r["city_remark"]) for r in city_share_remark(df, ["g"]).collect())
    assert got == {"p": "A 50%, B 33%, 其他 17%", "q": "A 66%, B 33%"}


def test_weighted_average_with_retraction(spark):
    df = spark.createDataFrame([("k", 10, 1, 1), ("k", 15, 2, 1)], "k string, v bigint, w bigint, s int")
    assert weighted_average(df, ["k"], "v", "w", "s").first()["avg"] == 13
    retracted = df.unionByName(spark.createDataFrame([("k", 10, 1, -1)], "k string, v bigint, w bigint, s int"))
    assert weighted_average(retracted, ["k"], "v", "w", "s").first()["avg"] == 15
    zero = spark.createDataFrame([("k", 10, 0, 1)], "k string, v bigint, w bigint, s int")
    assert weighted_average(zero, ["k"], "v", "w", "s").first()["avg"] is None


def _skewed(spark):
    rng = random.Random(3)
    fact = [(rng.choice([101, 101, 101, 103, 103] + list(range(1, 20))), f"o{i}", rng.choice(["d1", "d2"]))
            for i in range(3000)]
    fact += fact[:50]
    dim = [(k, d, f"name{k}{d}") for k in list(range(1, 15)) + [101, 103] for d in ("d1", "d2")]
    dim += [(101, "d1", "second")]
    return (spark.createDataFrame(fact, "k bigint, o string, d string"),
            spark.createDataFrame(dim, "k bigint, d string, name string"))


def test_salted_join_equals_plain_join(spark):
    fact, dim = _skewed(spark)
    for how in ("left", "inner"):
        assert rows(salted_join(fact, dim, ["k", "d"], [101, 103], 36, how)) == rows(fact.join(dim, ["k", "d"], how))


def test_hinted_and_broadcast_joins_agree(spark):
    fact, dim = _skewed(spark)
    plain = rows(fact.join(dim, ["k", "d"]))
    for strategy in ("broadcast", "merge", "shuffle_hash"):
        assert rows(hinted_join(fact, dim, ["k", "d"], "inner", strategy)) == plain
    assert rows(fact.join(bounded_broadcast(dim, 10), ["k", "d"])) == plain
    plan = fact.join(bounded_broadcast(dim, 1000), ["k", "d"])._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" in plan


def test_salted_sum_equals_sum(spark):
    fact, _ = _skewed(spark)
    v = F.length("o")
    assert rows(salted_sum(fact, "k", v, 6)) == rows(fact.groupBy("k").agg(F.sum(v)))


def test_frequency_map(spark):
    df = spark.createDataFrame([("d", "x"), ("d", "x"), ("d", "y"), ("e", "x")], "g string, k string")
    got = {r["g"]: r["counts"] for r in frequency_map(df, ["g"], "k").collect()}
    assert got == {"d": {"x": 2, "y": 1}, "e": {"x": 1}}


def test_consecutive_pairs_equal_plain_lead(spark):
    rng = random.Random(11)
    data = []
    for s in range(40):
        t = 0
        for _ in range(rng.randint(1, 60)):
            t += rng.choice([0, 1, 5, 30, 200])
            data.append((f"s{s}", t, rng.choice([None, 1, 2, 3, 4])))
    df = spark.createDataFrame(data, "sid string, t bigint, p bigint")
    order = [F.col("t"), F.col("p").isNull(), F.col("p")]
    got = consecutive_pairs(df, "sid", order, "p", F.floor(F.col("t") / 100))
    w = Window.partitionBy("sid").orderBy(*order)
    plain = df.select("sid", "p", F.lead("p").over(w).alias("n"), F.lead(F.lit(1)).over(w).alias("has_next"))
    expected = rows(plain.where(F.col("has_next").isNotNull()).select("sid", "p", "n"))
    assert rows(got) == expected


def test_prefix_max_before_equals_brute_force(spark):
    rng = random.Random(5)
    data = [(rng.randint(0, 200), rng.randint(0, 10_000)) for _ in range(1500)]
    df = spark.createDataFrame(data, "o bigint, v bigint")
    got = rows(prefix_max_before(df, F.col("o"), "v", F.col("o"), "before", buckets=7).select("o", "v", "before"))
    want = sorted((o, v, max((v2 for o2, v2 in data if o2 < o), default=None)) for o, v in data)
    assert got == want


def test_sampling_is_repeatable_and_close_to_its_rate(spark):
    df = spark.range(0, 20000, numPartitions=4)
    n = 20000
    s1 = rows(bernoulli_sample(df, 0.1, 42))
    assert s1 == rows(bernoulli_sample(df, 0.1, 42))
    assert abs(len(s1) - 0.1 * n) <= 4 * (n * 0.1 * 0.9) ** 0.5
    s2 = poisson_sample(df, 2.0, 42).count()
    assert abs(s2 - 2.0 * n) <= 4 * (2.0 * n) ** 0.5
    assert set(r[0] for r in poisson_sample(df, 2.0, 42).collect()) <= set(range(n))


def test_sampled_hot_keys_find_the_hot_keys(spark):
    fact, _ = _skewed(spark)
    top = [r["k"] for r in sampled_hot_keys(fact, "k", 0.5, 2, seed=1).collect()]
    assert set(top) == {101, 103}


def test_profile_exact_and_approximate(spark):
    df = spark.createDataFrame([(1, "b"), (3, None), (3, "aé"), (None, "b")], "n bigint, s string")
    got = {r["column_name"]: tuple(r)[1:] for r in profile_columns(df).collect()}
    assert got == {"n": (4, 1, 2, "1", "3", 1), "s": (4, 1, 2, "aé", "b", 2)}
    big = spark.range(0, 50000).select((F.col("id") % 20000).alias("k"))
    approx = profile_columns(big, exact=False).first()
    assert abs(approx["approx_distinct"] - 20000) <= 0.05 * 20000


def test_stored_row_sample_ignores_file_splits(spark):
    from clickloom.operators.sampling import stored_row_sample
    from clickloom.session import Workspace
    path = Workspace(spark, "test_sample").sub("rows")
    spark.range(50_000).coalesce(2).write.option("parquet.block.size", 65536).parquet(path)
    samples = []
    try:
        for size in ("128m", "40k"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            samples.append(sorted(r[0] for r in stored_row_sample(spark.read.parquet(path), 0.1, 7).collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert samples[0] == samples[1]
    assert abs(len(samples[0]) - 5000) < 300


def test_small_preserving_left_join_equals_left_join(spark):
    from clickloom.operators.joins import small_preserving_left_join
    fact, dim = _skewed(spark)
    small = dim.withColumnRenamed("name", "dim_name")
    big = fact.withColumn("amount", F.length("o"))
    plain = small.alias("s").join(big.alias("b"), (F.col("s.k") == F.col("b.k")) & (F.col("s.d") == F.col("b.d"))
                                  & (F.col("s.k") < 10), "left").select("s.k", "s.d", "dim_name", "o", "amount")
    unconditioned = small.join(big, ["k", "d"], "left").select("k", "d", "dim_name", "o", "amount")
    for bound in (1000, 1):
        got = small_preserving_left_join(small, big, ["k", "d"], F.col("k") < 10, max_rows=bound)
        assert rows(got.select("k", "d", "dim_name", "o", "amount")) == rows(plain)
        got = small_preserving_left_join(small, big, ["k", "d"], max_rows=bound)
        assert rows(got.select("k", "d", "dim_name", "o", "amount")) == rows(unconditioned)
