"""Shards against the smallest capacity found by trying all cuts."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

from clickloom.llm.shards import minimax_cuts, shard_documents, shard_of_each
from tests.llm.corpus import made_up_words, no_documents, odd_documents


def largest(sizes, cuts):
    edges = [0, *cuts]
    return max(sum(sizes[a:b]) for a, b in zip(edges, edges[1:], strict=False))


def test_cuts_have_the_smallest_largest_shard():
    rng = random.Random(1)
    for _ in range(300):
        sizes = [rng.choice([1, 2, 9, 30, rng.randrange(1, 50)]) for _ in range(rng.randint(1, 9))]
        shards = rng.randint(1, 5)
        cuts = minimax_cuts(np.array(sizes), shards)
        assert len(cuts) == shards and cuts == sorted(cuts) and cuts[-1] == len(sizes)
        every = combinations(sorted([*range(len(sizes) + 1)] * (shards - 1)), shards - 1)
        assert largest(sizes, cuts) == min(largest(sizes, [*x, len(sizes)]) for x in set(every))


def test_heavy_ranges_leave_the_rest_even():
    sizes = np.full(1000, 10)
    sizes[500], sizes[20] = 9000, 3000
    totals = np.bincount(shard_of_each(sizes, 10), weights=sizes)
    assert sorted(totals)[-2:] == [3000, 9000] and sorted(totals)[0] > 1200 and sorted(totals)[-3] < 1300
    assert shard_of_each(np.zeros(0, np.int64), 4).tolist() == []


def test_shards_are_even_gapless_and_keep_copies_together(spark):
    rng = random.Random(2)
    texts = [" ".join(made_up_words(rng, rng.randint(1, 80))) for _ in range(3000)] + ["copy é"] * 500
    docs = odd_documents(spark, texts).where("doc_id <> 5").repartition(7)
    got = shard_documents(docs, 8).collect()
    expected = docs.collect()
    assert Counter((r.doc_id, r.text, r.size) for r in got) == Counter(
        (r.doc_id, r.text, len((r.text or "").encode()) + 1) for r in expected)
    slots, sizes, shards = defaultdict(list), Counter(), defaultdict(set)
    for r in got:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
        shards[r.text or ""].add(r.shard)
    assert sorted(slots) == list(range(8)) and all(len(x) == 1 for x in shards.values())
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert max(sizes.values()) < 1.05 * min(sizes.values())


def test_texts_are_numbered_without_python_workers(spark, monkeypatch):
    # Large texts on their way to Python and back at once can stall a task.
    docs = spark.range(2000, numPartitions=5).selectExpr("id AS doc_id", "repeat(id::string, 50) AS text")
    for name in ("mapInArrow", "mapInPandas"):
        monkeypatch.delattr(type(docs), name)
    got = shard_documents(docs, 4).groupBy("shard").agg({"slot": "max", "*": "count"}).collect()
    assert sum(r["count(1)"] for r in got) == 2000 and all(r["max(slot)"] == r["count(1)"] - 1 for r in got)


def test_no_documents(spark):
    assert shard_documents(no_documents(spark)).count() == 0
