"""Near duplicates, repeated passages and benchmark leaks against direct statements of their rules."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from clickloom.llm.benchmark_leaks import RADIUS, HammingIndex, benchmark_leaks, sim_hashes, weighted_similarity
from clickloom.llm.components import components
from clickloom.llm.near_duplicates import _signer, near_duplicates, parities, super_min_hash
from clickloom.llm.repeated_passages import remove_repeated_passages
from clickloom.llm.words import mix
from tests.llm.corpus import near_copies, no_documents, odd_documents


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def groups_by_hand(texts, k, percent):
    sets = {}
    for doc, text in texts.items():
        w = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(w[i:i + k]) for i in range(len(w) - k + 1)} if len(w) >= k else {tuple(w)} if w else set()
    group = {doc: doc for doc in texts}
    for a in sorted(texts):
        for b in texts:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                lo, hi = sorted((group[a], group[b]))
                group = {doc: lo if g == hi else g for doc, g in group.items()}
    return {doc: (len(sets[doc]), group[doc]) for doc in texts}


@pytest.mark.parametrize("k,percent", [(3, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(spark, k, percent):
    docs = odd_documents(spark, near_copies() + ["one two", "One TWO", "one  two three"])
    texts = {r.doc_id: r.text for r in docs.collect()}
    got = near_duplicates(docs, k, percent).collect()
    assert len(got) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == groups_by_hand(texts, k, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_signatures_estimate_similarity():
    a = mix(np.arange(1, 1001, dtype=np.uint64))
    b = mix(np.arange(201, 1201, dtype=np.uint64))
    signatures = super_min_hash(np.concatenate([a, b]), np.repeat([0, 1], 1000), 2)
    assert abs((signatures[0] == signatures[1]).mean() - 800 / 1200) < 0.2
    few = super_min_hash(a[:2], np.zeros(2, np.int64), 1)
    assert len(np.unique(few >> np.uint64(56))) > 1 and not (few == np.uint64(2**64 - 1)).any()


def test_copies_have_equal_keys_wherever_they_stand():
    texts = [x for text in near_copies() for x in (text, "a copy of these few words")]
    batch = pa.record_batch({"doc_id": pa.array(range(len(texts)), pa.int64()), "text": texts})
    signed = pa.Table.from_batches(_signer(3)([batch])).to_pylist()
    assert len({(r["set_1"], r["set_2"]) for r in signed[1::2]}) == 1
    assert len({(r["set_1"], r["set_2"]) for r in signed}) == len(set(texts))


def test_sets_differ_in_at_least_as_many_shingles_as_parities():
    hashes = mix(np.arange(1, 5001, dtype=np.uint64))
    for apart in (0, 1, 30, 2000):
        sets = np.concatenate([hashes[:3000], hashes[apart:3000], hashes[3000:3000 + apart]])
        a, b = parities(sets, np.repeat([0, 1], 3000), 2)
        differing = sum(int(x).bit_count() for x in (a ^ b).view(np.uint64))
        assert differing <= 2 * apart and differing % 2 == 0
        assert apart != 30 or differing > 50


@pytest.mark.parametrize("edit", ["replaced", "cut", "grown"])
def test_many_edited_copies_equal_all_pairs(spark, edit):
    texts = near_copies(seed=8, families=2, copies=60, length=60)
    rng = random.Random(4)
    if edit == "cut":
        texts = [" ".join(t.split()[rng.randrange(9):60 - rng.randrange(9)]) for t in texts]
    if edit == "grown":
        texts = [t + " more" * rng.randrange(2) + "".join(f" m{i}" for i in range(rng.randrange(12))) for t in texts]
    docs = odd_documents(spark, texts)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, 3, 85).collect()}
    assert got == groups_by_hand({r.doc_id: r.text for r in docs.collect()}, 3, 85)
    assert 10 < len({group for _, group in got.values()}) < len(got) - 10


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(200)] + [(900, 901), (901, 900), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in components(links.repartition(5)).collect()}
    assert got == {**dict.fromkeys(range(201), 0), 900: 900, 901: 900}


def test_repeated_passages_equal_direct_statement(spark):
    texts = near_copies(seed=5) + ["a b c d e f g a b c d e f g", "x " * 40]
    docs = odd_documents(spark, texts)
    first, expected, k = {}, {}, 5
    by_id = {r.doc_id: r.text for r in docs.collect()}
    for doc, text in sorted(by_id.items()):
        w, gone = words_of(text), set()
        for i in range(len(w) - k + 1):
            if first.setdefault(tuple(w[i:i + k]), doc) != doc:
                gone |= set(range(i, i + k))
        expected[doc] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone) if gone else text or "")
    got = remove_repeated_passages(docs, k).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text or "") for r in got} == expected
    assert sum(x[1] for x in expected.values()) > 1000


def test_benchmark_items_are_found_in_longer_texts(spark):
    items = ["alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau phi",
             "short item", None, ""]
    changed = items[0].replace("phi", "chi")
    docs = odd_documents(spark, ["before " * 9 + items[0].upper() + " after" * 9, "so " + changed + " on",
                                 items[0][:60], "a short item here", "shorter item"])
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id): (round(r.similarity, 2), r.first_word) for r in benchmark_leaks(docs, table).collect()}
    assert got == {(10, 0): (1.0, 9), (11, 0): (0.88, 0), (13, 1): (1.0, 1)}


def test_hamming_index_finds_all_within_radius_and_tries_few():
    prints = mix(np.arange(1, 3000, dtype=np.uint64))
    index, wanted = HammingIndex(prints.tolist()), prints[:200].copy()
    for i in range(len(wanted)):
        for bit in range(i % 25):
            wanted[i] ^= np.uint64(1 << (bit * 7 + i) % 64)
    assert list(index.near(wanted)) == [(i, j) for i, x in enumerate(wanted.tolist()) for j, y in enumerate(prints.tolist())
                                        if (x ^ y).bit_count() <= RADIUS]
    assert len(index.candidates(wanted)[0]) < 0.2 * len(wanted) * len(prints)


def test_windows_as_similar_as_the_threshold_are_within_the_radius():
    rng, found, similar = np.random.default_rng(5), 0, 0
    for size in np.repeat([12, 30, 80, 300], 250).tolist():
        item = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        window = item.copy()
        changed = size // 9
        window[:changed] = rng.integers(0, 1 << 63, changed, dtype=np.uint64)
        similar += weighted_similarity(Counter(item.tolist()), Counter(window.tolist())) >= 0.8
        found += list(HammingIndex(sim_hashes(item, size)).near(sim_hashes(window, size))) == [(0, 0)]
    assert similar == 1000 and found >= 995


def test_no_documents(spark):
    none = no_documents(spark)
    assert near_duplicates(none).count() == remove_repeated_passages(none).count() == 0
    assert benchmark_leaks(none, none.selectExpr("doc_id item_id", "text")).count() == 0
