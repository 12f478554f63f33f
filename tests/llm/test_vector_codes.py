"""Vector codes against plain integer arithmetic over all entries."""

import math
import random

import numpy as np

from clickloom.llm.vector_codes import choose_pivots, compress_vectors, distances, nearest_entries

SCHEMA = "vec_id long, embedding array<float>, label string, codes string, whole int"


def codes_by_hand(vectors, parts, entries, rounds):
    """``{id: (codes, error)}`` and codebooks for ``[(id, vector)]`` without repeated ids."""
    whole = {i: [math.floor(4096 * x) for x in v] for i, v in vectors}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [tuple(v[p * width:(p + 1) * width]) for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            members = [[] for _ in books[p]]
            for v in cut.values():
                members[nearest(v[p], books[p])[1]].append(v[p])
            books[p] = [tuple(sum(x) // len(m) for x in zip(*m, strict=True)) if m else old
                        for m, old in zip(members, books[p], strict=True)]
    found = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: (bytes(k for _, k in x), sum(d for d, _ in x)) for i, x in found.items()}, books


def test_codes_equal_plain_arithmetic(spark):
    rng = random.Random(1)
    centres = [[rng.gauss(0, 1) for _ in range(12)] for _ in range(9)]
    rows = [(i, [float(np.float32(x + rng.gauss(0, 0.2))) for x in rng.choice(centres)]) for i in range(400)]
    rows += [(400 + i, rows[7][1]) for i in range(50)] + [(500, [0.0] * 12), (501, [-3000.0] + [2000.0] * 11)]
    odd = [(-1, None), (-2, [None] + [1.0] * 11), (-3, [math.nan] * 12), (-4, [-math.inf] + [0.0] * 11)]
    table = spark.createDataFrame([(i, v, "x", "y", 1) for i, v in rows + odd], SCHEMA).repartition(5)
    coded, books = compress_vectors(table, 3, 8, 4)
    expected, expected_books = codes_by_hand(rows, 3, 8, 4)
    assert {r.vec_id: (bytes(r.codes), r.error) for r in coded.collect()} == expected
    assert books.tolist() == [[list(x) for x in book] for book in expected_books]


def test_bounds_spare_distances_but_no_nearest_entry():
    rng = np.random.default_rng(2)
    parts = rng.integers(-20, 20, (16, 4))[rng.integers(0, 16, 3000)] * 50 + rng.integers(-40, 40, (3000, 4))
    book = np.concatenate([parts[:15], parts[:1]])
    pivots = choose_pivots(book[None], 4)[0]
    away = np.sqrt(distances(parts[:, None], pivots[None])).astype(np.float32)
    entry, best, computed = nearest_entries(parts, away, book, pivots)
    every = distances(parts[:, None], book[None])
    assert (entry == every.argmin(axis=1)).all() and (best == every.min(axis=1)).all()
    assert computed < every.size / 3


def test_odd_tables(spark):
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (1, [0.0, 2.0]), (None, [5.0, 5.0]), (2, [1.0]), (3, [1e30, 0.0])]
    table = spark.createDataFrame([(i, v, None, None, None) for i, v in rows], SCHEMA)
    coded, books = compress_vectors(table, 2, 16, 2)
    assert sorted(str(r.vec_id) for r in coded.collect()) == ["1", "1", "1", "3", "None"] and books.shape == (2, 2, 1)
    for none in (table.limit(0), table.where("vec_id is null")):
        coded, books = compress_vectors(none)
        assert coded.count() == 0 and not books.size
