"""Periodic runs against a direct search over all periods."""

import random

import pyarrow as pa
import pytest

from clickloom.llm.periodic_runs import collapse_runs, find_runs, run_digest
from clickloom.llm.words import find_words
from tests.llm.corpus import no_documents, odd_documents


def runs_by_hand(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            size = end - at + period
            if end > at and size >= max(6, 4 * period):
                found.setdefault((at, size), period)
            at = end + 1
    return sorted((start, size, period) for (start, size), period in found.items())


def repetitive_text(rng):
    """Random words with periodic parts, also within each other."""
    words = []
    while len(words) < rng.randrange(400):
        part = rng.choices("abcdefgh"[:rng.randint(1, 8)], k=rng.randint(1, 60))
        if rng.random() < 0.4:
            part = (part * 3)[:rng.randint(1, 90)] + rng.choices("xyz", k=rng.randrange(3))
        part = (part * rng.choice([1, 3, 4, 5, 9]))
        words += part[:len(part) - rng.randrange(min(9, len(part)))]
    return words


def test_runs_equal_search_over_all_periods():
    rng = random.Random(1)
    texts = [repetitive_text(rng) for _ in range(400)]
    texts += [("a" * n + "b") * 5 for n in (3, 30, 99)] + ["ab" * 400, "a", ""]
    texts.append((list("abracadabra") * 20 + list("xyzzy") * 5) * 6)
    words = find_words(pa.array([" ".join(x) for x in texts]))
    start, end, period = find_runs(words)
    row = words.row[start]
    got = [[] for _ in texts]
    for i, at, size, p in zip(row, start - words.first()[row], end - start, period, strict=True):
        got[i].append((at, size, p))
    expected = [runs_by_hand(x) for x in texts]
    assert got == expected
    assert len({p for runs in expected for _, _, p in runs}) > 50


@pytest.mark.parametrize("seed", range(3))
def test_random_words_of_few_letters(seed):
    rng = random.Random(seed)
    text = rng.choices("ab", k=3000)
    words = find_words(pa.array([" ".join(text)]))
    start, end, period = find_runs(words)
    assert list(zip(start, end - start, period, strict=True)) == runs_by_hand(text)


def test_first_period_is_kept(spark):
    docs = odd_documents(spark, ["so " + "la la  land\n" * 5 + "end", "x y " * 2])
    got = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert got[10].kept_text == "so la la land end" and got[10].runs == [(1, 15, 3)]
    assert got[11].kept_text == "x y x y" and got[11].runs == []
    assert got[5].kept_text == "long" and got[5].runs == [(0, 50_000, 1)]
    assert [(got[i].n_words, got[i].runs, got[i].kept_text) for i in (1, 2, 3)] == [(0, [], "")] * 3
    assert collapse_runs(docs).count() == docs.count() and collapse_runs(no_documents(spark)).count() == 0
    digest = {r.doc_id: r for r in run_digest(collapse_runs(docs)).collect()}
    assert digest[10][1:6] == (1, 1, 15, 3, 5000) and digest[1][1:6] == (0, None, None, None, None)
