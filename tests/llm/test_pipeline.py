"""Every pipeline stage with repeated rows, missing ids, null texts and columns of its own."""

import random
from collections import Counter

import pytest

from corpus_pipeline import STAGES
from tests.llm.corpus import made_up_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, bucket string"


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    """Made-up documents, and a folder with labels and a benchmark item."""
    rng = random.Random(1)
    texts = [" ".join(made_up_words(rng, 60, start=500 * i)) for i in range(6)]
    rows = [(1, texts[0]), (2, texts[1]), (2, texts[1]), (2, texts[1]), (None, texts[2]), (None, texts[3]), (3, None),
            (4, texts[0] + " end"), (5, texts[4] + " " + " ".join(texts[1].split()[:30])), (6, texts[5])]
    docs = spark.createDataFrame([(i, t, "en", None, len(t or ""), True, "x") for i, t in rows], SCHEMA)
    folder = str(tmp_path_factory.mktemp("inputs"))
    spark.createDataFrame([(i, 0) for i in range(1, 6)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, " ".join(texts[5].split()[10:40]))], "item_id long, text string") \
        .write.parquet(f"{folder}/benchmark.parquet")
    return docs, folder, texts


def ids_after(spark, inputs, stage):
    docs, folder, _ = inputs
    rows = dict(STAGES)[stage](spark, docs, folder)
    assert rows.columns == docs.columns
    return Counter("made" if r.doc_id < 0 else r.doc_id for r in rows.collect())


def test_stages_keep_repeated_rows_and_rows_without_id(spark, inputs):
    everything = Counter({1: 1, 2: 3, 3: 1, 4: 1, 5: 1, 6: 1, "made": 2})
    assert ids_after(spark, inputs, "toxicity") == everything
    assert ids_after(spark, inputs, "benchmark_leaks") == everything - Counter([6])


def test_one_row_of_each_group_stays(spark, inputs):
    assert ids_after(spark, inputs, "near_duplicates") == Counter({1: 1, 2: 1, 3: 1, 5: 1, 6: 1, "made": 2})


def test_repeated_passages_are_cut_once(spark, inputs):
    docs, folder, texts = inputs
    rows = dict(STAGES)["repeated_passages"](spark, docs, folder).collect()
    assert Counter(r.doc_id for r in rows if r.doc_id > 0) == Counter({1: 1, 2: 3, 3: 1, 4: 1, 5: 1, 6: 1})
    assert {r.text for r in rows if r.doc_id == 5} == {texts[4]} and sum(r.doc_id < 0 for r in rows) == 2


def test_every_row_is_packed(spark, inputs):
    docs, folder, _ = inputs
    pieces = dict(STAGES)["packing"](spark, docs, folder).collect()
    ends = Counter(r.doc_id for r in pieces if r.start + r.length == r.doc_tokens)
    assert sum(ends.values()) == docs.count() and ends[2] == 3


@pytest.mark.parametrize("stage", [name for name, _ in STAGES])
def test_no_documents(spark, inputs, stage):
    docs, folder, _ = inputs
    assert dict(STAGES)[stage](spark, docs.limit(0), folder).count() == 0
