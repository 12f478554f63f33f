"""Line rules, language, importance sample, toxicity and word pieces on small made-up texts."""

import random

import numpy as np
import pyarrow as pa

from clickloom.llm.importance import importance_sample
from clickloom.llm.languages import identify_languages, learn_dictionaries
from clickloom.llm.line_rules import clean_lines
from clickloom.llm.piece_counts import PieceCounter, piece_counts
from clickloom.llm.toxicity import (_disguised, _word_lists, character_model, decode, learn_toxic_words,
                                    toxicity_scores)
from tests.llm.corpus import made_up_words, no_documents, odd_documents


def test_line_rules_drop_lines_and_reject_documents(spark):
    rng = random.Random(1)
    prose = [" ".join(made_up_words(rng, 30)) + "." for _ in range(5)]
    menu = " | ".join(made_up_words(rng, 40))
    docs = odd_documents(spark, ["\n".join([*prose, "Licensed under the MIT licence.", prose[0]]), "\n".join([prose[0], menu])])
    got = {r.doc_id: r for r in clean_lines(docs).collect()}
    assert got[10].kept and got[10].kept_text == "\n".join(prose) and got[10].n_dup_lines == 1
    assert not got[11].kept and not got[11].base_failed and got[11].n_symbols == 39
    assert all(got[i].base_failed and not got[i].kept for i in range(1, 7))
    assert (got[5].n_words, got[5].n_repeat_words, got[5].word_chars) == (50_000, 50_000, 200_000)
    assert (got[6].n_words, got[6].word_chars) == (3, 7)


def test_language_of_made_up_tongues(spark):
    # Two made-up languages with syllables of their own.
    rng = random.Random(2)
    tongue = lambda parts: " ".join("".join(rng.choices(parts, k=3)) for _ in range(120))
    north, south = ["ka", "tor", "vik", "sund"], ["lo", "mia", "rei", "zo"]
    rows = [(i, tongue(north if i % 2 else south), "n" if i % 2 else "s") for i in range(60)]
    learned = learn_dictionaries(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    docs = odd_documents(spark, [tongue(north), tongue(south), "123 !!"])
    got = {r.doc_id: r for r in identify_languages(docs, learned).collect()}
    assert (got[10].lang_pred, got[11].lang_pred, got[12].lang_pred) == ("n", "s", "und")
    assert got[10].accepted and got[10].score > 0.9 and all(0 <= r.score <= 1 for r in got.values())
    assert [got[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3
    assert {r.lang_pred for r in identify_languages(docs, ()).collect()} == {"und"}


def test_dictionaries_hold_each_text_once_and_not_only_beginnings(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=8))
    copied = "copied " + " ".join(word() for _ in range(60))
    long = ["beginning " + " ".join(word() for _ in range(2000)) for _ in range(20)]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate([copied] * 200 + long)],
                                 "doc_id long, text string, lang string")
    (_, content), = learn_dictionaries(docs)
    assert content.count(copied.encode()) == 1
    assert content.count(b"beginning") < 5 and len(content) > 20 * 1400


def test_importance_sample_prefers_target_and_has_exact_size(spark):
    rng = random.Random(3)
    good = [" ".join(made_up_words(rng, 60)) for _ in range(60)]
    bad = [" ".join(made_up_words(rng, 60, start=1000)) for _ in range(33)]
    docs = odd_documents(spark, good + bad)
    target = spark.createDataFrame([(" ".join(made_up_words(rng, 60)),) for _ in range(50)], "text string")
    got = importance_sample(docs, target, share=0.6).collect()
    kept = {r.doc_id for r in got if r.kept}
    assert sum(r.kept for r in got) == 60
    assert len(kept & set(range(10, 70))) >= 52
    assert kept == {r.doc_id for r in importance_sample(docs.repartition(3), target, share=0.6).collect() if r.kept}


def test_disguised_insults_are_read(spark):
    # Made-up texts in which "grobnik" and "slurvo" stand for insults.
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(300):
        words = made_up_words(rng, 40)
        words = ["abcdefghijklmnop"[int(c)] if c.isdigit() else c for c in " ".join(words)]
        text, toxic = "".join(words), i % 3 == 0
        rows.append((i, text + (" grobnik " + "slurvo." if toxic else ".")))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = character_model(docs)
    assert [decode(x, model) for x in ("gr0bn1k", "g r o b n i k", "slurvooooo", "$lurvo")] == [
        "grobnik", "grobnik", "slurvo", "slurvo"]
    weights = learn_toxic_words(docs, spark.createDataFrame(labels, "doc_id long, toxic int"), model)
    tests = odd_documents(spark, ["you gr0bn1k !", "such a S L U R V O", "nothing here", "GROBNIK"])
    got = {r.doc_id: r.predicted for r in toxicity_scores(tests, model, weights).collect()}
    assert got == {1: 0, 2: 0, 3: 0, 4: 0, 5: 0, 6: 0, 10: 1, 11: 1, 12: 0, 13: 1}
    # Disguised only at the end, or behind a quotation mark.
    ends = odd_documents(spark, ["such a slurv0", "a slurv0, really", "SLURV0!", 'a "$lurvo"', "nothing here!", "room 455"])
    got = {r.doc_id: r.predicted for r in toxicity_scores(ends, model, weights).collect() if r.doc_id >= 10}
    assert got == {10: 1, 11: 1, 12: 1, 13: 1, 14: 0, 15: 0}
    # Spaces between all letters of a long text, with the insult at different places.
    spaced = odd_documents(spark, [" ".join("wbc" * n + "slurvo" + "wbc" * 70) for n in range(60, 70)])
    assert all(r.predicted for r in toxicity_scores(spaced, model, weights).collect() if r.doc_id >= 10)


def test_words_that_end_in_lookalikes_are_decoded():
    # Misspellings made up for this test.
    texts = ["so worthle$$", "worthle55", "idio7", "idi07.", "a$$", "455", "abc", "in 2014 or 1,000"]
    assert _disguised(pa.array(texts))[0] == ["worthle$$", "worthle55", "idio7", "idi07.", "a$$"]


def test_only_near_copies_fall_into_one_family():
    # Long texts that share most of a small vocabulary, then copies of one text with a word added.
    rng = random.Random(6)
    words = ["".join(rng.choices("bcdfghklmnprstvwz", k=7)) for _ in range(400)]
    texts = [" ".join(rng.sample(words, 150)) for _ in range(300)]
    copies = [f"{texts[0]} {word}" for word in words[:100]]
    batch = pa.record_batch({"toxic": pa.array([0] * 400, pa.int32()), "text": texts + copies})
    family = pa.Table.from_batches(_word_lists(np.zeros((28**3, 28)))([batch]))["family"].to_pylist()
    assert len(set(family[:300])) >= 295
    assert family[300:].count(family[0]) >= 90


def test_piece_counter_is_greedy():
    rng = random.Random(5)
    pieces = {(x,) for x in range(3)} | {tuple(rng.choices(range(3), k=rng.randint(2, 6))) for _ in range(30)}
    counter = PieceCounter([list(x) for x in pieces])
    for _ in range(500):
        word, at, n = rng.choices(range(3), k=rng.randint(0, 20)), 0, 0
        while at < len(word):
            at += max(k for k in range(1, 7) if tuple(word[at:at + k]) in pieces)
            n += 1
        assert counter.count(word) == n


def test_piece_counts_of_odd_texts(spark):
    got = {r.doc_id: r for r in piece_counts(odd_documents(spark, ["the the"])).collect()}
    assert [got[i].n_tokens for i in (1, 2, 3)] == [0, 0, 0]
    assert got[10].n_words == 2 and got[10].n_tokens == 2 and got[5].n_tokens == 50_000


def test_no_documents(spark):
    none = no_documents(spark)
    assert clean_lines(none).count() == piece_counts(none).count() == importance_sample(none, none).count() == 0
    assert learn_dictionaries(none) == ()
    model = character_model(none)
    weights = learn_toxic_words(none, none.selectExpr("doc_id", "1 toxic"), model)
    assert toxicity_scores(odd_documents(spark), model, weights).count() == 7
