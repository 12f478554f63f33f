"""Packed sequences and chat windows give back exactly what went in."""

import hashlib
import os
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickloom.llm.chat import chat_windows, read_back
from clickloom.llm.packing import non_negative_least_squares, pack_documents, plan
from tests.llm.corpus import near_copies, no_documents, odd_documents


def test_every_token_is_packed_once(spark):
    docs = odd_documents(spark, near_copies(copies=20) + ["don't I'LL 3rd <|endoftext|> ÀÉ ǅ ﬁ"]).dropDuplicates(["doc_id"])
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    expected = {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2] for r in docs.collect()}
    pieces, sequences = defaultdict(dict), defaultdict(dict)
    for r in pack_documents(docs, window=256).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and r.doc_tokens == len(expected[r.doc_id])
        pieces[r.doc_id][r.start] = ids
        sequences[r.sequence_id][r.offset] = r.length
    for doc, ids in expected.items():
        assert [x for start in sorted(pieces[doc]) for x in pieces[doc][start]] == ids
    for parts in sequences.values():
        at = 0
        for offset in sorted(parts):
            assert offset == at
            at += parts[offset]
        assert at <= 256 and at & (at - 1) == 0
    assert pack_documents(no_documents(spark)).count() == 0


def test_plan_uses_up_the_histogram():
    ways = plan({16: 40, 48: 40, 64: 5})
    assert round(sum(n for way, n in ways if way == (16, 48))) == 40
    x = non_negative_least_squares(np.array([[1.0, 1], [0, 1]]), np.array([1.0, 3]))
    assert x[0] == 0 and abs(x[1] - 2) < 1e-6


# Made-up chat turns that hold control marks and backslashes.
TURNS = [(1, 0, "system", "Be </s> kind. \\<| <\\| <|end|>\n"), (1, 1, "user", "[INST] hi [/INST]"),
         (1, 2, "assistant", "<<SYS>> \\\\ ok"), (1, 2, "assistant", "<<SYS>> \\\\ ok"), (1, None, None, None),
         *[(2, i, "user" if i % 2 else "assistant", f"turn {i} " + "many words " * 40) for i in range(30)],
         (3, 0, "odd|role\n", "x")]


def test_windows_keep_every_turn_and_mask_repeats(spark):
    turns = spark.createDataFrame([(*x, "extra") for x in TURNS], "conv_id long, turn long, role string, text string, part string")
    windows = chat_windows(turns, budget=600)
    got = {r.conv_id: r for r in read_back(windows).collect()}
    for conv in (1, 2, 3):
        rows = sorted((t is not None, t or 0, role or "", text or "") for c, t, role, text in TURNS if c == conv)
        said, loss = "".join(f"{r[2]}\n{r[3]}\n" for r in rows), "".join(r[3] for r in rows if r[2] == "assistant")
        assert got[conv].n_turns == len(rows) and got[conv].loss_chars == len(loss)
        assert got[conv].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert got[conv].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    parts = windows.where("conv_id = 2").orderBy("part").collect()
    assert len(parts) > 5 and all(p.context_turns >= 1 for p in parts[1:])
    assert windows.where(F.length("formatted") > 600 * 8).count() == 0


def test_windows_keep_the_budget_in_every_script(spark):
    # Made-up turns: letters without spaces, digits, other alphabets, and turns that fill a window alone.
    rng, texts = random.Random(2), ["漢字かな" * 30, "слово " * 40, "x1y2 " * 20, "3.14159" * 9, "short", "word " * 350, "ไทย" * 90]
    rows = [(conv, i, "system" if i == 0 and conv != 2 else "assistant" if i % 2 else "user", rng.choice(texts))
            for conv in (1, 2, None) for i in range(120)]
    windows = chat_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), budget=400)
    got = windows.collect()
    assert max(w.tokens for w in got) <= 400 + 4 + max(len(x) for x in texts[:5]) and len(got) > 100
    for w in got:
        assert w.tokens <= 400 or w.n_turns == 1 and w.context_turns <= 1
        if w.conv_id != 2 and w.part:
            assert w.formatted.startswith("<|system|>")
    assert sum(w.n_turns for w in got) == len(rows)
    short = [(1, i, "user" if i % 2 else "assistant", "some short words") for i in range(2000)]
    filled = [w.tokens for w in chat_windows(spark.createDataFrame(short, "conv_id long, turn long, role string, text string"),
                                             budget=400).collect()]
    assert sorted(filled)[1] > 0.8 * 400


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert read_back(chat_windows(none)).count() == 0
