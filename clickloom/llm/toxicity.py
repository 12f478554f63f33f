"""Toxicity scores for texts whose insults may be disguised.

Disguised words (``1d10t``, ``i d i o t``, ``idiooot``) are read as the output of a noisy channel.  Every character
has several possible originals; Viterbi decoding picks the sequence that a character language model of the corpus finds
most likely.  Words without such characters have one reading and stay as they are.  The restored words are then
compared with words that mark toxic texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.words import find_words, mix, seeded, slices
from clickloom.operators.distribution import checkpointed

#: Most texts of each label that the word weights are fitted on.
LABELLED_TEXTS = 10_000
#: A word's weight is its log ratio less so many standard errors, so a word seen in few texts needs others beside it.
MARGIN = 2.0
#: Least word hashes that near copies of a text must share; with few of them, unrelated long texts do too.
FAMILY_HASHES = 8
#: Originals of the characters used in disguises.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s",
              "!": "i", "|": "il", "+": "t", "*": "aeiou"}
#: Characters put between the letters of a word.
FILLERS = "._-~"
_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[:128] = 0
_LETTERS[97:123] = np.arange(97, 123)
_CODES = np.where(_LETTERS >= 128, 27, np.maximum(0, _LETTERS.astype(np.int64) - 96))
_LETTER, _DISGUISE, _FILLER = (np.zeros(256, bool) for _ in range(3))
_LETTER[97:123] = True
_DISGUISE[[ord(c) for c in LOOKALIKES]] = True
_FILLER[[ord(c) for c in FILLERS]] = True
_SIDE = 28


def _lower(column: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.fill_null(column, ""))


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_SIDE**4, np.int64)
    for batch in batches:
        for part in slices(batch):
            codes = _CODES[np.frombuffer("\n".join(_lower(part["text"]).to_pylist()).encode(), np.uint8)]
            codes = codes[(codes > 0) | np.append(True, codes[:-1] > 0)[:len(codes)]]
            grams = ((codes[:-3] * _SIDE + codes[1:-2]) * _SIDE + codes[2:-1]) * _SIDE + codes[3:]
            counts += np.bincount(grams, minlength=len(counts))
    found = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["gram", "n"])


def character_model(docs: DataFrame) -> np.ndarray:
    """Log probability of each letter after the three before it, over all of ``docs(text)``."""
    counts = np.zeros(_SIDE**4)
    for row in docs.select("text").mapInArrow(_count_grams, "gram long, n long").groupBy("gram").agg(F.sum("n")).collect():
        counts[row[0]] = row[1]
    counts = counts.reshape(-1, _SIDE)
    shorter = counts.reshape(_SIDE, -1, _SIDE).sum(axis=0)
    shorter = (shorter + 0.1) / (shorter + 0.1).sum(axis=1, keepdims=True)
    smooth = counts + 2 * np.tile(shorter, (_SIDE, 1))
    return np.log(smooth / smooth.sum(axis=1, keepdims=True)).astype(np.float32)


def decode(word: str, model: np.ndarray) -> str:
    """Most likely original of a lower-case word; a space in it may join or divide."""
    end = len(word)
    while end and (word[end - 1] == "!" or not (word[end - 1].isalnum() or word[end - 1] in LOOKALIKES)):
        end -= 1
    lattice: list[tuple[str, ...]] = []
    at = 0
    while at < len(word):
        c, run = word[at], 1
        while at + run < len(word) and word[at + run] == c:
            run += 1
        if c == " ":
            lattice.append(("", " "))
        elif c in FILLERS:
            lattice.append(("",))
        else:
            # After the last letter an exclamation mark may be just that.
            readings = ("i", "") if c == "!" and at >= end else tuple(LOOKALIKES.get(c, c))
            lattice += [readings] * min(run, 2) if run < 3 else [tuple(x * n for x in readings for n in (1, 2))]
        at += run
    # Each path is a chain of (rest of the chain, reading), so that its length does not slow down a step.
    best: dict[int, tuple[float, tuple]] = {0: (0.0, ())}
    for readings in [*lattice, (" ",)]:
        reached: dict[int, tuple[float, tuple]] = {}
        for context, (score, path) in best.items():
            for reading in readings:
                state, total = context, score
                for c in reading:
                    code = ord(c) - 96 if "a" <= c <= "z" else 0 if c == " " else 27
                    total += float(model[state, code])
                    state = (state * _SIDE + code) % _SIDE**3
                if state not in reached or total > reached[state][0]:
                    reached[state] = total, (path, reading)
        best = reached
    path, text = max(best.values(), key=lambda x: x[0])[1], []
    while path:
        path, reading = path
        text.append(reading)
    return "".join(reversed(text)).strip()


def _disguised(column: pa.Array) -> tuple[list[str], np.ndarray]:
    """Words of lower-case texts that have more than one reading, and their rows."""
    words = find_words(column)
    if not len(words.start):
        return [], np.zeros(0, np.int64)
    data = np.concatenate([words.data, np.zeros(2, np.uint8)])
    letter, odd, filler = _LETTER[data], _DISGUISE[data], _FILLER[data]
    starts = np.zeros(len(data), bool)
    starts[words.start] = True
    # Look-alikes stand for letters where they touch one, be it before or after them; plain numbers stay numbers.
    mixed = ((odd[:-1] & letter[1:] | letter[:-1] & odd[1:]) & ~starts[1:])[:-1]
    spread = np.zeros(len(mixed), bool)
    spread[:-2] = letter[:-4] & filler[1:-3] & letter[2:-2] & filler[3:-1]
    same = letter[:-2] & (data[:-2] == data[1:-1]) & (data[:-2] == data[2:])
    which = np.unique(np.searchsorted(words.start, np.flatnonzero(mixed | spread | same), side="right") - 1)
    found, rows = [words.word(i) for i in which], [words.row[which]]
    single = (words.end - words.start == 1) & (letter | odd)[words.start]
    linked = single[1:] & single[:-1] & (words.row[1:] == words.row[:-1])
    edges = np.flatnonzero(np.diff(np.concatenate([[0], linked.astype(np.int8), [0]])))
    lone = []
    for first, last in zip(edges[::2], edges[1::2], strict=True):
        if last - first >= 3:
            letters = data[words.start[first:last + 1]].tobytes().decode()
            # The first letter may be a word of its own, as in "a f o o l".
            for at in (0, 1):
                if len(set(letters[at:])) > 2:
                    found.append(" ".join(letters[at:]))
                    lone.append(words.row[first])
    return found, np.concatenate([*rows, np.array(lone, np.int64)])


def _restored_words(column: pa.Array, model: np.ndarray, known: dict[str, str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and rows of the words of each text, with the restored forms of its disguised ones."""
    column = _lower(column)
    plain = find_words(column, _LETTERS)
    found, rows = _disguised(column)
    if len(known) > 200_000:
        known.clear()
    for word in found:
        if word not in known:
            known[word] = decode(word, model)
    restored = find_words(pa.array([known[word] for word in found], pa.string()), _LETTERS)
    return np.concatenate([plain.hash, restored.hash]), np.concatenate([plain.row, rows[restored.row]])


def _word_lists(model: np.ndarray):
    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, str] = {}
        for batch in batches:
            for part in slices(batch):
                hashes, rows = _restored_words(part["text"], model, known)
                order = np.lexsort((hashes, rows))
                hashes, rows = hashes[order], rows[order]
                new = np.append(True, (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1]))[:len(rows)]
                hashes, ends = hashes[new], np.cumsum(np.bincount(rows[new], minlength=part.num_rows))
                filled = np.diff(ends, prepend=0) > 0
                begins = np.append(0, ends)[:-1][filled]
                family = np.zeros(part.num_rows, np.uint64)
                for seed in range(1, FAMILY_HASHES + 1):
                    if len(hashes):
                        family[filled] = mix(family[filled] + np.minimum.reduceat(seeded(hashes, seed), begins))
                yield pa.RecordBatch.from_arrays(
                    [part["toxic"], pa.array(family.view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(hashes.view(np.int64)))],
                    ["toxic", "family", "words"])
    return lists


def learn_toxic_words(docs: DataFrame, labels: DataFrame, model: np.ndarray, most: int = LABELLED_TEXTS) -> dict:
    """Word weights from labelled texts: log ratios of how often toxic and other texts hold a word.

    The fit is bounded: of each label in ``labels(doc_id, toxic)`` the ``most`` documents whose ids have the smallest
    hashes.  Near copies of a text, which share the least of each of ``FAMILY_HASHES`` hashes of their words, count
    once.  All words of these texts are judged, so the number of weights is bounded with the texts.
    """
    total = {row[0]: row[1] for row in labels.where("toxic is not null").groupBy("toxic").count().collect()}
    if len(total) < 2:
        return {"base": -9.0 if 0 in total else 9.0 if total else 0.0, "words": {}}
    chosen = None
    for label in (0, 1):
        part = labels.where(F.col("toxic") == label).select("doc_id", F.col("toxic").cast("int").alias("toxic")) \
            .orderBy(F.xxhash64("doc_id")).limit(most)
        chosen = part if chosen is None else chosen.unionByName(part)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    lists = checkpointed(texts.mapInArrow(_word_lists(model), "toxic int, family long, words array<long>")
                         .dropDuplicates(["toxic", "family"]))
    bad, n_texts = lists.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    good, share = n_texts - bad, (bad + 0.5) / (n_texts + 1)
    words = lists.select("toxic", F.explode("words").alias("word")) \
        .groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")) \
        .where((F.col("bad") >= 3) & (F.col("bad") * (1 - share) > 4 * share * (F.col("n") - F.col("bad"))))
    found = {}
    for row in words.collect():
        n, hits = row.n, row.bad
        chance = hits * np.log(hits / n / share) + ((n - hits) * np.log((n - hits) / n / (1 - share)) if n > hits else 0)
        if chance > np.log(bad + good):
            ratio = np.log((hits + 0.5) / (bad + 1)) - np.log((n - hits + 0.5) / (good + 1))
            weight = float(ratio - MARGIN * np.sqrt(1 / (hits + 0.5) + 1 / (n - hits + 0.5)))
            if weight > 0:
                found[row.word] = weight
    return {"base": float(np.log(total[1] / total[0])), "words": found}


def _score(model: np.ndarray, weights: dict):
    lexicon = np.array(sorted(x % 2**64 for x in weights["words"]), np.uint64)
    value = np.array([weights["words"][int(x)] for x in lexicon.view(np.int64)])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, str] = {}
        for batch in batches:
            for part in slices(batch):
                total = np.full(part.num_rows, weights["base"] - 1.0)
                if len(lexicon):
                    hashes, rows = _restored_words(part["text"], model, known)
                    at = np.minimum(np.searchsorted(lexicon, hashes), len(lexicon) - 1)
                    hit = lexicon[at] == hashes
                    pairs = np.unique(rows[hit] * len(lexicon) + at[hit])
                    np.add.at(total, pairs // len(lexicon), value[pairs % len(lexicon)])
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(1 / (1 + np.exp(-total)))], ["doc_id", "score"])
    return score


def toxicity_scores(docs: DataFrame, model: np.ndarray, weights: dict, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every row of ``docs(doc_id, text)`` as ``(doc_id, score, predicted)``.

    ``score`` rises from 0 to 1 with the likelihood of a toxic label; ``predicted`` is 1 from ``threshold`` on.  Null
    and empty texts get the score of a text without any telling word.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(_score(model, weights), "doc_id long, score double") \
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def is_held_out() -> Column:
    """Whether a document is kept apart for measuring: a quarter of all, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def scored_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of ``docs``, learned from the labels of the documents that are not held out."""
    model = character_model(docs)
    return toxicity_scores(docs, model, learn_toxic_words(docs, labels.where(~is_held_out()), model))


def document_toxicity(spark, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    found = scored_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                             spark.read.parquet(f"{data_dir}/labels.parquet"))
    return found.select("doc_id", is_held_out().alias("held_out"), "score", "predicted")
