"""Line-first cleaning: rules judge single lines, failing lines go, and documents that lose too much go as a whole."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.words import find_words, per_row, slices, windows

SYMBOLS = b"#*$%&|<>"
_PUNCTUATION = b"!\"#$%&()*+/:;<=>?@[\\]^_`{|}~"
#: Standard sentences of page frames and licences.
BOILERPLATE = regex.compile(
    rb"(?i)\b(licen[sc]ed? under|all rights reserved|copyright \(?c?\)?|terms of (use|service)|privacy policy|"
    rb"use cookies|cookie policy|sign up|log ?in|subscribe|javascript|skip to (main )?content|powered by)\b|\xc2\xa9")
#: Separators between the entries of menus and link lists.
_MENU = regex.compile(rb"\s(?:[|>/]|\xc2\xbb|\xe2\x80\xba|\xc2\xb7)(?:\s|$)")


def punctuation_fails(line: bytes, words: list[bytes]) -> bool:
    """More than an eighth of the line is punctuation other than that of plain sentences."""
    marks = len(line) - len(line.translate(None, _PUNCTUATION))
    return len(words) > 1 and marks * 8 > sum(map(len, words))


def navigation_fails(line: bytes, words: list[bytes]) -> bool:
    """The line is a list of short entries between separators."""
    entries = len(_MENU.findall(line))
    return entries > 1 and len(words) - entries <= 4 * (entries + 1)


def boilerplate_fails(line: bytes, words: list[bytes]) -> bool:
    """A short line holds a standard sentence, or a longer line says hardly anything but a few words again and again."""
    if len(words) <= 25:
        return BOILERPLATE.search(line) is not None
    return len(set(words)) * 5 < len(words) and len(set(words)) < 100


RULES = {"punctuation": punctuation_fails, "navigation": navigation_fails, "boilerplate": boilerplate_fails}


def _clean(max_lost: float):
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True

    def judge(text: bytes) -> tuple[int, int, int, bytes]:
        """Number of repeated lines, bytes in words, bytes lost and the text of the lines that stay."""
        seen, repeated, total, lost, kept = set(), 0, 0, 0, []
        for line in text.split(b"\n"):
            words = line.split()
            if words:
                size = sum(map(len, words))
                total += size
                again = line in seen
                repeated += again
                seen.add(line)
                if again or any(fails(line, words) for fails in RULES.values()):
                    lost += size
                    continue
            kept.append(line)
        return repeated, total, lost, b"\n".join(kept)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = find_words(part["text"])
                n_words = words.counts()
                inside = np.zeros(len(words.data) + 1, np.int8)
                np.add.at(inside, words.start, 1)
                np.add.at(inside, words.end, -1)
                starts_character = (words.data & 0xC0) != 0x80
                word_chars = per_row((np.cumsum(inside)[:-1] > 0) & starts_character, words.offsets)
                n_symbols = per_row(symbol[words.data], words.offsets)
                triple, at = windows(words, 3)
                key = triple ^ words.row[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                order = np.argsort(key)
                same = key[order][1:] == key[order][:-1]
                found_twice = at[order[np.append(same, False) | np.append(False, same)]] if len(at) else at
                repeats = np.zeros(len(words.hash), bool)
                for i in range(3):
                    repeats[found_twice + i] = True
                n_repeat = np.bincount(words.row[repeats], minlength=part.num_rows)
                judged = [judge(text or b"") for text in part["text"].cast(pa.binary()).to_pylist()]
                dup_lines, total, lost, kept_text = zip(*judged, strict=True)
                base_failed = (n_words < 50) | (100 * n_repeat > 50 * n_words)
                share = np.array(lost) / np.maximum(1, total)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], *[pa.array(np.asarray(x, np.int64)) for x in (
                        n_words, word_chars, n_symbols, dup_lines, n_repeat)], pa.array(base_failed),
                     pa.array(~base_failed & (share <= max_lost)), pa.array(share),
                     pa.array(kept_text, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                     "kept", "lost_share", "kept_text"])
    return clean


def clean_lines(docs: DataFrame, max_lost: float = 0.3) -> DataFrame:
    """Drop lines that fail a rule and reject documents that lose more than ``max_lost`` of their text that way.

    Returns for every row of ``docs(doc_id, text)``, in this order:

    - ``doc_id``;
    - ``n_words``, ``word_chars``: words between ASCII white space, and the characters in them;
    - ``n_symbols``: characters of ``#*$%&|<>``;
    - ``n_dup_lines``: lines with a word that equal an earlier line;
    - ``n_repeat_words``: words in three-word windows that the text has more than once;
    - ``base_failed``: fewer than 50 words, or more than half of them repeat;
    - ``kept``: the document passes both that and the line rules;
    - ``lost_share``, ``kept_text``: share of the text in dropped lines, and the text without them.

    A line fails if it repeats an earlier one or if a rule in ``RULES`` says so.  Null and empty texts have no words
    and fail.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(
        _clean(max_lost), "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "n_repeat_words long, base_failed boolean, kept boolean, lost_share double, kept_text string")


def line_quality(spark, data_dir: str) -> DataFrame:
    """Counts and verdict of the line rules for every document."""
    return clean_lines(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("kept_text")
