"""Stretches of text that repeat with a fixed period, found by string synchronizing sets.

A text that says the same few words, or the same few lines, over and over is a run: its word sequence equals itself
shifted by a period.  Trying every period would take time that grows with the square of the text.  Instead a few
positions are selected for each power of two, ``scale``.  A position is selected by hashes of the ``scale`` words
after each place nearby, so places with equal words around them are selected alike.  Within a run whose period lies
between ``scale`` and its double, some selected position recurs exactly one period later.  Neighbouring selected
positions with equal contexts thus propose the periods, and comparing words gives each run's exact bounds.

Regions with a period far below the scale would select almost every position.  They are left out there, as their runs
are already known: from smaller scales or, for the smallest periods, from comparing the words directly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.words import Words, find_words, mix, slices

#: Periods up to this one are found by direct comparison; it is also the first scale.
SHORT_PERIOD = 8
#: A run holds its period at least this often.
REPEATS = 4
#: And it has at least this many words.
LEAST_WORDS = 6

_NONE = np.uint64(2**64 - 1)
_ODD = np.uint64(0x9FB21C651E98DF25)


def _ahead(values: np.ndarray, by: int, fill=_NONE) -> np.ndarray:
    """The value ``by`` places further on; ``fill`` beyond the end."""
    return np.concatenate([values[by:], np.full(min(by, len(values)), fill, values.dtype)])


def _stretches(same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where unbroken stretches of true values begin and end."""
    edges = np.diff(np.concatenate([[0], same.astype(np.int8), [0]]))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def _short_periods(words: Words) -> list[np.ndarray]:
    """Rows ``start, end, period`` of runs with periods up to ``SHORT_PERIOD``."""
    found = []
    for period in range(1, SHORT_PERIOD + 1):
        same = (words.hash[:-period] == words.hash[period:]) & (words.row[:-period] == words.row[period:])
        start, end = _stretches(same)
        found.append(np.stack([start, end + period, np.full(len(start), period)]))
    return found


def _selected(context: np.ndarray, scale: int, known: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The synchronizing set: positions where the least hash nearby stands at one of the two ends of the range.

    ``context`` has the hash of the ``scale`` words from each position on.  Positions inside known runs of at most a
    quarter of the scale are never selected.
    """
    inner = known[:, (known[2] * 4 <= scale) & (known[1] - known[0] >= scale)]
    depth = np.zeros(len(context) + 1, np.int64)
    np.add.at(depth, inner[0], 1)
    np.add.at(depth, inner[1] - scale + 1, -1)
    order = np.where(np.cumsum(depth[:-1]) > 0, _NONE, context)
    least, width = order, 1
    while width < scale:
        least, width = np.minimum(least, _ahead(least, width)), 2 * width
    least = np.minimum(least, _ahead(least, 1))
    at_end = (order == least) | (_ahead(order, scale) == least)
    return np.flatnonzero(at_end & (least != _NONE) & (np.arange(len(context)) + 2 * scale <= last))


def _proposed(at: np.ndarray, context: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges of positions whose words recur ``period`` later, as ``from, to, period``.

    ``context`` has the hashes of the ``2 * scale`` words after the selected positions ``at``.
    """
    order = np.argsort(context, kind="stable")
    period = at[order][1:] - at[order][:-1]
    pair = (context[order][1:] == context[order][:-1]) & (period > scale) & (period <= 2 * scale)
    start, period = at[order][:-1][pair], period[pair]
    order = np.lexsort((start, period))
    start, period = start[order], period[order]
    new = np.append(True, (period[1:] != period[:-1]) | (start[1:] > start[:-1] + 2 * scale))[:len(start)]
    begins = np.flatnonzero(new)
    ends = np.append(begins[1:], len(start))[:len(begins)] - 1
    return start[begins], start[ends] + 2 * scale, period[begins]


def _exact_bounds(words: Words, first: np.ndarray, last: np.ndarray, proposed, scale: int) -> np.ndarray:
    """Rows ``start, end, period`` of the runs around proposed ranges, by comparing their words.

    The range proposed for a run that is long enough misses less than ``scale`` words on either side.
    """
    start, end, period = proposed
    # Shorter ranges can't grow into runs with enough repeats.
    enough = end - start + 2 * scale >= (REPEATS - 1) * period
    start, end, period = start[enough], end[enough], period[enough]
    low, high = np.maximum(start - scale, first[start]), np.minimum(end + scale, last[start] - period)
    size = high - low + 1  # one place more, which counts as different, so that ranges don't run together
    ends = np.cumsum(size)
    at = np.repeat(low - (ends - size), size) + np.arange(size.sum())
    beyond = np.minimum(at + np.repeat(period, size), len(words.hash) - 1)
    same = words.hash[at] == words.hash[beyond]
    same[ends - 1] = False
    begins, stops = _stretches(same)
    which = np.searchsorted(begins, ends - size + start - low, side="right") - 1
    return np.stack([at[begins[which]], at[stops[which]] + period, period])


def find_runs(words: Words) -> np.ndarray:
    """Rows ``start, end, period`` of all runs of the words' texts, sorted; words are numbered across the texts."""
    counts = words.counts()
    first = words.first()[words.row]
    last = first + counts[words.row]
    found = _short_periods(words)
    longest, scale, width = counts.max(initial=0), SHORT_PERIOD, 1
    context = words.hash
    while longest >= REPEATS * (scale + 1):
        while width < scale:
            context, width = mix(context * _ODD + _ahead(context, width)), 2 * width
        known = np.concatenate(found, axis=1)
        doubled = mix(context * _ODD + _ahead(context, scale))
        at = _selected(context, scale, known, last)
        # Texts differ in their part of the key, so that only positions of one text are paired.
        key = mix(doubled[at] + words.row[at].astype(np.uint64) * _ODD)
        proposed = _proposed(at, key, scale)
        if len(proposed[0]):
            found.append(_exact_bounds(words, first, last, proposed, scale))
        context, width, scale = doubled, 2 * width, 2 * scale
    runs = np.concatenate(found, axis=1)
    size = runs[1] - runs[0]
    runs = runs[:, (size >= LEAST_WORDS) & (size >= REPEATS * runs[2])]
    runs = runs[:, np.lexsort((runs[2], runs[1], runs[0]))]
    # A run also has the multiples of its period.
    new = np.append(True, (runs[:2, 1:] != runs[:2, :-1]).any(axis=0))[:runs.shape[1]]
    runs = runs[:, new]
    return runs[:, np.lexsort((runs[2], runs[0]))]


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            words = find_words(part["text"])
            start, end, period = find_runs(words)
            row, counts = words.row[start], words.counts()
            depth = np.zeros(len(words.hash) + 1, np.int64)
            np.add.at(depth, start + period, 1)
            np.add.at(depth, end, -1)
            kept = np.cumsum(depth[:-1]) == 0
            bounds = np.append(0, np.cumsum(counts))
            texts = []
            for i, text in enumerate(part["text"].cast(pa.binary()).to_pylist()):
                own = (text or b"").split()
                keep = kept[bounds[i]:bounds[i + 1]]
                texts.append(b" ".join(own if keep.all() else [own[j] for j in np.flatnonzero(keep)]))
            runs = pa.StructArray.from_arrays(
                [pa.array(start - words.first()[row]), pa.array(end - start), pa.array(period)], fields=list(_RUN))
            ends = np.append(0, np.cumsum(np.bincount(row, minlength=part.num_rows))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(counts.astype(np.int64)), pa.ListArray.from_arrays(pa.array(ends), runs),
                 pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "kept_text"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find runs of periodically repeated words in each text and keep only their first period.

    Returns ``(doc_id, n_words, runs, kept_text)`` for every row of ``docs(doc_id, text)``.  ``runs`` lists
    ``(start, length, period)`` in words, sorted by start and period.  A run has its smallest period, holds it four
    times or more, has at least six words and can't be extended.  ``kept_text`` joins the words that are left with
    single spaces.  Words are divided by ASCII white space and compared as they are.  Null, empty and blank texts have
    no words, no runs and an empty ``kept_text``.  Repeated rows each get their own result; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(
        _collapse, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, kept_text string")


def run_digest(collapsed: DataFrame) -> DataFrame:
    """For each row of ``collapse_runs``: number of runs, the one with most repeats, and digests of runs and text."""
    most = F.expr("""array_max(transform(runs, r -> struct(
        r.length / r.period as exponent, -r.start as start, -r.period as period, r.length as length)))""")
    listed = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return collapsed.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("most.start")).alias("start"),
        F.col("most.length").alias("length"), (-F.col("most.period")).alias("period"),
        F.expr("most.length * 1000 div -most.period").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("kept_text").cast("binary"), 256).alias("collapsed_sha256"))
