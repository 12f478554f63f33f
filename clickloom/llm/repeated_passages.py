"""Removal of passages that repeat across documents, by matching runs of words.

Every run of ``k`` consecutive words is an edge of the texts' de Bruijn graph.  Edges are not sent one by one.
Consecutive edges that contain the same anchor, which is the word sequence of least hash inside each of them, form one
stretch and travel as one row.  Equal edges have equal anchors, so a shuffle by anchor brings all their copies together,
whichever stretches hold them.  There an edge that a document with a smaller id has as well is marked at its source
coordinates; consecutive marks join into spans, and a join takes the spans back to the texts.  Whether the graph
branches does not matter, as each edge is judged by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.words import find_words, mix, slices, windows

ANCHOR_WORDS = 4
#: Bytes of each edge's hash that travel with its 64-bit anchor.
EDGE_BYTES = 5
_STRETCH = pa.schema([("anchor", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int32()), ("length", pa.int32()),
                      ("edges", pa.binary())])


def _in_smaller_document(edge: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which of these edge occurrences have an equal edge in a document with a smaller id."""
    order = np.lexsort((doc, edge))
    new = np.append(True, edge[order][1:] != edge[order][:-1])[:len(edge)]
    marked = np.zeros(len(edge), bool)
    marked[order] = doc[order] > doc[order[new]][np.cumsum(new) - 1]
    return marked


def _runs(doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, start and number of consecutive edges that were given one by one."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    begins = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1))[:len(doc)])
    last = np.append(begins[1:], len(doc))[:len(begins)] - 1
    return doc[begins], start[begins].astype(np.int32), (start[last] - start[begins] + 1).astype(np.int32)


def _least_of_each(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _stretches(k: int):
    anchor_words = min(ANCHOR_WORDS, k)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, max_bytes=1 << 21):
                words = find_words(part["text"])
                edge, at = windows(words, k)
                if not len(edge):
                    continue
                inner, inner_at = windows(words, anchor_words)
                least = np.full(len(words.hash) - anchor_words + 1, np.uint64(2**64 - 1))
                least[inner_at] = inner
                anchor = _least_of_each(least, k - anchor_words + 1)[at]
                row = words.row[at]
                doc = np.asarray(part["doc_id"])[row]
                start = at - words.first()[row]
                marked = _in_smaller_document(edge, doc)
                spans = _runs(doc[marked], start[marked])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(mix(spans[0].view(np.uint64)).view(np.int64)), *map(pa.array, spans),
                     pa.nulls(len(spans[0]), pa.binary())], schema=_STRETCH)
                anchor, doc, start, edge = (x[~marked] for x in (anchor, doc, start, edge))
                begins = np.flatnonzero(np.append(
                    True, (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1)))
                begins = begins[:len(edge)]
                ends = np.append(begins, len(edge)).astype(np.int32)
                packed = np.ascontiguousarray(edge.view(np.uint8).reshape(-1, 8)[:, :EDGE_BYTES])
                edges = pa.Array.from_buffers(pa.binary(), len(begins),
                                              [None, pa.py_buffer(ends * np.int32(EDGE_BYTES)), pa.py_buffer(packed)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor[begins].view(np.int64)), pa.array(doc[begins]),
                     pa.array(start[begins].astype(np.int32)), pa.array(np.diff(ends)), edges], schema=_STRETCH)
    return cut


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of edges that a smaller document has too, from stretches sorted by anchor.

    From one batch to the next only the last anchor's edges are kept, and of those only the ones in the smallest
    document so far.
    """
    held = [np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)]
    for batch in batches:
        ready = batch.filter(pc.is_null(batch["edges"]))
        yield ready.select(["doc_id", "start", "length"])
        batch = batch.filter(pc.is_valid(batch["edges"]))
        if not batch.num_rows:
            continue
        anchor = np.asarray(batch["anchor"]).view(np.uint64)
        same = anchor[1:] == anchor[:-1]
        shared = np.append(same, True) | np.append(anchor[0] in held[0][-1:], same)
        shared = np.flatnonzero(shared)
        batch, anchor = batch.take(pa.array(shared)), anchor[shared]
        length = np.asarray(batch["length"])
        which = np.repeat(np.arange(len(anchor)), length)
        edge = np.zeros((len(which), 8), np.uint8)
        edge[:, :EDGE_BYTES] = np.frombuffer(b"".join(batch["edges"].to_pylist()), np.uint8).reshape(-1, EDGE_BYTES)
        within = np.arange(len(which)) - np.repeat(np.cumsum(length) - length, length)
        own = [anchor[which], mix(mix(anchor[which]) + edge.view(np.uint64).ravel()),
               np.asarray(batch["doc_id"])[which], np.asarray(batch["start"])[which] + within]
        anchors, edge, doc, start = (np.concatenate(x) for x in zip(held, own, strict=True))
        marked = _in_smaller_document(edge, doc)
        yield pa.RecordBatch.from_arrays([*map(pa.array, _runs(doc[marked], start[marked]))],
                                         ["doc_id", "start", "length"])
        keep = ~marked & (anchors == anchor[-1])
        held = [x[keep] for x in (anchors, edge, doc, start)]


def _cutter(k: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, max_bytes=1 << 24):
                total, removed, kept = [], [], []
                for text, spans in zip(part["text"].cast(pa.binary()).to_pylist(), part["spans"].to_pylist(), strict=True):
                    words = (text or b"").split()
                    total.append(len(words))
                    if spans:
                        gone = np.zeros(len(words), bool)
                        for span in spans:
                            gone[span["start"]:span["start"] + span["length"] + k - 1] = True
                        words = [words[i] for i in np.flatnonzero(~gone)]
                    removed.append(total[-1] - len(words))
                    kept.append(b" ".join(words) if removed[-1] else text)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                     pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])
    return cut


def remove_repeated_passages(docs: DataFrame, k: int = 13) -> DataFrame:
    """Remove each word covered by ``k`` consecutive words that a document with a smaller ``doc_id`` also has.

    Returns ``(doc_id, n_words, n_removed, kept_text)`` for every row of ``docs(doc_id, text)``; ``kept_text`` joins
    the kept words with single spaces, or is the whole text if no word is removed.  Passages are judged on the texts as given, so a passage stays exactly once
    even if the document that keeps it loses others.  Words are divided by ASCII white space and compared as they
    are.  Null and empty texts have no words.  Equal passages within one document stay.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    stretches = docs.mapInArrow(_stretches(k), "anchor long, doc_id long, start int, length int, edges binary")
    spans = stretches.repartition("anchor").sortWithinPartitions("anchor") \
        .mapInArrow(_mark, "doc_id long, start int, length int") \
        .groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    return docs.join(spans, "doc_id", "left").select("doc_id", "text", "spans") \
        .mapInArrow(_cutter(k), "doc_id long, n_words long, n_removed long, kept_text string")


def without_repeated_passages(spark, data_dir: str) -> DataFrame:
    """What is left of each document, as a digest, after passages of 13 words that earlier documents have are cut."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    words = F.btrim(F.regexp_replace(F.coalesce("kept_text", F.lit("")), r"[\x20\x09-\x0D]+", " "), F.lit(" "))
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))
