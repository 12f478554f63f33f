"""Word-piece token counts by a linear longest-match automaton.

The vocabulary is a trie.  Where no child fits the next character, the node's failure link leads to the node for what
is left after the greedy pieces at the front are cut off, and the link knows how many pieces that were.  One pass over
a word's characters therefore gives the number of its greedy longest-match pieces, and no piece is ever built.
"""

from __future__ import annotations

import unicodedata
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.tokenizer_files import PARTS, byte_names, read_tokenizer, vocabulary
from clickloom.llm.words import find_words, slices

WORD_END = "</w>"
#: A worker forgets the counts of the words it has seen when it knows so many.
KNOWN_WORDS = 1_000_000
#: Added to the last byte of a word, so that pieces which must end a word only fit there.
_LAST = 256


class PieceCounter:
    """Counts the greedy longest-match pieces of symbol sequences; every symbol must be a piece of its own."""

    def __init__(self, pieces: list[list[int]]):
        self.child: list[dict[int, int]] = [{}]
        whole = set()
        for piece in pieces:
            node = 0
            for symbol in piece:
                if symbol not in self.child[node]:
                    self.child[node][symbol] = len(self.child)
                    self.child.append({})
                node = self.child[node][symbol]
            whole.add(node)
        if not whole.issuperset(self.child[0].values()):
            raise ValueError("every first symbol of a piece must be a piece of its own")
        self.fail, self.popped = [0] * len(self.child), [0] * len(self.child)
        queue = deque([0])
        while queue:
            node = queue.popleft()
            for symbol, child in self.child[node].items():
                queue.append(child)
                if child in whole:
                    self.popped[child] = 1
                else:
                    self.fail[child], popped = self.step(self.fail[node], symbol)
                    self.popped[child] = self.popped[node] + popped

    def step(self, node: int, symbol: int) -> tuple[int, int]:
        """Node after one more symbol, and how many pieces were completed on the way."""
        popped = 0
        while symbol not in self.child[node]:
            if node == 0:
                raise KeyError(symbol)
            popped += self.popped[node]
            node = self.fail[node]
        return self.child[node][symbol], popped

    def count(self, symbols: list[int]) -> int:
        node = total = 0
        for symbol in symbols:
            node, popped = self.step(node, symbol)
            total += popped
        while node:
            total += self.popped[node]
            node = self.fail[node]
        return total


def symbols_of(part: bytes) -> list[int]:
    return [*part[:-1], part[-1] + _LAST]


@lru_cache(maxsize=1)
def _counter(tokenizer: str) -> tuple[PieceCounter, dict[int, int]]:
    """The automaton for a tokenizer file, and the counts of the words that this worker has seen."""
    names, pieces = byte_names(), []
    for piece in vocabulary(tokenizer):
        ends = piece.endswith(WORD_END)
        plain = piece.removesuffix(WORD_END)
        if plain and all(c in names for c in plain):
            symbols = [names[c] for c in plain]
            pieces.append([*symbols[:-1], symbols[-1] + _LAST * ends])
    return PieceCounter(pieces), {}


def _count(tokenizer: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, known = _counter(tokenizer)
        for batch in batches:
            for part in slices(batch, max_bytes=1 << 22):
                words = find_words(part["text"])
                hashes, first, which = np.unique(words.hash, return_index=True, return_inverse=True)
                if len(known) > KNOWN_WORDS:
                    known.clear()
                for key, at in zip(hashes.tolist(), first.tolist(), strict=True):
                    if key not in known:
                        word = unicodedata.normalize("NFC", words.word(at)).lower()
                        known[key] = sum(automaton.count(symbols_of(x.encode())) for x in PARTS.findall(word))
                pieces = np.fromiter(map(known.__getitem__, hashes.tolist()), np.int64, len(hashes))[which]
                totals = np.bincount(words.row, weights=pieces, minlength=part.num_rows).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(words.counts().astype(np.int64)), pa.array(totals)],
                    ["doc_id", "n_words", "n_tokens"])
    return count


def piece_counts(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Number of greedy longest-match word pieces of each text.

    Returns ``(doc_id, n_words, n_tokens)`` for every row of ``docs(doc_id, text)``.  Words are divided by ASCII white
    space, lower-cased and split into letter runs, single digits and runs of other characters; each of these parts is
    cut into the longest pieces of the vocabulary from left to right.  Null and empty texts have 0 of both.  Other
    columns are ignored.  The vocabulary comes from a byte-level tokenizer file with word ends
    (by default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names).
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(_count(read_tokenizer(tokenizer_path)), "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark, data_dir: str) -> DataFrame:
    """Word and token counts of every document."""
    return piece_counts(spark.read.parquet(f"{data_dir}/documents.parquet"))
