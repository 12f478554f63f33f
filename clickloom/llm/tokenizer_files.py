"""Byte-level tokenizer files with word ends, and token ids of whole columns of text."""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from clickloom.llm.words import Words, find_words, word_hashes

#: The parts into which the tokenizer splits a lower-case word.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Words of these characters are split here; the tokenizer's own normalizer handles all others.
_SIMPLE = regex.compile("[!-~¡-ÿ]+")
#: A worker forgets the ids of the parts it has seen when it knows so many.
KNOWN_PARTS = 1_000_000
_LETTER, _DIGIT, _MARK, _OTHER = range(1, 5)


def _byte_kinds() -> np.ndarray:
    """Kind of each byte; words with a byte of kind ``_OTHER`` are not divided before they are tokenized."""
    kinds = np.full(256, _OTHER, np.uint8)
    kinds[33:127] = _MARK
    kinds[[*range(65, 91), *range(97, 123)]] = _LETTER
    kinds[48:58] = _DIGIT
    kinds[[0xC3, *range(0x80, 0xC0)]] = _LETTER  # from À to ÿ
    kinds[[ord("'"), 0x97, 0xB7]] = _OTHER  # contractions, and the two of these that are no letters
    return kinds


_KINDS = _byte_kinds()


def word_parts(words: Words) -> Words:
    """Divide words where the tokenizer divides them in any case: around digits, and between letters and marks."""
    kind = _KINDS[words.data]
    others = np.append(0, np.cumsum(kind == _OTHER))
    whole = others[words.end] > others[words.start]
    cut = np.flatnonzero((kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT)) + 1
    word = np.searchsorted(words.start, cut, side="right") - 1
    inside = (word >= 0) & (cut > words.start[word]) & (cut < words.end[word]) & ~whole[word] if len(word) else []
    cut, word = cut[inside], word[inside]
    start, end = np.sort(np.append(words.start, cut)), np.sort(np.append(words.end, cut))
    row = words.row[np.sort(np.append(np.arange(len(words.row)), word))]
    return Words(words.data, words.offsets, start, end, row, word_hashes(words.data, start, end - start))


def read_tokenizer(path: str | None = None) -> str:
    """Content of a tokenizer file; by default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def vocabulary(tokenizer: str) -> dict[str, int]:
    """Ids of the pieces of a tokenizer file, without added control tokens."""
    content = json.loads(tokenizer)
    added = {x["content"] for x in content.get("added_tokens", ())}
    return {piece: i for piece, i in content["model"]["vocab"].items() if piece not in added}


def byte_names() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted(set(range(256)).difference(plain))
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TextEncoder:
    """Token ids of texts; each distinct part of a word is tokenized once while it is remembered.

    The tokenizer drops white space and never joins text across it, so the ids of a text are those of its words.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        self.names = {b: c for c, b in byte_names().items()}
        self.forget()

    def forget(self) -> None:
        """Start with no known parts: their sorted hashes, where the ids of each begin in ``ids``, and how many."""
        self.known, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.begin, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def word_ids(self, word: str) -> list[int]:
        if not _SIMPLE.fullmatch(word):
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        return [x.id for part in PARTS.findall(word.lower())
                for x in self.tokenizer.model.tokenize(part.encode().decode("latin-1").translate(self.names))]

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Remember the ids of words with these sorted hashes, none of which is known."""
        found = [self.word_ids(word) for word in words]
        size = np.fromiter(map(len, found), np.int64, len(found))
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.begin = np.insert(self.begin, at, len(self.ids) + np.cumsum(size) - size)
        self.size = np.insert(self.size, at, size)
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), np.uint32, size.sum()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids begin (one entry more than texts)."""
        parts = word_parts(find_words(texts))
        hashes, first, which = np.unique(parts.hash, return_index=True, return_inverse=True)
        if len(self.known) > KNOWN_PARTS:
            self.forget()
        at = np.searchsorted(self.known, hashes)
        new = np.append(self.known, 0)[at] != hashes
        new[at == len(self.known)] = True
        self.learn(hashes[new], [parts.word(i) for i in first[new].tolist()])
        at = np.searchsorted(self.known, hashes)[which]
        size = self.size[at]
        ends = np.cumsum(size)
        source = np.repeat(self.begin[at] - (ends - size), size) + np.arange(size.sum())
        bounds = np.append(0, ends)[np.append(0, np.cumsum(parts.counts()))]
        return self.ids[source], bounds


@lru_cache(maxsize=1)
def text_encoder(tokenizer: str) -> TextEncoder:
    """One encoder for each worker process."""
    return TextEncoder(tokenizer)
