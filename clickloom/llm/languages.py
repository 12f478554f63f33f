"""Language identification by compression: a text belongs to the language whose dictionary packs it smallest."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of each language's dictionary, and the most that one text adds to it.
DICTIONARY_BYTES, EXCERPT_BYTES = 96_000, 1_500
#: Texts are compressed in blocks of so many bytes, so that the dictionary matters to the end of long ones.
BLOCK_BYTES = 1 << 13
LEVEL = 5
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")
_OTHER = bytes(b if chr(b).isalpha() or b >= 128 else 32 for b in range(256))


def plain(text: str) -> bytes:
    """Lower-case letters with single spaces between words."""
    return b" ".join(text.lower().encode().translate(_OTHER).split())


@lru_cache(maxsize=4)
def _compressors(dictionaries: tuple[tuple[str, bytes], ...]) -> list[zstandard.ZstdCompressor]:
    found = []
    for _, content in dictionaries:
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=LEVEL)
        found.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False,
                                              write_dict_id=False))
    return found


def learn_dictionaries(docs: DataFrame) -> tuple[tuple[str, bytes], ...]:
    """A raw-content dictionary for each language of ``docs(doc_id, text, lang)``.

    The sample is bounded: of each language the ``DICTIONARY_BYTES / EXCERPT_BYTES`` distinct texts of at least 300
    letters with the smallest hash (or of all texts, if none is that long).  Each adds ``EXCERPT_BYTES`` from a place
    that its hash picks.
    """
    docs = docs.where("lang is not null and text is not null") \
        .select("doc_id", "lang", "text", (F.length("text") < 300).alias("short"), F.xxhash64("text").alias("by"))
    distinct = docs.groupBy("lang", "short", "by").agg(F.min("doc_id").alias("doc_id"))
    ranked = distinct.selectExpr("*", "row_number() over (partition by lang order by short, by) n")
    chosen = ranked.where(F.col("n") <= DICTIONARY_BYTES // EXCERPT_BYTES)
    places = F.greatest(F.length("text") - EXCERPT_BYTES + 1, F.lit(1))
    excerpt = F.col("text").substr((F.pmod("by", places) + 1).cast("int"), F.lit(EXCERPT_BYTES))
    rows = docs.join(F.broadcast(chosen), ["doc_id", "lang", "short", "by"]) \
        .select("lang", "n", excerpt.alias("text")).dropDuplicates(["lang", "n"])
    texts: dict[str, list[bytes]] = {}
    for row in rows.orderBy("lang", "n").collect():
        texts.setdefault(row.lang, []).append(plain(row.text))
    return tuple((lang, b" ".join(x)) for lang, x in sorted(texts.items()) if len(b" ".join(x)) >= 8)


def _predict(dictionaries: tuple[tuple[str, bytes], ...], min_margin: float):
    names = [lang for lang, _ in dictionaries]

    def verdict(text: str | None) -> tuple[str, float, bool]:
        if not names or not text or not _LETTER.search(text):
            return UNKNOWN, 0.0, False
        content, coders = plain(text), _compressors(dictionaries)
        sizes = np.zeros(len(names))
        for at in range(0, max(1, len(content)), BLOCK_BYTES):
            block = content[at:at + BLOCK_BYTES]
            sizes += [len(coder.compress(block)) for coder in coders]
        best = int(sizes.argmin())
        chances = np.exp2(np.maximum(-50, sizes[best] - sizes))
        margin = (np.partition(sizes, 1)[1] - sizes[best]) / sizes[best] if len(names) > 1 else 1.0
        return names[best], float(1 / chances.sum()), bool(margin >= min_margin)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [verdict(text.as_py()) for text in batch["text"]]
            columns = list(zip(*found, strict=True)) or [[]] * 3
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *[pa.array(x, kind) for x, kind in zip(
                    columns, (pa.string(), pa.float64(), pa.bool_()), strict=True)]],
                ["doc_id", "lang_pred", "score", "accepted"])
    return predict


def identify_languages(docs: DataFrame, dictionaries: tuple[tuple[str, bytes], ...], min_margin: float = 0.02) -> DataFrame:
    """Language of every row of ``docs(doc_id, text)`` as ``(doc_id, lang_pred, score, accepted)``.

    ``score`` is the winner's share if each byte saved doubles a language's chance.  ``accepted`` is false where the
    runner-up needs less than ``min_margin`` more bytes.  Ties go to the language that is first in the alphabet.  A
    text that is null or has no letter is ``und`` with score 0.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(_predict(dictionaries, min_margin),
                           "doc_id long, lang_pred string, score double, accepted boolean")


def is_held_out() -> Column:
    """Whether a document is kept apart for measuring: a third of all, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_languages(spark, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = identify_languages(docs, learn_dictionaries(docs.where(~is_held_out())))
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "accepted")
