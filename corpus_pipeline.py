"""From raw documents to packed training sequences, one stage after another.

Every stage takes the session, the documents that the stage before it kept, and the folder of the other input tables.
All but the last return the columns of the documents table.

A document is known by its id.  One without an id gets a negative one from its text.  Rows with one id count as copies,
of which the near-duplicate stage keeps one; other stages treat them alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickloom.llm.benchmark_leaks import benchmark_leaks
from clickloom.llm.near_duplicates import near_duplicates
from clickloom.llm.packing import pack_documents, piece_table
from clickloom.llm.repeated_passages import remove_repeated_passages
from clickloom.llm.toxicity import scored_documents
from clickloom.operators.distribution import checkpointed
from clickloom.operators.joins import bounded_broadcast
from clickloom.session import Workspace


def with_ids(docs: DataFrame) -> DataFrame:
    """Documents with an id made of their text's hash where they have none."""
    made = -1 - F.xxhash64("text").bitwiseAND(F.lit(2**62 - 1))
    return docs.withColumn("doc_id", F.coalesce("doc_id", made))


def one_row_per_id(docs: DataFrame) -> DataFrame:
    """One row of each id, the one with the least text; only rows whose id is repeated are shuffled by it."""
    repeated = bounded_broadcast(checkpointed(docs.groupBy("doc_id").count().where("count > 1").select("doc_id")))
    order = Window.partitionBy("doc_id").orderBy("text", F.xxhash64(*[c for c in docs.columns if c != "text"]))
    kept = docs.join(repeated, "doc_id", "left_semi").withColumn("_rank", F.row_number().over(order)) \
        .where("_rank = 1").select(docs.columns)
    return docs.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(kept)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not predicted to be toxic."""
    docs = with_ids(docs)
    scores = scored_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.join(scores.where("predicted = 1").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near duplicates."""
    docs = one_row_per_id(with_ids(docs))
    extra = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones have; those of which nothing is left go."""
    docs = with_ids(docs)
    cut = remove_repeated_passages(docs).where("n_words = 0 or n_removed < n_words")
    cut = cut.select("doc_id", F.col("kept_text").alias("text"), F.length("kept_text").cast("long").alias("n_chars"))
    cut = cut.dropDuplicates(["doc_id"])
    return docs.drop("text", "n_chars").join(cut, "doc_id").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    docs = with_ids(docs)
    leaks = benchmark_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of token sequences."""
    return piece_table(pack_documents(with_ids(docs)))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written as Parquet and read again by the next stage."""
    folder = Workspace(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(folder.sub(name))
        docs = spark.read.parquet(folder.sub(name))
    return docs
