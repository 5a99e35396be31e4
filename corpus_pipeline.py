"""From raw documents to piece ids for training.

Each stage takes (spark, docs, folder) and returns the documents that it
keeps, with the columns that it was given; the last returns piece ids. run()
writes every stage's result as Parquet and reads it again, so that a stage can
be repeated on its own and plans stay short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsieve.llm.decontaminate import drop_benchmark_documents
from logsieve.llm.folders import new_folder
from logsieve.llm.near_dedup import drop_near_duplicates
from logsieve.llm.pieces import encode_pieces
from logsieve.llm.quality import drop_poor_documents
from logsieve.llm.queries import tokenizer_path
from logsieve.llm.substring_dedup import remove_repeated_passages


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    return drop_poor_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def new_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occur earlier; texts are left as words joined by single spaces."""
    return remove_repeated_passages(docs).select("doc.*")


def unseen_by_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat benchmark text."""
    return drop_benchmark_documents(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def as_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode what is left."""
    return encode_pieces(docs, tokenizer_path("piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicates", one_of_each),
    ("repeated passages", new_passages),
    ("benchmark decontamination", unseen_by_benchmarks),
    ("piece encoding", as_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    written = new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{written}/{number}")
        docs = spark.read.parquet(f"{written}/{number}")
    return docs
