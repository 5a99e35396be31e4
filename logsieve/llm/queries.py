"""Ready-made jobs over a folder of corpus tables, each a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.llm import quality, toxicity
from logsieve.llm.decontaminate import find_benchmark_text
from logsieve.llm.embedding_dedup import similar_vectors
from logsieve.llm.filter_audit import audit_text_filters
from logsieve.llm.folders import new_folder, remove_folder
from logsieve.llm.html_text import render_pages
from logsieve.llm.lm_scoring import score_texts
from logsieve.llm.near_dedup import near_duplicate_classes
from logsieve.llm.pieces import encode_pieces
from logsieve.llm.resampling import resample
from logsieve.llm.sharding import kd_tree_shards
from logsieve.llm.substring_dedup import remove_repeated_passages
from logsieve.llm.token_files import read_token_files, tokenize, write_token_files


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document, those removed as repeats of earlier passages, and a digest of the rest."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc.doc_id", "n_words", "n_removed", F.sha2(F.coalesce("doc.text", F.lit("")), 256).alias("kept_sha256"))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize all documents, write their ids as files, and check what the files give back."""
    docs = _table(spark, folder, "documents")
    staged, files = new_folder(spark, "tokens"), new_folder(spark, "token-files")
    tokens = tokenize(docs, tokenizer_path("word_bpe_49k.json"), end_id=1, by_word=True, id_type="<u2")
    tokens.write.option("compression", "zstd").parquet(staged)
    write_token_files(spark.read.parquet(staged), files, id_type="<u2")
    remove_folder(spark, staged)
    return read_token_files(spark, files).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark text inside each document: words hit and the items they come from."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = find_benchmark_text(docs, _table(spark, folder, "benchmark"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", names), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of near equal bytes, alike in source, language and length."""
    docs = _table(spark, folder, "documents")
    dimensions = {"n_chars": F.log1p(F.greatest(F.length("text"), F.lit(0))), "source": F.col("source"), "lang": F.col("lang")}
    out = kd_tree_shards(docs, 8, dimensions)
    return out.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                      F.lit(None).cast("int").alias("grown_shard"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page."""
    return render_pages(_table(spark, folder, "pages")).select("page.page_id", "page.url", "text")


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document: how many, a checksum, and whether they decode to the text."""
    out = encode_pieces(_table(spark, folder, "documents"), tokenizer_path("piece_bpe_32k.model"))
    return out.select("doc_id", "n_pieces", F.crc32("piece_ids").alias("ids_crc32"), "lossless")


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-equal vectors within each label."""
    return similar_vectors(_table(spark, folder, "embeddings"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, with its source as host and its language there as path."""
    docs = _table(spark, folder, "documents")
    scores = quality.score_quality(docs, quality.fit(docs, _table(spark, folder, "labels")), F.col("source"), F.col("lang"))
    return scores.withColumn("kept", F.col("quality") >= 0.5)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of toxic text in every document."""
    docs = _table(spark, folder, "documents")
    return toxicity.score_toxicity(docs, toxicity.fit(docs, _table(spark, folder, "labels")))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The tenth of the documents drawn for their likeness to the benchmark texts, with everybody's weight."""
    return resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def filter_costs(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove in every order, per language."""
    out = audit_text_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return out.select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model learned from four fifths of them."""
    fifth = F.crc32(F.col("doc_id").cast("string")) % 5
    return score_texts(_table(spark, folder, "documents"), held_out=fifth == 1)
