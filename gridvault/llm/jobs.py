"""The operators applied to a folder of tables: ``(spark, folder)`` in, a DataFrame out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridvault.llm.byte_bpe import encode_documents
from gridvault.llm.centroids import cluster_vectors
from gridvault.llm.decontamination import find_passages
from gridvault.llm.embedding_dedup import embedding_groups
from gridvault.llm.language_id import identify_languages
from gridvault.llm.lexical_search import search_documents
from gridvault.llm.line_dedup import dedup_lines
from gridvault.llm.mixing import mix_sources
from gridvault.llm.quality_cascade import filter_by_rules
from gridvault.llm.shard_packing import shard_documents
from gridvault.llm.simhash_dedup import simhash_groups
from gridvault.llm.suffix_dedup import remove_repeated_strings


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def held_out() -> F.Column:
    """A fixed quarter of the documents, by ``doc_id``, that no model learns from."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(4)) == 2


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; the held-out quarter measures accuracy."""
    found = identify_languages(documents(spark, folder), ~held_out())
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    return filter_by_rules(documents(spark, folder))


def remove_repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 50-byte strings of earlier ones."""
    return remove_repeated_strings(documents(spark, folder))


def group_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the embeddings with equal label."""
    return embedding_groups(spark.read.parquet(f"{folder}/embeddings.parquet"))


def assign_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, in 40 shards of nearly equal bytes."""
    return shard_documents(documents(spark, folder))


def group_by_simhash(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash_groups(documents(spark, folder))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix with weighted sources takes from every document."""
    return mix_sources(documents(spark, folder)).select("row.doc_id", "size", "source_size", "target", "taken")


def encode_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE of every document, and what its ids decode to."""
    return encode_documents(documents(spark, folder))


def remove_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of lines that stand earlier in the corpus."""
    return dedup_lines(documents(spark, folder)).select("doc_id", "n_lines", "n_removed", "text")


def benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items: item_id, text."""
    return spark.read.parquet(f"{folder}/benchmark.parquet")


def search_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search_documents(documents(spark, folder), benchmark(spark, folder))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in a benchmark passage, and in how many items."""
    return find_passages(documents(spark, folder), benchmark(spark, folder)).drop("item_ids")


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest of 16 centroids for every embedding, after three rounds."""
    return cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
