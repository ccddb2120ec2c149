"""The operators applied to the corpus tables ``documents``, ``labels`` and ``benchmark``.

Each function takes (spark, tables_dir) and returns a DataFrame.  Tokenizer
files come from the folder in the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    clusters, contamination, language, minhash, mixing, quality, simhash, subword_lm, token_counts, token_files,
    toxicity)
from .texts import id_remainder, read_table

TOXIC_FROM = 0.3
END_ID = 2
TOKEN_LIMIT = 1024


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out(modulus: int, fold: int):
    return F.coalesce(id_remainder(F.col("doc_id"), modulus) == fold, F.lit(False))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the documents, verbatim or paraphrased."""
    return contamination.benchmark_matches(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document; one in ten documents is held out of the counts."""
    scores = subword_lm.document_scores(
        read_table(spark, tables_dir, "documents"), ~_held_out(10, 0), tokenizer_file("piece_bpe_32k.model"))
    return scores.select("doc_id", _held_out(10, 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three documents in four."""
    docs = read_table(spark, tables_dir, "documents")
    model = language.fit(docs.where(~_held_out(4, 2)))
    return language.languages(docs, model).select("doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact token counts, and which documents exceed the context limit."""
    return token_counts.token_counts(
        read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), TOKEN_LIMIT)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three documents in four."""
    docs = read_table(spark, tables_dir, "documents")
    model = toxicity.fit(docs, read_table(spark, tables_dir, "labels").where(~_held_out(4, 2)))
    return toxicity.toxicity_scores(docs, model).select(
        "doc_id", _held_out(4, 2).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def token_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all token ids to packed files and list what the files hold."""
    return token_files.token_stream(
        read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), END_ID)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures and the cascade's verdict on every document."""
    return quality.quality_verdicts(read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes of every document."""
    return mixing.Mix(read_table(spark, tables_dir, "documents")).taken()


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every embedding around 16 centroids that moved three times."""
    return clusters.cluster_vectors(read_table(spark, tables_dir, "embeddings"), k=16, rounds=3)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return minhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"))
