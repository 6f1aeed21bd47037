"""Corpus jobs over a folder of input tables; each takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from folioflow.llm import (
    bpe,
    exact_dedup,
    fingerprints,
    jaccard_join,
    language,
    packing,
    resampling,
    secret_scan,
    sharding,
    substring_dedup,
    token_counts,
    toxicity,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each tokenized document goes in training sequences of 2048 tokens."""
    return packing.report_packing(_table(spark, folder, "documents"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document."""
    return language.report_languages(_table(spark, folder, "documents"))


def find_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which of equal documents stays."""
    return exact_dedup.report_duplicates(_table(spark, folder, "documents"))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and other secrets in each document."""
    return secret_scan.report_secrets(_table(spark, folder, "documents"))


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Additive fingerprints, and how they react to an edit."""
    return fingerprints.compare_with_edits(_table(spark, folder, "documents"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of each document and their decoded text, as checksums."""
    return bpe.report_encoding(_table(spark, folder, "documents"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic."""
    return toxicity.report_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Forty contiguous shards of nearly equal size."""
    return sharding.shard_documents(_table(spark, folder, "documents"))


def group_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles."""
    return jaccard_join.similar_documents(_table(spark, folder, "documents"))


def cut_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that occur earlier in the corpus."""
    return substring_dedup.report_repeats(_table(spark, folder, "documents"))


def draw_towards_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn by how much their words resemble those of the benchmark."""
    return resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Size of each document in bytes and tokens."""
    return token_counts.report_token_counts(_table(spark, folder, "documents"))
