"""From raw documents to packed training sequences.

Toxic documents go, then exact copies, then all but the first of each group of near copies;
secrets are masked in what stays, and the rest is tokenized and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from folioflow.llm.exact_dedup import drop_duplicates
from folioflow.llm.jaccard_join import keep_one_of_each
from folioflow.llm.packing import pack
from folioflow.llm.secret_scan import redact_documents
from folioflow.llm.shared import stored
from folioflow.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score as ordinary, learned from the labelled documents of the folder."""
    known = spark.read.parquet(f"{folder}/documents.parquet")
    return drop_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"), learn_from=known)


def remove_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each distinct text."""
    return drop_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that is linked by similar texts."""
    return keep_one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets replaced by a mark."""
    return redact_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, cut and placed in sequences."""
    return pack(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact dedup", remove_copies),
    ("near duplicates", remove_near_copies),
    ("secret scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; every stage's result is stored for the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
