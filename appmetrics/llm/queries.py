"""Jobs over the corpus tables of one folder: ``documents``, ``labels``, ``benchmark`` and ``embeddings``.

Each takes the session and the folder, and applies one operator with its production settings to the whole table.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appmetrics.llm import (
    decontamination,
    mixing,
    ngram_join,
    ordinal_quality,
    probminhash,
    resharding,
    substring_dedup,
    surrogates,
    token_lengths,
    token_records,
    topk,
)
from appmetrics.llm.encoding import tokenizer_json


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def ratings(labels: DataFrame) -> DataFrame:
    """(doc_id, grade): 0 toxic, 1 of poor quality, 2 sound. Unknown if a label that decides it is null."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(
        (F.col("quality") == 1) & (F.col("toxic") == 0), 2).alias("grade"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words of repeated passages go, and a digest of the rest."""
    kept = substring_dedup.remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus, stored by source, moved to 24 shards of equal size."""
    return resharding.shard_digests(table(spark, folder, "documents"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the class of near copies that it belongs to."""
    return probminhash.near_duplicates(table(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """A mix as large as the corpus, in which sources weigh by the square root of their size."""
    documents = table(spark, folder, "documents")
    return mixing.replicate(documents, mixing.tempered_rates(documents, "source", 0.5))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector."""
    return topk.top_k(table(spark, folder, "embeddings"), lambda vec_id: vec_id % 50 == 0)


def context_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals of the corpus at every context limit."""
    return token_lengths.context_totals(
        token_lengths.length_histogram(table(spark, folder, "documents"), tokenizer_json()))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus as binary token records, each document's read back and digested."""
    return token_records.token_digests(table(spark, folder, "documents"), tokenizer_json())


def sound_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that are likely to be neither toxic nor of poor quality, with their grades."""
    kept = ordinal_quality.select(table(spark, folder, "documents").select("doc_id", "text"),
                                  ratings(table(spark, folder, "labels")))
    return kept.drop("text")


def private_data_replaced(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus with personal data and secrets replaced.

    ``SURROGATE_KEY`` in the environment holds the key. Without it a random one is drawn, so surrogates differ from run to run.
    """
    return surrogates.replace_entities(table(spark, folder, "documents").select("doc_id", "text"),
                                       os.environ.get("SURROGATE_KEY") or secrets.token_hex(32))


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, item_id, ...) for each benchmark item found in a document."""
    found = decontamination.find_leaks(table(spark, folder, "documents").select("doc_id", "text"),
                                       table(spark, folder, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the component that links between documents with nearly equal sets of three-word sequences make."""
    return ngram_join.similar_documents(table(spark, folder, "documents"))
