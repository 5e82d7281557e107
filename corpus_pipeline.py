"""The training corpus from raw documents to token files, in five stages.

Each stage gets what the one before it kept. ``run`` writes every stage's result to the shared folder and reads it
again, so a stage that fails can be repeated from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appmetrics.llm import decontamination, mixing, ordinal_quality, probminhash, token_records
from appmetrics.llm.encoding import tokenizer_json
from appmetrics.llm.queries import ratings, table
from appmetrics.llm.storage import new_folder


def drop_unsound(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents and those of poor quality."""
    return ordinal_quality.select(docs, ratings(table(spark, sf_dir, "labels"))).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return probminhash.keep_one(docs)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = decontamination.find_leaks(docs, table(spark, sf_dir, "benchmark"))
    return found.filter(F.size("leaks") == 0).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources weigh by the square root of their size."""
    return mixing.replicate(docs, mixing.tempered_rates(docs, "source", 0.5)).select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files; returns each document's place, length and checksum."""
    return token_records.token_digests(docs, tokenizer_json())


STAGES = [
    ("quality classifier", drop_unsound),
    ("near-duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_items),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``; returns the last one's result."""
    docs, folder = table(spark, sf_dir, "documents"), new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
