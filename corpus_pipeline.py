"""From raw documents to token ids, in five stages.

Each stage takes the documents that the one before it kept.  Between stages
they are written as Parquet, so a lost executor costs a stage's work at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastleg.llm import bpe, decontaminate, language, secrets, simhash
from lastleg.session import run_folder


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts whose language can't be told; fill in the language where it is missing."""
    model = language.learn(docs.where(~language.held_out("doc_id")), "text", "lang", "doc_id")
    if not model[0]:  # no labelled text to learn from: any text with a letter may pass
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(docs, "text", "_found", model).where(F.col("_found.lang") != language.UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "_found.lang")).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.one_of_each(docs, words=3, distance=2)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontaminate.shared_passages(docs, "text", "_found", benchmark).where(F.size("_found") == 0).select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a marker in place of secrets; all documents stay."""
    found = secrets.findings(docs, "text", secrets.scan(docs, "text"))
    clean = found.withColumn("text", secrets.redacted("text", "secrets"))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = docs.select("doc_id", "lang", "source", F.col("text").alias("body"))
    both = bpe.round_trip(rows, "body", "token_ids", "decoded", path)
    return both.select("doc_id", "lang", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", "decoded")


STAGES = [
    ("language", known_language),
    ("near_duplicates", without_near_duplicates),
    ("benchmarks", without_benchmarks),
    ("secrets", without_secrets),
    ("tokens", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; what lies between them goes to the session's shared folder."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
