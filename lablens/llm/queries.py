"""The text operators applied to whole tables with production settings.

Each function takes a session and the folder of the tables and returns one
digest row per document, page or match.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lablens.llm import (
    decontamination,
    language_id,
    near_duplicates,
    personal_data,
    quality_rules,
    quality_trees,
    source_mixing,
    token_files,
    tree_weighting,
    vector_search,
    web_archives,
)
from lablens.llm.texts import fold
from lablens.session import reuse, scratch_path

#: The tokenizer's file below TOKENIZER_DIR, and the id that closes a document.
TOKENIZER = "byte_bpe_50k.json"
END_ID = 2


def _table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def find_personal_data(spark: SparkSession, location: str) -> DataFrame:
    """Personal data in every document: counts per kind and the positions found."""
    return personal_data.personal_data_report(_table(spark, location, "documents"))


def find_benchmark_leaks(spark: SparkSession, location: str) -> DataFrame:
    """Benchmark items that appear inside documents, one row per document and item."""
    return decontamination.find_leaks(
        _table(spark, location, "documents"), _table(spark, location, "benchmark")).drop("document_key")


def find_near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates.find_near_duplicates(_table(spark, location, "documents"))


def identify_languages(spark: SparkSession, location: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, location, "documents").withColumn("held_out", fold(F.col("doc_id"), 3) == 1)
    model = language_id.learn_languages(docs.where(~F.col("held_out")))
    return language_id.predict_language(docs, model, "text", ["doc_id", "held_out"])


def encode_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Token-id files of all documents, written to the shared folder and read back."""
    return round_trip(_table(spark, location, "documents"))


def round_trip(docs: DataFrame) -> DataFrame:
    """Encode documents with the tokenizer in TOKENIZER_DIR, write token-id files and read them back."""
    path = scratch_path(docs.sparkSession, "token-files")
    token_files.write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), END_ID)
    return token_files.read_token_files(docs.sparkSession, path)


def mix_sources(spark: SparkSession, location: str) -> DataFrame:
    """Words that the weighted mix of sources takes of every document."""
    docs = _table(spark, location, "documents").select(
        "doc_id", "source", source_mixing.word_count(F.col("text")).alias("size"),
        F.xxhash64("doc_id", "text").alias("key"))
    return source_mixing.plan_mix(reuse(docs, "document-sizes")).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def archive_pages(spark: SparkSession, location: str) -> DataFrame:
    """All pages written as WARC archives to the shared folder and read back."""
    path = scratch_path(spark, "archives")
    web_archives.write_archives(_table(spark, location, "pages"), path)
    return web_archives.archived_pages(spark, path)


def judge_quality(spark: SparkSession, location: str) -> DataFrame:
    """Text statistics and the verdict of learned quality rules for every document."""
    return quality_rules.judge_quality(_table(spark, location, "documents"), _table(spark, location, "labels"))


def score_quality(spark: SparkSession, location: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, location, "documents").withColumn("held_out", fold(F.col("doc_id"), 5) == 0)
    model = quality_trees.train_classifier(docs.where(~F.col("held_out")), _table(spark, location, "labels"))
    scored = quality_trees.score_quality(docs, model, "text", ["doc_id", "held_out"])
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def score_likelihood(spark: SparkSession, location: str) -> DataFrame:
    """Log probability of every document under a byte model learned from six sevenths of them."""
    docs = _table(spark, location, "documents").withColumn("held_out", fold(F.col("doc_id"), 7) == 2)
    return tree_weighting.score_texts(docs, ~F.col("held_out"), keep=["doc_id", "held_out"])


def search_vectors(spark: SparkSession, location: str) -> DataFrame:
    """The 20 highest-scoring rows for each twentieth embedding, among all others."""
    return vector_search.top_scores(_table(spark, location, "embeddings"), F.col("vec_id") % 20 == 0)
