"""Clean a corpus of documents for training a language model.

``run(spark, tables_dir)`` applies the stages in order. Each stage gets the
documents that the one before it kept, is written as Parquet below
``spark.checkpoint.dir`` and read back.

Documents need doc_id, text and lang; other columns stay as they are. Rows with a
NULL or repeated id are judged by their own text. NULL and empty texts have no
language, so they go with the second stage. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeledger.llm import decontamination, language, pieces, quality, simhash
from tradeledger.llm.jobs import default_piece_model
from tradeledger.llm.storage import unused_name, written
from tradeledger.sources.tables import table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality model, fitted to all labels, rejects."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    model = quality.fit_quality_model(docs, labels)
    score = unused_name(docs, "_quality")
    return model.scored(docs, name=score).filter(F.col(score) >= quality.REJECT_BELOW).drop(score)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters or without a clear language."""
    found = language.fit_language_model(docs).column(F.col("text"))
    name = unused_name(docs, "_language")
    clear = (F.col(name)["lang_pred"] != language.UNKNOWN) & (F.col(name)["score"] >= language.REJECT_BELOW)
    return docs.withColumn(name, found).filter(clear).drop(name)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return simhash.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    name = unused_name(docs, "_row")
    # Ids may be missing or repeated; rows that are equal in both share their leaks.
    keyed = docs.withColumn(name, F.xxhash64("doc_id", "text"))
    texts = keyed.select(F.col(name).alias("doc_id"), "text")
    leaks = decontamination.benchmark_matches(texts, spark.read.parquet(table_path(tables_dir, "benchmark")))
    return keyed.join(leaks.select(F.col("doc_id").alias(name)).distinct(), name, "left_anti").drop(name)


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the SentencePiece ids of every text as ``piece_ids``."""
    return pieces.encoded_documents(docs, pieces.load_vocabulary(default_piece_model()))


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned and encoded documents."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), f"stage-{name}")
    return docs
