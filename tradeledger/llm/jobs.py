"""The text operators applied to a folder of landed tables.

Each job takes (spark, tables_dir), reads whole tables and returns one result
row per document or page unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeledger.llm import (
    decontamination,
    language,
    licences,
    page_text,
    pieces,
    pseudo_likelihood,
    quality,
    sharding,
    simhash,
    warc,
    weighted_fingerprints,
)
from tradeledger.session import new_workspace
from tradeledger.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _remainder(key: Column, parts: int) -> Column:
    """Part of a row in a fixed split by the CRC-32 of its id's text."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(parts))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most two bits."""
    return simhash.near_duplicate_groups(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labels.

    Labels of the held-out quarter (``held_out``) are never seen in training.
    """
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = _remainder(F.col("doc_id"), 4) == 2
    model = quality.fit_quality_model(docs, _table(spark, tables_dir, "labels").filter(~held_out))
    return model.scored(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= quality.REJECT_BELOW).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    docs = _table(spark, tables_dir, "documents")
    held_out = _remainder(F.col("doc_id"), 5) == 0
    model = language.fit_language_model(docs.filter(~held_out))
    predicted = docs.select("doc_id", held_out.alias("held_out"), model.column(F.col("text")).alias("found"))
    return predicted.select("doc_id", "held_out", "found.lang_pred", "found.score")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted-sampling fingerprints of all documents."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return weighted_fingerprints.weighted_signatures(docs, ["doc_id"], ["text"]).withColumnRenamed("text", "fingerprint")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, one row for each document and item."""
    return decontamination.benchmark_matches(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    )


def piece_encoded_documents(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document as SentencePiece ids, and whether decoding them restores its text.

    ``model_file`` defaults to the 32,000-piece model in the folder TOKENIZER_DIR.
    """
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    vocabulary = pieces.load_vocabulary(model_file or default_piece_model())
    # One call encodes and decodes; two would encode every text twice.
    encoded = docs.select("doc_id", pieces.checked_column(F.col("text"), vocabulary).alias("of"))
    return encoded.select("doc_id", "of.piece_ids", F.size("of.piece_ids").alias("n_pieces"), "of.restored")


def default_piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal size (law ``bytes``)."""
    packed = sharding.pack_documents(_table(spark, tables_dir, "documents"))
    return packed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives below the checkpoint folder and read them back."""
    archives = warc.write_archives(_table(spark, tables_dir, "pages"), new_workspace(spark, "pages"))
    return warc.read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document under a model trained on all of them."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = docs.select("doc_id", pseudo_likelihood.fit_pseudo_likelihood(docs).column(F.col("text")).alias("of"))
    mean = F.when(F.col("of.n_words") > 0, F.col("of.log_likelihood") / F.col("of.n_words"))
    return scored.select("doc_id", "of.n_words", "of.log_likelihood", mean.alias("per_word"))


def licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents with their licence family."""
    return licences.licence_notices(_table(spark, tables_dir, "documents"))


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page, by a wrapper learned for each host."""
    found = page_text.main_texts(_table(spark, tables_dir, "pages").select("page_id", "url", "html"), name="text")
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
