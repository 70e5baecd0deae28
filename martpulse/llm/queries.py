"""Named text queries of (spark, data_dir): each applies one operator to a whole table.

``data_dir`` holds ``documents``, ``pages``, ``benchmark``, ``labels`` and
``embeddings`` as Parquet tables. Tokenizer files come from the folder that TOKENIZER_DIR names,
unless a path is given.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martpulse.llm import (decontamination, fingerprints, html_text, language_id, line_dedup, near_dedup, packing,
                           quality, source_audit, substring_dedup, token_files, vector_search)
from martpulse.session import work_root


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, by the checksum of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items: (doc_id, item_id, similarity, start, size)."""
    return decontamination.contaminated(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labels; the rest is held out."""
    values = quality.measured(table(spark, data_dir, "documents")).withColumn(
        "held_out", _fold(F.col("doc_id"), 3) == 1)
    labels = table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit(values.where("not held_out").join(labels, "doc_id"))
    return quality.score(values, model).select("doc_id", "held_out", "score", "predicted")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 50 words and more that an earlier one has."""
    cut = substring_dedup.cut_repeated_passages(table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near duplicates it belongs to."""
    return near_dedup.near_duplicates(table(spark, data_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(table(spark, data_dir, "pages").select("page_id", "url", "html")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them; the rest is held out."""
    documents = table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", (_fold(F.col("doc_id"), 5) == 0).alias("held_out"))
    model = language_id.learn(documents.where("not held_out"))
    return language_id.identify(documents, model).select("doc_id", "held_out", "lang_pred", "score")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """MinHash fingerprints of every document and of an edited copy, with their likeness."""
    return fingerprints.fingerprint_documents(table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into training sequences of at most 1024 tokens."""
    return packing.pack(table(spark, data_dir, "documents"), tokenizer or tokenizer_file("byte_bpe_50k.json"))


def token_id_files(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files, and read every document back by its key."""
    path = f"{work_root(spark)}/martpulse-text/token-files-{uuid.uuid4().hex}"
    token_files.write_token_files(table(spark, data_dir, "documents"),
                                  tokenizer or tokenizer_file("word_bpe_49k.json"), path)
    return token_files.read_token_files(spark.read.parquet(path))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the boilerplate lines that recur across documents."""
    return line_dedup.drop_repeated_lines(table(spark, data_dir, "documents").select("doc_id", "text"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each source's words are from those of the other sources and of its language."""
    return source_audit.audit_sources(table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the greatest inner product for every fiftieth one, in steps of 1/256."""
    return vector_search.most_similar(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5, scale=256)
