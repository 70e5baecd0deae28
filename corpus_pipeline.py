"""A training corpus from raw documents, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; ``run`` writes
it as Parquet and reads it again as the next stage's documents. All but the last
return the columns of ``documents``; the last returns token pieces with their
places in training sequences. Other columns of the documents pass through, whatever
their names. Documents without text are no language and go first; an empty table
gives no sequence.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martpulse.llm import decontamination, language_id, line_dedup, near_dedup, packing
from martpulse.llm.frames import sent_if_small, written
from martpulse.llm.queries import table, tokenizer_file
from martpulse.session import work_root

#: Documents of whose n-grams the best language knows a smaller share are rejected.
LEAST_KNOWN = 0.25
#: Ids that may be sent to every task, 8 bytes each; more are joined by a shuffle of the documents.
BROADCAST_ROWS = 1_000_000


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without text in a language that the labelled documents teach."""
    found = language_id.identify(docs, language_id.learn(docs))
    return found.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_KNOWN)).select(docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut boilerplate lines out of the texts; ``n_chars`` follows, other columns keep their values."""
    others = F.struct(F.lit(None).alias("_"), *[c for c in docs.columns if c not in ("doc_id", "text", "n_chars")])
    cut = line_dedup.drop_repeated_lines(docs.select("doc_id", "text", others.alias("others")))
    new = {"doc_id": "doc_id", "text": "text"}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType).alias("n_chars")
    return cut.select(*[new.get(c, F.col("others")[c].alias(c)) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of every group of near duplicates.

    Of rows that repeat its id and text one stays; other texts under its id stay too.
    """
    found = written(near_dedup.near_duplicates(docs).select("doc_id", "component_id"), "components")
    copies = written(found.where("doc_id != component_id").select("doc_id").distinct(), "near-copies")
    repeated = written(found.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    copies, repeated = (sent_if_small(ids, BROADCAST_ROWS) for ids in (copies, repeated))
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    several = kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(several)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    leaks = decontamination.contaminated(docs, table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents left into training sequences."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", identify_language),
    ("lines", drop_boilerplate_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is kept in the shared work folder."""
    folder = f"{work_root(spark)}/martpulse-text/corpus-{uuid.uuid4().hex}"
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
