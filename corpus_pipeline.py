"""A text corpus from raw documents to packed training sequences.

Stages, in order: drop documents that the quality rules reject, keep one
document of each near-duplicate class, drop documents that hold benchmark
passages, mask secrets, and pack what is left into sequences. Each stage reads
what the one before it wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convframe.llm.jaccard_join import drop_near_duplicates
from convframe.llm.packing import pack_documents
from convframe.llm.phrase_index import remove_contaminated
from convframe.llm.quality_rules import keep_good
from convframe.llm.secret_scan import redact_secrets
from convframe.llm.textops import documents, saved
from convframe.sources.tables import table_path


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the rules learned from the labels keep."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return keep_good(docs, labels)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return remove_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked and ``n_chars`` counted anew where the text changed."""
    masked = redact_secrets(docs.withColumn("_length", F.length("text")))
    changed = F.length("text") != F.col("_length")
    return masked.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars"))).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of every document with their token ids and their places in sequences of 4096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), keep_ids=True)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", deduplicate),
    ("benchmark passages", decontaminate),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
