"""Prepare a corpus for training: clean, deduplicate, remove secrets, pack.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, source_dir)``
and returns a DataFrame; all but the last return the columns of the documents
table.  ``run`` writes each step's result as Parquet under the session's
checkpoint folder and reads it back, so a lost executor costs no more than the
step at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import line_quality, packing, secret_scan, simhash
from starforge.llm.encoding import tokenizer_file
from starforge.session import scratch_folder


def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the lines and documents that fail the quality rules."""
    return line_quality.clean(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest key, of each group of near copies."""
    return simhash.keep_first(docs)


def secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace secrets in the texts."""
    return secret_scan.remove_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def packed_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut the documents' tokens into sequences of 1,024: the pieces with their ids."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("secret scans", secrets),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    folder = scratch_folder(spark, "corpus")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
