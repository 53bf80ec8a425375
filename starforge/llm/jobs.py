"""The training-data jobs over stored tables: each takes (spark, source_dir).

``source_dir`` holds one Parquet table per name (``documents.parquet``,
``pages.parquet``, ``conversations.parquet``).  Each job applies one operator
to a whole table and returns a digest of what it made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import (chat, line_quality, merge_dropout, packing, page_text, secret_scan, simhash, source_divergence,
                           spelling_variants, spot_signatures, token_counts, token_files, vector_search)
from starforge.llm.encoding import tokenizer_file
from starforge.session import scratch_folder


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def document_token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents to token files and read them back: place, size and checksum of each."""
    folder = scratch_folder(spark, "token-files")
    token_files.write_token_files(documents(spark, source_dir), folder,
                                  tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_files.read_documents(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 512 tokens."""
    return token_counts.token_counts(documents(spark, source_dir), tokenizer_file("byte_bpe_50k.json"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens: place and checksum of each piece."""
    pieces = packing.pack(documents(spark, source_dir), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdict of the line-first quality rules for each document."""
    return line_quality.judge(documents(spark, source_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "kept_share")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of each document: counts of the base kinds, their digest, and all spans."""
    written = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    spans, base = F.col("spans"), [r.kind for r in secret_scan.BASE_RULES]
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    return secret_scan.find_secrets(documents(spark, source_dir)).select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in base),
        F.sha2(written(F.filter(spans, lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        written(spans).alias("spans"))


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint (three-word shingles) of each document and its group within three bits."""
    return simhash.near_duplicates(documents(spark, source_dir))


def page_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of each page, by the layout its host's pages agree on."""
    return page_text.main_text(spark.read.parquet(f"{source_dir}/pages.parquet"))


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """SpotSigs fingerprint of each document and its likeness to an edited text and to its neighbour."""
    return spot_signatures.compare_with_edits(documents(spark, source_dir))


def conversation_perspectives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each conversation as seen by each of its speakers, with the mask of what is learnt."""
    return chat.perspectives(spark.read.parquet(f"{source_dir}/conversations.parquet"))


def document_segmentations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segment all documents with merge-dropout: size and checksum, and whether they decode to the text."""
    found = merge_dropout.segment(documents(spark, source_dir), tokenizer_file("piece_bpe_32k.model"))
    return found.select("doc_id", "n_tokens", F.crc32("ids").alias("ids_crc32"), "lossless")


def document_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """The words of all documents with the spelling that each is a variant of."""
    return spelling_variants.spelling_variants(documents(spark, source_dir))


def document_source_divergence(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which."""
    return source_divergence.source_divergence(documents(spark, source_dir))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    embeddings = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return vector_search.nearest(embeddings, F.col("vec_id") % 20 == 0)
