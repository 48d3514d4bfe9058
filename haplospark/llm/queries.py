"""Corpus jobs over the tables of a data folder, one function of (spark, data_dir) each."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haplospark.llm import (
    byte_bpe,
    compression_rules,
    curve_packing,
    digest_index,
    line_dedup,
    near_dedup,
    orchard_clusters,
    quality_classifier,
    substring_dedup,
    suffix_dedup,
    url_filter,
    vector_codes,
)
from haplospark.session import stage
from haplospark.sources.tables import read_table

# Sections of web hosts to take or leave; of several that fit, the longest decides.
HOST_RULES = [
    url_filter.UrlRule("allow", "com/"),
    url_filter.UrlRule("block", "example.com/en/"),
    url_filter.UrlRule("allow", "www.example.com/en/"),
    url_filter.UrlRule("block", "net/es/"),
    url_filter.UrlRule("block", "net/fr/"),
]
# Words in a host or path that mark spam, for URLs without a host rule.
SPAM_WORDS = ["casino", "betting", "jackpot", "poker", "slots", "porn", "xxx", "viagra", "cheap-pills", "payday-loans"]


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"), similarity=0.85)


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have equal texts, and which of them stays.

    The index is made for this run and dropped after it.
    """
    digests = stage(digest_index.text_digests(read_table(spark, data_dir, "documents")))
    index = digest_index.DigestIndex(spark, f"document_digests_{uuid.uuid4().hex}")
    digest_index.add_newest_first(index, digests)
    found = stage(index.matches(digests).withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest"))
    spark.sql(f"DROP TABLE {index.table}")
    return found


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses to others that hold the same line, and the digest of the rest."""
    found = line_dedup.with_lines_dropped(read_table(spark, data_dir, "documents"))
    kept = F.coalesce("text", F.lit("")).cast("binary")
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2(kept, 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = curve_packing.pack_documents(read_table(spark, data_dir, "documents"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def byte_bpe_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    decoded = byte_bpe.decode_documents(
        byte_bpe.encode_documents(read_table(spark, data_dir, "documents"), path), path)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def rule_checked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, compression figures and verdict of the quality rules for each document."""
    return compression_rules.judge_texts(read_table(spark, data_dir, "documents"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is good, learned from the labelled ones."""
    return quality_classifier.classify_quality(read_table(spark, data_dir, "documents"),
                                               read_table(spark, data_dir, "labels"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to take, by the rules for their hosts and by spam words."""
    words = [url_filter.UrlRule("block", word, anywhere=True) for word in SPAM_WORDS]
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), HOST_RULES + words)


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that documents share with others, where they would be removed."""
    return substring_dedup.repeated_passages(read_table(spark, data_dir, "documents"))


def vector_codes_and_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight-byte codes of all embeddings, with the error of each and of its label."""
    return vector_codes.with_label_error(*vector_codes.encode_vectors(read_table(spark, data_dir, "embeddings")))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, its distance to the centroid, and how tight the clusters are."""
    return orchard_clusters.with_inertia(*orchard_clusters.cluster_vectors(read_table(spark, data_dir, "embeddings")))


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes each document loses to documents with smaller ids, and the digest of the rest."""
    found = suffix_dedup.without_repeated_strings(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
