"""Corpus jobs over a folder of tables, each a function of the session and that folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import block_naming, byte_bpe, decontamination, repeated_spans, secret_scan, sequence_packing, simhash, source_audit, toxicity, vantage_search, web_archive
from ledgerspark.llm.bpe_vocabulary import default_rank_file


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Crawled pages written to WARC archives and read back, to prove that every payload survives."""
    return web_archive.archived_payloads(_table(spark, root, "pages"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return vantage_search.nearest_vectors(_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def byte_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of all documents after a round trip through byte-level BPE."""
    return byte_bpe.token_digests(_table(spark, root, "documents"), default_rank_file())


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return sequence_packing.packed_documents(_table(spark, root, "documents"), sequence_packing.default_tokenizer_file())


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Passwords, access keys and long hexadecimal strings in all documents."""
    return secret_scan.secret_report(_table(spark, root, "documents"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints nearly agree."""
    return simhash.near_duplicate_report(_table(spark, root, "documents"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with the same text apart from white space."""
    return block_naming.exact_duplicates(_table(spark, root, "documents"))


def texts_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages that occur before."""
    return repeated_spans.repeat_report(_table(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, from the labels that may be learned from."""
    return toxicity.toxicity_report(_table(spark, root, "documents"), _table(spark, root, "labels"))


def source_differences(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ, and by which terms each stands out."""
    return source_audit.source_divergence(_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and of which items."""
    return decontamination.decontamination_report(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
