"""Jobs over a folder of Parquet tables, one per training-data operator, on whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsprism.llm import (
    decontamination,
    fingerprints,
    language_model,
    licenses,
    minhash,
    mixing,
    ngram_join,
    quality,
    suffix_dedup,
    toxicity,
    warc,
    whitening,
)

#: Domain weights of the training mix: almost only clean text, some poor and little toxic text.
MIX = {"clean": 0.97, "poor": 0.02, "toxic": 0.01}


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the rate at which each document enters a mix with the weights of ``MIX``."""
    domains = mixing.label_domains(_table(spark, tables_dir, "labels"))
    return mixing.mix_to_targets(_table(spark, tables_dir, "documents"), domains, MIX)


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report how much of each document is text of the benchmark items."""
    return decontamination.decontaminate(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as web archives, read them back and list their records."""
    return warc.archive_round_trip(_table(spark, tables_dir, "pages"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the quality of every document."""
    return quality.score_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the toxicity of every document."""
    return toxicity.score_toxicity(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find license phrases and notices in every document."""
    return licenses.scan_licenses(_table(spark, tables_dir, "documents"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and compare it with an edited text and the next document."""
    return fingerprints.fingerprint_documents(_table(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a language model learned from the training fold."""
    return language_model.score_documents(_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose word shingles overlap by at least nine tenths."""
    return ngram_join.link_documents(_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove passages that an earlier document already holds."""
    return suffix_dedup.remove_repeats(_table(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whiten all embeddings by their strongest components."""
    return whitening.whiten(_table(spark, tables_dir, "embeddings"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose five-word shingles overlap by 85 hundredths and keep one of each group."""
    return minhash.group_near_copies(_table(spark, tables_dir, "documents"))
