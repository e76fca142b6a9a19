"""Corpus jobs: reading and labeling the text corpora, feature inspection and corpus reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsprism.operators import classifier as clf
from newsprism.operators import corpus as cp
from newsprism.operators import features as feat
from newsprism.sources import corpus as src
from newsprism.sources import tables

SEED = 42
FAKE_GLOB = "corpus/fake/*/*.txt"
REAL_GLOB = "corpus/real/*/*.txt"


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.corpus_files(spark, tables_dir)


def read_corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every corpus text file, blank lines kept, with its file path."""
    return src.lines(_files(spark, tables_dir), src.ALL_TEXT_FILES)


def read_corpus_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every corpus text file whole, with its number of lines."""
    return src.documents(_files(spark, tables_dir), src.ALL_TEXT_FILES)


def build_labeled_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the fake and real corpora, each labeled by its folder."""
    return src.labeled_lines(_files(spark, tables_dir))


def label_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each corpus read on its own and tagged with its constant label: ``path, line_no, label``."""
    files = _files(spark, tables_dir)
    fake = cp.label_corpus(src.lines(files, FAKE_GLOB), "fake")
    real = cp.label_corpus(src.lines(files, REAL_GLOB), "real")
    return cp.union_corpora(fake, real).select("path", "line_no", "label")


def union_corpora(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bag union of the two labeled corpora: ``label, contents``, repeats kept."""
    files = _files(spark, tables_dir)
    fake = cp.label_corpus(src.lines(files, FAKE_GLOB), "fake")
    real = cp.label_corpus(src.lines(files, REAL_GLOB), "real")
    return cp.union_corpora(fake, real).select("label", "contents")


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every labeled line with its side of the per-file split: ``path, line_no, label, side``."""
    rows = build_labeled_corpus(spark, tables_dir)
    side = F.when(cp.is_test(F.col("path"), SEED), F.lit("test")).otherwise(F.lit("train"))
    return rows.select("path", "line_no", "label", side.alias("side"))


def corpus_label_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, files, blank lines and characters per label, with each label's share of lines."""
    return cp.label_balance(build_labeled_corpus(spark, tables_dir), src.labeled_documents(_files(spark, tables_dir))).select(
        "label", "n_files", "n_lines", "n_blank_lines", "n_chars", "line_share"
    )


def conflicting_corpus_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line texts found in both corpora, whose label cannot be learned."""
    return cp.conflicting_texts(build_labeled_corpus(spark, tables_dir))


def repeated_boilerplate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 lines held by the most corpus files, such as ad and share markers."""
    return cp.repeated_lines(build_labeled_corpus(spark, tables_dir), 20)


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased words of each corpus line: ``path, line_no, words``."""
    return feat.tokenize(build_labeled_corpus(spark, tables_dir)).select("path", "line_no", "words")


def _with_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.bigrams(feat.remove_stop_words(feat.tokenize(build_labeled_corpus(spark, tables_dir))))


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's words without English stop words: ``path, line_no, notstopwords``."""
    return feat.remove_stop_words(feat.tokenize(build_labeled_corpus(spark, tables_dir))).select(
        "path", "line_no", "notstopwords"
    )


def bigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's bigrams after stop-word removal: ``path, line_no, ngrams``."""
    return _with_ngrams(spark, tables_dir).select("path", "line_no", "ngrams")


def hashed_bigram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's bigram counts per hash bucket (10,000 buckets), long form."""
    hashed = feat.hashing_tf().transform(_with_ngrams(spark, tables_dir))
    return feat.hashed_counts_long(hashed, ["path", "line_no"])


def index_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The label dictionary: labels by descending line count, ties by name."""
    return clf.label_index_table(build_labeled_corpus(spark, tables_dir))


def tf_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF of every line's hashed bigram counts, IDF fitted on the training lines."""
    lines = build_labeled_corpus(spark, tables_dir)
    hashed = feat.text_features(lines)
    long = feat.hashed_counts_long(hashed, ["path", "line_no"])
    n_train = lines.filter(~cp.is_test(F.col("path"), SEED)).count()
    weighted = feat.tf_idf_long(long, ~cp.is_test(F.col("path"), SEED), n_train)
    return weighted.select("path", "line_no", "bucket", "tfidf")


def select_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 1,000 hash buckets with the largest summed TF-IDF over the training lines."""
    lines = build_labeled_corpus(spark, tables_dir)
    train = lines.filter(~cp.is_test(F.col("path"), SEED))
    long = feat.hashed_counts_long(feat.text_features(train), ["path", "line_no"])
    weighted = feat.tf_idf_long(long, F.lit(True), train.count())
    return feat.top_buckets(weighted, 1000)


def bigram_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and occurrences per (label, bigram), for bigrams in at least two lines of a label."""
    return cp.bigram_document_frequency(_with_ngrams(spark, tables_dir), 2)


def top_bigrams_per_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 most frequent bigrams of each corpus."""
    return cp.top_bigrams(_with_ngrams(spark, tables_dir), 50)


def approx_top_bigrams_per_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated 50 most frequent bigrams per label, counted with bounded memory."""
    return cp.approx_top_bigrams(_with_ngrams(spark, tables_dir), 50)
