"""The training-data pipeline: filter, deduplicate, decontaminate and mix the documents table.

Each stage takes (spark, docs, tables_dir) and returns the documents that the next one reads;
all but the last return the columns they were given.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsprism.llm import decontamination, mixing, ngram_join, quality, suffix_dedup
from newsprism.llm.queries import MIX
from newsprism.session import shared_dir


def without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """The documents whose id is not in ``gone``, with columns of any name unchanged."""
    packed = docs.select("doc_id", F.struct("*").alias("document"))
    return packed.join(gone.select("doc_id"), "doc_id", "left_anti").select("document.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    rated = quality.score_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"), whole=True)
    return rated.where("predicted = 1").select("document.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the smallest id of every group of near duplicates: five words, a similarity of 0.8."""
    groups = ngram_join.link_documents(docs, words=5, percent=80)
    return without(docs, groups.where("doc_id <> component_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents with nothing left go."""
    return suffix_dedup.cut_repeats(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold text of benchmark items."""
    exact, _, _ = decontamination.find_overlaps(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return without(docs, exact.select("doc_id").distinct())


def mix_domains(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add how often each document enters the mix (``mix_copies``, from ``mix_rate``); those that do not go.

    Columns that already have one of these names stay, and the new ones get underscores in front.
    """
    domains = mixing.label_domains(spark.read.parquet(f"{tables_dir}/labels.parquet"))
    rates = mixing.mix_to_targets(docs, domains, MIX).where("copies > 0").select("doc_id", "rate", "copies")
    packed = docs.select("doc_id", F.struct("*").alias("document"))
    joined = packed.alias("d").join(rates.alias("r"), F.col("d.doc_id").eqNullSafe(F.col("r.doc_id")))
    names = [next(n for n in ("_" * i + name for i in range(len(docs.columns) + 1)) if n not in docs.columns) for name in ("mix_rate", "mix_copies")]
    return joined.select("document.*", F.col("rate").alias(names[0]), F.col("copies").alias(names[1]))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_near_duplicates),
    ("suffix-array dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_text),
    ("mixing to target weights", mix_domains),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the stages to the documents table, each reading what the one before it wrote.

    Stages match documents by id. One without an id gets a random id above 2^62 when the first
    stage is written, so that it is treated like the others, and has none again in the result.
    Rows that share an id are one document: they stay or go together. An empty table gives an empty
    mix.
    """
    name = uuid.uuid4().hex
    folder, given = f"{shared_dir(spark)}/pipeline-{name}", f"given_id_{name}"
    key = F.xxhash64(F.lit(name), F.monotonically_increasing_id()).bitwiseAND(F.lit(2**62 - 1)).bitwiseOR(F.lit(2**62))
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        found = stage(spark, docs, tables_dir)
        if number == 0:
            found = found.withColumn(given, F.col("doc_id")).withColumn("doc_id", F.coalesce("doc_id", key))
        found.write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs.withColumn("doc_id", F.col(given)).drop(given)
