"""Text corpora: one row per line or per whole file, from the corpus table or from files.

A corpus file sits at ``corpus/<label>/<site>/<stem>.txt``; the folder after
``corpus/`` is the label a classifier trains on. It records where the text came
from, not whether it is true.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsprism.functions.text import glob_to_regex, line_count, split_lines
from newsprism.sources.text_files import numbered_lines

LABELS = ("fake", "real")
ALL_TEXT_FILES = "corpus/*/*/*.txt"


def matching(files: DataFrame, glob: str | None) -> DataFrame:
    """Keep files whose ``path`` matches ``glob`` (``*`` stops at ``/``)."""
    if glob is None:
        return files
    return files.filter(F.col("path").rlike(glob_to_regex(glob)))


def documents(files: DataFrame, glob: str | None = ALL_TEXT_FILES) -> DataFrame:
    """One row per matching file, empty files included: ``path, contents, n_lines``."""
    return matching(files, glob).select("path", "contents", line_count(F.col("contents")).alias("n_lines"))


def lines(files: DataFrame, glob: str | None = ALL_TEXT_FILES) -> DataFrame:
    """One row per line of each matching file: ``path, line_no, contents``.

    Lines end at CRLF, LF or a lone CR; blank lines stay; a final line ending
    opens no new line and an empty file gives no rows. Splitting is a narrow
    per-file operation, so it needs no shuffle.
    """
    return matching(files, glob).select(
        "path", F.posexplode(split_lines(F.col("contents"))).alias("pos", "line")
    ).select("path", (F.col("pos") + 1).cast("int").alias("line_no"), F.col("line").alias("contents"))


def label_of(path) -> F.Column:
    """``fake`` or ``real`` for paths under ``corpus/fake/`` or ``corpus/real/``, else null."""
    col = F.col(path) if isinstance(path, str) else path
    label = F.lit(None).cast("string")
    for name in LABELS:
        label = F.when(col.startswith(f"corpus/{name}/"), F.lit(name)).otherwise(label)
    return label


def labeled_lines(files: DataFrame) -> DataFrame:
    """Lines of the two corpora with their folder label: ``path, line_no, label, contents``."""
    labeled = files.withColumn("label", label_of("path")).filter(F.col("label").isNotNull())
    return labeled.select(
        "path", "label", F.posexplode(split_lines(F.col("contents"))).alias("pos", "line")
    ).select(
        "path",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        "label",
        F.col("line").alias("contents"),
    )


def labeled_documents(files: DataFrame) -> DataFrame:
    """Whole files of the two corpora with their folder label: ``path, label, contents``."""
    return files.withColumn("label", label_of("path")).filter(F.col("label").isNotNull()).select(
        "path", "label", "contents"
    )


def read_text_corpus(
    spark: SparkSession, globs: str | Sequence[str], unit: str = "line", partitions: int | None = None
) -> DataFrame:
    """Read text files matching one or more globs: ``path, line_no, contents`` or ``path, contents``.

    Lines are numbered exactly although large files are read by several tasks; ``unit="file"``
    reads each file whole. ``partitions`` is the number of partitions that the rows are dealt into.
    """
    if unit not in ("line", "file"):
        raise ValueError("unit must be 'line' or 'file'")
    paths = [globs] if isinstance(globs, str) else list(globs)
    if unit == "line":
        rows = numbered_lines(spark, paths).withColumn("line_no", F.col("line_no").cast("int"))
    else:
        rows = spark.read.text(paths, wholetext=True).select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("contents"))
    keys = ["path", "line_no"] if unit == "line" else ["path"]
    return rows.repartition(partitions, *keys) if partitions and partitions > 1 else rows
