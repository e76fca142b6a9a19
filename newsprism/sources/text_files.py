"""Lines of text files with exact line numbers, however large a file is."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsprism import runs

SCHEMA = "path string, split long, id long, contents string"


def numbered_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row per line of the matching files: ``path, line_no, contents``.

    Lines end at CRLF, LF or a lone CR; blank lines stay; a final line ending opens no new line and
    an empty file gives no rows. Large files are read in splits by several tasks. Only the order
    within a split is known while reading, so the lines are stored once, and a split's numbers
    start after the lines of the file's earlier splits.
    """
    read = spark.read.text([paths] if isinstance(paths, str) else list(paths)).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("id"),
        F.col("value").alias("contents"),
    )
    lines = spark.read.schema(SCHEMA).parquet(runs.write_attempt(read, runs.new_run(spark, "text-lines", "all")))
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("path", "split").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    starts = splits.select("path", "split", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) + 1 - F.col("first")).alias("shift"))
    return lines.join(starts, ["path", "split"]).select("path", (F.col("id") + F.col("shift")).alias("line_no"), "contents")
