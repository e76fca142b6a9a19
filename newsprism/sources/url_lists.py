"""URL list files: one URL per line, repeats kept."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsprism.functions.text import strip_url_line
from newsprism.sources.text_files import numbered_lines


def urls(lines: DataFrame) -> DataFrame:
    """Stripped, non-blank lines of URL list rows: ``list_name, line_no, url``.

    A leading byte-order mark and surrounding whitespace go; lines that are then
    empty are dropped. Case, fragments and queries stay, and so do repeats.
    """
    stripped = lines.select("list_name", "line_no", strip_url_line(F.col("line")).alias("url"))
    return stripped.filter(F.col("url") != "")


def distinct_urls(lines: DataFrame) -> DataFrame:
    """Each distinct stripped, non-blank URL once: ``url``."""
    return urls(lines).select("url").distinct()


def read_url_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read URL list text files into rows of ``list_name, line_no, line``."""
    name = F.expr("url_decode(replace(substring_index(path, '/', -1), '+', '%2B'))")
    return numbered_lines(spark, paths).select(name.alias("list_name"), "line_no", F.col("contents").alias("line"))
