"""The crawl tables and their declared schemas.

A folder of tables holds one Parquet file (or folder) per table, named
``<table>.parquet``. Declaring the schema keeps the plans stable and lets the
Parquet reader prune columns and push filters without inferring anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "site_rules": (
        "site string, story_regex string, page_regex string, deny_regex string, "
        "allowed_domains array<string>, corpus string"
    ),
    "start_templates": (
        "site string, template string, first_page int, last_page int, categories array<string>"
    ),
    "captures": (
        "capture_id bigint, url string, fetched_at timestamp, ingested_at timestamp, "
        "status int, content_type string, html string"
    ),
    "url_lists": "list_name string, line_no bigint, line string",
    "corpus_files": "path string, contents string",
    "labeled_articles": "path string, contents string",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def site_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "site_rules")


def start_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "start_templates")


def captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "captures")


def url_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "url_lists")


def corpus_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "corpus_files")


def labeled_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "labeled_articles")
