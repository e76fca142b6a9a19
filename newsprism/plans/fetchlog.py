"""Fetch-log jobs: deduplication, latest page per URL, quarantine and crawl health reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsprism.operators import fetchlog
from newsprism import runs
from newsprism.sources import tables


def _captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.captures(spark, tables_dir)


def dedup_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per fetch, dropping the copies at-least-once delivery left in the log."""
    return fetchlog.dedup(_captures(spark, tables_dir)).select(*fetchlog.CAPTURE_COLUMNS)


def latest_capture_per_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each exact URL's newest successful capture and its number of fetches."""
    return fetchlog.latest_capture_per_url(_captures(spark, tables_dir))


def quarantine_bad_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify every fetch as usable or quarantined; quarantined rows go to their own table.

    The quarantine table is written as Parquet under the shared folder before
    the full classification is returned.
    """
    classified = fetchlog.quarantine(_captures(spark, tables_dir)).persist()
    key = runs.input_key(spark, tables.table_path(tables_dir, "captures"), "quarantine")
    run_dir = runs.new_run(spark, "quarantine", key)
    classified.filter("NOT usable").write.parquet(f"{run_dir}/quarantined")
    runs.mark_done(spark, run_dir)
    return classified


def fetch_status_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch outcomes per site, so failing or blocked sites stand out."""
    return fetchlog.fetch_status_by_site(_captures(spark, tables_dir), tables.site_rules(spark, tables_dir))


def late_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetches logged more than an hour after they happened."""
    return fetchlog.late_captures(_captures(spark, tables_dir), 3600)


def changed_refetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successive successful fetches of a URL whose HTML changed."""
    return fetchlog.changed_refetches(_captures(spark, tables_dir))


def site_fetch_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fetches and bytes spread over sites."""
    return fetchlog.site_fetch_share(_captures(spark, tables_dir))


def approx_page_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and tail page sizes per site."""
    return fetchlog.page_size_quantiles(_captures(spark, tables_dir))
