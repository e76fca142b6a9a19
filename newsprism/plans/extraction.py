"""Extraction jobs: article text and HTML of captured story pages, and the article table."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsprism.functions import urls as U
from newsprism.operators import extract, fetchlog
from newsprism import runs
from newsprism.sources import tables
from newsprism.sources import url_lists as ul


def story_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest successful HTML capture of each URL that matches its site's story pattern.

    The pattern depends on the URL alone, so it is tested before any page body is grouped.
    The rows come out hash-partitioned by ``url`` (the newest-capture
    aggregation), so extraction keyed by ``url`` needs no further shuffle.
    """
    captures = tables.captures(spark, tables_dir)
    html = captures.filter(fetchlog.is_ok() & F.col("content_type").startswith("text/html"))
    # One row per site, so that only story pages are shuffled, and only once.
    rules = F.broadcast(tables.site_rules(spark, tables_dir).select("site", "story_regex"))
    is_story = (U.site_of("url") == F.col("site")) & F.expr("url rlike story_regex")
    latest = fetchlog.newest_ok_capture_per_url(html.join(rules, is_story, "left_semi"), fetchlog.page_parts(captures))
    return latest.withColumn("site", U.site_of("url"))


def extract_article_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main article text of each captured story page, one kept block per line."""
    articles = extract.extract_articles(story_pages(spark, tables_dir), carry=("site", "capture_id"), key="url")
    return articles.select("site", "url", "capture_id", "text")


def extract_article_html(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The kept article blocks of each captured story page as clean markup."""
    articles = extract.extract_articles(story_pages(spark, tables_dir), carry=("site", "capture_id"), key="url")
    return articles.select("site", "url", "capture_id", "article_html")


def article_text_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site, the share of story-page paragraph words that the extraction keeps.

    Columns ``site, n_pages, n_empty (pages with nothing kept), p_words,
    kept_p_words, coverage, min_page_coverage``.
    """
    joined = extract.paragraph_coverage(story_pages(spark, tables_dir), carry=("site",), key="url")
    page_cov = F.when(F.col("p_words") > 0, F.col("kept_p_words") / F.col("p_words"))
    return joined.groupBy("site").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.sum(F.when(F.coalesce(F.col("n_kept"), F.lit(0)) == 0, 1).otherwise(0)).cast("bigint").alias("n_empty"),
        F.sum(F.coalesce(F.col("p_words"), F.lit(0))).cast("bigint").alias("p_words"),
        F.sum(F.coalesce(F.col("kept_p_words"), F.lit(0))).cast("bigint").alias("kept_p_words"),
        F.try_divide(F.sum("kept_p_words"), F.sum("p_words")).alias("coverage"),
        F.min(page_cov).alias("min_page_coverage"),
    )


def articles_for_url_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article rows for every listed URL: ``url, file_stem, found, capture_id, text, article_html``.

    Each requested page is extracted once, keyed by its canonical URL: the
    choice of the newest captures already partitions pages by that key, so the
    tokens are not shuffled, and several listed spellings of one page share
    its extraction through the final join.
    """
    requests = ul.distinct_urls(tables.url_lists(spark, tables_dir)).withColumn("canonical_url", U.canonicalize("url"))
    captures = tables.captures(spark, tables_dir)
    pages = fetchlog.latest_captures_of(requests, captures, fetchlog.page_parts(captures)).select("canonical_url", "capture_id", "html")
    articles = extract.extract_articles(pages, carry=("capture_id",), key="canonical_url")
    joined = requests.join(articles, "canonical_url", "left")
    return joined.select(
        "url",
        U.file_stem("url").alias("file_stem"),
        F.col("capture_id").isNotNull().alias("found"),
        "capture_id",
        "text",
        "article_html",
    )


def extract_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Look up each listed URL's captured page, extract it and store the article table keyed by URL.

    The table is written as Parquet under the shared folder; URLs without a
    usable capture are reported with ``found = false`` instead of failing.
    """
    articles = articles_for_url_lists(spark, tables_dir)
    target = runs.new_run(spark, "articles", runs.input_key(spark, tables.table_path(tables_dir, "url_lists"), "a"))
    articles.write.parquet(target)
    return spark.read.parquet(target)


#: Parts of a stored article table, by a hash of the URL.
ARTICLE_PARTS = 64
ARTICLE_SCHEMA = (
    "url string, file_stem string, capture_id long, fetched_at timestamp, found boolean, text string, article_html string, part int"
)


def read_article_table(spark: SparkSession, run_dir: str, parts: list[int] | None = None) -> DataFrame:
    """The article table as a merge left it, or only some of its parts."""
    listed = spark.read.schema("part int, path string").parquet(f"{run_dir}/parts")
    paths = [r["path"] for r in listed.collect() if parts is None or r["part"] in parts]
    return spark.read.schema(ARTICLE_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], ARTICLE_SCHEMA)


def merge_articles(spark: SparkSession, requests: DataFrame, captures: DataFrame, key: str) -> str:
    """Merge the newest captures of some ``url`` requests into the article table ``key``; returns its run folder.

    Only pages that are newer than the stored ones are extracted, and only the parts of the table
    that hold them are written again; the list of parts names where each was last written. Without
    newer pages nothing is written.
    """
    previous = runs.latest_run(spark, "article-table-parts", key)
    stored = spark.createDataFrame([], ARTICLE_SCHEMA) if previous is None else read_article_table(spark, previous)
    newest = requests.join(fetchlog.newest_of(requests, captures, "url", F.col("url")), "url", "left")
    known = stored.select("url", F.col("fetched_at").alias("_at"), F.col("capture_id").alias("_id"), F.lit(True).alias("_known"))
    newer = F.struct("fetched_at", "capture_id") > F.struct("_at", "_id")
    changed = newest.join(known, "url", "left").filter(F.col("_known").isNull() | (F.col("capture_id").isNotNull() & (F.col("_id").isNull() | newer)))
    run_dir = runs.new_run(spark, "article-table-parts", key)
    part = F.pmod(F.xxhash64("url"), F.lit(ARTICLE_PARTS)).cast("int").alias("part")
    changed = changed.select("url", "capture_id", "fetched_at", part)
    changed = spark.read.schema(changed.schema).parquet(runs.write_attempt(changed, f"{run_dir}/changed"))
    touched = sorted(r["part"] for r in changed.select("part").distinct().collect())
    if previous is not None and not touched:
        return previous

    wanted = changed.filter("capture_id is not null").select("capture_id", "url")
    pages = fetchlog.with_bodies(wanted, captures, "url", fetchlog.page_parts(captures))
    articles = extract.extract_articles(pages.select("url", "html"), carry=(), key="url")
    fresh = changed.join(articles, "url", "left").select(
        "url", U.file_stem("url").alias("file_stem"), "capture_id", "fetched_at", F.col("capture_id").isNotNull().alias("found"), "text", "article_html", "part"
    )
    if previous is not None:
        kept = read_article_table(spark, previous, touched).join(changed.select("url"), "url", "left_anti")
        fresh = fresh.unionByName(kept)
    fresh.hint("rebalance", F.col("part")).withColumn("at", F.col("part")).write.partitionBy("at").parquet(f"{run_dir}/table")
    places = {} if previous is None else {r["part"]: r["path"] for r in spark.read.parquet(f"{previous}/parts").collect()}
    places |= {number: f"{run_dir}/table/at={number}" for number in touched}
    spark.createDataFrame(sorted(places.items()), "part int, path string").coalesce(1).write.parquet(f"{run_dir}/parts")
    runs.mark_done(spark, run_dir)
    return run_dir


def upsert_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge listed pages into a stored article table keyed by URL, newer captures replacing older.

    A listed URL's page is its newest capture under exactly that URL; URLs without one are stored
    as not found. The table belongs to the folder of tables, so changed lists and new captures
    update it, and replaying the same input changes nothing.
    """
    requests = ul.distinct_urls(tables.url_lists(spark, tables_dir))
    key = hashlib.sha1(os.path.normpath(tables_dir).encode()).hexdigest()[:16]
    return read_article_table(spark, merge_articles(spark, requests, tables.captures(spark, tables_dir), key)).drop("part")


def build_corpus_from_crawl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turn the stories that a crawl finds into a labeled text corpus.

    Each story's newest page is extracted and filed under the label of its site: the texts are
    written as text files below ``label=<label>/site=<site>/`` of a new run folder, where a glob per
    label reads them. Columns ``site, url, label, capture_id, contents``.
    """
    from newsprism.plans.discovery import crawl_story_links

    stories = crawl_story_links(spark, tables_dir).select("site", "url").distinct()
    run_dir = runs.new_run(spark, "crawled-corpus", "all")
    stories = spark.read.schema(stories.schema).parquet(runs.write_attempt(stories, f"{run_dir}/stories"))
    captures = tables.captures(spark, tables_dir)
    wanted = captures.withColumn("_url", U.canonicalize("url")).join(stories.select(F.col("url").alias("_url")).distinct(), "_url", "left_semi").drop("_url")
    pages = fetchlog.latest_capture_per_canonical_url(wanted, fetchlog.page_parts(captures)).select("canonical_url", "capture_id", "html")
    articles = extract.extract_articles(pages, carry=("capture_id",), key="canonical_url")
    labels = tables.site_rules(spark, tables_dir).select("site", F.col("corpus").alias("label"))
    corpus = stories.join(articles, F.col("url") == F.col("canonical_url")).join(labels, "site").select(
        "site", "url", "label", "capture_id", F.coalesce("text", F.lit("")).alias("contents")
    )
    stored = spark.read.schema(corpus.schema).parquet(runs.write_attempt(corpus, f"{run_dir}/rows"))
    texts = stored.select("label", "site", F.col("contents").alias("value"))
    texts.repartition("site", F.pmod(F.xxhash64("value"), F.lit(4))).write.partitionBy("label", "site").text(f"{run_dir}/texts")
    return stored
