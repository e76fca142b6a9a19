"""Discovery jobs over a folder of tables: seeds, links, site rules, crawl and robots.

Every job takes the Spark session and the folder that holds the crawl tables,
and returns a DataFrame; jobs that persist something (URL lists, crawl rounds)
write under the shared work folder and return what they wrote.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsprism.functions import urls as U
from newsprism.operators import crawl as cr
from newsprism.operators import fetchlog, links, robots, seeds
from newsprism import runs
from newsprism.sources import tables
from newsprism.sources import url_lists as ul


def _captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.captures(spark, tables_dir)


def _html_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful HTML captures, repeats included: callers drop repeats from their (smaller) output."""
    captures = _captures(spark, tables_dir)
    return captures.filter(fetchlog.is_ok() & F.col("content_type").startswith("text/html"))


def _ok_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful captures, repeats included (see :func:`_html_pages`)."""
    return _captures(spark, tables_dir).filter(fetchlog.is_ok())


def extract_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every followable link on each successfully captured HTML page, in page order.

    A repeated capture gives identical links, so repeats are dropped from the
    link rows rather than from the pages: the shuffle moves links, not HTML.
    """
    return links.extract_links(_html_pages(spark, tables_dir)).dropDuplicates(["capture_id", "pos"])


def canonicalize_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct URL of the URL lists with its canonical spelling."""
    urls = ul.distinct_urls(tables.url_lists(spark, tables_dir))
    return urls.select("url", U.canonicalize("url").alias("canonical_url"))


def unique_links_per_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each linked page once per captured page, by canonical URL, first link kept."""
    return links.unique_links(extract_links(spark, tables_dir))


def filter_story_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links on each site's pages that match the site's story pattern."""
    return links.story_links(extract_links(spark, tables_dir), tables.site_rules(spark, tables_dir))


def filter_pagination_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links on each site's pages that match the site's pagination pattern."""
    return links.pagination_links(extract_links(spark, tables_dir), tables.site_rules(spark, tables_dir))


def filter_offsite_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pagination links whose host is one of the site's allowed domains or below one."""
    rules = tables.site_rules(spark, tables_dir)
    return links.onsite_links(filter_pagination_links(spark, tables_dir), rules).select("site", "capture_id", "pos", "url")


def scan_raw_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every story-pattern match in the raw body of each site's pages."""
    matches = links.raw_matches(_ok_pages(spark, tables_dir), tables.site_rules(spark, tables_dir))
    return matches.select("capture_id", "pos", "url").dropDuplicates(["capture_id", "pos"])


def exclude_denied_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw story matches without those containing the site's deny pattern."""
    rules = tables.site_rules(spark, tables_dir)
    matches = links.raw_matches(_ok_pages(spark, tables_dir), rules).dropDuplicates(["capture_id", "pos"])
    return links.exclude_denied(matches, rules).select("site", "capture_id", "pos", "url")


def url_file_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text and HTML file names the extractor stores each listed URL's article under."""
    urls = ul.distinct_urls(tables.url_lists(spark, tables_dir))
    stem = U.file_stem("url")
    return urls.select(
        "url",
        stem.alias("file_stem"),
        F.concat(stem, F.lit(".txt")).alias("txt_name"),
        F.concat(stem, F.lit(".html")).alias("html_name"),
    )


def file_stem_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File names shared by different URLs, where one article would overwrite another."""
    names = url_file_names(spark, tables_dir)
    grouped = names.groupBy("file_stem").agg(
        F.count(F.lit(1)).alias("n_urls"), F.array_sort(F.collect_list("url")).alias("urls")
    )
    return grouped.filter(F.col("n_urls") >= 2)


def expand_seed_page_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One seed URL per page number of each numbered-archive template."""
    return seeds.page_range_seeds(tables.start_templates(spark, tables_dir))


def expand_seed_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One seed URL per category of each category template, and literal seeds."""
    return seeds.category_seeds(tables.start_templates(spark, tables_dir))


def lookup_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listed URL with the body of its newest usable capture, or ``found = false``.

    Requests and captures meet on the canonical URL. The newest successful
    capture of each is found without page bodies, which then only move for those.
    """
    requests = ul.distinct_urls(tables.url_lists(spark, tables_dir)).withColumn(
        "canonical_url", U.canonicalize("url")
    )
    pages = fetchlog.latest_captures_of(requests, _captures(spark, tables_dir)).select("canonical_url", "capture_id", "html")
    joined = requests.join(pages, "canonical_url", "left")
    found = F.col("capture_id").isNotNull()
    return joined.select(
        "url",
        "capture_id",
        F.when(found, F.lit(200)).alias("status"),
        "html",
        found.alias("found"),
    )


def pagination_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directed pagination edges between each site's canonical page URLs."""
    pages = cr.latest_pages(_captures(spark, tables_dir))
    return cr.pagination_graph(pages, tables.site_rules(spark, tables_dir))


def crawl_sites(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Crawl every site from its seeds; returns the reached pages and the page contents.

    A crawl of the same tables that was stopped midway goes on after its last complete round.
    """
    rules = tables.site_rules(spark, tables_dir)
    links.require_valid_rules(rules)
    captures = _captures(spark, tables_dir)
    pages = cr.latest_pages(captures)
    start = seeds.all_seeds(tables.start_templates(spark, tables_dir))
    own_run = state_dir is None
    if own_run:
        names = ("captures", "site_rules", "start_templates")
        inputs = [runs.input_key(spark, tables.table_path(tables_dir, name)) for name in names]
        state_dir = runs.open_run(spark, "crawl", "-".join(inputs))
    reached = cr.crawl(spark, start, rules, pages, state_dir).drop("allowed")
    if own_run:
        runs.mark_done(spark, state_dir)
    return reached, pages


def crawl_listing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listing page reachable from a site's seeds through pagination links, with its depth."""
    reached, _ = crawl_sites(spark, tables_dir)
    return reached


def crawl_story_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Story links on every listing page a site's crawl reaches (story links are not followed)."""
    reached, pages = crawl_sites(spark, tables_dir)
    return cr.story_links_of(reached, pages, tables.site_rules(spark, tables_dir))


def crawl_obeying_robots(spark: SparkSession, tables_dir: str, agent: str = "*") -> DataFrame:
    """Crawl each site's listing pages without requesting what its robots files forbid ``agent``.

    Columns ``site, url, depth, allowed, fetched``. A forbidden page is listed where a link or
    seed names it, but it is not fetched and its links are not followed.
    """
    rules = tables.site_rules(spark, tables_dir)
    links.require_valid_rules(rules)
    pages = cr.latest_pages(_captures(spark, tables_dir))
    start = seeds.all_seeds(tables.start_templates(spark, tables_dir))
    state = runs.new_run(spark, "robots-crawl", "all")
    parsed = parse_robots_rules(spark, tables_dir)
    forbidden = spark.read.schema(parsed.schema).parquet(runs.write_attempt(parsed, f"{state}/robots"))
    return cr.crawl(spark, start, rules, pages, state, robots_rules=forbidden, agent=agent)


def discover_story_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawl each site and append every story link found to the site's URL list.

    Repeats across pages and runs are kept, as a crawler appending per page would keep them.
    Returns the appended rows ``site, page_url, url``.
    """
    reached, pages = crawl_sites(spark, tables_dir)
    found = cr.story_links_of(reached, pages, tables.site_rules(spark, tables_dir))
    return _append_to_lists(spark, tables_dir, "crawled", found.select("site", "page_url", "url"))


def url_lists_path(spark: SparkSession, tables_dir: str, job: str) -> str:
    """The folder of a job's URL lists for these tables, the same in every run."""
    where = hashlib.sha1(os.path.normpath(tables_dir).encode()).hexdigest()[:16]
    return f"{runs.job_root(spark, 'url-lists', where)}/{job}"


def write_url_lists(urls: DataFrame, path: str) -> None:
    """Append URLs (``site, url``) to one text list per site, one URL per line, repeats kept.

    A run adds at most four files to a site's list, however many tasks found its URLs.
    """
    part = F.pmod(F.xxhash64("url"), F.lit(4))
    urls.select("site", "url").repartition("site", part).write.mode("append").partitionBy("site").text(path)


def read_url_lists(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all sites' URL lists: ``site, url``."""
    return spark.read.schema("value string, site string").text(path).select("site", F.col("value").alias("url"))


def _append_to_lists(spark: SparkSession, tables_dir: str, job: str, found: DataFrame) -> DataFrame:
    """Compute the rows once, append their URLs to the job's lists and return the rows."""
    rows = runs.write_attempt(found, runs.new_run(spark, "found-urls", job))
    stored = spark.read.schema(found.schema).parquet(rows)
    write_url_lists(stored, url_lists_path(spark, tables_dir, job))
    return stored


def write_url_lists_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the story URLs of the archive scan to per-site URL lists and read the lists back."""
    path = url_lists_path(spark, tables_dir, "written")
    write_url_lists(archive_story_urls(spark, tables_dir), path)
    return read_url_lists(spark, path)


def archive_story_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Story-pattern matches, not denied, in the raw text of numbered-archive seed pages."""
    rules = tables.site_rules(spark, tables_dir)
    seed_urls = seeds.page_range_seeds(tables.start_templates(spark, tables_dir)).select("site", "url")
    wanted = _captures(spark, tables_dir).join(seed_urls.select("url").distinct(), "url", "left_semi")
    latest = fetchlog.newest_ok_capture_per_url(wanted).select("url", "capture_id", "html")
    pages = seed_urls.join(latest, "url")
    matched = pages.join(rules.select("site", "story_regex", "deny_regex"), "site").select(
        "site",
        F.col("url").alias("page_url"),
        "deny_regex",
        F.posexplode(F.expr("regexp_extract_all(html, story_regex, 0)")).alias("pos", "url"),
    )
    denied = F.coalesce(F.expr("url rlike deny_regex"), F.lit(False))
    return matched.filter(~denied).select("site", "page_url", F.col("pos").cast("int").alias("pos"), "url")


def scan_archive_story_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan numbered-archive pages for story URLs and append them to each site's URL list."""
    return _append_to_lists(spark, tables_dir, "scanned", archive_story_urls(spark, tables_dir))


def unreachable_listing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured listing pages that no crawl from the site's seeds reaches, a sign of broken pagination.

    A page is a listing page if the URL of one of its successful captures matches the site's
    pagination pattern. Columns ``site, url, last_fetched_at``.
    """
    rules = tables.site_rules(spark, tables_dir).select("site", "page_regex").filter(F.col("page_regex").isNotNull())
    reached, _ = crawl_sites(spark, tables_dir)
    fetched = _captures(spark, tables_dir).filter(fetchlog.is_ok()).select("url", "fetched_at", U.site_of("url").alias("site"))
    pages = fetched.join(rules, "site").groupBy("site", U.canonicalize("url").alias("canonical_url")).agg(
        F.bool_or(F.expr("url rlike page_regex")).alias("listing"), F.max("fetched_at").alias("last_fetched_at")
    )
    listing = pages.filter("listing").select("site", F.col("canonical_url").alias("url"), "last_fetched_at")
    return listing.join(reached.select("site", "url"), ["site", "url"], "left_anti")


def unseen_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pagination links that are neither seeds nor successfully captured, each once per site."""
    found = filter_pagination_links(spark, tables_dir).select("site", U.canonicalize("url").alias("canonical_url"))
    start = seeds.all_seeds(tables.start_templates(spark, tables_dir)).select(U.canonicalize("url").alias("canonical_url"))
    fetched = _ok_pages(spark, tables_dir).select(U.canonicalize("url").alias("canonical_url"))
    return found.distinct().join(start.unionAll(fetched).distinct(), "canonical_url", "left_anti").select("site", "canonical_url")


def dead_story_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Story links pointing to pages never successfully captured, with their last fetch status."""
    captures = _captures(spark, tables_dir)
    rules = tables.site_rules(spark, tables_dir)
    # Repeated captures cannot change a distinct count of pages, so they are not removed.
    story = links.canonical_story_links(_html_pages(spark, tables_dir), rules)
    per_url = story.groupBy("site", "url").agg(F.countDistinct("capture_id").alias("n_pages"))
    fetches = captures.select(
        U.canonicalize("url").alias("url"), "status", "fetched_at", "capture_id", fetchlog.is_ok().alias("ok")
    )
    state = fetches.groupBy("url").agg(
        F.max("ok").alias("ok"),
        F.max_by(F.col("status"), F.struct("fetched_at", "capture_id")).alias("last_status"),
    )
    joined = per_url.join(state, "url", "left")
    return joined.filter(~F.coalesce(F.col("ok"), F.lit(False))).select("site", "url", "n_pages", "last_status")


def site_story_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site: story links found, distinct ones, and how many of those were captured."""
    captures = _captures(spark, tables_dir)
    rules = tables.site_rules(spark, tables_dir)
    story = links.canonical_story_links(_ok_pages(spark, tables_dir), rules).dropDuplicates(["capture_id", "pos"])
    captured = captures.filter(fetchlog.is_ok()).select(U.canonicalize("url").alias("url")).distinct()
    per_url = story.groupBy("site", "url").agg(F.count(F.lit(1)).alias("n"))
    flagged = per_url.join(captured.withColumn("captured", F.lit(1)), "url", "left")
    per_site = flagged.groupBy("site").agg(
        F.sum("n").alias("n_links"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.sum(F.coalesce(F.col("captured"), F.lit(0))).alias("n_captured"),
    )
    joined = rules.select("site").join(per_site, "site", "left")
    n_distinct = F.coalesce(F.col("n_distinct"), F.lit(0)).cast("bigint")
    n_captured = F.coalesce(F.col("n_captured"), F.lit(0)).cast("bigint")
    return joined.select(
        "site",
        F.coalesce(F.col("n_links"), F.lit(0)).cast("bigint").alias("n_links"),
        n_distinct.alias("n_distinct"),
        n_captured.alias("n_captured"),
        F.when(n_distinct > 0, n_captured / n_distinct).alias("capture_share"),
    )


def approx_distinct_story_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct story URLs linked per site, with a HyperLogLog++ sketch (1% error)."""
    rules = tables.site_rules(spark, tables_dir)
    story = links.canonical_story_links(_ok_pages(spark, tables_dir), rules)
    est = story.groupBy("site").agg(F.approx_count_distinct("url", 0.01).alias("est_distinct"))
    return rules.select("site").join(est, "site", "left").select(
        "site", F.coalesce(F.col("est_distinct"), F.lit(0)).cast("bigint").alias("est_distinct")
    )


def parse_robots_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow and Disallow rules per origin and agent from the newest robots captures."""
    return robots.parse_rules(robots.robots_files(_captures(spark, tables_dir)))


def filter_robots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed requests with ``allowed``, by their origin's robots rules for agent ``*``."""
    requests = seeds.all_seeds(tables.start_templates(spark, tables_dir))
    rules = parse_robots_rules(spark, tables_dir)
    return robots.filter_requests(requests, rules, "*")


def read_url_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URL list lines as URLs: stripped, blank lines dropped, repeats kept."""
    return ul.urls(tables.url_lists(spark, tables_dir))


def validate_site_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site, which checks its patterns, seeds and domain list pass."""
    return links.validate_rules(tables.site_rules(spark, tables_dir), tables.start_templates(spark, tables_dir))


def crawl_summary_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site, what one crawl found: seeds, reached and fetched listing pages, depth, stories.

    Columns ``site, n_seeds, n_reached, n_fetched, max_depth, n_story_links,
    n_stories, n_stories_captured``; a site whose crawl found nothing gets zeros.
    It tells at a glance which sites' pagination or story patterns need work.
    """
    rules = tables.site_rules(spark, tables_dir)
    reached, pages = crawl_sites(spark, tables_dir)
    stories = cr.story_links_of(reached, pages, rules)
    captured = pages.select(F.col("canonical_url").alias("url"), F.lit(1).alias("captured"))
    per_story = stories.groupBy("site", "url").agg(F.count(F.lit(1)).alias("n")).join(captured, "url", "left")
    story_counts = per_story.groupBy("site").agg(
        F.sum("n").alias("n_story_links"),
        F.count(F.lit(1)).alias("n_stories"),
        F.sum(F.coalesce(F.col("captured"), F.lit(0))).alias("n_stories_captured"),
    )
    crawl_counts = reached.groupBy("site").agg(
        F.sum(F.when(F.col("depth") == 0, 1).otherwise(0)).alias("n_seeds"),
        F.count(F.lit(1)).alias("n_reached"),
        F.sum(F.col("fetched").cast("int")).alias("n_fetched"),
        F.max("depth").alias("max_depth"),
    )
    joined = rules.select("site").join(crawl_counts, "site", "left").join(story_counts, "site", "left")
    counts = ["n_seeds", "n_reached", "n_fetched", "n_story_links", "n_stories", "n_stories_captured"]
    return joined.select(
        "site",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts[:3]],
        F.col("max_depth").cast("int").alias("max_depth"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts[3:]],
    )
