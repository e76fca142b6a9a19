"""Links on captured pages, and the per-site rules that pick story and pagination links.

Link extraction is a narrow, per-page projection: the hrefs of a page are pulled
out as an array, resolved and filtered with higher-order functions, and only
then exploded, so no shuffle is involved until links are grouped or joined.
Site rules are one row per site; Spark broadcasts them when their size estimate
is under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsprism.functions import html as H
from newsprism.functions import urls as U

MEDIA_SUFFIX = r"(?i)\.(jpg|jpeg|png|gif|css|js|pdf|mp3|mp4|zip)\z"


def page_links(page_url: Column | str, html: Column | str, use_base: bool = True) -> Column:
    """Array of followable links on one page, resolved, in document order.

    Hrefs come from ``a`` and ``area`` tags outside comments, scripts and
    styles; entities are decoded once and surrounding whitespace trimmed. They
    are resolved against the first ``base`` href (itself resolved against the
    page URL) when ``use_base``, else against the page URL. Only http(s) links
    whose path does not end in a media or asset suffix are kept. Fragments stay.
    Given column names, the (large) expression is built once per process.
    """
    if isinstance(page_url, str) and isinstance(html, str):
        return _page_links_of_columns(page_url, html, use_base)
    return _page_links(page_url, html, use_base)


@functools.lru_cache(maxsize=None)
def _page_links_of_columns(page_url: str, html: str, use_base: bool) -> Column:
    return _page_links(F.col(page_url), F.col(html), use_base)


def _page_links(page_url: Column, html: Column, use_base: bool) -> Column:
    # Each intermediate value (visible HTML, page, base, each href) is bound once with
    # ``let`` so the expression stays linear in size.
    def links_of(visible: Column) -> Column:
        def from_base(base: Column) -> Column:
            hrefs = F.transform(H.anchor_hrefs(visible), lambda h: H.trim_space(H.decode_entities(h)))
            resolved = F.transform(hrefs, lambda h: U.let(U.parse(h), lambda ref: U.resolve(base, ref)))
            kept = F.filter(
                resolved,
                lambda r: F.lower(r["scheme"]).isin("http", "https") & ~r["path"].rlike(MEDIA_SUFFIX),
            )
            return F.transform(kept, U.unparse)

        def with_page(page: Column) -> Column:
            if not use_base:
                return from_base(page)

            def against(base_ref: Column) -> Column:
                resolved = U.let(U.parse(base_ref), lambda b: U.resolve(page, b))
                return F.when(base_ref.isNotNull(), resolved).otherwise(page)

            return U.let(U.let(H.base_href(visible), against), from_base)

        return U.let(U.parse(page_url), with_page)

    return U.let(H.strip_hidden(html), links_of)


def extract_links(pages: DataFrame) -> DataFrame:
    """One row per link of each page: ``capture_id, page_url, pos, url``.

    ``pages`` needs ``capture_id, url, html``; ``pos`` is the 0-based rank among
    the page's kept links. Repeats within a page stay.
    """
    return pages.select(
        "capture_id",
        F.col("url").alias("page_url"),
        F.posexplode(page_links("url", "html")).alias("pos", "link"),
    ).select("capture_id", "page_url", F.col("pos").cast("int").alias("pos"), F.col("link").alias("url"))


def with_site(links: DataFrame, rules: DataFrame, url_col: str = "page_url") -> DataFrame:
    """Attach each row to the site whose name is the host of ``url_col``; rows of no site drop."""
    return links.withColumn("site", U.site_of(url_col)).join(rules, "site", "inner")


def story_links(links: DataFrame, rules: DataFrame) -> DataFrame:
    """Links whose URL contains a match of the page's site ``story_regex``: ``site, capture_id, pos, url``."""
    joined = with_site(links, rules.select("site", "story_regex"))
    return joined.filter(F.expr("url rlike story_regex")).select(
        "site", "capture_id", "pos", "url"
    )


def pagination_links(links: DataFrame, rules: DataFrame) -> DataFrame:
    """Links matching the site's ``page_regex`` (null passes nothing): ``site, capture_id, pos, url``."""
    joined = with_site(links, rules.select("site", "page_regex").filter(F.col("page_regex").isNotNull()))
    return joined.filter(F.expr("url rlike page_regex")).select("site", "capture_id", "pos", "url")


def onsite_links(links: DataFrame, rules: DataFrame) -> DataFrame:
    """Keep rows whose URL host is an allowed domain of the row's site or a subdomain of one."""
    joined = links.join(rules.select("site", "allowed_domains"), "site", "left")
    return joined.filter(U.host_allowed(U.host("url"), F.col("allowed_domains"))).drop("allowed_domains")


def raw_matches(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Every non-overlapping match of the site's story pattern in the raw page text.

    Scripts and comments are searched too and entities are not decoded; the row
    holds the matched text, not the surrounding link. Columns
    ``site, capture_id, page_url, pos, url``.
    """
    joined = pages.withColumn("site", U.site_of("url")).join(rules.select("site", "story_regex"), "site")
    return joined.select(
        "site",
        "capture_id",
        F.col("url").alias("page_url"),
        F.posexplode(F.expr("regexp_extract_all(html, story_regex, 0)")).alias("pos", "match"),
    ).select("site", "capture_id", "page_url", F.col("pos").cast("int").alias("pos"), F.col("match").alias("url"))


def exclude_denied(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Drop rows whose URL contains a match of the site's ``deny_regex`` (null drops nothing)."""
    joined = rows.join(rules.select("site", "deny_regex"), "site", "left")
    denied = F.coalesce(F.expr("url rlike deny_regex"), F.lit(False))
    return joined.filter(~denied).drop("deny_regex")


def unique_links(links: DataFrame) -> DataFrame:
    """Each linked page once per page: ``capture_id, page_url, canonical_url, first_pos, n_links``."""
    canon = links.withColumn("canonical_url", U.canonicalize("url"))
    return canon.groupBy("capture_id", "page_url", "canonical_url").agg(
        F.min("pos").alias("first_pos"), F.count(F.lit(1)).alias("n_links")
    )


def canonical_story_links(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Story links of pages with their canonical URL: ``site, capture_id, pos, url``.

    Links are resolved and filtered by the site's story pattern before the
    explode, so only story links become rows.
    """
    joined = pages.withColumn("site", U.site_of("url")).join(rules.select("site", "story_regex"), "site")
    links = F.filter(page_links("url", "html"), lambda u: F.regexp_like(u, F.col("story_regex")))
    return joined.select("site", "capture_id", F.posexplode(links).alias("pos", "link")).select(
        "site", "capture_id", F.col("pos").cast("int").alias("pos"), U.canonicalize("link").alias("url")
    )


def _compiles(pattern: Column) -> Column:
    """True when a Java regex compiles (checked on the executors, no driver round trip)."""
    return F.call_function("try_reflect", F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern).isNotNull()


def validate_rules(rules: DataFrame, start_templates: DataFrame) -> DataFrame:
    """Check each site's rule before a crawl, one row per site.

    ``story_ok, page_ok, deny_ok``: the pattern compiles (null pagination and deny patterns are
    fine). ``https_blind``: the story pattern can only match ``http://`` links. ``has_seeds``: a
    start template names the site. ``domain_ok``: no domain list, or one that covers the site.
    """
    seeded = start_templates.select("site").distinct().withColumn("has_seeds", F.lit(True))
    covers = F.exists("allowed_domains", lambda d: (F.col("site") == d) | F.col("site").endswith(F.concat(F.lit("."), d)))
    return rules.join(seeded, "site", "left").select(
        "site",
        (F.col("story_regex").isNotNull() & _compiles(F.col("story_regex"))).alias("story_ok"),
        (F.col("page_regex").isNull() | _compiles(F.col("page_regex"))).alias("page_ok"),
        (F.col("deny_regex").isNull() | _compiles(F.col("deny_regex"))).alias("deny_ok"),
        F.coalesce(F.col("story_regex").startswith("http://"), F.lit(False)).alias("https_blind"),
        F.coalesce("has_seeds", F.lit(False)).alias("has_seeds"),
        (F.col("allowed_domains").isNull() | F.coalesce(covers, F.lit(False))).alias("domain_ok"),
    )


def require_valid_rules(rules: DataFrame) -> None:
    """Fail before a crawl when a pattern does not compile, naming every such site and pattern."""
    patterns = ("story_regex", "page_regex", "deny_regex")
    broken = F.array_compact(
        F.array(*[F.when(F.col(p).isNotNull() & ~_compiles(F.col(p)), F.lit(p)) for p in patterns])
    )
    bad = rules.select("site", broken.alias("broken")).where(F.size("broken") > 0).orderBy("site").collect()
    if bad:
        raise ValueError("patterns do not compile: " + "; ".join(f"{r['site']}: {', '.join(r['broken'])}" for r in bad))
