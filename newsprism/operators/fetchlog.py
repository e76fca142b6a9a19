"""The fetch log: deduplication, latest page per URL, quarantine and health reports.

The log is written at least once, so a fetch can appear several times with the
same ``capture_id`` and identical values. Every operator here either reduces by
``capture_id`` before counting or uses an aggregate that repeats cannot change
(``max_by``, distinct counts), and projects away ``html`` before any shuffle that
does not need it.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsprism.functions.urls import canonicalize, site_of
from newsprism.operators.prefilter import with_likely_keys

CAPTURE_COLUMNS = ["capture_id", "url", "fetched_at", "ingested_at", "status", "content_type", "html"]
#: HTML in one partition of pages whose tokens are worked on.
PAGE_BYTES = 8 << 20


def is_ok(status: Column | None = None, html: Column | None = None) -> Column:
    """A usable response: status 200 with a body."""
    status = F.col("status") if status is None else status
    html = F.col("html") if html is None else html
    return (status == 200) & html.isNotNull()


def dedup(captures: DataFrame) -> DataFrame:
    """One row per ``capture_id``; repeats carry identical values, so any copy will do."""
    return captures.dropDuplicates(["capture_id"])


def page_parts(captures: DataFrame) -> int:
    """How many partitions the pages of ``captures`` need for about ``PAGE_BYTES`` of HTML in each.

    Work on tokens holds many times the size of its pages, so partitions that are sized by their
    compressed shuffle data would be too large for it.
    """
    size = captures.filter(is_ok()).agg(F.sum(F.octet_length("html").cast("bigint"))).first()[0] or 0
    return max(captures.sparkSession.sparkContext.defaultParallelism, size // PAGE_BYTES + 1)


def _dealt(pages: DataFrame, key: str, parts: int | None) -> DataFrame:
    return pages if parts is None else pages.repartition(parts, key)


def newest_ok_capture_per_url(captures: DataFrame, parts: int | None = None) -> DataFrame:
    """Each exact URL's newest successful capture: ``url, capture_id, fetched_at, html``.

    One map-side combined ``max_by`` per URL; the output is partitioned by URL, into ``parts``
    partitions if given.
    """
    best = _dealt(captures.filter(is_ok()), "url", parts).groupBy("url").agg(
        F.max_by(F.struct("capture_id", "fetched_at", "html"), F.struct("fetched_at", "capture_id")).alias("best")
    )
    return best.select("url", "best.capture_id", "best.fetched_at", "best.html")


def latest_capture_per_url(captures: DataFrame) -> DataFrame:
    """Each exact URL's newest successful capture, and how many fetches the URL had.

    Columns ``url, capture_id, fetched_at, html, n_captures``. The newest capture
    is a ``max_by`` aggregated map-side first, so a URL fetched very often costs
    one buffer per partition and the page crosses the network once; the fetch
    count reads only ``url`` and ``capture_id``. Both sides come out partitioned
    by URL, so joining them needs no further shuffle.
    """
    counts = captures.select("url", "capture_id").groupBy("url").agg(F.countDistinct("capture_id").alias("n_captures"))
    return newest_ok_capture_per_url(captures).join(counts, "url")


def latest_capture_per_canonical_url(captures: DataFrame, parts: int | None = None) -> DataFrame:
    """Newest successful capture per canonical URL: ``canonical_url, capture_id, url, fetched_at, html``.

    The output is partitioned by canonical URL, into ``parts`` partitions if given.
    """
    ok = captures.filter(is_ok()).withColumn("canonical_url", canonicalize(F.col("url")))
    grouped = _dealt(ok, "canonical_url", parts).groupBy("canonical_url").agg(
        F.max_by(F.struct("capture_id", "url", "fetched_at", "html"), F.struct("fetched_at", "capture_id")).alias("b")
    )
    return grouped.select("canonical_url", "b.capture_id", "b.url", "b.fetched_at", "b.html")


def newest_of(requests: DataFrame, captures: DataFrame, key: str, url: Column) -> DataFrame:
    """Newest successful capture of each requested ``key``: ``capture_id, key, fetched_at``, no bodies.

    ``url`` gives a capture's key.
    """
    usable = captures.filter(is_ok()).select(url.alias(key), "fetched_at", "capture_id")
    newest = usable.join(requests.select(key).distinct(), key, "left_semi").groupBy(key).agg(
        F.max(F.struct("fetched_at", "capture_id")).alias("newest")
    )
    return newest.select("newest.capture_id", key, "newest.fetched_at")


def with_bodies(chosen: DataFrame, captures: DataFrame, key: str, parts: int | None = None) -> DataFrame:
    """Add ``url, html`` to chosen captures, one per ``key``; other bodies are not shuffled.

    The output is partitioned by ``key``, into ``parts`` partitions if given.
    """
    bodies = with_likely_keys(captures.filter(is_ok()).select("capture_id", "url", "html"), "capture_id", chosen.select("capture_id"))
    found = chosen.join(bodies if key != "url" else bodies.drop("url"), "capture_id")
    return _dealt(found, key, parts).dropDuplicates([key])


def latest_captures_of(requests: DataFrame, captures: DataFrame, parts: int | None = None) -> DataFrame:
    """:func:`latest_capture_per_canonical_url` for the ``canonical_url`` of some requests only.

    The newest captures are chosen by id and time alone; only their bodies are shuffled.
    """
    chosen = newest_of(requests, captures, "canonical_url", canonicalize(F.col("url")))
    return with_bodies(chosen, captures, "canonical_url", parts).select("canonical_url", "capture_id", "url", "fetched_at", "html")


def quarantine(captures: DataFrame) -> DataFrame:
    """Classify each distinct capture as usable or quarantined with the first failing reason.

    Reasons, in order: ``no_response`` (no status), ``status`` (not 200),
    ``no_body`` (html null or blank), ``bad_url`` (not http or https).
    """
    # The body test runs before the shuffle, so only a flag travels, not the page.
    rows = dedup(
        captures.select(
            "capture_id",
            "url",
            "status",
            (F.col("html").isNull() | ~F.col("html").rlike(r"\S")).alias("no_body"),
        )
    )
    reason = (
        F.when(F.col("status").isNull(), "no_response")
        .when(F.col("status") != 200, "status")
        .when(F.col("no_body"), "no_body")
        .when(~F.lower(F.col("url")).rlike("^https?://"), "bad_url")
    )
    return rows.select(
        "capture_id", "url", "status", reason.isNull().alias("usable"), reason.alias("reason")
    )


def fetch_status_by_site(captures: DataFrame, rules: DataFrame) -> DataFrame:
    """Fetch outcomes per site of the rules; sites without fetches get zeros and null times."""
    rows = dedup(
        captures.select(
            "capture_id", "url", "status", "fetched_at", F.col("html").isNotNull().alias("has_html")
        )
    ).withColumn("site", site_of(F.col("url")))

    def count_if(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    per_site = rows.groupBy("site").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        count_if((F.col("status") == 200) & F.col("has_html")).alias("n_ok"),
        count_if(F.col("status") == 301).alias("n_redirect"),
        count_if(F.col("status") == 404).alias("n_not_found"),
        count_if(F.col("status").between(500, 599)).alias("n_server_error"),
        count_if(F.col("status").isNull()).alias("n_no_response"),
        F.countDistinct("url").alias("n_urls"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )
    counts = ["n_fetches", "n_ok", "n_redirect", "n_not_found", "n_server_error", "n_no_response", "n_urls"]
    # Site names are unique in the rules table.
    joined = rules.select("site").join(per_site, "site", "left")
    return joined.select(
        "site", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts], "first_fetch", "last_fetch"
    )


def prior_max(df: DataFrame, order_col: str, value_col: str, rows_per_block: int = 500_000) -> DataFrame:
    """Add ``prior_max``: the largest ``value_col`` among rows with a smaller ``order_col``.

    A running maximum over the whole table would run in one task, so the order
    is cut into ranges of about ``rows_per_block`` rows at approximate quantiles: each range computes
    its own running maximum in parallel, and the maxima of earlier ranges (one
    row per range, a bounded table) are broadcast back. ``order_col`` must be
    unique.
    """
    blocks = df.count() // rows_per_block + 2
    cuts = df.approxQuantile(order_col, [i / blocks for i in range(1, blocks)], 0.1 / blocks)
    splits = [float("-inf")] + (sorted(set(cuts)) or [0.0]) + [float("inf")]
    with_num = df.withColumn("_order_d", F.col(order_col).cast("double"))
    bucketed = Bucketizer(splits=splits, inputCol="_order_d", outputCol="_blk").transform(with_num)
    in_block = Window.partitionBy("_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    bucketed = bucketed.withColumn("_in_blk", F.max(value_col).over(in_block))
    block_max = bucketed.groupBy("_blk").agg(F.max(value_col).alias("_bmax"))
    earlier = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    block_max = block_max.select("_blk", F.max("_bmax").over(earlier).alias("_before"))
    out = bucketed.join(F.broadcast(block_max), "_blk", "left")
    prior = F.greatest(F.col("_in_blk"), F.col("_before"))
    return out.withColumn("prior_max", prior).drop("_order_d", "_blk", "_in_blk", "_before")


def late_captures(captures: DataFrame, threshold_s: int = 3600) -> DataFrame:
    """Captures logged more than ``threshold_s`` seconds after their fetch.

    ``out_of_order`` marks rows that an earlier ``capture_id`` overtook in fetch
    time, which is what a watermark on ``fetched_at`` has to tolerate.
    """
    rows = dedup(captures.select("capture_id", "url", "fetched_at", "ingested_at"))
    delay = ((F.unix_micros("ingested_at") - F.unix_micros("fetched_at")) / F.lit(1_000_000)).cast("bigint")
    with_prior = prior_max(rows, "capture_id", "fetched_at")
    return with_prior.withColumn("delay_s", delay).filter(F.col("delay_s") > threshold_s).select(
        "capture_id",
        "url",
        "fetched_at",
        "ingested_at",
        "delay_s",
        F.coalesce(F.col("prior_max") > F.col("fetched_at"), F.lit(False)).alias("out_of_order"),
    )


def changed_refetches(captures: DataFrame) -> DataFrame:
    """Consecutive successful fetches of one exact URL whose HTML differs.

    Pages are compared by SHA-256 digest and byte length, so only about 60
    bytes per fetch are shuffled, never the page. A URL can be fetched very
    often, so its fetches are not ordered in one task: each (URL, hour of
    fetch) orders its own fetches, and the first fetch of an hour takes as its
    predecessor the last fetch of the URL's previous fetched hour, found in a
    summary table of one row per URL and hour.
    """
    rows = dedup(
        captures.filter(is_ok()).select(
            "url",
            "capture_id",
            "fetched_at",
            F.sha2(F.col("html"), 256).alias("digest"),
            F.octet_length("html").cast("bigint").alias("n_bytes"),
        )
    ).withColumn("hour", F.date_trunc("hour", "fetched_at"))
    fetch = F.struct("capture_id", "fetched_at", "digest", "n_bytes")
    in_hour = Window.partitionBy("url", "hour").orderBy("fetched_at", "capture_id")
    with_prev = rows.select("url", "hour", fetch.alias("cur"), F.lag(fetch).over(in_hour).alias("prev"))
    hours = rows.groupBy("url", "hour").agg(F.max_by(fetch, F.struct("fetched_at", "capture_id")).alias("last"))
    hour_order = Window.partitionBy("url").orderBy("hour")
    carried = hours.select("url", "hour", F.lag("last").over(hour_order).alias("before"))
    pairs = with_prev.join(carried, ["url", "hour"], "left").select(
        "url", "cur", F.coalesce(F.col("prev"), F.col("before")).alias("prev")
    )
    changed = pairs.filter(F.col("prev").isNotNull() & (F.col("cur.digest") != F.col("prev.digest")))
    return changed.select(
        "url",
        F.col("prev.capture_id").alias("prev_capture_id"),
        F.col("cur.capture_id").alias("capture_id"),
        F.col("prev.fetched_at").alias("prev_fetched_at"),
        F.col("cur.fetched_at").alias("fetched_at"),
        (F.col("cur.n_bytes") - F.col("prev.n_bytes")).alias("len_change"),
    )


def site_fetch_share(captures: DataFrame) -> DataFrame:
    """How fetches and bytes spread over sites, ranked by fetch count; no bytes at all leave ``byte_share`` null."""
    rows = dedup(
        captures.select("capture_id", "url", F.coalesce(F.octet_length("html"), F.lit(0)).alias("n_bytes"))
    )
    per_site = rows.groupBy(site_of(F.col("url")).alias("site")).agg(
        F.count(F.lit(1)).alias("n_fetches"), F.sum("n_bytes").cast("bigint").alias("n_bytes")
    )
    # Ranks start from the number of sites with more fetches, summed over the distinct counts.
    more = Window.orderBy(F.desc("n_fetches")).rowsBetween(Window.unboundedPreceding, -1)
    ahead = per_site.groupBy("n_fetches").agg(F.count(F.lit(1)).alias("_n")).select(
        "n_fetches", F.coalesce(F.sum("_n").over(more), F.lit(0)).alias("_ahead")
    )
    total = per_site.agg(F.sum("n_fetches"), F.sum("n_bytes")).first()
    equal = Window.partitionBy("n_fetches").orderBy("site")
    return per_site.join(ahead, "n_fetches").select(
        "site",
        "n_fetches",
        (F.col("n_fetches") / F.lit(total[0])).alias("fetch_share"),
        "n_bytes",
        F.try_divide("n_bytes", F.lit(total[1])).alias("byte_share"),
        (F.col("_ahead") + F.row_number().over(equal)).cast("int").alias("rank"),
    )


def page_size_quantiles(captures: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and tail page sizes per site, estimated with bounded memory per site.

    ``percentile_approx`` keeps a mergeable summary of about ``accuracy`` entries
    per site and per partition, so its rank error is at most ``n / accuracy``.
    """
    sizes = dedup(
        captures.filter(is_ok()).select(
            "capture_id", site_of("url").alias("site"), F.octet_length("html").cast("bigint").alias("size")
        )
    ).select("site", "size")
    agg = sizes.groupBy("site").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy).alias("q"),
        F.max("size").alias("max_size"),
    )
    return agg.select(
        "site",
        "n",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
        "max_size",
    )
