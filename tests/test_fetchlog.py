"""Fetch-log operators against brute force on small made-up logs, and the streaming jobs."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from pyspark.sql import functions as F

from newsprism import runs
from newsprism.operators import fetchlog
from newsprism.streaming import captures as streaming

T0 = dt.datetime(2026, 2, 1, 0, 0, 0)
CAPTURE = "capture_id bigint, url string, fetched_at timestamp, ingested_at timestamp, status int, content_type string, html string"


def made_up_log(spark, n=400, seed=3):
    # Made-up fetch log: repeated rows, refetches, late rows, failures and a hot site.
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        site = "hot.example" if rng.random() < 0.4 else f"s{rng.randrange(6)}.example"
        url = f"http://www.{site}/p{rng.randrange(60)}/"
        fetched = T0 + dt.timedelta(minutes=i * 7 + rng.randrange(5))
        late = rng.random() < 0.05
        ingested = fetched + (dt.timedelta(hours=rng.randrange(2, 30)) if late else dt.timedelta(seconds=30))
        status = rng.choice([200, 200, 200, 200, 301, 404, 500, None])
        html = None if status in (301, None) else "<p>" + "x" * rng.randrange(1, 3000) + "</p>"
        row = (i + 1, url, fetched, ingested, status, "text/html" if html else None, html)
        rows.append(row)
        if rng.random() < 0.05:
            rows.append(row)
    return spark.createDataFrame(rows, CAPTURE), rows


def test_prior_max_matches_a_running_maximum(spark):
    log, rows = made_up_log(spark)
    got = {r["capture_id"]: r["prior_max"] for r in fetchlog.prior_max(fetchlog.dedup(log), "capture_id", "fetched_at", 7).collect()}
    best = None
    for cid, _, fetched, *_ in sorted(set(rows)):
        assert got[cid] == best
        best = fetched if best is None else max(best, fetched)


def test_page_size_quantiles_rank_error(spark):
    log, rows = made_up_log(spark)
    out = {r["site"]: r for r in fetchlog.page_size_quantiles(log).collect()}
    by_site = {}
    for cid, url, _, _, status, _, html in set(rows):
        if status == 200 and html is not None:
            by_site.setdefault(url.split("/")[2].removeprefix("www."), []).append(len(html.encode()))
    for site, sizes in by_site.items():
        sizes.sort()
        n = len(sizes)
        assert out[site]["n"] == n and out[site]["max_size"] == sizes[-1]
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            rank = sizes.index(out[site][col])
            assert abs(rank - q * n) <= max(1, 0.01 * n) + 1


def run_stream(spark, job, rows, parts=3):
    landing = tempfile.mkdtemp(prefix="landing-")
    ordered = sorted(rows, key=lambda r: r[3])
    step = len(ordered) // parts + 1
    result = None
    for k in range(parts):
        chunk = ordered[k * step:(k + 1) * step]
        if chunk:
            spark.createDataFrame(chunk, CAPTURE).write.mode("append").parquet(landing)
        result = job(landing)
    return result


def test_streaming_dedup_and_latest_equal_their_batch_versions(spark):
    log, rows = made_up_log(spark)
    out, ckpt = tempfile.mkdtemp(prefix="dedup-"), tempfile.mkdtemp(prefix="ckpt-")
    dedup = run_stream(spark, lambda landing: streaming.dedup_captures(spark, landing, out + "/t", ckpt), rows)
    assert dedup.count() == len(set(rows))
    assert dedup.select("capture_id").distinct().count() == len(set(rows))

    table, ckpt2 = tempfile.mkdtemp(prefix="latest-"), tempfile.mkdtemp(prefix="ckpt-")
    latest = run_stream(spark, lambda landing: streaming.latest_capture_per_url(spark, landing, table, ckpt2), rows)
    batch = fetchlog.latest_capture_per_url(log).select("url", "capture_id", "fetched_at", "html")
    assert latest.exceptAll(batch).count() == 0 and batch.exceptAll(latest).count() == 0


def test_streaming_hourly_counts_equal_the_batch_aggregate(spark):
    log, rows = made_up_log(spark)
    table, ckpt = tempfile.mkdtemp(prefix="hourly-"), tempfile.mkdtemp(prefix="ckpt-")
    hourly = run_stream(spark, lambda landing: streaming.fetch_status_by_hour(spark, landing, table, ckpt), rows)
    d = fetchlog.dedup(log)
    batch = d.groupBy(
        F.regexp_replace(F.lower(F.regexp_extract("url", "://([^/]*)", 1)), r"^www\.", "").alias("site"),
        F.date_trunc("hour", "fetched_at").alias("hour_start"),
        "status",
    ).agg(F.count(F.lit(1)).alias("n_fetches"), F.sum(F.coalesce(F.octet_length("html"), F.lit(0))).cast("bigint").alias("n_bytes"))
    cols = ["site", "hour_start", "status", "n_fetches", "n_bytes"]
    assert sorted(map(tuple, hourly.select(cols).collect()), key=repr) == sorted(
        map(tuple, batch.select(cols).collect()), key=repr
    )


def test_hourly_counts_get_a_new_version_only_if_they_change(spark, tmp_path):
    """Invented fetches: one comes again, then a late one joins it in its hour; a status may be missing."""
    def run(*rows):
        spark.createDataFrame(rows, CAPTURE).write.mode("append").parquet(str(tmp_path / "in"))
        hourly = streaming.fetch_status_by_hour(spark, str(tmp_path / "in"), str(tmp_path / "table"), str(tmp_path / "ckpt"))
        return sorted((r["hour_start"].hour, r["status"], r["n_fetches"], r["n_bytes"]) for r in hourly.collect()), len(runs.children(spark, str(tmp_path / "table")))

    fetch, failed = _capture(1, "http://a.example/", 1, "page"), (2, "http://a.example/x", T0, dt.datetime(2026, 3, 1), None, None, None)
    assert run(fetch, failed) == ([(0, None, 1, 0), (1, 200, 1, 4)], 1)
    assert run(fetch, failed) == ([(0, None, 1, 0), (1, 200, 1, 4)], 1)
    assert run(_capture(3, "http://a.example/y", 1, "more"), (4, *failed[1:])) == ([(0, None, 2, 0), (1, 200, 2, 8)], 2)


def test_approximate_reports_stay_within_their_bounds(spark, sf_medium):
    from newsprism.plans import corpus, discovery
    from newsprism.plans import fetchlog as jobs

    exact = {r["site"]: r["n_distinct"] for r in discovery.site_story_counts(spark, sf_medium).collect()}
    approx = {r["site"]: r["est_distinct"] for r in discovery.approx_distinct_story_urls(spark, sf_medium).collect()}
    assert set(exact) == set(approx)
    for site, n in exact.items():
        assert (approx[site] == 0) if n == 0 else abs(approx[site] - n) <= 0.05 * n

    top = corpus.approx_top_bigrams_per_label(spark, sf_medium).collect()
    counts = corpus.bigram_document_frequency(spark, sf_medium)
    true = {(r["label"], r["bigram"]): r["n_occurrences"] for r in counts.collect()}
    totals = {}
    for (label, _), n in true.items():
        totals[label] = totals.get(label, 0) + n
    for r in top:
        t = true.get((r["label"], r["bigram"]), 1)
        assert abs(r["est_count"] - t) <= max(1, 0.001 * totals[r["label"]]) + 1

    sizes = jobs.approx_page_size_quantiles(spark, sf_medium).collect()
    assert sizes and all(r["p50"] <= r["p90"] <= r["p99"] <= r["max_size"] for r in sizes)


def test_streaming_story_links_equal_the_batch_links(spark, tmp_path):
    from newsprism.operators import links

    rules = spark.createDataFrame(
        [("a.example", r"http://a\.example/s[0-9]+/", None, None, None, "fake")],
        "site string, story_regex string, page_regex string, deny_regex string, allowed_domains array<string>, corpus string",
    )
    rows = []
    for i in range(40):
        page = "".join(f'<a href="/s{(i * 3 + k) % 17}/#x">s</a>' for k in range(4))
        row = (i + 1, f"http://a.example/p{i % 9}/", T0 + dt.timedelta(hours=i), T0 + dt.timedelta(hours=i, seconds=5),
               200, "text/html", f"<html><body>{page}</body></html>")
        rows.append(row)
        if i % 7 == 0:
            rows.append(row)
    found, lists, ckpt = str(tmp_path / "found"), str(tmp_path / "lists"), str(tmp_path / "ckpt")
    streamed = run_stream(spark, lambda landing: streaming.story_links(spark, landing, rules, found, lists, ckpt), rows)
    batch = links.canonical_story_links(spark.createDataFrame(rows, CAPTURE), rules).groupBy("site", "url").agg(
        F.min("capture_id").alias("first_capture_id"), F.countDistinct("capture_id").alias("n_pages")
    )
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.select(streamed.columns).collect()))
    listed = [r["value"] for r in spark.read.text(lists).collect()]
    assert sorted(listed) == sorted(r["url"] for r in batch.collect())


def test_batches_without_story_links_touch_neither_lists_nor_link_table(spark, tmp_path):
    """Invented pages: the first ones link no story, later ones do, and one of those comes again."""
    rules = spark.createDataFrame([("a.example", "a.example/s")], "site string, story_regex string")
    found, lists = str(tmp_path / "found"), str(tmp_path / "lists")

    def run(*rows):
        spark.createDataFrame(rows, CAPTURE).write.mode("append").parquet(str(tmp_path / "in"))
        streamed = streaming.story_links(spark, str(tmp_path / "in"), rules, found, lists, str(tmp_path / "ckpt"))
        return sorted(map(tuple, streamed.collect())), len(runs.children(spark, found))

    linking = _capture(3, "http://a.example/p", 2, "<a href='/s1'>s</a><a href='/s1#x'>s</a>")
    assert run(_capture(1, "http://a.example/", 1, "<a href='/about'>a</a>"), _capture(2, "http://b.example/", 1, "")) == ([], 0)
    assert run(linking) == ([("a.example", "http://a.example/s1", 3, 1)], 1)
    assert run(linking) == ([("a.example", "http://a.example/s1", 3, 1)], 1)
    assert [tuple(r) for r in spark.read.text(lists).collect()] == [("http://a.example/s1", "a.example")]


def test_streaming_articles_equal_batch_extraction_of_the_newest_capture(spark, tmp_path):
    from newsprism.operators import extract

    rules = spark.createDataFrame(
        [("a.example", r"http://a\.example/s[0-9]+/", None, None, None, "fake")],
        "site string, story_regex string, page_regex string, deny_regex string, allowed_domains array<string>, corpus string",
    )
    body = " ".join(["word"] * 30)
    rows = []
    for i in range(24):
        url = f"http://a.example/s{i % 6}/"
        html = f"<nav><a href='/x'>menu</a></nav><article><h1>Story {i % 6}</h1><p>{body} version {i}.</p></article>"
        fetched = T0 + dt.timedelta(hours=(i * 5) % 24)
        rows.append((i + 1, url, fetched, fetched + dt.timedelta(minutes=i), 200, "text/html", html))
    table, ckpt = str(tmp_path / "articles"), str(tmp_path / "ckpt")
    streamed = run_stream(spark, lambda landing: streaming.extract_articles(spark, landing, rules, table, ckpt), rows)
    newest = fetchlog.newest_ok_capture_per_url(spark.createDataFrame(rows, CAPTURE))
    batch = extract.extract_articles(newest, carry=("url", "fetched_at"))
    cols = ["url", "capture_id", "text"]
    assert sorted(map(tuple, streamed.select(cols).collect())) == sorted(map(tuple, batch.select(cols).collect()))


def test_late_captures_of_an_empty_log(spark):
    from newsprism.sources.tables import SCHEMAS

    assert fetchlog.late_captures(spark.createDataFrame([], SCHEMAS["captures"])).count() == 0


def _capture(capture_id, url, hour, html):
    at = dt.datetime(2026, 3, 1, hour)
    return (capture_id, url, at, at, 200, "text/html", html)


def test_streams_go_on_with_a_new_checkpoint_and_ignore_replays(spark):
    """Invented captures: a replayed page, a late older one, and a second run with a fresh checkpoint."""
    from newsprism.sources.tables import SCHEMAS

    base = tempfile.mkdtemp(prefix="newsprism-stream-")
    rules = spark.createDataFrame([("a.example", "a.example/s")], "site string, story_regex string")
    page = "<article><h1>{0}</h1><p>" + "Plain words of a long enough paragraph, so that it stays. " * 4 + "</p></article>"
    url = "http://a.example/s1"

    def land(rows):
        spark.createDataFrame(rows, SCHEMAS["captures"]).coalesce(1).write.mode("append").parquet(f"{base}/in")

    def run(turn):
        latest = streaming.latest_capture_per_url(spark, f"{base}/in", f"{base}/latest", f"{base}/latest-{turn}")
        articles = streaming.extract_articles(spark, f"{base}/in", rules, f"{base}/articles", f"{base}/articles-{turn}")
        return latest.count(), {r["url"]: (r["capture_id"], r["text"].count("Plain words")) for r in articles.collect()}

    first = _capture(2, url, 5, page.format("New"))
    land([first, first, _capture(1, url, 4, page.format("Old"))])
    assert run(0) == (1, {url: (2, 4)})
    land([_capture(3, "http://a.example/s2", 6, page.format("Other")), _capture(4, url, 3, page.format("Late"))])
    assert run(1) == (2, {url: (2, 4), "http://a.example/s2": (3, 4)})
    assert run(1) == run(1)
