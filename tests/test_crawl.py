"""Crawl over a small cyclic site, resumption, and robots rules."""

from __future__ import annotations

import datetime as dt
import tempfile

T0 = dt.datetime(2026, 2, 1, 12, 0, 0)
CAPTURE = "capture_id bigint, url string, fetched_at timestamp, ingested_at timestamp, status int, content_type string, html string"
RULES = "site string, story_regex string, page_regex string, deny_regex string, allowed_domains array<string>, corpus string"


def page(*hrefs):
    return "<html><body>" + "".join(f'<a href="{h}">x</a>' for h in hrefs) + "</body></html>"


def site_tables(spark):
    b = "http://a.example"
    captured = [
        (1, f"{b}/category/x/page/1", page("/category/x/page/2", "/s1/", "/s1/#c", "/s2/")),
        (2, f"{b}/category/x/page/2", page("/category/x/page/1", "/category/x/page/3", "/s2/", "/s3/")),
        (3, f"{b}/category/x/page/4", page("/category/x/page/1", "/s4/")),
        (4, f"{b}/s1/", page("/category/x/page/4", "/s5/")),
    ]
    captures = spark.createDataFrame(
        [(i, u, T0, T0, 200, "text/html", h) for i, u, h in captured], CAPTURE
    )
    rules = spark.createDataFrame(
        [("a.example", r"http://a\.example/s[0-9]+/", r"http://a\.example/category/[a-z]+/page/[0-9]+", None, None, "fake")],
        RULES,
    )
    seeds = spark.createDataFrame([("a.example", f"{b}/category/x/page/1")], "site string, url string")
    return captures, rules, seeds


def test_robots_rules_stop_a_crawl(spark, sf_medium):
    from newsprism.plans import discovery

    free = {(r["site"], r["url"]): r["depth"] for r in discovery.crawl_listing_pages(spark, sf_medium).collect()}
    rows = discovery.crawl_obeying_robots(spark, sf_medium).collect()
    assert {(r["site"], r["url"]) for r in rows} <= free.keys()
    assert all(r["depth"] >= free[r["site"], r["url"]] for r in rows)
    assert not any(r["fetched"] and not r["allowed"] for r in rows)
