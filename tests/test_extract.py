"""Boilerplate removal on small pages with known article text."""

from __future__ import annotations

from newsprism.operators import extract, fetchlog

LONG = " ".join(["word"] * 30)
MENU = '<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">World</a></li><li><a href="/c">Sports</a></li></ul></nav>'
FOOTER = "<footer><p>&copy; 2026 Example News. All rights reserved. Terms of use apply to everything here.</p></footer>"


def run(spark, pages):
    df = spark.createDataFrame(
        [(i + 1, html) for i, html in enumerate(pages)], "capture_id bigint, html string"
    )
    return {r["capture_id"]: r for r in extract.extract_articles(df).collect()}


def test_article_page_keeps_headline_and_paragraphs(spark):
    html = (
        f"<html><head><title>T</title><style>p{{}}</style></head><body>{MENU}"
        '<!-- ad --><div class="ad">Buy now cheap things today.</div>'
        f"<article><h1>The Headline</h1><p>{LONG} one.</p><p>{LONG} two.</p></article>"
        '<div class="share"><a href="/s">Share</a> <a href="/p">Print</a></div>'
        f"{FOOTER}</body></html>"
    )
    got = run(spark, [html])[1]
    assert got["text"] == f"The Headline\n{LONG} one.\n{LONG} two."
    assert got["article_html"].splitlines()[0] == "<h1>The Headline</h1>"
    assert got["article_html"].splitlines()[1] == f"<p>{LONG} one.</p>"


def test_plain_div_layout_uses_word_counts(spark):
    html = (
        '<div class="menu"><a href="/a">Home</a> <a href="/b">News</a></div>'
        f"<div><p>{LONG} first.</p><p>{LONG} second.</p></div>"
    )
    assert run(spark, [html])[1]["text"] == f"{LONG} first.\n{LONG} second."


def test_script_with_closing_tag_and_unclosed_paragraphs(spark):
    html = (
        '<script>var s = "</p>"; var t = "<p>hidden text here</p>";</script>'
        f"<article><p>{LONG} alpha.<p>{LONG} <b>beta.<p>{LONG} gamma.</article>"
    )
    text = run(spark, [html])[1]["text"]
    assert "hidden" not in text and "var" not in text
    assert text.splitlines() == [f"{LONG} alpha.", f"{LONG} beta.", f"{LONG} gamma."]


def test_entities_are_decoded_once(spark):
    html = f"<article><p>{LONG} a &amp;lt; b &#8217;s &raquo;</p></article>"
    assert run(spark, [html])[1]["text"] == f"{LONG} a &lt; b ’s »"


def test_links_only_gives_empty_and_null_gives_null(spark):
    got = run(spark, ['<div><a href="/a">One link</a> <a href="/b">Another link</a></div>', None])
    assert got[1]["text"] == ""
    assert got[2]["text"] is None and got[2]["article_html"] is None


def test_markup_in_article_is_escaped_in_html_output(spark):
    html = f"<article><p>{LONG} x &lt;y&gt; &amp; z</p></article>"
    assert run(spark, [html])[1]["article_html"] == f"<p>{LONG} x &lt;y&gt; &amp; z</p>"


def test_partitions_follow_the_size_of_the_pages(spark, monkeypatch):
    rows = [(i, f"http://a.example/{i}", None, None, 200, "text/html", "x" * 1000) for i in range(200)]
    schema = "capture_id long, url string, fetched_at timestamp, ingested_at timestamp, status int, content_type string, html string"
    captures = spark.createDataFrame(rows, schema)
    assert fetchlog.page_parts(captures) == spark.sparkContext.defaultParallelism
    monkeypatch.setattr(fetchlog, "PAGE_BYTES", 10_000)
    parts = fetchlog.page_parts(captures)
    pages = fetchlog.newest_ok_capture_per_url(captures, parts)
    assert parts == 21
    assert extract.extract_articles(pages, key="url").rdd.getNumPartitions() == 21
