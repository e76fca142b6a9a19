"""Link extraction, site-rule filters, raw scans and seeds on small hand-made pages."""

from __future__ import annotations

import datetime as dt

from newsprism.operators import links

T0 = dt.datetime(2026, 2, 1, 12, 0, 0)

PATTERNS = {
    "archive": r"http://a\.example/[a-z\-]+/",
    "slug": r"http://a\.example/[a-z]+-[a-z0-9\-]+/",
    "dated": r"http://a\.example/[0-9]{0,4}/[0-9]{0,2}/[0-9]{0,2}/[a-z\-]+/",
    "paging": r"http://a\.example/category/[a-z]+/page/[0-9]+",
    "deny": r"http://a\.example/wp-",
}


def pages_df(spark, rows):
    return spark.createDataFrame(
        [(i + 1, url, html) for i, (url, html) in enumerate(rows)], "capture_id bigint, url string, html string"
    )


def link_urls(spark, url, html):
    out = links.extract_links(pages_df(spark, [(url, html)])).orderBy("pos").collect()
    return [r["url"] for r in out]


def test_hrefs_quotes_case_and_area(spark):
    html = (
        '<A HREF="/one">1</A><a class=x href=\'two\'>2</a><a href=three>3</a>'
        '<map><area shape=rect href="/four"></map><a data-href="/no" href="/five">5</a><a name="x">no href</a>'
    )
    assert link_urls(spark, "http://a.example/dir/page", html) == [
        "http://a.example/one",
        "http://a.example/dir/two",
        "http://a.example/dir/three",
        "http://a.example/four",
        "http://a.example/five",
    ]


def test_hidden_links_schemes_and_media_are_skipped(spark):
    html = (
        '<!-- <a href="/in-comment">c</a> --><script>var s = "<a href=\'/in-script\'>";</script>'
        '<style>a[href="/in-style"]{}</style><a href="mailto:x@a.example">m</a><a href="javascript:void(0)">j</a>'
        '<a href="/logo.PNG">img</a><a href="/file.pdf?x=1">pdf</a><a href="/kept/">k</a>'
    )
    assert link_urls(spark, "http://a.example/", html) == ["http://a.example/kept/"]


def test_entities_whitespace_base_and_dot_segments(spark):
    html = (
        '<head><base href="/x/y/"></head>'
        '<a href="  ../b/?p=1&amp;q=2#top ">1</a><a href="&amp;amp;">2</a><a href="//B.example/c">3</a>'
    )
    assert link_urls(spark, "http://a.example/start/page", html) == [
        "http://a.example/x/b/?p=1&q=2#top",
        "http://a.example/x/y/&amp;",
        "http://B.example/c",
    ]


def test_relative_resolution_without_base(spark):
    assert link_urls(spark, "http://a.example/x/y/", '<a href="../b/">b</a>') == ["http://a.example/x/b/"]


def test_null_html_has_no_links(spark):
    assert link_urls(spark, "http://a.example/", None) == []


def rules_df(spark, story=None, page=None, deny=None, domains=None):
    return spark.createDataFrame(
        [("a.example", story, page, deny, domains, "fake")],
        "site string, story_regex string, page_regex string, deny_regex string, allowed_domains array<string>, corpus string",
    )


CASES = [
    ("http://a.example/red-fox/", {"archive", "slug"}),
    ("http://a.example/top-10-foxes/", {"slug"}),
    ("http://a.example/red-fox/feed/", {"archive", "slug"}),
    ("http://a.example/wp-content/x", {"archive", "slug", "deny"}),
    ("http://a.example/page/2/", {"archive"}),
    ("http://a.example/category/world/page/2/", {"archive", "paging"}),
    ("http://a.example/2017/02/05/red-fox/", {"dated"}),
    ("https://a.example/red-fox/", set()),
]


def test_story_and_pagination_patterns_search_the_whole_url(spark):
    link_rows = spark.createDataFrame(
        [(1, "http://a.example/", i, url) for i, (url, _) in enumerate(CASES)],
        "capture_id bigint, page_url string, pos int, url string",
    )
    for name in ("archive", "slug", "dated"):
        got = {r["url"] for r in links.story_links(link_rows, rules_df(spark, story=PATTERNS[name])).collect()}
        assert got == {url for url, kinds in CASES if name in kinds}, name
    paging = links.pagination_links(link_rows, rules_df(spark, story="x", page=PATTERNS["paging"])).collect()
    assert {r["url"] for r in paging} == {url for url, kinds in CASES if "paging" in kinds}
    none = links.pagination_links(link_rows, rules_df(spark, story="x", page=None)).count()
    assert none == 0


def test_raw_scan_emits_matched_text_and_deny_drops(spark):
    html = '<a href="http://a.example/red-fox/feed/">x</a> <script>"http://a.example/wp-admin/"</script>'
    page = pages_df(spark, [("http://a.example/page/1/", html)])
    rules = rules_df(spark, story=PATTERNS["archive"], deny=PATTERNS["deny"])
    raw = links.raw_matches(page, rules).orderBy("pos").collect()
    assert [r["url"] for r in raw] == ["http://a.example/red-fox/", "http://a.example/wp-admin/"]
    kept = links.exclude_denied(links.raw_matches(page, rules), rules).collect()
    assert [(r["pos"], r["url"]) for r in kept] == [(0, "http://a.example/red-fox/")]


def test_onsite_links_follow_domain_rules(spark):
    rows = spark.createDataFrame(
        [("a.example", 1, 0, "http://a.example/p"), ("a.example", 1, 1, "http://m.a.example/p"),
         ("a.example", 1, 2, "http://nota.example/p")],
        "site string, capture_id bigint, pos int, url string",
    )
    kept = links.onsite_links(rows, rules_df(spark, story="x", domains=["a.example"])).collect()
    assert sorted(r["pos"] for r in kept) == [0, 1]
    everything = links.onsite_links(rows, rules_df(spark, story="x", domains=None)).count()
    assert everything == 3


def test_unique_links_keep_first_per_canonical_url(spark):
    rows = spark.createDataFrame(
        [(1, "p", 0, "http://A.example/s1"), (1, "p", 1, "http://a.example/s1#frag"), (1, "p", 2, "http://a.example/s2")],
        "capture_id bigint, page_url string, pos int, url string",
    )
    got = sorted(tuple(r) for r in links.unique_links(rows).collect())
    assert got == [(1, "p", "http://a.example/s1", 0, 2), (1, "p", "http://a.example/s2", 2, 1)]


def test_named_entities_of_the_html_standard_are_decoded(spark):
    rows = spark.createDataFrame([(1, "http://a.example/", '<a href="/caf&eacute;?a=1&amp;b=2">x</a>')], "capture_id bigint, url string, html string")
    assert [r["url"] for r in links.extract_links(rows).collect()] == ["http://a.example/café?a=1&b=2"]
