"""Link extraction and canonical URLs against plain-Python versions over the test tables."""

from __future__ import annotations

import re
from html.parser import HTMLParser
from urllib.parse import urljoin, urlsplit

import duckdb
import pytest

from newsprism.plans import discovery

SPACE = " \t\r\n\f\v"
MEDIA = re.compile(r"\.(jpg|jpeg|png|gif|css|js|pdf|mp3|mp4|zip)$", re.I)


class LinkParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.links, self.base, self.hidden = [], None, 0

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self.hidden += 1
            return
        if self.hidden:
            return
        values = dict(attrs)
        if tag == "base" and self.base is None and values.get("href") is not None:
            self.base = values["href"]
        if tag in ("a", "area") and values.get("href") is not None:
            self.links.append(values["href"])

    def handle_endtag(self, tag):
        if tag in ("script", "style") and self.hidden:
            self.hidden -= 1


def python_links(url, page):
    parser = LinkParser()
    parser.feed(page)
    base = urljoin(url, parser.base.strip(SPACE)) if parser.base is not None else url
    out = []
    for href in parser.links:
        resolved = urljoin(base, href.strip(SPACE))
        parts = urlsplit(resolved)
        if parts.scheme.lower() in ("http", "https") and not MEDIA.search(parts.path):
            out.append(resolved)
    return out


def encode(text):
    return "".join(
        c if ord(c) < 128 and c != " " else "".join(f"%{b:02X}" for b in c.encode("utf-8")) for c in text
    )


def python_canonical(url):
    m = re.match(r"^(?:([A-Za-z][A-Za-z0-9+.\-]*):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?(?:#(.*))?$", url, re.S)
    scheme, authority, path, query, _ = m.groups()
    out = "" if scheme is None else scheme.lower() + ":"
    if authority is not None:
        user, _, hostport = authority.rpartition("@")
        out += "//" + (user + "@" if user else "") + hostport.lower()
    path = encode(path)
    out += "/" if authority is not None and path == "" else path
    if query is not None:
        pairs = [p for p in encode(query).split("&") if p]
        pairs.sort(key=lambda p: (p.partition("=")[0].encode(), p.partition("=")[2].encode(), p.encode()))
        if pairs:
            out += "?" + "&".join(pairs)
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_extract_links_matches_python_parser(spark, data_root, scale):
    tables_dir = str(data_root / scale)
    pages = duckdb.connect().execute(
        f"SELECT DISTINCT capture_id, url, html FROM '{tables_dir}/captures.parquet' "
        "WHERE status = 200 AND html IS NOT NULL AND starts_with(content_type, 'text/html')"
    ).fetchall()
    got: dict[int, list] = {}
    for row in discovery.extract_links(spark, tables_dir).collect():
        got.setdefault(row["capture_id"], []).append((row["pos"], row["url"]))
    for capture_id, url, page in pages:
        assert [u for _, u in sorted(got.get(capture_id, []))] == python_links(url, page), url


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_canonical_urls_match_python(spark, data_root, scale):
    rows = discovery.canonicalize_urls(spark, str(data_root / scale)).collect()
    assert rows
    for row in rows:
        assert row["canonical_url"] == python_canonical(row["url"]), row["url"]


def site_of(url):
    host = urlsplit(url).netloc.rpartition("@")[2].split(":")[0].lower()
    return host[4:] if host.startswith("www.") else host


def load(tables_dir, name):
    return duckdb.connect().execute(f"SELECT * FROM '{tables_dir}/{name}.parquet'").fetchall()


def python_crawl(tables_dir):
    rules = {r[0]: r for r in load(tables_dir, "site_rules")}
    captures = sorted(set(load(tables_dir, "captures")), key=lambda r: (r[2], r[0]))
    latest = {}
    for cid, url, fetched, _, status, _, page in captures:
        if status == 200 and page is not None:
            latest[python_canonical(url)] = (url, page)
    links = {}
    for canon, (url, page) in latest.items():
        parser = LinkParser()
        parser.feed(page)
        found = (urljoin(url, href.strip(SPACE)) for href in parser.links)
        links[canon] = {u for u in found if urlsplit(u).scheme.lower() in ("http", "https") and not MEDIA.search(urlsplit(u).path)}
    seeds = set()
    for site, template, first, last, categories in load(tables_dir, "start_templates"):
        if "%s" in template and first is not None and last is not None:
            seeds |= {(site, template.replace("%s", str(n), 1)) for n in range(first, last + 1)}
        elif first is None and last is None:
            if "%s" not in template:
                seeds.add((site, template))
            elif categories:
                seeds |= {(site, template.replace("%s", c, 1)) for c in categories if c is not None}
    depth = {(s, python_canonical(u)): 0 for s, u in seeds}
    frontier = set(depth)
    level = 0
    while frontier:
        level += 1
        nxt = set()
        for site, url in frontier:
            if site not in rules or rules[site][2] is None:
                continue
            domains = rules[site][4]
            for dst in {python_canonical(u) for u in links.get(url, ()) if re.search(rules[site][2], u)}:
                host = urlsplit(dst).netloc.rpartition("@")[2].split(":")[0].lower()
                ok = not domains or any(d and (host == d.lower() or host.endswith("." + d.lower())) for d in domains)
                if ok and (site, dst) not in depth:
                    nxt.add((site, dst))
        for key in nxt:
            depth[key] = level
        frontier = nxt
    return {(s, u, d, u in latest) for (s, u), d in depth.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_crawl_matches_a_python_breadth_first_search(spark, data_root, scale):
    tables_dir = str(data_root / scale)
    got = {(r["site"], r["url"], r["depth"], r["fetched"]) for r in discovery.crawl_listing_pages(spark, tables_dir).collect()}
    assert got == python_crawl(tables_dir)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_story_counts_and_dead_links_match_python(spark, data_root, scale):
    tables_dir = str(data_root / scale)
    rules = {r[0]: r for r in load(tables_dir, "site_rules")}
    captures = set(load(tables_dir, "captures"))
    captured = {python_canonical(r[1]) for r in captures if r[4] == 200 and r[6] is not None}
    last = {}
    for cid, url, fetched, _, status, _, _ in sorted(captures, key=lambda r: (r[2], r[0])):
        last[python_canonical(url)] = status
    links, pages = {}, {}
    for cid, url, _, _, status, ctype, page in captures:
        site = site_of(url)
        if status == 200 and page is not None and site in rules:
            for link in python_links(url, page):
                if re.search(rules[site][1], link):
                    canon = python_canonical(link)
                    links.setdefault(site, []).append(canon)
                    if ctype and ctype.startswith("text/html"):
                        pages.setdefault((site, canon), set()).add(cid)
    counts = {r["site"]: r for r in discovery.site_story_counts(spark, tables_dir).collect()}
    for site in rules:
        found = links.get(site, [])
        distinct = set(found)
        assert counts[site]["n_links"] == len(found)
        assert counts[site]["n_distinct"] == len(distinct)
        assert counts[site]["n_captured"] == len(distinct & captured)
    dead = {(r["site"], r["url"]): (r["n_pages"], r["last_status"]) for r in discovery.dead_story_links(spark, tables_dir).collect()}
    want = {key: (len(ids), last.get(key[1])) for key, ids in pages.items() if key[1] not in captured}
    assert dead == want


def strip_line(line):
    return line.lstrip("\ufeff").strip(" \t\r\n\x0b\f")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lookup_pages_matches_python(spark, data_root, scale):
    tables_dir = str(data_root / scale)
    best = {}
    for cid, url, fetched, _, status, _, page in set(load(tables_dir, "captures")):
        if status == 200 and page is not None:
            key = python_canonical(url)
            if key not in best or (fetched, cid) > best[key][:2]:
                best[key] = (fetched, cid, page)
    requests = {strip_line(r[2]) for r in load(tables_dir, "url_lists")} - {""}
    want = {}
    for url in requests:
        hit = best.get(python_canonical(url))
        want[url] = (hit[1], 200, hit[2], True) if hit else (None, None, None, False)
    got = {r["url"]: (r["capture_id"], r["status"], r["html"], r["found"]) for r in discovery.lookup_pages(spark, tables_dir).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pagination_graph_matches_python(spark, data_root, scale):
    tables_dir = str(data_root / scale)
    rules = {r[0]: r for r in load(tables_dir, "site_rules")}
    latest = {}
    for cid, url, fetched, _, status, _, page in set(load(tables_dir, "captures")):
        if status == 200 and page is not None:
            key = python_canonical(url)
            if key not in latest or (fetched, cid) > latest[key][:2]:
                latest[key] = (fetched, cid, url, page)
    want = {}
    for src, (_, _, url, page) in latest.items():
        site = site_of(url)
        if site not in rules or rules[site][2] is None:
            continue
        for link in python_links(url, page):
            if re.search(rules[site][2], link):
                key = (site, src, python_canonical(link))
                want[key] = want.get(key, 0) + 1
    got = {(r["site"], r["src"], r["dst"]): r["n_links"] for r in discovery.pagination_graph(spark, tables_dir).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_story_pagination_and_offsite_filters_match_python(spark, data_root, scale):
    tables_dir = str(data_root / scale)
    rules = {r[0]: r for r in load(tables_dir, "site_rules")}
    story, paging, onsite = set(), set(), set()
    for cid, url, _, _, status, ctype, page in set(load(tables_dir, "captures")):
        site = site_of(url)
        if status != 200 or page is None or not (ctype or "").startswith("text/html") or site not in rules:
            continue
        for pos, link in enumerate(python_links(url, page)):
            if re.search(rules[site][1], link):
                story.add((site, cid, pos, link))
            if rules[site][2] is not None and re.search(rules[site][2], link):
                paging.add((site, cid, pos, link))
                host = urlsplit(link).netloc.rpartition("@")[2].split(":")[0].lower()
                domains = rules[site][4]
                if not domains or any(d and (host == d.lower() or host.endswith("." + d.lower())) for d in domains):
                    onsite.add((site, cid, pos, link))
    cols = ["site", "capture_id", "pos", "url"]
    assert {tuple(r) for r in discovery.filter_story_links(spark, tables_dir).select(cols).collect()} == story
    assert {tuple(r) for r in discovery.filter_pagination_links(spark, tables_dir).select(cols).collect()} == paging
    assert {tuple(r) for r in discovery.filter_offsite_links(spark, tables_dir).select(cols).collect()} == onsite


def test_bigram_document_frequency_matches_python(spark, data_root):
    from pyspark.ml.feature import StopWordsRemover

    from newsprism.plans import corpus

    tables_dir = str(data_root / "sf0.001")
    stop = {w.lower() for w in StopWordsRemover.loadDefaultStopWords("english")}
    lines, occurrences = {}, {}
    for path, contents in load(tables_dir, "corpus_files"):
        label = "fake" if path.startswith("corpus/fake/") else "real" if path.startswith("corpus/real/") else None
        if label is None or contents == "":
            continue
        text = re.sub(r"(\r\n|\r|\n)$", "", contents.replace("\r\n", "\n").replace("\r", "\n") + "")
        for line_no, line in enumerate(text.split("\n"), 1):
            words = re.split(r"[ \t\n\r\f\x0b]", line.lower())
            while words and words[-1] == "":
                words.pop()
            kept = [w for w in words if w not in stop]
            grams = [f"{a} {b}" for a, b in zip(kept, kept[1:])]
            for g in grams:
                occurrences[(label, g)] = occurrences.get((label, g), 0) + 1
            for g in set(grams):
                lines[(label, g)] = lines.get((label, g), 0) + 1
    want = {k: (n, occurrences[k]) for k, n in lines.items() if n >= 2}
    got = {(r["label"], r["bigram"]): (r["n_lines"], r["n_occurrences"]) for r in corpus.bigram_document_frequency(spark, tables_dir).collect()}
    assert got == want


def test_unseen_urls_match_python(spark, data_root):
    tables_dir = str(data_root / "sf0.01")
    seeds_rows = discovery.expand_seed_page_range(spark, tables_dir).select("site", "url").union(
        discovery.expand_seed_categories(spark, tables_dir).select("site", "url")
    ).collect()
    captures = spark.read.parquet(f"{tables_dir}/captures.parquet").filter("status = 200 and html is not null")
    visited = {python_canonical(r["url"]) for r in seeds_rows + captures.select("url").collect()}
    found = {(r["site"], python_canonical(r["url"])) for r in discovery.filter_pagination_links(spark, tables_dir).collect()}
    got = [tuple(r) for r in discovery.unseen_urls(spark, tables_dir).select("site", "canonical_url").collect()]
    assert sorted(got) == sorted(x for x in found if x[1] not in visited)


def test_crawl_summary_agrees_with_the_crawl(spark, data_root):
    tables_dir = str(data_root / "sf0.01")
    crawled = python_crawl(tables_dir)
    summary = {r["site"]: r for r in discovery.crawl_summary_by_site(spark, tables_dir).collect()}
    for site, row in summary.items():
        mine = [c for c in crawled if c[0] == site]
        assert row["n_reached"] == len(mine)
        assert row["n_seeds"] == sum(1 for c in mine if c[2] == 0)
        assert row["n_fetched"] == sum(1 for c in mine if c[3])
        assert row["max_depth"] == (max(c[2] for c in mine) if mine else None)
    stories = discovery.crawl_story_links(spark, tables_dir)
    assert sum(r["n_story_links"] for r in summary.values()) == stories.count()
    assert sum(r["n_stories"] for r in summary.values()) == stories.select("site", "url").distinct().count()


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """MurmurHash3 x86 32-bit, read as a signed integer."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF

    def rotl(x: int, r: int) -> int:
        return ((x << r) | (x >> (32 - r))) & 0xFFFFFFFF

    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = rotl((k * c1) & 0xFFFFFFFF, 15) * c2 & 0xFFFFFFFF
        h = (rotl(h ^ k, 13) * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[n:]
    if tail:
        k = int.from_bytes(tail, "little")
        h ^= rotl((k * c1) & 0xFFFFFFFF, 15) * c2 & 0xFFFFFFFF
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def test_hashed_bigram_counts_match_python(spark, data_root):
    from newsprism.plans import corpus

    tables_dir = str(data_root / "sf0.001")
    grams = {(r["path"], r["line_no"]): r["ngrams"] for r in corpus.bigrams(spark, tables_dir).collect()}
    want = {}
    for key, line_grams in grams.items():
        for g in line_grams:
            bucket = murmur3_32(g.encode("utf-8")) % 10000
            want[key + (bucket,)] = want.get(key + (bucket,), 0.0) + 1.0
    got = {(r["path"], r["line_no"], r["bucket"]): r["tf"] for r in corpus.hashed_bigram_counts(spark, tables_dir).collect()}
    assert got == want
