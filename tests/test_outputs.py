"""Sinks and checks: URL lists, prediction CSV, rule validation, run folders."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from newsprism import runs
from newsprism.operators import classifier as clf
from newsprism.operators import links
from newsprism.plans import discovery

RULES = "site string, story_regex string, page_regex string, deny_regex string, allowed_domains array<string>, corpus string"


def test_url_lists_append_per_site_and_keep_repeats(spark, tmp_path):
    target = str(tmp_path / "lists")
    rows = spark.createDataFrame(
        [("a.example", "http://a.example/s1/"), ("a.example", "http://a.example/s1/"), ("b.example", "http://b.example/x/")],
        "site string, url string",
    )
    discovery.write_url_lists(rows, target)
    discovery.write_url_lists(rows.limit(1), target)
    back = spark.read.text(target).collect()
    per_site = sorted((r["site"], r["value"]) for r in back)
    assert per_site == [
        ("a.example", "http://a.example/s1/"),
        ("a.example", "http://a.example/s1/"),
        ("a.example", "http://a.example/s1/"),
        ("b.example", "http://b.example/x/"),
    ]


def test_prediction_csv_is_headerless_and_refuses_an_existing_path(spark, tmp_path):
    table = spark.createDataFrame(
        [("fake", "fake", 0.25, 0.75), ("real", "fake", 0.6, 0.4)],
        "prediction_label string, label string, prob_real double, prob_fake double",
    )
    path = str(tmp_path / "pred")
    clf.write_predictions(table, path, single_file=True)
    lines = sorted(r["value"] for r in spark.read.text(path).collect())
    assert lines == ["fake,fake,0.25,0.75", "real,fake,0.6,0.4"]
    with pytest.raises(Exception):
        clf.write_predictions(table, path)
    with pytest.raises(FileExistsError):
        runs.require_free(spark, path)


def test_rule_validation_flags_bad_patterns_and_domains(spark):
    rules = spark.createDataFrame(
        [
            ("a.example", r"https?://a\.example/[a-z]+/", None, None, ["a.example"], "fake"),
            ("b.example", "http://b.example/([a-z", None, None, None, "real"),
            ("c.example", r"https://c\.example/x", "https://c.example/page/[0-9]+", "(", ["other.example"], "real"),
        ],
        RULES,
    )
    templates = spark.createDataFrame([("a.example",)], "site string")
    got = {r["site"]: tuple(r)[1:] for r in links.validate_rules(rules, templates).collect()}
    assert got["a.example"] == (True, True, True, False, True, True)
    assert got["b.example"] == (False, True, True, True, False, True)
    assert got["c.example"] == (True, True, False, False, False, False)
    with pytest.raises(ValueError, match="b.example: story_regex; c.example: deny_regex"):
        links.require_valid_rules(rules)
    links.require_valid_rules(rules.filter("site = 'a.example'").withColumn("allowed_domains", F.array(F.lit("other.example"))))


def test_run_folders_are_fresh_and_marked_done(spark):
    key = uuid.uuid4().hex
    first = runs.new_run(spark, "unit", key)
    second = runs.new_run(spark, "unit", key)
    assert first != second
    spark.range(3).write.parquet(first)
    assert runs.latest_run(spark, "unit", key) is None
    runs.mark_done(spark, first)
    assert runs.latest_run(spark, "unit", key).endswith(first.rsplit("/", 1)[-1])


def test_article_table_and_upsert_round_trip(spark, sf_medium):
    from newsprism.plans import extraction

    looked_up = {r["url"]: r["found"] for r in discovery.lookup_pages(spark, sf_medium).select("url", "found").collect()}
    articles = extraction.extract_articles(spark, sf_medium).collect()
    assert {r["url"]: r["found"] for r in articles} == looked_up
    assert all((r["text"] is None) == (not r["found"]) for r in articles)
    first = extraction.upsert_articles(spark, sf_medium)
    second = extraction.upsert_articles(spark, sf_medium)
    cols = ["url", "capture_id", "text"]
    assert {r["url"] for r in first.select("url").collect()} == looked_up.keys()
    assert sorted(map(tuple, first.select(cols).collect())) == sorted(map(tuple, second.select(cols).collect()))
    assert second.groupBy("url").count().filter(F.col("count") > 1).count() == 0


def test_a_small_merge_writes_only_the_parts_it_touches(spark):
    from newsprism.plans import extraction

    at = lambda hour: dt.datetime(2026, 2, 1, hour)
    schema = "capture_id long, url string, fetched_at timestamp, status int, html string"
    page = lambda i, word: f"<article><p>{' '.join([word] * 40)} number {i}.</p></article>"
    log = [(i, f"http://a.example/{i}", at(1), 200, page(i, "early")) for i in range(40)]
    urls = spark.createDataFrame([(f"http://a.example/{i}",) for i in range(42)], "url string")
    key = uuid.uuid4().hex
    first = extraction.merge_articles(spark, urls, spark.createDataFrame(log, schema), key)
    assert extraction.merge_articles(spark, urls, spark.createDataFrame(log, schema), key).endswith(first.rsplit("/", 1)[-1])
    log += [(100, "http://a.example/7", at(3), 200, page(7, "later")), (101, "http://a.example/8", at(0), 200, page(8, "stale")), (102, "http://a.example/41", at(0), 200, page(41, "found"))]
    second = extraction.merge_articles(spark, urls, spark.createDataFrame(log, schema), key)
    before, after = ({r["part"]: r["path"] for r in spark.read.parquet(f"{run}/parts").collect()} for run in (first, second))
    table = {r["url"].rsplit("/", 1)[-1]: r for r in extraction.read_article_table(spark, second).collect()}
    assert {p for p in after if after[p] != before.get(p)} == {table["7"]["part"], table["41"]["part"]}
    assert len(table) == 42 and [table[i]["capture_id"] for i in ("7", "8", "41", "40")] == [100, 8, 102, None]
    assert "later" in table["7"]["text"] and "early" in table["8"]["text"] and not table["40"]["found"]


def _lines(spark, tables_dir, job):
    return sorted(map(tuple, discovery.read_url_lists(spark, discovery.url_lists_path(spark, tables_dir, job)).collect()))


@pytest.mark.parametrize(
    "job, name", [(discovery.discover_story_urls, "crawled"), (discovery.scan_archive_story_urls, "scanned")]
)
def test_found_urls_are_appended_to_one_list_per_site(spark, sf_small, job, name):
    found = sorted(map(tuple, job(spark, sf_small).select("site", "url").collect()))
    before = _lines(spark, sf_small, name)
    assert set(found) <= set(before)
    job(spark, sf_small)
    assert _lines(spark, sf_small, name) == sorted(before + found)


def test_a_stopped_crawl_goes_on_and_a_finished_one_is_not_reused(spark):
    key = uuid.uuid4().hex
    first = runs.open_run(spark, "unit-crawl", key)
    spark.range(1).write.parquet(f"{first}/rounds")
    assert runs.open_run(spark, "unit-crawl", key).endswith(first.rsplit("/", 1)[-1])
    runs.mark_done(spark, first)
    assert not runs.open_run(spark, "unit-crawl", key).endswith(first.rsplit("/", 1)[-1])
