"""Plan shape: page bodies stay out of the shuffles of jobs that do not return them."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from newsprism.operators import fetchlog as fetch_ops
from newsprism.operators.prefilter import with_likely_keys
from newsprism.plans import corpus, discovery, extraction, fetchlog
from newsprism.sources import tables
from newsprism.streaming import captures as streaming


def keyed_shuffles(spark, build):
    """Column names and subtree of each keyed shuffle exchange of the physical plan ``build()`` makes.

    Adaptive execution inserts its exchanges only while running, so the plan is
    prepared with it off; the exchanges are the ones adaptive execution starts from.
    """
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = build()._jdf.queryExecution().executedPlan()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)
    found = []

    def walk(node):
        name = node.nodeName()
        # Round-robin exchanges only spread a small single-file input over the cores.
        keyed = "Exchange" in name and "Broadcast" not in name
        if keyed and node.outputPartitioning().getClass().getSimpleName() != "RoundRobinPartitioning":
            attrs = node.output()
            found.append(([attrs.apply(i).name() for i in range(attrs.size())], node.treeString()))
        children = node.children()
        for i in range(children.size()):
            walk(children.apply(i))

    walk(plan)
    return found


def shuffle_outputs(spark, build):
    return [columns for columns, _ in keyed_shuffles(spark, build)]


@pytest.mark.parametrize(
    "job",
    [
        fetchlog.fetch_status_by_site,
        fetchlog.late_captures,
        fetchlog.changed_refetches,
        lambda spark, tables_dir: fetch_ops.quarantine(tables.captures(spark, tables_dir)),
        fetchlog.site_fetch_share,
        fetchlog.approx_page_size_quantiles,
        discovery.extract_links,
        discovery.filter_story_links,
        discovery.dead_story_links,
        discovery.site_story_counts,
    ],
)
def test_no_page_bodies_in_shuffles(spark, sf_small, job):
    shuffles = shuffle_outputs(spark, lambda: job(spark, sf_small))
    assert shuffles, "expected at least one shuffle"
    assert all("html" not in cols for cols in shuffles), shuffles


def test_streamed_hourly_counts_shuffle_no_page_bodies(spark, tmp_path, capsys):
    streaming.hourly_counts(streaming.read_captures(spark, str(tmp_path))).explain("formatted")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert any("capture_id" in columns for columns in shuffled)
    assert not any("html" in columns for columns in shuffled), shuffled


def test_bigrams_are_shuffled_once_and_without_their_lines(spark, sf_small):
    shuffles = shuffle_outputs(spark, lambda: corpus.bigram_document_frequency(spark, sf_small))
    moved = [columns for columns in shuffles if "bigram" in columns]
    assert len(moved) == 1 and not {"path", "line_no"} & set(moved[0]), shuffles


def test_story_page_extraction_shuffles_pages_once(spark, sf_small):
    shuffles = shuffle_outputs(spark, lambda: extraction.extract_article_text(spark, sf_small))
    assert len([cols for cols in shuffles if "html" in cols or "best" in cols]) <= 1, shuffles


def test_latest_capture_moves_each_page_once(spark, sf_small):
    shuffles = shuffle_outputs(spark, lambda: fetchlog.latest_capture_per_url(spark, sf_small))
    carrying = [cols for cols in shuffles if "html" in cols or "valueWithExtremumOrdering" in cols]
    assert len(carrying) == 1, shuffles


@pytest.mark.parametrize("job", [discovery.lookup_pages, extraction.articles_for_url_lists])
def test_only_bodies_of_requested_pages_are_shuffled(spark, sf_small, job):
    # Bodies travel as "html", or as "first" while repeated captures are dropped.
    moved = [tree for columns, tree in keyed_shuffles(spark, lambda: job(spark, sf_small)) if {"html", "first"} & set(columns)]
    assert moved and all("_bits" in tree for tree in moved)


def test_likely_keys_are_all_wanted_ones_and_few_others(spark):
    rows = spark.range(200_000).withColumn("text", F.lit("x"))
    found = with_likely_keys(rows, "id", spark.range(0, 200_000, 200).toDF("key"))
    assert found.columns == ["id", "text"]
    assert found.where("id % 200 = 0").count() == 1000 and found.count() < 1100
