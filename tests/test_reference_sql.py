"""Jobs against their reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from newsprism.plans import corpus, discovery, fetchlog, sql

JOBS = {
    "dedup_captures": fetchlog.dedup_captures,
    "latest_capture_per_url": fetchlog.latest_capture_per_url,
    "quarantine_bad_captures": fetchlog.quarantine_bad_captures,
    "fetch_status_by_site": fetchlog.fetch_status_by_site,
    "late_captures": fetchlog.late_captures,
    "changed_refetches": fetchlog.changed_refetches,
    "site_fetch_share": fetchlog.site_fetch_share,
    "read_corpus_lines": corpus.read_corpus_lines,
    "read_corpus_files": corpus.read_corpus_files,
    "build_labeled_corpus": corpus.build_labeled_corpus,
    "label_corpus": corpus.label_corpus,
    "union_corpora": corpus.union_corpora,
    "train_test_split": corpus.train_test_split,
    "corpus_label_balance": corpus.corpus_label_balance,
    "conflicting_corpus_texts": corpus.conflicting_corpus_texts,
    "repeated_boilerplate_lines": corpus.repeated_boilerplate_lines,
    "index_labels": corpus.index_labels,
    "expand_seed_page_range": discovery.expand_seed_page_range,
    "expand_seed_categories": discovery.expand_seed_categories,
    "url_file_names": discovery.url_file_names,
    "file_stem_collisions": discovery.file_stem_collisions,
    "read_url_list": discovery.read_url_list,
    "scan_raw_urls": discovery.scan_raw_urls,
    "exclude_denied_urls": discovery.exclude_denied_urls,
    "scan_archive_story_urls": discovery.scan_archive_story_urls,
    "parse_robots_rules": discovery.parse_robots_rules,
    "filter_robots": discovery.filter_robots,
}

TABLES = ["site_rules", "start_templates", "captures", "url_lists", "corpus_files"]


def normalize(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def as_bag(rows):
    return sorted((tuple(normalize(v) for v in row) for row in rows), key=repr)


def duckdb_rows(tables_dir: str, text: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.execute(text).fetchall()


def test_every_sql_file_has_a_job():
    assert set(sql.available()) <= set(JOBS)
