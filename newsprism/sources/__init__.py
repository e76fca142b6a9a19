"""Readers for the crawl tables, text corpora and URL lists."""
