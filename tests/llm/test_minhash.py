"""Near-copy groups against comparing all pairs of sets, on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from newsprism.llm.minhash import band_links, group_near_copies, linked_pairs, signatures

SCHEMA = "doc_id long, text string, key string, band long, kept boolean"


def made_up_texts():
    """A family of near copies around one text, loose relatives of it, a second family, odd rows."""
    rng = random.Random(9)
    word = lambda: "".join(rng.choice(["ka", "lo", "Mi", "ré", "tu", "s"]) for _ in range(rng.randrange(2, 6)))
    base, other = ([word() for _ in range(200)] for _ in range(2))
    texts = {}
    for i in range(120):
        words = list(base if i % 3 else other)
        for _ in range(rng.choice([0, 1, 2, 2, 3, 5, 9])):
            words[rng.randrange(len(words))] = word()
        texts[1000 - i] = " ".join(words)
    texts |= {i: " ".join(word() for _ in range(rng.randrange(1, 60))) for i in range(30)}
    texts |= {40: None, 41: "", 42: " \t\n", 43: "one", 44: "One\n", 45: "one two", 46: texts[990], 47: texts[990], 48: "over and over " * 9000}
    return texts


def brute_force(texts, words, percent):
    sets = {}
    for i, text in texts.items():
        found = (text or "").encode().lower().split()
        n = min(words, len(found))
        sets[i] = {tuple(found[k : k + n]) for k in range(len(found) - n + 1)} if n else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and group[a] != group[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {(i, len(s), group[i], group[i] == i) for i, s in sets.items()}


@pytest.mark.parametrize("cell_bytes", [4_000_000, 20_000])
def test_groups_equal_comparing_all_pairs(spark, cell_bytes):
    texts = made_up_texts()
    rows = [(i, t, "k", 1, False) for i, t in texts.items()] + [(999, texts[999], "k", 2, None), (None, texts[999], "k", 1, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(6)
    found = group_near_copies(docs, cell_bytes=cell_bytes)
    assert found.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    found = [tuple(r) for r in found.collect()]
    assert len(found) == len(rows)
    assert {r for r in found if r[0] is not None} == brute_force(texts, 5, 85)
    assert [r[2:] for r in found if r[0] is None] == [(None, True)]


def test_signatures_agree_as_often_as_sets_overlap():
    pool = np.random.default_rng(4).integers(0, 2**63, 3000).astype(np.uint64)
    a, b = signatures([np.sort(pool[:2000]), np.sort(pool[500:2500])], 2000)
    assert abs((a == b).mean() - 1500 / 2500) < 0.04


def test_links_grow_with_the_documents_and_not_with_their_pairs(spark):
    """200 documents that all share 30 bands, each with a first document of its own, and 50 equal sets."""
    meetings = spark.createDataFrame([(first, head) for first in range(30) for head in range(first, 200)], "first long, head long")
    found = {tuple(r) for r in band_links(meetings).collect()}
    assert found == {(head, 0) for head in range(1, 200)}
    sets = [np.arange(9, dtype=np.uint64)] * 50
    assert sorted(linked_pairs(sets, np.arange(50), 85)) == [(0, i) for i in range(1, 50)]
    loose = [np.arange(i, i + 20, dtype=np.uint64) for i in range(50)]
    assert len(list(linked_pairs(loose, np.arange(50), 85))) == 49


def test_an_empty_table_has_no_groups(spark):
    assert group_near_copies(spark.createDataFrame([], SCHEMA)).count() == 0
