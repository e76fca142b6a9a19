"""Training-data operators against plain-Python versions, on small made-up rows with odd cases."""

from __future__ import annotations

import base64
import hashlib
import math
import random
import re
import textwrap
import zlib
from collections import Counter

import numpy as np
import pytest

from newsprism.llm import (
    decontamination, fingerprints, language_model, license_texts, licenses, log_bilinear, mixing, ngram_join, quality,
    suffix_dedup, toxicity, warc,
)
from newsprism.llm.suffix_array import suffix_array, suffix_order

SCHEMA = "doc_id long, text string, word string, n long, part int, component string"


def made_up_texts() -> dict[int | None, str | None]:
    """Invented word lists: near copies, exact copies, repeated lines, empty and very long texts."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice(["ka", "lo", "Mi", "ré", "tu", "s"]) for _ in range(rng.randrange(1, 5)))
    texts: dict = {}
    for i in range(40):
        texts[i] = " ".join(word() for _ in range(rng.randrange(5, 120))) + "."
    for i in range(40, 60):
        words = texts[i % 7].split()
        words[rng.randrange(len(words))] = word()
        texts[i] = " ".join(words)
    texts[60], texts[61], texts[62], texts[63] = None, "", "   \n", "one"
    texts[64] = texts[65] = texts[3]
    texts[66] = "the same words " * 4000
    texts[67] = texts[66] + "and more"
    texts[68] = "x" * 300
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "w", 1, 0, "c") for i, t in made_up_texts().items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def letter_words(text):
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())


def test_suffix_array_sorts_all_suffixes():
    for seed in range(2000):
        rng = random.Random(seed)
        text = [rng.randrange(rng.choice([1, 2, 3, 6])) for _ in range(rng.randrange(30))]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_suffixes_are_sorted_by_their_first_symbols_in_few_array_sorts(monkeypatch):
    rng = np.random.default_rng(3)
    line = rng.integers(0, 9, 40)
    symbols = np.concatenate([np.append(line, n % 3) for n in range(3_000)])
    sorts = []
    argsort = np.argsort
    monkeypatch.setattr(np, "argsort", lambda *a, **k: sorts.append(1) or argsort(*a, **k))
    order = suffix_order(symbols, 23)
    starts = [tuple(symbols[i : i + 23].tolist()) for i in order]
    assert starts == sorted(starts) and sorted(order.tolist()) == list(range(len(symbols)))
    assert len(sorts) <= 6


def test_repeated_passages_are_cut_exactly(docs, none):
    found = {r["doc_id"]: tuple(r)[1:] for r in suffix_dedup.remove_repeats(docs).collect()}
    seen: dict = {}
    for doc_id, text in sorted(made_up_texts().items()):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - 49):
            if seen.setdefault(raw[i : i + 50], doc_id) < doc_id:
                gone[i : i + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        runs = sum(1 for run in bytes(gone).split(b"\0") if run)
        assert found[doc_id] == (len(raw), sum(gone), runs, hashlib.sha256(kept).hexdigest()), doc_id
    assert suffix_dedup.remove_repeats(none).count() == 0
    assert suffix_dedup.cut_repeats(docs).columns == docs.columns


def test_passages_of_a_common_seed_are_split_and_cut_alike(docs):
    # Invented footer under different texts, besides the other made-up rows.
    footer = "a footer line that stands under very many different texts of a site"
    more = [(100 + i, f"{i * 7919} text {i % 5} {footer} {i % 3} and its end {i % 7}", "w", 1, 0, "c") for i in range(60)]
    together = docs.unionByName(docs.sparkSession.createDataFrame(more, SCHEMA))

    def windows(most):
        found = set()
        for row in suffix_dedup.covered_ranges(together, 8, most).collect():
            for i, a, b in zip(*(np.frombuffer(row[c], np.int64).tolist() for c in ("id", "first", "last"))):
                found |= {(i, at) for at in range(a, b + 1)}
        return found

    whole = windows(10**9)
    assert len(whole) > 1000 and windows(1) == windows(20) == whole


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80), (1, 80)])
def test_near_duplicates_equal_the_brute_force_groups(docs, none, words, percent):
    sets = {}
    for doc_id, text in made_up_texts().items():
        found = (text or "").encode().lower().split()
        n = min(words, len(found))
        sets[doc_id] = {tuple(found[i : i + n]) for i in range(len(found) - n + 1)} if n else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.link_documents(docs, words, percent).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}
    if words == 3:
        assert ngram_join.link_documents(none).count() == 0


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_tree_groups_equal_comparing_all_sets(percent):
    rng = np.random.default_rng(percent)
    for _ in range(60):
        pool = rng.integers(0, 2**63, 60).astype(np.uint64)
        bases = [rng.choice(pool, rng.integers(1, 40), replace=False) for _ in range(4)]
        sets = []
        for _ in range(30):
            base = bases[rng.integers(4)]
            sets.append(np.unique(np.append(base[rng.random(len(base)) > 0.08], rng.choice(pool, rng.integers(1, 3)))))
        group = list(range(30))
        for a in range(30):
            for b in range(a):
                common = len(np.intersect1d(sets[a], sets[b]))
                if 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                    group = [group[b] if g == group[a] else g for g in group]
        found = ngram_join.tree_groups(sets, percent).tolist()
        assert len(set(zip(found, group))) == len(set(found)) == len(set(group))


def test_benchmark_windows_are_found_exactly(spark, docs, none):
    texts = made_up_texts()
    items = {1: " ".join(texts[0].split()[:30]), 2: texts[5].upper(), 3: "one", 4: None, 5: "...", 6: "the same words the", 10: texts[0]}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    windows: dict = {}
    for item, text in items.items():
        found = letter_words(text)
        for i in range(max(1, len(found) - 9) if found else 0):
            windows.setdefault(tuple(found[i : i + 10]), set()).add(str(item))
    got = {r["doc_id"]: r for r in decontamination.decontaminate(docs, benchmark).collect()}
    for doc_id, text in texts.items():
        found, hit, of = letter_words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(found) - size + 1):
                if (key := tuple(found[i : i + size])) in windows:
                    hit.update(range(i, i + size))
                    of |= windows[key]
        row = got[doc_id]
        digest = hashlib.sha256(",".join(sorted(of)).encode()).hexdigest()
        assert (row["n_words"], row["n_hit"], row["n_items"], row["items_sha256"]) == (len(found), len(hit), len(of), digest), doc_id
        assert row["contaminated"] == bool(hit)
    assert decontamination.decontaminate(none, benchmark).count() == 0


def test_benchmark_search_runs_no_python(spark, docs):
    benchmark = spark.createDataFrame([(1, "one")], "item_id long, text string")
    plan = decontamination.decontaminate(docs.select("doc_id", "text"), benchmark)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan


def test_mix_matches_the_targets(spark, none):
    # Invented words: each domain has its own.
    rows = [(i, " ".join(random.Random(i).choices({0: "good fine nice", 1: "junk | ||", 2: "awful rude"}[i % 3].split(), k=20 + i % 9))) for i in range(300)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    domains = spark.createDataFrame([(i, ["clean", "poor", "toxic"][i % 3]) for i in range(0, 300, 2)], "doc_id long, domain string")
    targets = {"clean": 0.9, "poor": 0.07, "toxic": 0.03}
    found = mixing.mix_to_targets(docs, domains, targets).collect()
    assert len(found) == 302 and all(r["rate"] >= 0 for r in found)
    total = sum(np.array(r["posterior"]) * r["rate"] * r["n_tokens"] for r in found)
    assert np.allclose(total / total.sum(), [0.9, 0.07, 0.03], atol=0.01)
    assert mixing.mix_to_targets(none, domains, targets).count() == 0


def test_mix_of_similar_domains_is_fitted_or_its_gap_reported(spark):
    rows = [(i, 50, [0.6, 0.4] if i % 2 else [0.4, 0.6]) for i in range(200)]
    soft = spark.createDataFrame(rows, "doc_id long, n_tokens long, p array<double>")
    for weights, least in (([0.55, 0.45], 0), ([0.9, 0.1], 0.34)):
        prices, gap = mixing.fit_prices(soft, weights, 1.05, 0.002)
        total = sum(n * max(0, 1 - np.dot(p, prices)) * np.array(p) for _, n, p in rows)
        assert np.allclose(total / total.sum(), weights if not least else [0.6, 0.4], atol=0.003)
        assert gap <= 0.002 if not least else gap > least


def test_archives_give_back_what_was_written(spark):
    # Invented pages: empty, repeated, longer than a chunk, and with a line end in the address.
    pages = [(1, "http://a.example/", "<p>é</p>"), (2, None, None), (3, "http://a.example/x\r\ny", ""), (4, "u", "<p>é</p>"), (5, "u", "ab" * 1_300_000)]
    got = {r["page_id"]: tuple(r)[1:] for r in warc.archive_round_trip(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    heads: dict = {}
    for page_id, _, html in pages:
        heads[(html or "").encode()] = page_id
    for page_id, _, html in pages:
        raw = (html or "").encode()
        head = heads[raw]
        digest = base64.b32encode(hashlib.sha1(raw).digest()).decode()
        assert got[page_id] == (len(raw), digest, "response" if head == page_id else "revisit", None if head == page_id else head)


def test_language_model_counts_and_scores(docs, none):
    got = {r["doc_id"]: r for r in language_model.score_documents(docs).collect()}
    texts = {i: [*(t or "").encode().lower().split(), b"\n"] for i, t in made_up_texts().items()}
    counts = Counter(w for i, words in texts.items() if zlib.crc32(str(i).encode()) % 7 != 2 for w in words)
    total = counts.total()
    for i, words in texts.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        row = got[i]
        assert row["n_tokens"] == len(words) and row["train_tokens"] == total
        assert row["n_known"] == sum(counts[w] > 0 for w in words)
        assert math.isclose(row["base_score"], base, rel_tol=1e-9) and row["score"] < 0
    assert language_model.score_documents(none).count() == 0


def test_words_of_a_unit_share_its_probability(spark):
    # Made-up words: two frequent ones and many rare ones.
    counts = {b"\n": 900, b"the": 5000, b"of": 3000} | {b"w%d" % i: 1 + i % 3 for i in range(500)}
    table = spark.createDataFrame([(bytearray(w), n) for w, n in counts.items()], "word binary, n long")
    words = language_model.Vocabulary(table, sum(counts.values()), counts)
    held = Counter()
    for word, n in counts.items():
        held[words.unit(word)] += n + 1
    assert set(words.own) == {b"\n", b"the", b"of"}
    for unit, within in enumerate(words.within):
        if unit in words.by_ending:
            assert math.isclose(10**within, held[unit] + 1)
    assert words.unit(b"the") == 0 and words.unit(b"unseen") in words.by_ending


def test_every_token_is_a_training_example(spark):
    # Made-up words; each text is preceded by two ends and closed by one.
    texts, counts = ["a b c", None, "", "c a"], {b"\n": 4, b"a": 2, b"b": 1, b"c": 2}
    table = spark.createDataFrame([(bytearray(w), n) for w, n in counts.items()], "word binary, n long")
    words = language_model.Vocabulary(table, 9, counts)
    rows = language_model.examples(spark.createDataFrame([(t,) for t in texts], "text string"), words).collect()
    found = Counter(tuple(t) for r in rows for t in language_model.trigrams(bytes(r["units"]), words.unit(b"\n")).tolist())
    tokens = [[b"\n", b"\n", *(t or "").encode().split(), b"\n"] for t in texts]
    assert found == Counter(tuple(map(words.unit, t[i - 2 : i + 1])) for t in tokens for i in range(2, len(t)))


def test_log_bilinear_probabilities_equal_plain_sums_and_are_learned():
    rng = np.random.default_rng(1)
    ab = rng.integers(0, 7, (20_000, 2))
    trigrams = np.column_stack([ab, (ab[:, 1] + 1) % 7])  # each unit follows the one before it
    model = log_bilinear.LogBilinear(np.full(7, 10.0))
    rows = model.start()
    for rate in (0.3, 0.1):
        model.train(rows, trigrams, rate, np.full(rows.shape, 1e-4, np.float32), batch=256)
    place, size = rows[model.place :, : log_bilinear.SIZE], log_bilinear.SIZE
    for a in range(7):
        for b in range(7):
            wish = rows[a, :size] * place[0] + rows[b, :size] * place[1]
            kinds = [math.exp(wish @ r[:size] + r[size]) for r in rows[model.first_class : model.place]]
            members = [math.exp(wish @ r[:size] + r[size]) for r in rows[model.units : model.first_class]]
            want = []
            for unit in range(7):
                first = unit // model.width * model.width
                want.append(kinds[unit // model.width] / sum(kinds) * members[unit] / sum(members[first : first + model.width]))
            got = np.exp(model.log_probabilities(rows, np.full(7, a), np.full(7, b), np.arange(7)))
            assert np.allclose(got, want, rtol=1e-3) and math.isclose(got.sum(), 1, rel_tol=1e-4)
            assert got.argmax() == (b + 1) % 7


def test_license_phrases_and_notices(spark):
    rows = {
        1: "Released under the MIT\nLicense. The mit license", 2: "permit license", 3: None, 4: "",
        5: "a\nThis work is licensed under GNU General Public License version 3\nb", 6: "under the Apache License",
    }
    found = {r["doc_id"]: tuple(r)[1:7] for r in licenses.scan_licenses(spark.createDataFrame(list(rows.items()), "doc_id long, text string")).collect()}
    assert found[1] == (8, 2, 3, 6, "mit", "mit,mit-notice")
    assert found[2] == (2, 0, None, None, "", "") and found[3] == found[4] == (0, 0, None, None, "", "")
    assert found[5] == (13, 1, 7, 7, "gpl", "gpl,gpl-notice")
    assert found[6][4] == "apache"


def test_wrapped_license_texts_are_found(spark):
    # Invented file header: the grant is wrapped and marked as a comment, among other text.
    grant = textwrap.wrap(license_texts.GRANTS["mit-grant"], 60)
    text = "\n".join([*["some words before"] * 50, *["# " + line for line in grant], *["words after"] * 50])
    row = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row["labels"], row["base_labels"], row["score"]) == ("mit-grant", "", 1.0)


def test_notices_of_common_licenses_are_told_apart():
    index = licenses.TemplateIndex(license_texts.TEMPLATES, {}, 0.8)
    for text, label in {
        "Licensed under CC BY-NC 4.0.": "cc-by-nc-notice",
        "Licensed under CC BY 4.0.": "cc-by-notice",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "cc-by-sa-notice",
        "Distributed under the terms of the 3-Clause BSD License": "bsd-3-clause-notice",
        "// SPDX-License-Identifier: MPL-2.0": "mpl-notice",
        "released under the ISC license": "isc-notice",
        "Available under the GNU Lesser General Public License, version 2.1": "lgpl-notice",
        "Released under the MIT License.": "mit-notice",
        "Released under the Example License.": "",
        **{text: label for label, text in license_texts.GRANTS.items()},
    }.items():
        found = index.matches(licenses.letter_words(text))
        assert label in found if label.endswith("grant") else ",".join(found) == label, (text, found)


def test_template_join_equals_comparing_every_template():
    rng = random.Random(1)
    words = [f"w{i}".encode() for i in range(14)]
    templates = {f"t{i}": " ".join(w.decode() for w in rng.sample(words, 6)) for i in range(8)}
    index = licenses.TemplateIndex(templates, {w: rng.randrange(50) for w in words}, 0.8)
    for _ in range(500):
        block = set(rng.sample(words, rng.randrange(14)))
        want = {k for k, t in templates.items() if len(set(t.encode().split()) & block) >= 0.8 * 6}
        assert index.matches(block).keys() == want


def test_fingerprints_follow_what_texts_share(docs, none):
    rows = {r["doc_id"]: r for r in fingerprints.fingerprint_documents(docs, 3).collect()}
    texts = sorted(made_up_texts().items())
    for at, (doc_id, text) in enumerate(texts):
        text, following = text or "", texts[(at + 1) % len(texts)][1] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert rows[doc_id]["n_chars"] == len(text)
        assert rows[doc_id]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest(), doc_id
    assert rows[64]["fingerprint"] == rows[3]["fingerprint"] and rows[64]["near_next"] == 1
    assert fingerprints.fingerprint_documents(none).count() == 0


def test_a_toxic_passage_counts_the_same_wherever_it_starts():
    worst = [toxicity._passages(np.array([0.0] * n + [5, 7, 6] + [0.0] * 5), np.full(n + 8, 2.0)).max() for n in range(7)]
    assert np.allclose(worst, 3)
    assert np.allclose(toxicity._passages(np.array([4.0, 2]), np.array([1.0, 2])), [2])


def test_classifiers_learn_from_unseen_folds(spark, none):
    # Invented labels: "gloop" words are rude, repeated words are poor quality.
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(400):
        words = [rng.choice(["ka", "lomi", "retu", "sato", "mira", "nolu"]) + rng.choice(["", "s", "n"]) for _ in range(60)]
        if i % 5 == 0:
            words[rng.randrange(60)] = rng.choice(["gloop", "gloopy", "gloops"])
        if i % 4 == 0:
            words = [w for w in words[:20] for _ in range(3)]
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 4 != 0), int("gloop" in rows[-1][1])))
    docs = spark.createDataFrame([*rows, (1000, None), (1001, ""), (1002, "misgloopp ka ka")], "doc_id long, text string")
    known = spark.createDataFrame([*labels, (5000, None, None)], "doc_id long, quality int, toxic int")
    for score, column in ((quality.score_quality, 1), (toxicity.score_toxicity, 2)):
        got = {r["doc_id"]: r for r in score(docs, known).collect()}
        assert len(got) == 403 and all(0 <= r["score"] <= 1 for r in got.values())
        held = [row for row in labels if got[row[0]]["held_out"]]
        assert np.mean([got[row[0]]["predicted"] == row[column] for row in held]) > 0.95
        assert score(none, known).count() == 0
