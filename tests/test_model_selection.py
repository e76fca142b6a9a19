"""The ensemble and the choice of the feature count, held to their accuracy on labeled articles."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest

from newsprism import runs
from newsprism.operators import ensemble
from newsprism.plans import model_selection
from newsprism.plans.classifier import SEED
from newsprism.sources import tables


def test_ensemble_averages_saved_members_and_beats_the_majority(spark, sf_medium):
    rows = model_selection.train_classifier_ensemble(spark, sf_medium).collect()
    by_path = defaultdict(dict)
    for r in rows:
        assert r["member"] not in by_path[r["path"]]
        assert r["prediction_label"] == ("fake" if r["prob_fake"] > 0.5 else "real")
        by_path[r["path"]][r["member"]] = r
    assert all(set(m) == {"forest", "naive_bayes", "logistic_regression", "ensemble"} for m in by_path.values())
    for members in by_path.values():
        mean = sum(r["prob_fake"] for n, r in members.items() if n != "ensemble") / 3
        assert members["ensemble"]["prob_fake"] == pytest.approx(mean)
    right = Counter(r["member"] for r in rows if r["label"] == r["prediction_label"])
    majority = max(Counter(m["forest"]["label"] for m in by_path.values()).values())
    assert right["ensemble"] / len(by_path) >= majority / len(by_path) + 0.1
    assert right["ensemble"] / len(by_path) >= max(right.values()) / len(by_path) - 0.05

    key = runs.input_key(spark, tables.table_path(sf_medium, "labeled_articles"), SEED)
    saved = runs.latest_run(spark, "classifier-ensemble", key)
    members = ensemble.load_members(f"{saved}/members", ["forest", "naive_bayes", "logistic_regression"])
    new = spark.createDataFrame([("a", None), ("b", "words that no file holds")], "id string, contents string")
    assert all(0 <= r["ensemble"] <= 1 for r in ensemble.score(members, new).collect())


def test_feature_counts_are_cross_validated(spark, sf_medium):
    rows = model_selection.choose_feature_count(spark, sf_medium).collect()
    assert rows[0].__fields__ == ["num_features", "fold", "n", "accuracy", "majority_rate", "chosen"]
    assert {(r["num_features"], r["fold"]) for r in rows} == {(c, f) for c in (1_000, 10_000, 30_000) for f in range(3)}
    assert all(r["accuracy"] > r["majority_rate"] for r in rows if r["num_features"] == 10_000)
    folds = Counter(
        int(hashlib.md5(f"42:{r['contents']}".encode()).hexdigest()[:8], 16) % 3 for r in tables.labeled_articles(spark, sf_medium).collect()
    )
    assert all(r["n"] == folds[r["fold"]] for r in rows)
    right = Counter()
    for r in rows:
        right[r["num_features"]] += round(r["accuracy"] * r["n"])
    best = min(right, key=lambda c: (-right[c], c))
    assert {r["num_features"] for r in rows if r["chosen"]} == {best}
