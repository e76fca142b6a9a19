"""The forest for large sparse inputs, made to grow its own trees on small ones."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import functions as F

from newsprism.operators import forest


def test_one_informative_feature_is_found_among_many_and_the_model_reloads(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(forest, "EXPANDED_BYTES", 0)
    # Made-up vectors: label 1 has feature 3 at 2 or more, label 0 at 1 or not at all.
    rng = np.random.default_rng(5)
    rows = []
    for i in range(600):
        held = {int(f): 1.0 for f in rng.integers(4, 16, 3)} | {3: float(2 + i % 3 if i % 2 else i % 4 // 2)}
        rows.append((float(i % 2), Vectors.sparse(16, held)))
    table = spark.createDataFrame([*rows, (0.0, Vectors.dense([0.0] * 16))], ["label", "features"]).repartition(3)
    model = forest.SparseForestClassifier(numTrees=12, maxDepth=6, seed=1).fit(table)
    scored = model.transform(table)
    assert scored.where(F.col("prediction") != F.col("label")).count() <= 6
    assert model.featureImportances.toArray().argmax() == 3
    assert "If (feature 3 <= 1.5)" in model.toDebugString

    model.save(str(tmp_path / "forest"))
    again = forest.RandomForestClassificationModel.load(str(tmp_path / "forest")).transform(table)
    assert again.select("probability").exceptAll(scored.select("probability")).count() == 0


def test_split_choice_equals_a_search_over_all_cuts():
    rng = np.random.default_rng(3)
    width, bins, classes = 5, 4, 2
    value, label = rng.integers(0, bins, (80, width)), rng.integers(0, classes, 80)
    keys = np.sort(np.concatenate([(f * bins + value[:, f]) * classes + label for f in range(width)]))
    totals = np.zeros((1, classes), np.int64)
    totals[0] = np.bincount(label)
    part = {"keys": keys.tobytes(), "counts": np.ones(len(keys), np.int32).tobytes(), "totals": totals.tobytes()}
    found = forest._chooser(classes, width, bins)((0, 0), pd.DataFrame([part])).iloc[0]

    def gini(labels):
        return len(labels) / 80 * (1 - ((np.bincount(labels, minlength=2) / len(labels)) ** 2).sum())

    sides = {(f, b): value[:, f] <= b for f in range(width) for b in range(bins - 1)}
    gains = {k: gini(label) - gini(label[s]) - gini(label[~s]) for k, s in sides.items()}
    assert np.isclose(found["gain"], max(gains.values()))
    assert np.isclose(gains[found["feature"], found["bin"]], found["gain"])


def test_features_are_computed_once_for_all_steps_of_a_fit(spark, monkeypatch):
    monkeypatch.setattr(forest, "EXPANDED_BYTES", 0)
    computed = spark.sparkContext.accumulator(0)

    @F.udf(VectorUDT())
    def vector(i):
        computed.add(1)
        return Vectors.sparse(8, {i % 8: 1.0})

    table = spark.range(0, 200, 1, 4).select((F.col("id") % 2).cast("double").alias("label"), vector("id").alias("features"))
    model = forest.SparseForestClassifier(numTrees=2, maxDepth=1, seed=1).fit(table)
    assert model.numFeatures == 8
    # The first partition may be read once more, for the number of features.
    assert 200 <= computed.value <= 250
