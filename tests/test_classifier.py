"""The classifier pipeline on a small made-up corpus whose labels are learnable."""

from __future__ import annotations

import random

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from newsprism.operators import classifier as clf


def corpus(spark, n=240, seed=7):
    # Made-up lines: each label has its own vocabulary plus shared filler words.
    rng = random.Random(seed)
    fake_words = ["shock", "secret", "miracle", "banned", "exposed", "hoax"]
    real_words = ["council", "budget", "report", "minister", "court", "annual"]
    filler = ["the", "of", "zorb", "plim", "quax", "vent"]
    rows = []
    for i in range(n):
        label = "fake" if i % 3 else "real"
        vocab = fake_words if label == "fake" else real_words
        words = [rng.choice(vocab if rng.random() < 0.6 else filler) for _ in range(12)]
        rows.append((f"corpus/{label}/s/{i}.txt", 1, label, " ".join(words)))
    return spark.createDataFrame(rows, "path string, line_no int, label string, contents string")


def test_pipeline_learns_saves_reloads_and_scores_unlabeled_rows(spark, tmp_path):
    rows = corpus(spark)
    test_flag = F.col("line_no") + F.abs(F.hash("path")) % 5 == 1
    train, test = rows.filter(~test_flag), rows.filter(test_flag)
    model = clf.train(train, rows, num_trees=10, max_depth=5)
    assert [type(s).__name__ for s in model.stages] == [
        "Tokenizer", "StringIndexerModel", "StopWordsRemover", "NGram", "HashingTF",
        "RandomForestClassificationModel", "IndexToString",
    ]
    labels = clf.labels_of(model)
    assert labels == ["fake", "real"]
    table = clf.prediction_table(clf.predict(model, test), labels, ["path"])
    metrics = clf.evaluate(table).first()
    assert metrics["accuracy"] > metrics["majority_rate"]
    sums = table.select((F.col("prob_real") + F.col("prob_fake")).alias("s")).collect()
    assert all(abs(r["s"] - 1) < 1e-9 for r in sums)

    path = str(tmp_path / "model")
    model.save(path)
    loaded = PipelineModel.load(path)
    again = clf.prediction_table(clf.predict(loaded, test), clf.labels_of(loaded), ["path"])
    diff = table.join(again, "path").filter(
        (table.prob_real != again.prob_real) | (table.prediction_label != again.prediction_label)
    )
    assert diff.count() == 0

    unlabeled = spark.createDataFrame([("x", None), ("y", "council budget report")], "path string, contents string")
    scored = clf.predict(loaded, unlabeled).select("path", "prediction_label").collect()
    assert {r["path"] for r in scored} == {"x", "y"}


def test_model_builder_jobs_on_the_smallest_tables(spark, sf_small):
    from newsprism.plans import classifier as jobs

    table = jobs.train_article_classifier(spark, sf_small)
    rows = table.collect()
    assert rows
    for r in rows:
        assert abs(r["prob_real"] + r["prob_fake"] - 1) < 1e-9
        assert r["prediction_label"] == ("real" if r["prob_real"] > r["prob_fake"] else "fake") or r["prob_real"] == r["prob_fake"]
    written = jobs.evaluate_classifier(spark, sf_small).first()
    assert written["n"] == len(rows)
    assert abs(written["accuracy"] + written["test_error"] - 1) < 1e-12

    predicted = jobs.predict(spark, sf_small).collect()
    labels = {0.0: None, 1.0: None}
    for r in predicted:
        assert abs(r["p0"] + r["p1"] - 1) < 1e-9
        assert r["prediction"] == (0.0 if r["p0"] >= r["p1"] else 1.0)
        labels[r["prediction"]] = labels[r["prediction"]] or r["prediction_label"]
        assert labels[r["prediction"]] == r["prediction_label"]

    same = jobs.save_and_reload_model(spark, sf_small)
    assert same.count() == len(rows) and same.filter(~F.col("same")).count() == 0

    scored = jobs.score_corpus_with_saved_model(spark, sf_small)
    from newsprism.plans import corpus

    lines = corpus.read_corpus_lines(spark, sf_small).select("path", "line_no", "contents")
    by_text = scored.join(lines, ["path", "line_no"]).groupBy("contents").agg(
        F.countDistinct("prob_real").alias("n_scores")
    )
    assert by_text.filter(F.col("n_scores") > 1).count() == 0


def test_tfidf_selected_classifier_uses_the_selected_buckets(spark, sf_small):
    from pyspark.ml import PipelineModel

    from newsprism import runs
    from newsprism.plans import classifier as jobs
    from newsprism.sources import tables

    table = jobs.train_classifier_tfidf_selected(spark, sf_small, k=50)
    rows = table.collect()
    assert rows and all(abs(r["prob_real"] + r["prob_fake"] - 1) < 1e-9 for r in rows)
    key = runs.input_key(spark, tables.table_path(sf_small, "corpus_files"), jobs.SELECTED_JOB, jobs.SEED)
    model = PipelineModel.load(runs.latest_run(spark, jobs.SELECTED_JOB, key) + "/model")
    slicer = [s for s in model.stages if type(s).__name__ == "VectorSlicer"][0]
    train = jobs.labeled_lines(spark, sf_small).filter(~jobs.cp.is_test(F.col("path"), jobs.SEED))
    expected = sorted(r["bucket"] for r in jobs.selected_buckets(train, 50).collect())
    assert list(slicer.getIndices()) == expected


def test_rows_with_many_features_are_spread_over_more_partitions(spark):
    rows = spark.createDataFrame([(f"p{i}", "fake", f"text {i}") for i in range(100)], "path string, label string, contents string")
    assert clf.fixed_order(rows).rdd.getNumPartitions() == 16
    assert clf.fixed_order(rows, num_features=50_000_000).rdd.getNumPartitions() == 75
