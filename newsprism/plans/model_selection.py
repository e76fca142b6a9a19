"""Jobs that improve on one classifier: an ensemble, and the choice of its feature count."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsprism import runs
from newsprism.operators import classifier as clf
from newsprism.operators import corpus as cp
from newsprism.operators import ensemble
from newsprism.plans.classifier import SEED
from newsprism.sources import corpus as src
from newsprism.sources import tables

FEATURE_COUNTS = (1_000, 10_000, 30_000)
FOLDS = 3


def _articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.labeled_documents(tables.labeled_articles(spark, tables_dir))


def train_classifier_ensemble(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit, save and test an ensemble: ``path, member, label, prob_fake, prediction_label``.

    One row per test file and member, the ensemble among them. Test files are scored by the members
    as loaded from where they were saved, below ``members`` in a new run folder, so what is
    reported is what later jobs get.
    """
    articles = _articles(spark, tables_dir)
    test = cp.is_test(F.col("contents"), SEED)
    fitted = ensemble.train_members(articles.filter(~test), articles)
    run_dir = runs.new_run(spark, "classifier-ensemble", runs.input_key(spark, tables.table_path(tables_dir, "labeled_articles"), SEED))
    ensemble.save_members(fitted, f"{run_dir}/members")
    runs.mark_done(spark, run_dir)
    names = list(fitted)
    scored = ensemble.score(ensemble.load_members(f"{run_dir}/members", names), articles.filter(test))
    return ensemble.decisions(scored, names, ["path", "label"]).select("path", "member", "label", "prob_fake", "prediction_label")


def fold_of(contents: Column, folds: int = FOLDS, seed: int = SEED) -> Column:
    """The fold of a text, from a hash of it, so that exact copies share a fold."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), contents).cast("binary"))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % folds).cast("int")


def choose_feature_count(spark: SparkSession, tables_dir: str, candidates: Sequence[int] = FEATURE_COUNTS) -> DataFrame:
    """Cross-validate hashed feature counts: ``num_features, fold, n, accuracy, majority_rate, chosen``.

    Each fold is scored by a classifier fitted on the others. The count with the most right
    predictions over all folds is chosen, the smaller one if two are equal.
    """
    articles = _articles(spark, tables_dir).withColumn("fold", fold_of(F.col("contents")))
    run_dir = runs.new_run(spark, "feature-counts", "folds")
    results = []
    for count in candidates:
        for fold in range(FOLDS):
            inside = F.col("fold") == fold
            model = clf.train(articles.filter(~inside).drop("fold"), articles, num_features=count)
            scored = clf.predict(model, articles.filter(inside)).select("label", "prediction_label")
            result = clf.evaluate(scored).select(F.lit(count).alias("num_features"), F.lit(fold).alias("fold"), "n", "n_correct", "accuracy", "majority_rate")
            results.append(spark.read.schema(result.schema).parquet(runs.write_attempt(result, f"{run_dir}/{count}-{fold}")))
    found = reduce(DataFrame.unionAll, results).withColumn("right", F.sum("n_correct").over(Window.partitionBy("num_features")))
    # A row per candidate and fold, whatever the size of the corpus.
    best = F.max(F.struct("right", -F.col("num_features"))).over(Window.partitionBy())
    return found.withColumn("chosen", best["col2"] == -F.col("num_features")).drop("n_correct", "right")
