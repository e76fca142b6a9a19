"""Several article classifiers that decide together.

The members see different sides of a text or learn in different ways: the forest and naive Bayes
count word pairs, and logistic regression weighs single words by how rare they are. All share one
label dictionary. The ensemble's probability is the mean of theirs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import IDF, StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsprism.operators import classifier as clf
from newsprism.operators import features as feat

ENSEMBLE = "ensemble"


def member_pipelines(indexer: StringIndexerModel, num_features: int = feat.NUM_FEATURES) -> dict[str, Pipeline]:
    """The members to fit, by name; ``forest`` is the article classifier itself."""
    words = [feat.tokenizer(), indexer, feat.stop_words_remover()]
    pairs = [*words, feat.bigram(), feat.hashing_tf(num_features)]
    weighted = [feat.hashing_tf(num_features, "notstopwords", "counts"), IDF(inputCol="counts", outputCol="features")]
    return {
        "forest": clf.build_pipeline(indexer, num_features=num_features),
        "naive_bayes": Pipeline(stages=[*pairs, NaiveBayes(labelCol="label_index")]),
        "logistic_regression": Pipeline(stages=[*words, *weighted, LogisticRegression(labelCol="label_index", regParam=0.05, maxIter=50)]),
    }


def train_members(train_rows: DataFrame, all_rows: DataFrame) -> dict[str, PipelineModel]:
    """Fit every member on the training rows, with labels numbered over all rows."""
    indexer = clf.label_dictionary(all_rows.select("label"))
    rows = feat.with_text(clf.fixed_order(train_rows)).persist()
    try:
        return {name: pipeline.fit(rows) for name, pipeline in member_pipelines(indexer).items()}
    finally:
        rows.unpersist()


def save_members(members: dict[str, PipelineModel], path: str) -> None:
    """Save each member to a folder of its name below ``path``; existing ones fail."""
    for name, model in members.items():
        model.save(f"{path}/{name}")


def load_members(path: str, names: list[str]) -> dict[str, PipelineModel]:
    return {name: PipelineModel.load(f"{path}/{name}") for name in names}


def score(members: dict[str, PipelineModel], rows: DataFrame) -> DataFrame:
    """``rows`` with one column per member and one for the ensemble: the probability of ``fake``.

    Rows need ``contents``, null counting as empty text; other columns are kept.
    """
    columns, scored = rows.columns, rows
    for name, model in members.items():
        fake = clf.probabilities(clf.labels_of(model))["fake"]
        scored = clf.predict(model, scored).select(*columns, fake.alias(name))
        columns = scored.columns
    total = reduce(lambda a, b: a + b, (F.col(name) for name in members))
    return scored.withColumn(ENSEMBLE, total / len(members))


def decisions(scored: DataFrame, names: list[str], keys: list[str]) -> DataFrame:
    """One row per scored row and member: ``keys..., member, prob_fake, prediction_label``."""
    each = F.explode(F.array(*[F.struct(F.lit(n).alias("member"), F.col(n).alias("prob_fake")) for n in [*names, ENSEMBLE]]))
    return scored.select(*keys, each.alias("m")).select(
        *keys, "m.member", "m.prob_fake", F.when(F.col("m.prob_fake") > 0.5, "fake").otherwise("real").alias("prediction_label")
    )
