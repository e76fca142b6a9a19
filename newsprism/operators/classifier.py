"""The article classifier: a seven-stage MLlib pipeline and its prediction outputs.

Stages: tokenize, label dictionary, stop words, bigrams, hashed counts, random
forest, label decoding. Every stage is a stock MLlib stage, so a saved model
loads with ``PipelineModel.load`` alone. The label dictionary is fitted on all
examples (train and test) before the pipeline, so no test label can be unseen.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, IndexToString, StringIndexer, StringIndexerModel, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsprism.operators import features as feat
from newsprism.operators.forest import SparseForestClassifier

STAGE_NAMES = ["tokenize", "index_labels", "stop_words", "bigrams", "hashed_counts", "forest", "decode_labels"]
#: Feature values in one partition of the rows that a classifier is fitted on.
BINNED_BYTES = 256 << 20


def label_dictionary(examples: DataFrame) -> StringIndexerModel:
    """Labels numbered by descending frequency, ties alphabetically (``StringIndexer``)."""
    return StringIndexer(inputCol="label", outputCol="label_index", stringOrderType="frequencyDesc").fit(examples)


def label_index_table(examples: DataFrame) -> DataFrame:
    """The dictionary as rows ``label, label_index, n_lines``, computed as a grouped count.

    The ordering runs over one row per label, a table as small as the label set.
    """
    counts = examples.groupBy("label").agg(F.count(F.lit(1)).alias("n_lines"))
    order = Window.orderBy(F.desc("n_lines"), F.asc("label"))
    return counts.select("label", (F.row_number().over(order) - 1).cast("double").alias("label_index"), "n_lines")


def forest(num_trees: int = 100, max_depth: int = 10, seed: int = 42, features_col: str = "features") -> SparseForestClassifier:
    """Random forest: 100 trees of depth 10 by default; gini, 32 bins, bootstrap and automatic subsets.

    ``maxMemoryInMB`` only sets how many nodes share one pass over the data,
    and ``cacheNodeIds`` keeps each row's current node on the executors instead
    of shipping the growing trees to them every pass; neither changes the
    fitted trees, both cut the cost of deep trees.
    """
    return SparseForestClassifier(
        labelCol="label_index",
        featuresCol=features_col,
        numTrees=num_trees,
        maxDepth=max_depth,
        seed=seed,
        maxMemoryInMB=1024,
        cacheNodeIds=True,
    )


def build_pipeline(
    indexer: StringIndexerModel,
    num_trees: int = 100,
    max_depth: int = 10,
    num_features: int = feat.NUM_FEATURES,
    seed: int = 42,
) -> Pipeline:
    """The seven stages, in order, around an already fitted label dictionary."""
    return Pipeline(
        stages=[
            feat.tokenizer(),
            indexer,
            feat.stop_words_remover(),
            feat.bigram(),
            feat.hashing_tf(num_features),
            forest(num_trees, max_depth, seed),
            IndexToString(inputCol="prediction", outputCol="prediction_label", labels=indexer.labels),
        ]
    )


def build_selected_pipeline(
    indexer: StringIndexerModel,
    buckets: list[int],
    num_trees: int = 100,
    max_depth: int = 10,
    num_features: int = feat.NUM_FEATURES,
    seed: int = 42,
) -> Pipeline:
    """The pipeline with TF-IDF weighting and only the given hash buckets as features."""
    return Pipeline(
        stages=[
            feat.tokenizer(),
            indexer,
            feat.stop_words_remover(),
            feat.bigram(),
            feat.hashing_tf(num_features),
            IDF(inputCol="features", outputCol="tfidf"),
            VectorSlicer(inputCol="tfidf", outputCol="selected", indices=sorted(buckets)),
            forest(num_trees, max_depth, seed, features_col="selected"),
            IndexToString(inputCol="prediction", outputCol="prediction_label", labels=indexer.labels),
        ]
    )


def train(
    train_rows: DataFrame,
    all_rows: DataFrame,
    num_trees: int = 100,
    max_depth: int = 10,
    num_features: int = feat.NUM_FEATURES,
    seed: int = 42,
    partitions: int = 16,
) -> PipelineModel:
    """Fit the dictionary on ``all_rows`` and the pipeline on ``train_rows``.

    The forest's bagging follows partitions and row order, so rows are dealt into ``partitions``, or
    more if there are many rows, by their content and sorted: the model does not depend on the cluster.

    Training rows are persisted for the duration of the fit, because the forest
    reads them once per pass (metadata, split candidates, bagging).
    """
    indexer = label_dictionary(all_rows.select("label"))
    rows = feat.with_text(fixed_order(train_rows, partitions)).persist()
    try:
        return build_pipeline(indexer, num_trees, max_depth, num_features, seed).fit(rows)
    finally:
        rows.unpersist()


def fixed_order(rows: DataFrame, partitions: int = 16, num_features: int = 2_000) -> DataFrame:
    """All rows, in partitions and an order that only their values decide.

    There are at least ``partitions``, and so many that ``num_features`` values a row, of four bytes
    each, take about ``BINNED_BYTES`` in each.
    """
    keys = sorted(rows.columns)
    needed = rows.count() * num_features * 4 // BINNED_BYTES + 1
    return rows.repartition(max(partitions, needed), *keys).sortWithinPartitions(*keys)


def labels_of(model: PipelineModel) -> list[str]:
    """The fitted label dictionary (index order) of a classifier pipeline."""
    for stage in model.stages:
        if isinstance(stage, StringIndexerModel):
            return list(stage.labels)
    raise ValueError("model has no label dictionary")


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Score rows: adds ``probability``, ``prediction`` and ``prediction_label``.

    Rows need ``contents`` (null counts as empty text). A ``label`` column is
    optional; without one the dictionary stage passes rows through.
    """
    return model.transform(feat.with_text(rows))


def probabilities(labels: list[str], probability: Column | None = None) -> dict[str, Column]:
    """One column per label holding its probability, found by dictionary position."""
    arr = vector_to_array(F.col("probability") if probability is None else probability)
    return {label: arr[i] for i, label in enumerate(labels)}


def prediction_table(scored: DataFrame, labels: list[str], keys: list[str]) -> DataFrame:
    """``keys..., prediction_label, label, prob_real, prob_fake`` with slots found by label."""
    probs = probabilities(labels)
    return scored.select(
        *keys,
        "prediction_label",
        "label",
        probs["real"].alias("prob_real"),
        probs["fake"].alias("prob_fake"),
    )


def write_predictions(table: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``prediction_label, label, prob_real, prob_fake`` as headerless CSV; an existing path fails.

    ``single_file`` gathers the rows into one part file, which moves the whole
    table through one task, so it is for small prediction sets only.
    """
    out = table.select("prediction_label", "label", "prob_real", "prob_fake")
    (out.repartition(1) if single_file else out).write.mode("errorifexists").csv(path)


def save_model(model: PipelineModel, path: str) -> None:
    """Save the whole fitted pipeline, label dictionary included; an existing path fails."""
    model.save(path)


def decode(predictions: DataFrame, labels: list[str]) -> DataFrame:
    """Add ``prediction_label``: the dictionary entry at index ``prediction``."""
    return IndexToString(inputCol="prediction", outputCol="prediction_label", labels=labels).transform(predictions)


def evaluate(table: DataFrame) -> DataFrame:
    """``n, n_correct, accuracy, test_error, majority_rate`` of rows with ``label, prediction_label``.

    Per-label counts are aggregated first, so the final step sees one row per label.
    """
    per_label = table.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("prediction_label") == F.col("label"), 1).otherwise(0)).alias("n_correct"),
    )
    total = per_label.agg(
        F.sum("n").cast("bigint").alias("n"),
        F.sum("n_correct").cast("bigint").alias("n_correct"),
        F.max("n").alias("n_major"),
    )
    n = F.when(F.coalesce(F.col("n"), F.lit(0)) > 0, F.col("n")).otherwise(
        F.raise_error(F.lit("cannot evaluate an empty prediction table")).cast("bigint")
    )
    return total.withColumn("n", n).select(
        "n",
        "n_correct",
        (F.col("n_correct") / F.col("n")).alias("accuracy"),
        (1 - F.col("n_correct") / F.col("n")).alias("test_error"),
        (F.col("n_major") / F.col("n")).alias("majority_rate"),
    )


def stage_table(spark, model: PipelineModel) -> DataFrame:
    """One row per fitted stage: ``stage_no, stage`` (the model's own metadata, seven rows)."""
    names = {
        "Tokenizer": "tokenize",
        "StringIndexerModel": "index_labels",
        "StopWordsRemover": "stop_words",
        "NGram": "bigrams",
        "HashingTF": "hashed_counts",
        "RandomForestClassificationModel": "forest",
        "IndexToString": "decode_labels",
    }
    rows = [(i + 1, names.get(type(s).__name__, type(s).__name__)) for i, s in enumerate(model.stages)]
    return spark.createDataFrame(rows, "stage_no int, stage string")
