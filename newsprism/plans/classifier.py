"""Classifier jobs over a folder of tables: the model builder and the jobs that use its model.

``train_article_classifier`` is the model builder: it labels the corpus lines by
folder, splits them by file, fits the forest, writes the test predictions as a
headerless CSV, prints the test error and saves the model. The other jobs load
the newest saved model of the same corpus (fitting one first if there is none),
the way a scoring job picks up a model that a training job published.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsprism.operators import classifier as clf
from newsprism.operators import corpus as cp
from newsprism.operators import features as feat
from newsprism import runs
from newsprism.sources import corpus as src
from newsprism.sources import tables

LINE_JOB = "line-classifier"
FILE_JOB = "file-classifier"
SELECTED_JOB = "selected-classifier"
PREDICTION_SCHEMA = "prediction_label string, label string, prob_real double, prob_fake double"
SEED = 42


@dataclass
class ClassifierRun:
    run_dir: str

    @property
    def model_path(self) -> str:
        return f"{self.run_dir}/model"

    @property
    def predictions_path(self) -> str:
        return f"{self.run_dir}/predictions"


def labeled_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus lines of both folders with their label (the model builder's examples)."""
    return src.labeled_lines(tables.corpus_files(spark, tables_dir))


def test_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The test side of the per-file split of corpus lines."""
    return labeled_lines(spark, tables_dir).filter(cp.is_test(F.col("path"), SEED))


def _key(spark: SparkSession, tables_dir: str, job: str) -> str:
    return runs.input_key(spark, tables.table_path(tables_dir, "corpus_files"), job, SEED)


def fit_and_publish(
    spark: SparkSession,
    examples: DataFrame,
    split_key: str,
    keys: list[str],
    job: str,
    key: str,
    single_file: bool = False,
) -> tuple[ClassifierRun, DataFrame]:
    """Fit on the train side, write test predictions and the model, then mark the run done.

    Output paths are checked before fitting. Returns the run and the test
    prediction table (persisted; it was written once already).
    """
    run = ClassifierRun(runs.new_run(spark, job, key))
    runs.require_free(spark, run.model_path, run.predictions_path)
    flag = cp.is_test(F.col(split_key), SEED)
    model = clf.train(examples.filter(~flag), examples)
    labels = clf.labels_of(model)
    scored = clf.predict(model, examples.filter(flag))
    table = clf.prediction_table(scored, labels, keys).persist()
    clf.write_predictions(table, run.predictions_path, single_file)
    metrics = clf.evaluate(table).first()
    print("test error: %g" % metrics["test_error"])
    clf.save_model(model, run.model_path)
    runs.mark_done(spark, run.run_dir)
    return run, table


def train_article_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model builder over corpus lines: test predictions ``path, line_no, label, prediction_label, prob_real, prob_fake``."""
    examples = labeled_lines(spark, tables_dir)
    _, table = fit_and_publish(
        spark, examples, "path", ["path", "line_no"], LINE_JOB, _key(spark, tables_dir, LINE_JOB)
    )
    return table.select("path", "line_no", "label", "prediction_label", "prob_real", "prob_fake")


def build_model(
    spark: SparkSession,
    folder: str,
    fake_glob: str,
    real_glob: str,
    model_path: str,
    predictions_path: str,
    num_features: int = feat.NUM_FEATURES,
    partitions: int = 16,
) -> DataFrame:
    """Train, test and save the classifier from text files: the two globs below ``folder`` give the labels.

    Fails before any work if an output path exists. Writes the test predictions to
    ``predictions_path`` as headerless CSV and the fitted model to ``model_path``, prints the test
    error and returns ``path, line_no, label, prediction_label, prob_real, prob_fake`` of the test
    lines; ``path`` starts below ``folder`` and decides a file's side of the split.
    """
    runs.require_free(spark, model_path, predictions_path)
    root = folder.rstrip("/") + "/"
    below = F.expr("url_decode(replace(path, '+', '%2B'))")
    inner = F.substring_index(below, root.partition("://")[2] or root, -1)
    fake, real = (
        cp.label_corpus(src.read_text_corpus(spark, root + glob, partitions=partitions), label)
        for glob, label in ((fake_glob, "fake"), (real_glob, "real"))
    )
    examples = cp.union_corpora(fake, real).withColumn("path", inner)
    flag = cp.is_test(F.col("path"), SEED)
    model = clf.train(examples.filter(~flag), examples, num_features=num_features, partitions=partitions)
    keys = ["path", "line_no"]
    table = clf.prediction_table(clf.predict(model, examples.filter(flag)), clf.labels_of(model), keys)
    run_dir = runs.new_run(spark, "built-models", "predictions")
    table = spark.read.schema(table.schema).parquet(runs.write_attempt(table, run_dir))
    clf.write_predictions(table, predictions_path)
    print("test error: %g" % clf.evaluate(table).first()["test_error"])
    clf.save_model(model, model_path)
    return table.select(*keys, "label", "prediction_label", "prob_real", "prob_fake")


def line_classifier_run(spark: SparkSession, tables_dir: str) -> ClassifierRun:
    """The newest complete model-builder run for this corpus, building one if there is none."""
    key = _key(spark, tables_dir, LINE_JOB)
    found = runs.latest_run(spark, LINE_JOB, key)
    if found is None:
        train_article_classifier(spark, tables_dir)
        found = runs.latest_run(spark, LINE_JOB, key)
    return ClassifierRun(found)


def saved_line_model(spark: SparkSession, tables_dir: str) -> PipelineModel:
    return PipelineModel.load(line_classifier_run(spark, tables_dir).model_path)


def train_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the classifier on the training lines and list its stages: ``stage_no, stage``."""
    examples = labeled_lines(spark, tables_dir)
    model = clf.train(examples.filter(~cp.is_test(F.col("path"), SEED)), examples)
    return clf.stage_table(spark, model)


def predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the test lines: ``path, line_no, label, prediction, prediction_label, p0, p1``."""
    model = saved_line_model(spark, tables_dir)
    scored = clf.predict(model, test_lines(spark, tables_dir))
    arr = clf.vector_to_array(F.col("probability"))
    return scored.select(
        "path", "line_no", "label", "prediction", "prediction_label", arr[0].alias("p0"), arr[1].alias("p1")
    )


def evaluate_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test size, accuracy, error and majority rate, read back from the run's prediction CSV."""
    run = line_classifier_run(spark, tables_dir)
    written = spark.read.schema(PREDICTION_SCHEMA).csv(run.predictions_path)
    return clf.evaluate(written).select("n", "accuracy", "test_error", "majority_rate")


def save_and_reload_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the fitted model to a fresh path, load it back and compare scores on the test lines."""
    model = saved_line_model(spark, tables_dir)
    target = runs.new_run(spark, "model-copies", _key(spark, tables_dir, LINE_JOB)) + "/model"
    runs.require_free(spark, target)
    model.save(target)
    loaded = PipelineModel.load(target)
    labels = clf.labels_of(model)
    rows = test_lines(spark, tables_dir)
    keys = ["path", "line_no"]
    before = clf.prediction_table(clf.predict(model, rows), labels, keys).select(
        *keys, F.col("prediction_label").alias("l1"), F.col("prob_real").alias("prob_real_saved")
    )
    after = clf.prediction_table(clf.predict(loaded, rows), clf.labels_of(loaded), keys).select(
        *keys, F.col("prediction_label").alias("l2"), F.col("prob_real").alias("prob_real_loaded")
    )
    joined = before.join(after, keys, "full")
    same = (F.col("l1") == F.col("l2")) & (F.col("prob_real_saved") == F.col("prob_real_loaded"))
    return joined.select(*keys, "prob_real_saved", "prob_real_loaded", F.coalesce(same, F.lit(False)).alias("same"))


def score_corpus_with_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every line of every corpus file with the saved model, no refit."""
    model = saved_line_model(spark, tables_dir)
    labels = clf.labels_of(model)
    rows = src.lines(tables.corpus_files(spark, tables_dir), None)
    scored = clf.predict(model, rows)
    probs = clf.probabilities(labels)
    return scored.select(
        "path", "line_no", "prediction_label", probs["real"].alias("prob_real"), probs["fake"].alias("prob_fake")
    )


def train_classifier_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The classifier with one example per whole file, split by contents so copies share a side."""
    examples = src.labeled_documents(tables.corpus_files(spark, tables_dir))
    _, table = fit_and_publish(spark, examples, "contents", ["path"], FILE_JOB, _key(spark, tables_dir, FILE_JOB))
    return table.select("path", "label", "prediction_label", "prob_real", "prob_fake")


def train_classifier_tfidf_selected(spark: SparkSession, tables_dir: str, k: int = 1000) -> DataFrame:
    """The forest on TF-IDF weights of the ``k`` best hash buckets, as the feature-selection plan describes.

    The bucket list holds at most ``k`` integers, so it is collected to
    configure the slicing stage.
    """
    examples = labeled_lines(spark, tables_dir)
    flag = cp.is_test(F.col("path"), SEED)
    train_rows = examples.filter(~flag)
    selected = selected_buckets(train_rows, k)
    buckets = [r["bucket"] for r in selected.collect()]
    indexer = clf.label_dictionary(examples.select("label"))
    key = _key(spark, tables_dir, SELECTED_JOB)
    run = ClassifierRun(runs.new_run(spark, SELECTED_JOB, key))
    runs.require_free(spark, run.model_path)
    rows = feat.with_text(clf.fixed_order(train_rows, num_features=len(buckets))).persist()
    try:
        model = clf.build_selected_pipeline(indexer, buckets).fit(rows)
    finally:
        rows.unpersist()
    model.save(run.model_path)
    runs.mark_done(spark, run.run_dir)
    scored = clf.predict(model, examples.filter(flag))
    return clf.prediction_table(scored, clf.labels_of(model), ["path", "line_no"]).select(
        "path", "line_no", "label", "prediction_label", "prob_real", "prob_fake"
    )


def selected_buckets(train_rows: DataFrame, k: int) -> DataFrame:
    """Top ``k`` buckets by summed TF-IDF over the training lines: ``bucket, score, rank``."""
    keyed = feat.text_features(train_rows)
    long = feat.hashed_counts_long(keyed, ["path", "line_no"])
    n_train = train_rows.count()
    weighted = feat.tf_idf_long(long, F.lit(True), n_train)
    return feat.top_buckets(weighted, k)


def write_predictions_csv(spark: SparkSession, tables_dir: str, single_file: bool = False) -> DataFrame:
    """Write the saved model's test predictions as a headerless four-column CSV and read it back.

    The target is a fresh path; an existing path is refused before any work.
    ``single_file`` gathers the (small) prediction table into one part file.
    """
    run = line_classifier_run(spark, tables_dir)
    target = runs.new_run(spark, "prediction-csv", _key(spark, tables_dir, LINE_JOB)) + "/predictions"
    runs.require_free(spark, target)
    model = PipelineModel.load(run.model_path)
    table = clf.prediction_table(clf.predict(model, test_lines(spark, tables_dir)), clf.labels_of(model), [])
    clf.write_predictions(table, target, single_file)
    return spark.read.schema(PREDICTION_SCHEMA).csv(target)


def score_captured_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the article text of captured story pages and label each with the saved classifier.

    Columns ``site, url, capture_id, prediction_label, prob_real, prob_fake``.
    """
    from newsprism.operators import extract
    from newsprism.plans.extraction import story_pages

    model = saved_line_model(spark, tables_dir)
    labels = clf.labels_of(model)
    articles = extract.extract_articles(story_pages(spark, tables_dir), carry=("site", "capture_id"), key="url")
    rows = articles.select("site", "url", "capture_id", F.col("text").alias("contents"))
    probs = clf.probabilities(labels)
    return clf.predict(model, rows).select(
        "site", "url", "capture_id", "prediction_label", probs["real"].alias("prob_real"), probs["fake"].alias("prob_fake")
    )
