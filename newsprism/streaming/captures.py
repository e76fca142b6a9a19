"""Structured Streaming jobs over the fetch log.

The log arrives as Parquet files in a landing folder, in ``ingested_at`` order.
Every job reads it with ``readStream``, keeps its progress in a checkpoint
folder on shared storage, and runs with an ``availableNow`` trigger, so a
scheduler can start it repeatedly: each run processes what arrived since the
last one and a restart neither loses nor repeats rows.

Jobs whose result is a table keyed by something (latest capture per URL,
articles, hourly counts) merge each micro-batch into a versioned Parquet table
from ``foreachBatch``. A version is named after its query and batch and marked
complete last, so a replayed batch finds its version and does nothing, while a
job started with a new checkpoint adds to the table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsprism.functions import urls as U
from newsprism.operators import extract, fetchlog, links
from newsprism import runs
from newsprism.session import path_exists
from newsprism.sources.tables import SCHEMAS

REPLAY_WINDOW = "24 hours"


def read_captures(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The fetch log as a stream of Parquet files."""
    reader = spark.readStream.schema(SCHEMAS["captures"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def without_replays(stream: DataFrame) -> DataFrame:
    """Drop replayed rows: a replay repeats a capture within 24 hours of its first ingestion.

    State for a ``capture_id`` is dropped once the watermark on ``ingested_at``
    passes it, so the state stays bounded by one replay window of the log.
    """
    return stream.withWatermark("ingested_at", REPLAY_WINDOW).dropDuplicatesWithinWatermark(["capture_id"])


def _run(writer, checkpoint_dir: str) -> None:
    query = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Versioned tables merged from foreachBatch.


def _batch_name(spark: SparkSession, batch_id: int) -> str:
    """A micro-batch's name: batch ids start again with every new checkpoint, query ids do not."""
    return f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"


def _version(spark: SparkSession, table_dir: str, batch_id: int) -> str:
    """The batch's version folder, numbered after all versions that exist when it first runs."""
    versions, name = runs.children(spark, table_dir), _batch_name(spark, batch_id)
    for version in versions:
        if version.endswith(f"-{name}"):
            return version
    last = versions[-1].rpartition("/v=")[2] if versions else "0"
    return f"{table_dir}/v={int(last.partition('-')[0]) + 1:012d}-{name}"


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    """Finished attempt folder of the newest version of a versioned table, or None."""
    for version in reversed(runs.children(spark, table_dir)):
        attempt = runs.complete_attempt(spark, version)
        if attempt is not None:
            return attempt
    return None


def read_table(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """Current contents of a versioned table (empty with ``schema`` before the first version)."""
    current = latest_version(spark, table_dir)
    if current is None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(current)


def merge_into(table_dir: str, schema: str, merge: Callable[[DataFrame, DataFrame], DataFrame]):
    """A ``foreachBatch`` function that writes ``merge(current, batch)`` as the batch's version.

    A replayed batch whose version already finished does nothing; a batch
    that failed midway writes a new attempt next to the unfinished one.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target = _version(spark, table_dir, batch_id)
        if runs.complete_attempt(spark, target) is not None:
            return
        current = read_table(spark, table_dir, schema)
        runs.write_attempt(merge(current, batch), target)

    return apply


def _newest_by(keys: list[str], order: list[str], cols: list[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    def merge(current: DataFrame, batch: DataFrame) -> DataFrame:
        both = current.select(*keys, *cols).unionByName(batch.select(*keys, *cols))
        best = both.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("r"))
        return best.select(*keys, *[F.col(f"r.{c}").alias(c) for c in cols])

    return merge


# Jobs.


def dedup_captures(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """Append each capture once to ``out_dir`` despite replays; returns the output table."""
    stream = without_replays(read_captures(spark, landing_dir))
    _run(stream.writeStream.format("parquet").option("path", out_dir).outputMode("append"), checkpoint_dir)
    return spark.read.schema(SCHEMAS["captures"]).parquet(out_dir)


LATEST_SCHEMA = "url string, capture_id bigint, fetched_at timestamp, html string"


def latest_capture_per_url(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str) -> DataFrame:
    """Upsert each URL's newest successful capture; a late or replayed row never wins over a newer one."""
    ok = read_captures(spark, landing_dir).filter(fetchlog.is_ok()).select("url", "capture_id", "fetched_at", "html")
    merge = _newest_by(["url"], ["fetched_at", "capture_id"], ["capture_id", "fetched_at", "html"])
    _run(ok.writeStream.foreachBatch(merge_into(table_dir, LATEST_SCHEMA, merge)), checkpoint_dir)
    return read_table(spark, table_dir, LATEST_SCHEMA).select("url", "capture_id", "fetched_at", "html")


HOURLY_SCHEMA = "site string, hour_start timestamp, status int, n_fetches bigint, n_bytes bigint"


def hourly_counts(captures: DataFrame) -> DataFrame:
    """Running fetches and bytes per site, fetch hour and status of a stream of captures, replays dropped."""
    # Pages are measured before replays are dropped, so that only their size is shuffled.
    sizes = captures.withColumn("n_bytes", F.coalesce(F.octet_length("html"), F.lit(0)).cast("bigint"))
    rows = without_replays(sizes).select(
        U.site_of("url").alias("site"),
        # Whole hours of epoch time: the UTC hour whatever the session time zone.
        F.timestamp_seconds(F.floor(F.unix_seconds("fetched_at") / 3600) * 3600).alias("hour_start"),
        "status",
        "n_bytes",
    )
    return rows.groupBy("site", "hour_start", "status").agg(
        F.count(F.lit(1)).alias("n_fetches"), F.sum("n_bytes").cast("bigint").alias("n_bytes")
    )


def fetch_status_by_hour(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str) -> DataFrame:
    """Fetches and bytes per site, fetch hour and status; late rows update their hour.

    Replays are dropped first; the running totals live in the aggregation
    state (one row per site, hour and status) and every updated row is merged
    into the versioned table. A batch that updates no row adds no version.
    """
    keys = ["site", "hour_start", "status"]

    def merge(current: DataFrame, batch: DataFrame) -> DataFrame:
        both = current.withColumn("is_update", F.lit(False)).unionByName(batch.withColumn("is_update", F.lit(True)))
        return both.groupBy(*keys).agg(*[F.max_by(c, "is_update").alias(c) for c in ("n_fetches", "n_bytes")])

    merge_batch = merge_into(table_dir, HOURLY_SCHEMA, merge)

    def apply(batch: DataFrame, batch_id: int) -> None:
        # Kept, as using the counts again would also read and write their state again. Counting runs every
        # partition, as the state must be stored even if no hour has changed.
        updated = batch.persist()
        if updated.count() > 0:
            merge_batch(updated, batch_id)
        updated.unpersist()

    counts = hourly_counts(read_captures(spark, landing_dir))
    _run(counts.writeStream.outputMode("update").foreachBatch(apply), checkpoint_dir)
    return read_table(spark, table_dir, HOURLY_SCHEMA)


LINK_SCHEMA = "site string, url string, capture_id bigint"


def story_links(
    spark: SparkSession, landing_dir: str, rules: DataFrame, links_dir: str, lists_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Discover story links from listing pages as they are captured.

    Each micro-batch extracts canonical story links (a stream-static join with
    the site rules), appends them to the link table, and appends URLs not seen
    before to the site's URL list, once; a batch without links reads and writes
    neither. Returns ``site, url, first_capture_id, n_pages`` over everything
    discovered so far.
    """
    pages = without_replays(read_captures(spark, landing_dir)).filter(
        fetchlog.is_ok() & F.col("content_type").startswith("text/html")
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark_b = batch.sparkSession
        marker = f"{links_dir}/batch-{_batch_name(spark_b, batch_id)}"
        if runs.complete_attempt(spark_b, marker) is not None:
            return
        found = links.canonical_story_links(batch, rules).select("site", "url", "capture_id").distinct().persist()
        # Each run ends with a batch without rows, which only moves the watermark on. Counting runs every
        # partition, as the batch's replay state must be stored even if no links are found.
        if found.count() > 0:
            known = spark_b.read.text(lists_dir) if path_exists(spark_b, lists_dir) else None
            new_urls = found.select("site", "url").distinct()
            if known is not None:
                new_urls = new_urls.join(known.select("site", F.col("value").alias("url")), ["site", "url"], "left_anti")
            # A site's new URLs meet in a few tasks, so that a batch adds few files to each list.
            dealt = new_urls.repartition("site", F.pmod(F.xxhash64("url"), F.lit(4)))
            dealt.write.mode("append").partitionBy("site").text(lists_dir)
            runs.write_attempt(found, marker)
        found.unpersist()

    _run(pages.writeStream.foreachBatch(apply), checkpoint_dir)
    batches = [a for a in (runs.complete_attempt(spark, b) for b in runs.children(spark, links_dir)) if a]
    if not batches:
        return spark.createDataFrame([], "site string, url string, first_capture_id bigint, n_pages bigint")
    found = spark.read.schema(LINK_SCHEMA).parquet(*batches)
    return found.groupBy("site", "url").agg(
        F.min("capture_id").alias("first_capture_id"), F.countDistinct("capture_id").alias("n_pages")
    )


ARTICLE_SCHEMA = "url string, capture_id bigint, fetched_at timestamp, text string, article_html string"


def _story_pages(batch: DataFrame, rules: DataFrame) -> DataFrame:
    """The newest story page per URL of a batch, which may hold replays and refetches."""
    pages = batch.filter(fetchlog.is_ok() & F.col("content_type").startswith("text/html"))
    with_site = pages.withColumn("site", U.site_of("url")).join(rules.select("site", "story_regex"), "site")
    stories = with_site.filter(F.expr("url rlike story_regex"))
    newest = F.max_by(F.struct("capture_id", "fetched_at", "html"), F.struct("fetched_at", "capture_id"))
    return stories.repartition(fetchlog.page_parts(batch), "url").groupBy("url").agg(newest.alias("r")).select("url", "r.*")


def extract_articles(
    spark: SparkSession, landing_dir: str, rules: DataFrame, table_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Extract story pages as they are captured and upsert them into the article table by URL."""
    stream = read_captures(spark, landing_dir)
    newest = _newest_by(["url"], ["fetched_at", "capture_id"], ["capture_id", "fetched_at", "text", "article_html"])

    def merge(current: DataFrame, batch: DataFrame) -> DataFrame:
        pages = _story_pages(batch, rules)
        fresh = extract.extract_articles(pages, carry=("capture_id", "fetched_at"), key="url")
        return newest(current, fresh)

    _run(stream.writeStream.foreachBatch(merge_into(table_dir, ARTICLE_SCHEMA, merge)), checkpoint_dir)
    return read_table(spark, table_dir, ARTICLE_SCHEMA)


SCORE_SCHEMA = "url string, capture_id bigint, fetched_at timestamp, prediction_label string, prob_real double, prob_fake double"


def score_articles(
    spark: SparkSession, landing_dir: str, rules: DataFrame, model_path: str, table_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Extract and score each newly captured story page with a saved classifier.

    The model is loaded once when the job starts; each URL keeps the score of
    its newest capture.
    """
    from pyspark.ml import PipelineModel

    from newsprism.operators import classifier as clf

    model = PipelineModel.load(model_path)
    labels = clf.labels_of(model)
    stream = read_captures(spark, landing_dir)
    newest = _newest_by(
        ["url"], ["fetched_at", "capture_id"], ["capture_id", "fetched_at", "prediction_label", "prob_real", "prob_fake"]
    )

    def merge(current: DataFrame, batch: DataFrame) -> DataFrame:
        articles = extract.extract_articles(_story_pages(batch, rules), carry=("capture_id", "fetched_at"), key="url")
        rows = articles.select("url", "capture_id", "fetched_at", F.col("text").alias("contents"))
        scored = clf.predict(model, rows)
        probs = clf.probabilities(labels)
        fresh = scored.select(
            "url", "capture_id", "fetched_at", "prediction_label", probs["real"].alias("prob_real"), probs["fake"].alias("prob_fake")
        )
        return newest(current, fresh)

    _run(stream.writeStream.foreachBatch(merge_into(table_dir, SCORE_SCHEMA, merge)), checkpoint_dir)
    return read_table(spark, table_dir, SCORE_SCHEMA).drop("fetched_at")
