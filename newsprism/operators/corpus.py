"""Labeled corpus preparation and corpus reports.

Examples carry a key (``path`` and ``line_no``, or ``path``) so that the train
and test split is a pure function of the key and a seed: the same rows land on
the same side whatever the partitioning, which ``randomSplit`` cannot promise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsprism.functions.text import trim_blanks
from newsprism.operators.ranking import top_k_per_group


def label_corpus(df: DataFrame, label: str) -> DataFrame:
    """Tag every row with its corpus's constant label; the text plays no part."""
    return df.withColumn("label", F.lit(label))


def union_corpora(*corpora: DataFrame) -> DataFrame:
    """Bag union of labeled corpora: repeats stay, nothing is shuffled."""
    return reduce(lambda a, b: a.unionByName(b), corpora)


def split_bucket(key: Column, seed: int = 42) -> Column:
    """0..99 from the first 32 bits of ``md5(seed:key)``, read as an unsigned number."""
    digest = F.md5(F.concat(F.lit(str(seed)), F.lit(":"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100


def is_test(key: Column, seed: int = 42, train_percent: int = 80) -> Column:
    """True for rows on the test side of the keyed split."""
    return split_bucket(key, seed) >= train_percent


def train_test_split(
    df: DataFrame, key: Column | None = None, seed: int = 42, train_percent: int = 80
) -> tuple[DataFrame, DataFrame]:
    """Disjoint train and test sides, about ``train_percent`` / rest.

    With a ``key`` the side is a function of the key and the seed, so it does
    not depend on partitioning and equal keys share a side. Without one it is
    ``randomSplit``, which is seeded but changes with the partitioning.
    """
    if key is None:
        train, test = df.randomSplit([train_percent / 100, 1 - train_percent / 100], seed)
        return train, test
    flag = is_test(key, seed, train_percent)
    return df.filter(~flag), df.filter(flag)


def label_balance(labeled_lines: DataFrame, labeled_files: DataFrame) -> DataFrame:
    """Lines, files, blank lines and characters per label, and each label's share of lines.

    Files are counted from ``labeled_files``, as an empty file has no lines. Without any line the
    share is null.
    """
    files = labeled_files.groupBy("label").agg(F.countDistinct("path").alias("n_files"))
    per_label = labeled_lines.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.when(trim_blanks(F.col("contents")) == "", 1).otherwise(0)).cast("bigint").alias("n_blank_lines"),
        F.sum(F.char_length("contents")).cast("bigint").alias("n_chars"),
    )
    # One row per label from here on.
    per_label = files.join(per_label, "label", "left").na.fill(0)
    return per_label.withColumn("line_share", F.try_divide("n_lines", F.sum("n_lines").over(Window.partitionBy())))


def conflicting_texts(labeled_lines: DataFrame) -> DataFrame:
    """Non-blank line texts found under both labels, with their counts per label and files."""
    rows = labeled_lines.filter(trim_blanks(F.col("contents")) != "")
    per_text = rows.groupBy("contents").agg(
        F.sum(F.when(F.col("label") == "fake", 1).otherwise(0)).cast("bigint").alias("n_fake"),
        F.sum(F.when(F.col("label") == "real", 1).otherwise(0)).cast("bigint").alias("n_real"),
        F.countDistinct("path").alias("n_files"),
    )
    return per_text.filter((F.col("n_fake") > 0) & (F.col("n_real") > 0))


def repeated_lines(labeled_lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` trimmed lines held by the most files (at least 2), ties by text."""
    rows = labeled_lines.select("path", trim_blanks(F.col("contents")).alias("line")).filter(F.col("line") != "")
    per_line = rows.groupBy("line").agg(F.countDistinct("path").alias("n_files"), F.count(F.lit(1)).alias("n_lines"))
    order = [F.desc("n_files"), F.asc("line")]
    top = per_line.filter(F.col("n_files") >= 2).orderBy(*order).limit(k)
    return top.select("line", "n_files", "n_lines", F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))


def bigram_occurrences(with_ngrams: DataFrame) -> DataFrame:
    """One row per bigram occurrence: ``path, line_no, label, ngrams, pos, bigram``, with its place in the line's ``ngrams``."""
    return with_ngrams.select("path", "line_no", "label", "ngrams", F.posexplode("ngrams").alias("pos", "bigram"))


def bigram_document_frequency(with_ngrams: DataFrame, min_lines: int = 2) -> DataFrame:
    """Lines containing each bigram per label (at least ``min_lines``) and its total occurrences.

    A line's bigrams are sorted, so that a repeat follows its like and lines are counted without
    holding every line's bigrams. Rows with the same ``path`` and ``line_no`` are one line.
    """
    # Dealt out first: lines seldom repeat, so that merging them before the shuffle would only hold them.
    lines = with_ngrams.repartition("path", "line_no").groupBy("path", "line_no", "label").agg(
        F.array_sort(F.flatten(F.collect_list("ngrams"))).alias("ngrams")
    )
    repeats = (F.col("pos") > 0) & F.col("bigram").eqNullSafe(F.get("ngrams", F.col("pos") - 1))
    per_bigram = bigram_occurrences(lines).groupBy("label", "bigram").agg(
        F.count_if(~repeats).alias("n_lines"), F.count(F.lit(1)).alias("n_occurrences")
    )
    return per_bigram.filter(F.col("n_lines") >= min_lines)


def top_bigrams(with_ngrams: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most frequent bigrams of each label with their share of the label's bigrams.

    Counting is a map-side combined aggregation; the ranking is spread over
    sub-groups (see :func:`top_k_per_group`), so no task holds a whole label.
    """
    counts = bigram_occurrences(with_ngrams).groupBy("label", "bigram").agg(F.count(F.lit(1)).alias("n_occurrences"))
    totals = counts.groupBy("label").agg(F.sum("n_occurrences").alias("_total"))
    top = top_k_per_group(counts, ["label"], [F.desc("n_occurrences"), F.asc("bigram")], k, "bigram")
    # Two small sides: at most k rows per label, and one row per label.
    return top.join(F.broadcast(totals), "label").select(
        "label", "rank", "bigram", "n_occurrences", (F.col("n_occurrences") / F.col("_total")).alias("share")
    )


def approx_top_bigrams(with_ngrams: DataFrame, k: int = 50, capacity: int = 4000) -> DataFrame:
    """Estimated ``k`` most frequent bigrams per label in one bounded-memory pass.

    Each partition keeps a Misra-Gries summary of at most ``capacity`` counters
    per label (``mapInPandas``); only the summaries are shuffled and added. The
    estimate undercounts by at most ``N / (capacity + 1)`` for a label's ``N``
    bigram occurrences. Columns ``label, bigram, est_count``.
    """
    occurrences = bigram_occurrences(with_ngrams).select("label", "bigram")

    # Defined here so that it ships to the Python workers by value.
    def frequent_items(batches):
        """Misra-Gries summary of one partition's ``(label, bigram)`` rows, ``capacity`` counters per label.

        A kept count undercounts by at most ``n / (capacity + 1)`` for the
        partition's ``n`` occurrences of that label, and partition summaries add
        up with their errors.
        """
        import pandas as pd

        counts: dict = {}
        for pdf in batches:
            for label, grp in pdf.groupby("label", sort=False):
                batch = grp["bigram"].value_counts()
                merged = batch if label not in counts else counts[label].add(batch, fill_value=0)
                if len(merged) > capacity:
                    cut = merged.nlargest(capacity + 1).iloc[-1]
                    merged = merged[merged > cut] - cut
                counts[label] = merged
        for label, series in counts.items():
            yield pd.DataFrame({"label": label, "bigram": series.index, "n": series.values.astype("int64")})

    summaries = occurrences.mapInPandas(frequent_items, "label string, bigram string, n bigint")
    merged = summaries.groupBy("label", "bigram").agg(F.sum("n").alias("est_count"))
    top = top_k_per_group(merged, ["label"], [F.desc("est_count"), F.asc("bigram")], k, "bigram")
    return top.select("label", "bigram", F.col("est_count").cast("bigint").alias("est_count"))
