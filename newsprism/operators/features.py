"""Text features: words, stop-word removal, bigrams, hashed counts, TF-IDF and bucket selection.

The array-producing steps are the stock MLlib transformers, so the same stages
run inside the classifier pipeline and in the inspection queries. Sparse vectors
are unpacked JVM-side (``to_json`` / ``from_json``) for the long ``bucket, tf``
form, never widened to dense arrays.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, NGram, StopWordsRemover, Tokenizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUM_FEATURES = 10_000


def tokenizer(input_col: str = "contents", output_col: str = "words") -> Tokenizer:
    return Tokenizer(inputCol=input_col, outputCol=output_col)


def stop_words_remover(input_col: str = "words", output_col: str = "notstopwords") -> StopWordsRemover:
    """The default English stop list, compared without case; order and repeats stay."""
    return StopWordsRemover(inputCol=input_col, outputCol=output_col, caseSensitive=False)


def bigram(input_col: str = "notstopwords", output_col: str = "ngrams", n: int = 2) -> NGram:
    """Space-joined runs of ``n`` adjacent words; fewer than ``n`` words give ``[]``."""
    return NGram(n=n, inputCol=input_col, outputCol=output_col)


def hashing_tf(num_features: int = NUM_FEATURES, input_col: str = "ngrams", output_col: str = "features") -> HashingTF:
    """Raw term counts in ``num_features`` MurmurHash3 buckets; collisions add up."""
    return HashingTF(numFeatures=num_features, inputCol=input_col, outputCol=output_col)


def with_text(df: DataFrame, col: str = "contents") -> DataFrame:
    """Null text becomes ``''``: the tokenizer rejects nulls."""
    return df.withColumn(col, F.coalesce(F.col(col), F.lit("")))


def tokenize(df: DataFrame, col: str = "contents") -> DataFrame:
    """Add ``words``: the lower-cased text split at every ASCII whitespace character."""
    return tokenizer(col).transform(with_text(df, col))


def remove_stop_words(df: DataFrame) -> DataFrame:
    """Add ``notstopwords`` to a frame with ``words``."""
    return stop_words_remover().transform(df)


def bigrams(df: DataFrame, n: int = 2) -> DataFrame:
    """Add ``ngrams``: space-joined runs of adjacent words left after stop-word removal."""
    return bigram(n=n).transform(df)


def text_features(df: DataFrame, col: str = "contents", num_features: int = NUM_FEATURES) -> DataFrame:
    """Tokenize, drop stop words, form bigrams and hash them: adds ``features``."""
    return hashing_tf(num_features).transform(bigrams(remove_stop_words(tokenize(df, col))))


def sparse_entries(vector: Column) -> Column:
    """Array of ``(index, value)`` structs of an ML vector, without densifying it."""
    plain = F.unwrap_udt(vector)
    return F.arrays_zip(plain["indices"].alias("bucket"), plain["values"].alias("tf"))


def hashed_counts_long(df: DataFrame, keys: list[str], vector_col: str = "features") -> DataFrame:
    """One row per (row, bucket) with a non-zero count: ``keys..., bucket, tf``."""
    exploded = df.select(*keys, F.explode(sparse_entries(F.col(vector_col))).alias("e"))
    return exploded.select(*keys, F.col("e.bucket").cast("int").alias("bucket"), F.col("e.tf").alias("tf"))


def tf_idf_long(long: DataFrame, is_train: Column, n_train: int) -> DataFrame:
    """Weight long-form counts by IDF fitted on training rows; unseen buckets get ``ln(N + 1)``.

    ``long`` has ``keys..., bucket, tf`` plus whatever ``is_train`` reads;
    ``n_train`` is the number of training rows, empty ones included. The IDF
    table has at most one row per hash bucket, a bound set by ``num_features``,
    so it is broadcast.
    """
    n = float(n_train)
    dfs = long.filter(is_train).groupBy("bucket").agg(F.count(F.lit(1)).alias("_df"))
    idf = dfs.select("bucket", F.log(F.lit(n + 1) / (F.col("_df") + 1)).alias("idf"))
    weighted = long.join(F.broadcast(idf), "bucket", "left")
    return weighted.withColumn("tfidf", F.col("tf") * F.coalesce(F.col("idf"), F.log(F.lit(n + 1)))).drop("idf")


def top_buckets(tfidf_train: DataFrame, k: int) -> DataFrame:
    """The ``k`` buckets with the largest summed TF-IDF (6 decimals), ties to the lower bucket.

    Columns ``bucket, score, rank``. The sum is a map-side combined aggregation
    down to at most ``num_features`` rows; only then is anything ordered.
    """
    scores = tfidf_train.groupBy("bucket").agg(F.round(F.sum("tfidf"), 6).alias("score"))
    top = scores.orderBy(F.desc("score"), F.asc("bucket")).limit(k)
    return top.select(
        "bucket", "score", F.row_number().over(Window.orderBy(F.desc("score"), F.asc("bucket"))).alias("rank")
    )
