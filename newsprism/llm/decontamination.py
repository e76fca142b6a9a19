"""Benchmark decontamination with a distributed positional inverted index.

The index holds postings (term, document, position) of the corpus for the rarest terms of every
benchmark window. Shifting each posting by its term's place in the window turns a phrase match
into equal start positions, so intersecting the shifted lists of a window's rarest terms finds
exact matches, and nearly equal starts are proximity matches. Postings of each window's rarest term
also carry their neighbouring words, which settles the common terms without reading texts again.
Everything is DataFrame expressions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsprism.session import shared_dir

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Rows up to which a table derived from the benchmark is sent to every executor.
BROADCAST_ROWS = 500_000


def words(text: Column) -> Column:
    """Words of a text, A-Z lower-cased, between ASCII characters that are not digits or letters.

    An empty word stands before a leading separator, after a closing one and for an empty text.
    """
    return F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), _SEPARATORS)


def word_count(text: Column) -> Column:
    """How many words that are not empty a text has; null has none."""
    text = F.coalesce(text, F.lit(""))
    outer = (text == "") | F.substring(text, 1, 1).rlike(_SEPARATORS)
    return F.size(F.split(text, _SEPARATORS)) - outer.cast("int") - F.substring(text, -1, 1).rlike(_SEPARATORS).cast("int")


def _stored(df: DataFrame, folder: str) -> DataFrame:
    path = f"{folder}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _small(df: DataFrame) -> DataFrame:
    """Mark a stored table for broadcast if its counted rows allow it."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def phrase_windows(benchmark: DataFrame, length: int) -> DataFrame:
    """Distinct windows of the items: (phrase, terms, items); shorter items are one window."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.array_remove(words(F.col("text")), "").alias("w")).where(F.size("w") > 0)
    start = F.explode(F.sequence(F.lit(1), F.greatest(F.size("w") - length + 1, F.lit(1))))
    windows = items.select("item_id", "w", start.alias("s")).select("item_id", F.slice("w", F.col("s"), F.lit(length)).alias("terms"))
    return (
        windows.groupBy(F.array_join("terms", " ").alias("phrase"))
        .agg(F.first("terms").alias("terms"), F.collect_set("item_id").alias("items"))
    )


def anchor_terms(windows: DataFrame, docs: DataFrame, anchors: int, folder: str) -> DataFrame:
    """The rarest terms of each window by corpus frequency: (term, phrase, size, offset, rank, full)."""
    places = windows.select("phrase", F.size("terms").alias("size"), F.posexplode("terms").alias("offset", "term"))
    places = places.groupBy("phrase", "size", "term").agg(F.min("offset").alias("offset"))
    vocabulary = _small(_stored(places.select("term").distinct(), folder))
    counts = docs.select(F.explode(words(F.col("text"))).alias("term")).join(vocabulary, "term").groupBy("term").count()
    rarest = Window.partitionBy("phrase").orderBy(F.coalesce("count", F.lit(0)), "term")
    ranked = places.join(counts, "term", "left").withColumn("rank", F.row_number().over(rarest) - 1).where(F.col("rank") < anchors)
    full = F.count("*").over(Window.partitionBy("phrase"))
    return _stored(ranked.select("term", "phrase", "size", "offset", "rank", full.cast("int").alias("full")), folder)


def build_index(docs: DataFrame, terms: DataFrame, reach: int, folder: str) -> DataFrame:
    """Store the postings of ``terms``: (term, doc_id, pos, near, near_from), clustered by term.

    ``near`` holds the words up to ``reach`` places either side, for terms marked ``rarest`` only.
    A term's postings spread over 16 parts, so a frequent term does not fill one task.
    """
    spread = docs.select("doc_id", words(F.col("text")).alias("w")).select("doc_id", "w", F.posexplode("w").alias("pos", "term"))
    first = F.greatest(F.col("pos") - reach, F.lit(0))
    found = spread.join(terms, "term").select(
        "term", "doc_id", "pos", F.when(F.col("rarest"), F.slice("w", first + 1, F.lit(2 * reach + 1))).alias("near"), first.alias("near_from")
    )
    return _stored(found.repartition("term", F.pmod("pos", F.lit(16))).sortWithinPartitions("term", "doc_id", "pos"), folder)


def find_overlaps(docs: DataFrame, benchmark: DataFrame, length: int = 10, anchors: int = 2, slop: int = 4) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Exact matches (doc_id, phrase, start, size), proximity matches (doc_id, phrase) and windows.

    A proximity match has all the window's rarest terms, each at most ``2 * slop`` words from where
    the others put it.
    """
    folder = f"{shared_dir(docs.sparkSession)}/decontamination-{uuid.uuid4().hex}"
    windows = _stored(phrase_windows(benchmark, length), folder)
    wanted = anchor_terms(windows, docs, anchors, folder)
    index = build_index(docs, _small(_stored(wanted.groupBy("term").agg(F.bool_or(F.col("rank") == 0).alias("rarest")), folder)), length - 1, folder)
    start = F.col("pos") - F.col("offset")
    inside = F.slice("near", F.greatest(start - F.col("near_from"), F.lit(0)) + 1, F.col("size"))
    shifted = index.join(_small(wanted), "term").select(
        "doc_id", "phrase", "size", "full", start.alias("start"),
        F.expr("shiftleft(1, rank)").alias("bit"),
        ((F.col("rank") == 0) & (start >= 0) & (F.array_join(inside, " ") == F.col("phrase"))).alias("same"),
    )
    complete = F.bit_or("bit") == F.expr("shiftleft(1, max(full)) - 1")
    exact = (
        shifted.groupBy("doc_id", "phrase", "start", "size").agg(complete.alias("all"), F.bool_or("same").alias("same")).where("all and same")
    )
    grid = F.explode(F.array(F.struct(F.lit(0).alias("g"), F.floor(F.col("start") / (2 * slop)).alias("c")),
                             F.struct(F.lit(1).alias("g"), F.floor((F.col("start") + slop) / (2 * slop)).alias("c"))))
    near = (
        shifted.select("doc_id", "phrase", "bit", "full", grid.alias("cell"))
        .groupBy("doc_id", "phrase", "cell").agg(complete.alias("all")).where("all").select("doc_id", "phrase").distinct()
    )
    return _stored(exact.select("doc_id", "phrase", "start", "size"), folder), near, windows


def decontaminate(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """Report per document how much of it is benchmark text.

    Returns (doc_id, n_words, n_hit, n_items, items_sha256, contaminated, n_near_items): words
    inside any exact window match, items with such windows, and items with proximity matches.
    Null and empty texts have no words; rows that share an id are reported with the hits of all.
    """
    exact, near, windows = find_overlaps(docs, benchmark, length)
    of = _small(windows.select("phrase", "items"))
    hits = (
        exact.select("doc_id", F.explode(F.sequence("start", F.col("start") + F.col("size") - 1)).alias("at"))
        .distinct().groupBy("doc_id").agg(F.count("*").alias("n_hit"))
    )
    items = (
        exact.select("doc_id", "phrase").distinct().join(of, "phrase").select("doc_id", F.explode("items").alias("item"))
        .distinct().groupBy("doc_id").agg(F.sort_array(F.collect_list("item")).alias("items"))
    )
    close = (
        near.join(of, "phrase").select("doc_id", F.explode("items").alias("item")).distinct()
        .groupBy("doc_id").agg(F.count("*").alias("n_near_items"))
    )
    found = hits.withColumn("n_items", F.lit(None).cast("long")).withColumn("items", F.lit(None).cast("array<string>")).withColumn("n_near_items", F.lit(None).cast("long"))
    found = found.unionByName(items.withColumn("n_items", F.size("items").cast("long")), allowMissingColumns=True).unionByName(close, allowMissingColumns=True)
    found = found.groupBy(F.col("doc_id").alias("_id")).agg(
        F.max("n_hit").alias("n_hit"), F.max("n_items").alias("n_items"), F.max("items").alias("items"), F.max("n_near_items").alias("n_near_items")
    )
    sized = docs.select("doc_id", word_count(F.col("text")).cast("long").alias("n_words"))
    joined = sized.join(found, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    return joined.select(
        "doc_id", "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.sha2(F.array_join(F.coalesce("items", F.array().cast("array<string>")), ",").cast("binary"), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
        F.coalesce("n_near_items", F.lit(0)).alias("n_near_items"),
    )
