"""Near duplicates by circulant MinHash: signatures choose what meets, full sets decide.

Two permutations of the 32-bit integers make a whole signature. The first scatters a document's
word shingles; the second ranks them, and each coordinate is the least rank after turning the
scattered shingles one place further round the circle. Documents that agree in all rows of a band
meet. Groups that meet are compared on their full sets, in two steps that both split over tasks:
every document with the group's hub, the one that shares most bands, and then only the documents
that the hub did not link with everything in the group. A large group of near copies therefore
takes work in proportion to its size.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsprism.llm.components import connected_components
from newsprism.llm.text import in_slices, mixed, ngram_set, text_bytes
from newsprism.operators.prefilter import with_likely_keys
from newsprism.session import shared_dir

#: Two sets with a Jaccard similarity of 0.85 meet in a band but for one pair in a million.
BANDS, ROWS = 30, 6
#: Text that one task compares at once, unless a single text is longer.
CELL_BYTES = 1_000_000
#: Copies of one text are spread over this many tasks when they learn their group.
SPREAD = 16


def _scattered(x: np.ndarray) -> np.ndarray:
    """A permutation of the 32-bit integers, in place."""
    for shift, factor in ((16, 0x7FEB352D), (15, 0x846CA68B)):
        x ^= x >> np.uint32(shift)
        x *= np.uint32(factor)
    x ^= x >> np.uint32(16)
    return x


def signatures(sets: list[np.ndarray], coordinates: int = BANDS * ROWS) -> np.ndarray:
    """Circulant MinHash of non-empty shingle sets, a row each."""
    out = np.empty((coordinates, len(sets)), np.uint32)
    sizes = np.array([len(s) for s in sets])
    for part in in_slices(sizes, 50_000):
        start = np.append(0, np.cumsum(sizes[part])[:-1])
        circle = _scattered((np.concatenate(sets[part]) >> np.uint64(32)).astype(np.uint32))
        for turn in range(coordinates):
            out[turn, part] = np.minimum.reduceat(_scattered(circle + np.uint32(turn + 1)), start)
    return out.T


def band_keys(found: np.ndarray) -> np.ndarray:
    """A 64-bit key of each band of each signature; equal keys mean equal rows of the same band."""
    rows = found.reshape(len(found), -1, ROWS).astype(np.uint64)
    keys = np.arange(rows.shape[1], dtype=np.uint64)[None].repeat(len(found), 0)
    for i in range(ROWS):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, i] + np.uint64(1))
    return keys.view(np.int64)


def linked_pairs(sets: list[np.ndarray], queries: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Pairs (query, other) whose Jaccard similarity is at least ``percent`` hundredths.

    Only pairs that join two groups are given, so that many near copies give as many pairs as there
    are copies. A query that an earlier one already grouped with all other sets is skipped.
    """
    sizes, group = np.array([len(s) for s in sets]), np.arange(len(sets))
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    shingles, holder = shingles[order], np.repeat(np.arange(len(sets)), sizes)[order]
    for query in queries.tolist():
        if (group == group[query]).all():
            continue
        first, last = (np.searchsorted(shingles, sets[query], side) for side in ("left", "right"))
        place = np.arange((last - first).sum()) + np.repeat(first - np.append(0, np.cumsum(last - first)[:-1]), last - first)
        shared = np.bincount(holder[place], minlength=len(sets))
        near = np.flatnonzero(100 * shared >= percent * (sizes[query] + sizes - shared))
        joined, one = np.unique(group[near], return_index=True)
        yield from ((query, int(other)) for other in near[one[joined != group[query]]])
        group[np.isin(group, joined)] = group[query]


def band_links(meetings: DataFrame) -> DataFrame:
    """Links (a, b) that connect the same documents as ``meetings`` (first, head), with few for each document.

    Near copies share most bands, each with a first document of its own. A document is linked only
    to the least of its first ones, and so are the others of them, which many documents share.
    """
    firsts = meetings.groupBy("head").agg(F.collect_set("first").alias("firsts"))
    return firsts.select(F.explode(F.array_append("firsts", F.col("head"))).alias("a"), F.array_min("firsts").alias("b")).where("a <> b").distinct()


def _part(node: Column, parts: Column) -> Column:
    return F.pmod(F.xxhash64(node), parts).cast("int")


def group_near_copies(docs: DataFrame, words: int = 5, percent: int = 85, cell_bytes: int = CELL_BYTES) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` hundredths.

    Returns (doc_id, n_shingles, component_id, kept): the size of the document's set of word
    shingles, the smallest id it reaches over links, and whether that is its own. Null and empty
    texts have no shingles and link with nothing, nor do rows without an id, which are all kept;
    repeated rows are one document. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = f"{shared_dir(spark)}/minhash-{uuid.uuid4().hex}"

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, ids = batch["text"], batch["doc_id"].astype("Int64")
            sizes = texts.str.len().fillna(0).to_numpy(np.int64)
            for part in in_slices(sizes, 1_000_000):
                sets = [ngram_set(t, words) for t in texts.iloc[part]]
                filled = [i for i, s in enumerate(sets) if len(s)]
                keys, bands = [None] * len(sets), [None] * len(sets)
                for i, found in zip(filled, band_keys(signatures([sets[i] for i in filled]))):
                    keys[i], bands[i] = hashlib.blake2b(sets[i].tobytes(), digest_size=16).digest(), found
                yield pd.DataFrame(
                    {"doc_id": ids.iloc[part].array, "n": [len(s) for s in sets], "bytes": [len(text_bytes(t)) for t in texts.iloc[part]], "key": keys, "bands": bands}
                )

    schema = "doc_id long, n long, bytes long, key binary, bands array<long>"
    docs.select("doc_id", "text").mapInPandas(describe, schema).write.parquet(f"{folder}/sets")
    sets = spark.read.schema(schema).parquet(f"{folder}/sets")

    # One document stands for all with its set: the least id, found before copies are shuffled.
    least = F.min(F.struct("doc_id", "bytes", "bands")).alias("least")
    heads = sets.where("doc_id is not null and key is not null").groupBy("key").agg(least, F.count("*").alias("copies"))
    heads.select("key", "copies", F.col("least.doc_id").alias("head"), "least.bytes", "least.bands").write.parquet(f"{folder}/classes")
    classes = spark.read.schema("key binary, copies long, head long, bytes long, bands array<long>").parquet(f"{folder}/classes")

    # Those in a common band form a group. One shuffle serves the count and the join.
    banded = classes.select("head", F.explode("bands").alias("band")).repartition("band")
    crowded = banded.groupBy("band").agg(F.min("head").alias("first"), F.count("*").alias("holders")).where("holders > 1")
    banded.join(crowded, "band").select("first", "head", "holders").write.parquet(f"{folder}/meetings")
    meetings = spark.read.schema("first long, head long, holders long").parquet(f"{folder}/meetings")
    groups = connected_components(band_links(meetings))

    sized = classes.groupBy("head").agg(F.max("bytes").alias("bytes"))
    met = meetings.groupBy("head").agg(F.sum("holders").alias("met"))
    groups.join(sized, F.col("node") == F.col("head")).drop("head").join(met, F.col("node") == F.col("head")).select(
        "component", "node", "bytes", "met"
    ).write.parquet(f"{folder}/members")
    members = spark.read.schema("component long, node long, bytes long, met long").parquet(f"{folder}/members")
    texts = docs.select("doc_id", "text").where("doc_id is not null")

    def compare(cells: DataFrame) -> DataFrame:
        """Links (a, b) between the queries and all documents of each cell (component, i, j)."""

        def join(cell: pd.DataFrame) -> pd.DataFrame:
            cell = cell.sort_values(["asks", "node"], ascending=[False, True]).drop_duplicates(["node", "text"])
            found = linked_pairs([ngram_set(t, words) for t in cell["text"]], np.arange(int(cell["asks"].sum())), percent)
            ids = cell["node"].to_numpy()
            return pd.DataFrame([(ids[a], ids[b]) for a, b in found], columns=["a", "b"])

        placed = with_likely_keys(texts, "doc_id", members.select("node")).join(cells, F.col("doc_id") == F.col("node")).select("component", "i", "j", "node", "asks", "text")
        return placed.groupBy("component", "i", "j").applyInPandas(join, "a long, b long")

    def every(parts: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(parts) - 1))

    pieces = F.ceil(F.sum("bytes") / cell_bytes).cast("int")
    hubs = members.groupBy("component").agg(F.max_by("node", F.struct("met", "node")).alias("hub"), F.greatest(pieces, F.lit(1)).alias("parts"), F.count("*").alias("size"))
    split = members.join(hubs, "component")
    rest = split.where("node <> hub").select("component", F.lit(0).alias("i"), _part(F.col("node"), F.col("parts")).alias("j"), "node", F.lit(False).alias("asks"))
    hub = hubs.select("component", F.lit(0).alias("i"), every("parts").alias("j"), F.col("hub").alias("node"), F.lit(True).alias("asks"))
    compare(rest.unionAll(hub)).write.parquet(f"{folder}/hub-links")
    hub_links = spark.read.schema("a long, b long").parquet(f"{folder}/hub-links")

    # What the hub did not link asks the whole group, unless the hub was all there is to ask.
    asking = split.where("node <> hub and size > 2").join(hub_links.select(F.col("b").alias("node")), "node", "left_anti")
    askers = asking.groupBy("component").agg(F.greatest(pieces, F.lit(1)).alias("blocks"))
    asked = split.join(askers, "component")
    ask = asking.join(askers, "component").select("component", _part(F.col("node"), F.col("blocks")).alias("i"), every("parts").alias("j"), "node", F.lit(True).alias("asks"))
    others = asked.select("component", every("blocks").alias("i"), _part(F.col("node"), F.col("parts")).alias("j"), "node", F.lit(False).alias("asks"))
    links = hub_links.unionAll(compare(ask.unionAll(others)))

    linked = classes.select("key", "copies", "head").join(connected_components(links), F.col("head") == F.col("node"), "left")
    shared = linked.where("copies > 1 or component is not null").select(
        F.col("key").alias("_key"), F.coalesce("component", "head").alias("component_id"), F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("_salt")
    )
    salt = _part(F.coalesce("doc_id", F.lit(0)), F.lit(SPREAD))
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (
        sets.select("doc_id", F.col("n").alias("n_shingles"), "key", salt.alias("salt"))
        .join(shared, (F.col("key") == F.col("_key")) & (F.col("salt") == F.col("_salt")), "left")
        .select("doc_id", "n_shingles", own.alias("component_id"), F.coalesce(F.col("doc_id") == own, F.lit(True)).alias("kept"))
    )
