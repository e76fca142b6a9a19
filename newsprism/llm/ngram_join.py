"""Near duplicates by an exact Jaccard join of word n-gram sets, joined in prefix trees.

N-grams are ordered by how many documents hold them, rarest first. Two linked sets share one of
their first n-grams in this order, so a document whose n-grams are mostly its own meets nobody, and
a passage that many documents quote brings none of them together. Documents that share such an
n-gram, at sizes that can link, form blocks, and each block is joined in a prefix tree: its sets
are stored as paths of n-grams, most frequent first, so near copies share most of their path. A set
walks the tree once, shares the overlap counted on common paths, and leaves a subtree when the
n-grams left on either side cannot reach the threshold, or when it holds no candidate of another
group.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsprism.llm.components import connected_components
from newsprism.llm.packing import joined_arrays, packed, split_by_part, unpacked
from newsprism.llm.text import byte_texts, in_slices, mixed, ngram_set
from newsprism.session import shared_dir

#: N-grams of a block that one task joins; larger blocks are joined part by part.
BLOCK_NGRAMS = 2_000_000
#: Text whose n-grams a task holds at once while it deals them out.
SLICE_CHARACTERS = 2_000_000
#: Parts that a task of a shuffle works through one after another; a worker holds one at a time.
PARTS = 2


def least_overlap(size, percent: int):
    """N-grams that a set of ``size`` must share with another one to be linked with it."""
    return -(-percent * size // 100)


def tree_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Group number of each set: sets are grouped when linked, directly or through others."""
    if len(sets) < 2:
        return np.zeros(len(sets), int)
    _, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    paths = [np.sort(x) for x in np.split(rank[inverse], np.cumsum([len(s) for s in sets])[:-1])]
    order = sorted(range(len(sets)), key=lambda i: paths[i].astype(">i4").tobytes())
    paths = [paths[i] for i in order]
    sizes = np.array([len(p) for p in paths])

    def node(lo: int, hi: int, depth: int) -> tuple:
        a, b = paths[lo], paths[hi - 1]
        n = min(len(a), len(b))
        split = np.flatnonzero(a[depth:n] != b[depth:n])
        end = depth + int(split[0]) if len(split) else n
        return lo, hi, a[depth:end], end, int(sizes[lo:hi].min()), int(sizes[lo:hi].max()), []

    root = node(0, len(paths), 0)
    todo = [root]
    while todo:
        lo, hi, _, end, _, _, children = todo.pop()
        while lo < hi and len(paths[lo]) == end:
            lo += 1
        while lo < hi:
            stop = lo + 1
            while stop < hi and paths[stop][end] == paths[lo][end]:
                stop += 1
            children.append(node(lo, stop, end))
            lo = stop
        todo += children

    # Linked paths share one of their rarest n-grams, which stand at the end.
    tails = [p[least_overlap(len(p), percent) - 1 :] for p in paths]
    holder = np.repeat(np.arange(len(paths)), [len(t) for t in tails])
    tail = np.concatenate(tails)
    by_ngram = np.argsort(tail, kind="stable")
    holder, first = holder[by_ngram], np.searchsorted(tail[by_ngram], np.arange(len(counts) + 1))

    starts: dict[int, np.ndarray] = {}
    group, held = np.arange(len(paths)), np.zeros(len(counts), bool)
    for at, query in enumerate(paths):
        shared = tails[at][first[tails[at] + 1] - first[tails[at]] > 1]
        if not len(shared):
            continue
        meets = np.zeros(len(paths), bool)
        for ngram in shared.tolist():
            meets[holder[first[ngram] : first[ngram + 1]]] = True
        near = at + 1 + np.flatnonzero(meets[at + 1 :] & (group[at + 1 :] != group[at]))
        if not len(near):
            continue
        held[query] = True
        todo = [(root, 0)]
        while todo:
            (lo, hi, segment, end, least, most, children), common = todo.pop()
            inside = near[np.searchsorted(near, lo) : np.searchsorted(near, hi)]
            inside = inside[group[inside] != group[at]]
            if not len(inside):
                continue
            left = len(query)
            if len(segment):
                common += int(held[segment].sum())
                left -= int(np.searchsorted(query, segment[-1], "right"))
            best = common + min(left if len(segment) or end else len(query), most - end)
            if best * (100 + percent) < percent * (len(query) + least):
                continue
            while lo < hi and sizes[lo] == end:
                if group[lo] != group[at] and 100 * common >= percent * (len(query) + end - common):
                    group[group == group[lo]] = group[at]
                lo += 1
            if children:
                lows = [child[0] for child in children] if len(children) < 9 else starts.setdefault(id(children), np.array([c[0] for c in children]))
                inside = inside[inside >= lo]
                todo += [(children[i], common) for i in np.unique(np.searchsorted(lows, inside, "right") - 1).tolist()]
        held[query] = False
    found = np.empty(len(paths), int)
    found[order] = group
    return found


def home_part(ids: np.ndarray, parts: int) -> np.ndarray:
    """The part that gathers what is known about a document."""
    return (mixed(ids.astype(np.int64).view(np.uint64)) % np.uint64(parts)).astype(np.int64)


def shared_rare_ngrams(docs: DataFrame, sets: DataFrame, words: int, percent: int, parts: int) -> DataFrame:
    """Pairs (a, b) of ids over which any two linked documents are connected.

    N-grams travel as 32-bit codes inside a part chosen by their hash; codes that are equal by
    chance only add candidates. ``sets`` gives each document's size ``n`` and ``home`` part.
    """

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.sort_values("doc_id").drop_duplicates("text")
            for some in in_slices(batch["text"].str.len().fillna(0).to_numpy(np.int64), SLICE_CHARACTERS):
                found = [ngram_set(text, words) for text in batch["text"].iloc[some]]
                ngrams = np.concatenate([np.empty(0, np.uint64), *found])
                ids, number, out = batch["doc_id"].iloc[some].to_numpy(np.int64), np.repeat(np.arange(len(found)), [len(f) for f in found]), []
                for part, held, at in split_by_part((ngrams % np.uint64(parts)).astype(np.int64), (ngrams >> np.uint64(32)).astype(np.uint32), number):
                    used, place = np.unique(np.frombuffer(at, np.int64), return_inverse=True)
                    out.append((part, held, packed(place), packed(ids[used], np.int64)))
                yield pd.DataFrame(out, columns=["part", "codes", "number", "ids"])

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        codes = joined_arrays(rows["codes"], np.uint32)
        ids = np.concatenate([unpacked(i, np.int64)[unpacked(n)] for i, n in zip(rows["ids"], rows["number"])])
        _, inverse, counts = np.unique(codes, return_inverse=True, return_counts=True)
        holders = counts[inverse]
        kept = np.flatnonzero(holders > 1)
        kept = kept[np.argsort(ids[kept], kind="stable")]
        dealt = split_by_part(home_part(ids[kept], parts), codes[kept], holders[kept], ids[kept])
        out = [(home, rows["part"].iloc[0], c, packed(np.frombuffer(h, np.int64)), packed(np.frombuffer(i, np.int64), np.int64)) for home, c, h, i in dealt]
        return pd.DataFrame(out, columns=["home", "part", "codes", "holders", "ids"])

    def choose(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        columns = ["part", "codes", "ids", "sizes"]
        if not len(rows):
            return pd.DataFrame([], columns=columns)
        codes = joined_arrays(rows["codes"], np.uint32)
        part = np.repeat(rows["part"].to_numpy(), [len(c) // 4 for c in rows["codes"]])
        holders = np.concatenate([unpacked(h) for h in rows["holders"]])
        ids = np.concatenate([unpacked(i, np.int64) for i in rows["ids"]])
        order = np.lexsort((codes, part, holders, ids))
        codes, part, ids = codes[order], part[order], ids[order]
        start = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
        shared = np.diff(np.append(start, len(ids)))
        size = known.groupby("doc_id")["n"].min().loc[ids[start]].to_numpy(np.int64)
        first = shared - least_overlap(size, percent) + 1
        chosen = np.arange(len(ids)) - np.repeat(start, shared) < np.repeat(first, shared)
        return pd.DataFrame(split_by_part(part[chosen], codes[chosen], ids[chosen], np.repeat(size, shared)[chosen]), columns=columns)

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        codes, ids, sizes = (joined_arrays(rows[c], kind) for c, kind in (("codes", np.uint32), ("ids", np.int64), ("sizes", np.int64)))
        order = np.lexsort((sizes, codes))
        codes, ids, sizes = codes[order], ids[order], sizes[order]
        # Between the sizes of two linked sets no step is too wide for a link.
        apart = (codes[1:] != codes[:-1]) | (100 * sizes[:-1] < percent * sizes[1:])
        start = np.flatnonzero(np.append(True, apart))
        least = np.repeat(np.minimum.reduceat(ids, start), np.diff(np.append(start, len(ids))))
        return pd.DataFrame({"a": least, "b": ids})[least != ids].drop_duplicates()

    dealt = docs.where("doc_id is not null").select("doc_id", "text").mapInPandas(deal, "part long, codes binary, number binary, ids binary")
    shared = dealt.groupBy("part").applyInPandas(count, "home long, part long, codes binary, holders binary, ids binary")
    known = sets.where("doc_id is not null and n > 0").select("home", "doc_id", "n")
    rare = shared.groupBy("home").cogroup(known.groupBy("home")).applyInPandas(choose, "part long, codes binary, ids binary, sizes binary")
    return rare.groupBy("part").applyInPandas(meet, "a long, b long").distinct()


def link_documents(docs: DataFrame, words: int = 3, percent: int = 90) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` hundredths.

    Returns (doc_id, n_shingles, component_id): the size of the document's n-gram set and the
    smallest id it reaches over links. Null and empty texts have no n-grams and link with nothing,
    nor do rows without an id; repeated rows are equal documents.
    """
    spark = docs.sparkSession
    folder = f"{shared_dir(spark)}/ngram-join-{uuid.uuid4().hex}"

    parts = PARTS * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys = [], []
            for text in byte_texts(batch):
                found = ngram_set(text, words)
                sizes.append(len(found))
                keys.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
            ids = batch["doc_id"]
            home = home_part(ids.fill_null(0).to_numpy(), parts)
            yield pa.record_batch([ids, pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), home], names=["doc_id", "n", "key", "home"])

    schema = "doc_id long, n long, key binary, home long"
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, schema).write.parquet(f"{folder}/sets")
    sets = spark.read.schema(schema).parquet(f"{folder}/sets")
    classes = sets.where("key is not null and doc_id is not null").groupBy("key").agg(F.min("doc_id").alias("head"), F.min("n").alias("n"))
    near = connected_components(shared_rare_ngrams(docs, sets, words, percent, parts))

    sized = near.join(classes.select("head", "n").dropDuplicates(["head"]), F.col("node") == F.col("head"))
    blocks = sized.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_NGRAMS).cast("int").alias("parts"), F.count("*").alias("sets")).where("sets > 1")
    members = sized.join(blocks, "component").select("node", "component", "parts", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int").alias("part"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    placed = docs.select("doc_id", "text").join(members, F.col("doc_id") == F.col("node")).select("doc_id", "text", "component", "part", other.alias("other"))
    cells = placed.select("doc_id", "text", "component", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))

    def join(cell: pd.DataFrame) -> pd.DataFrame:
        group = tree_groups([ngram_set(t, words) for t in cell["text"]], percent)
        return pd.DataFrame({"a": cell["doc_id"].groupby(group).transform("min"), "b": cell["doc_id"]})

    links = cells.groupBy("component", "i", "j").applyInPandas(join, "a long, b long")
    groups = connected_components(links.where("a <> b"))
    final = classes.join(groups, F.col("head") == F.col("node"), "left").select("key", F.coalesce("component", "head").alias("component_id"))
    return sets.select("doc_id", F.col("n").alias("n_shingles"), "key").join(final, "key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )
