"""A random forest for rows with few non-zero values among many features.

``RandomForestClassifier`` expands each row to all its features before it grows trees, 40 kB a row at
10,000 hash buckets. ``SparseForestClassifier`` leaves small inputs to it. For larger ones it takes the
same parameters and gives the same kind of model, but keeps only non-zero values. A level of all trees is grown in one pass: tasks count classes by
node, feature and bin, and the counts of a group of nodes meet to choose their splits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsprism import runs

#: Inputs that expand to no more than this are fitted by ``RandomForestClassifier``, which starts faster.
EXPANDED_BYTES = 1 << 30
CHUNK_ROWS = 1_000
#: Nodes of one tree whose splits are chosen together.
GROUP_NODES = 128
#: Counts that a task holds before it adds up those of equal keys.
HELD_COUNTS = 4_000_000
CHUNK_SCHEMA = "chunk long, labels binary, rows binary, features binary, bins binary"
COUNT_SCHEMA = "tree int, part int, keys binary, counts binary, totals binary"
SPLIT_SCHEMA = "tree int, node int, feature int, bin int, gain double, total array<double>, left array<double>"


class SparseForestClassifier(RandomForestClassifier):
    """``RandomForestClassifier`` for sparse vectors without negative values; gini and bootstrap samples.

    Each node looks at the square root of the number of features. Bins are chosen from all rows.
    """

    def _fit(self, dataset: DataFrame) -> RandomForestClassificationModel:
        vector = F.unwrap_udt(F.col(self.getFeaturesCol()))
        first = dataset.select(F.coalesce(vector["size"], F.size(vector["values"]))).first()
        width = first[0] if first else 0
        # Only labels are read here, so that features are not computed for it.
        size, classes = dataset.select(F.count("*"), F.max(F.col(self.getLabelCol())).cast("int") + 1).first()
        if size * width * 4 <= EXPANDED_BYTES:
            return super()._fit(dataset)
        rows = dataset.select(
            F.col(self.getLabelCol()).cast("int").alias("label"),
            _entries(vector, "indices").alias("features"),
            vector["values"].alias("values"),
        ).persist()
        chunks = None
        try:
            edges = bin_edges(rows, width, self.getMaxBins())
            chunks = rows.mapInArrow(_packer(edges), CHUNK_SCHEMA).persist()
            trees = _Trees(self.getNumTrees(), self.getMaxDepth(), classes)
            for depth in range(self.getMaxDepth()):
                if not trees.open[:, _level(depth)].any():
                    break
                counts = chunks.mapInPandas(_counter(trees, depth, width, self.getMaxBins(), self.getSeed()), COUNT_SCHEMA)
                chooser = _chooser(classes, width, self.getMaxBins())
                # A fixed number of partitions, because groups are small in bytes but not in work.
                dealt = counts.repartition(self.getNumTrees() // 2 + 1, "tree", "part")
                trees.split(depth, dealt.groupBy("tree", "part").applyInPandas(chooser, SPLIT_SCHEMA).toPandas())
                rows.unpersist()
        finally:
            rows.unpersist()
            if chunks is not None:
                chunks.unpersist()
        # An ordinary forest over one row a class carries the parameters; its trees are then replaced.
        spark = dataset.sparkSession
        sample = [(float(c), Vectors.sparse(width, [], [])) for c in range(classes)]
        shell = super()._fit(spark.createDataFrame(sample, [self.getLabelCol(), self.getFeaturesCol()]))
        return _with_trees(spark, shell, trees.table(edges))


def _entries(vector: Column, field: str) -> Column:
    """A vector's indices; a dense one has all."""
    every = F.sequence(F.lit(0), F.size(vector["values"]) - 1)
    return F.coalesce(vector[field], F.when(F.size(vector["values"]) > 0, every).otherwise(F.array().cast("array<int>")))


def bin_edges(rows: DataFrame, width: int, bins: int) -> np.ndarray:
    """Up to ``bins - 1`` thresholds of each feature, rising, padded with infinity.

    They lie halfway between neighbouring values, 0 included: between all if they are few, else
    between groups of about equally many rows.
    """
    counted = rows.select("features", "values").mapInArrow(_value_counts, "features int, values double, count long")
    found = counted.groupBy("features", "values").agg(F.sum("count").alias("count"))
    ranked, whole = Window.partitionBy("features").orderBy("values"), Window.partitionBy("features")
    before = F.sum("count").over(ranked) - F.col("count")
    share = F.floor(before * (bins - 1) / F.sum("count").over(whole))
    group = F.when(F.count("*").over(whole) < bins, F.row_number().over(ranked)).otherwise(share)
    edges = found.select("features", "values", group.alias("group"), F.lag("values", 1, 0.0).over(ranked).alias("last"))
    first = edges.groupBy("features", "group").agg(F.min(F.struct("values", "last")).alias("v"))
    table = first.select("features", ((F.col("v.values") + F.col("v.last")) / 2).alias("edge")).toPandas()
    table = table.sort_values(["features", "edge"])
    place = table.groupby("features").cumcount().to_numpy()
    out = np.full((width, int(place.max()) + 1 if len(place) else 1), np.inf)
    out[table["features"].to_numpy(int), place] = table["edge"]
    return out


def _value_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each feature has each value above 0, batch by batch."""
    for batch in batches:
        entries = pa.table([column.flatten() for column in batch.columns], ["features", "values"])
        found = entries.filter(pc.greater(entries["values"], 0)).group_by(["features", "values"]).aggregate([([], "count_all")])
        yield from found.rename_columns(["features", "values", "count"]).to_batches()


def _packer(edges: np.ndarray):
    """Chunks of rows as arrays, with their entries in the order of features."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK_ROWS):
                label, features, values = batch.slice(start, CHUNK_ROWS).columns
                row = np.repeat(np.arange(len(label), dtype=np.int32), features.value_lengths().to_numpy(zero_copy_only=False))
                feature = features.flatten().to_numpy(zero_copy_only=False).astype(np.int32)
                value = values.flatten().to_numpy(zero_copy_only=False)
                bins = np.zeros(len(value), np.uint8)
                for k in range(edges.shape[1]):
                    bins += value > edges[feature, k]
                order = np.argsort(feature, kind="stable")
                columns = [label.to_numpy(zero_copy_only=False).astype(np.int32), row[order], feature[order], bins[order]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number], pa.int64()), *[pa.array([c.tobytes()], pa.binary()) for c in columns]],
                    ["chunk", "labels", "rows", "features", "bins"],
                )
                number += 1

    return pack


def _level(depth: int) -> slice:
    """Where the nodes of a level stand: node ``i`` has the children ``2 * i + 1`` and ``2 * i + 2``."""
    return slice(2**depth - 1, 2 ** (depth + 1) - 1)


class _Trees:
    """All trees as arrays by tree and node. A node without a split sends its rows left, to no open node."""

    def __init__(self, trees: int, depth: int, classes: int):
        shape = (trees, 2 ** (depth + 1) - 1)
        self.feature, self.bin = np.full(shape, -1, np.int32), np.full(shape, 255, np.uint8)
        self.gain, self.stats, self.open = np.full(shape, -1.0), np.zeros((*shape, classes)), np.zeros(shape, bool)
        self.open[:, 0] = True

    def split(self, depth: int, found: pd.DataFrame) -> None:
        tree, node = found["tree"].to_numpy(int), found["node"].to_numpy(int) + 2**depth - 1
        if depth == 0 and len(found):
            self.stats[tree, node] = np.stack(found["total"])
        found = found[found["feature"] >= 0]
        if found.empty:
            return
        tree, node = found["tree"].to_numpy(int), found["node"].to_numpy(int) + 2**depth - 1
        self.feature[tree, node], self.bin[tree, node], self.gain[tree, node] = found["feature"], found["bin"], found["gain"]
        left = np.stack(found["left"])
        for child, stats in ((2 * node + 1, left), (2 * node + 2, np.stack(found["total"]) - left)):
            self.stats[tree, child] = stats
            self.open[tree, child] = (stats > 0).sum(axis=1) > 1

    def table(self, edges: np.ndarray) -> pd.DataFrame:
        """One row per node, numbered within its tree so that children follow their parent."""
        inner = self.feature >= 0
        there = np.zeros_like(inner)
        there[:, 0] = True
        there[:, 1::2], there[:, 2::2] = inner[:, : inner.shape[1] // 2], inner[:, : inner.shape[1] // 2]
        number = np.cumsum(there, axis=1) - 1
        tree, node = np.nonzero(there)
        split, stats = inner[tree, node], self.stats[tree, node]
        size = np.maximum(stats.sum(axis=1), 1)
        left = np.where(split, 2 * node + 1, 0)
        return pd.DataFrame({
            "tree": tree, "id": number[tree, node], "prediction": stats.argmax(axis=1).astype(float),
            "impurity": 1 - ((stats / size[:, None]) ** 2).sum(axis=1), "stats": list(stats), "size": size.astype(int),
            "gain": self.gain[tree, node], "left": np.where(split, number[tree, left], -1),
            "right": np.where(split, number[tree, left] + 1, -1), "feature": self.feature[tree, node],
            "threshold": np.where(split, edges[self.feature[tree, node], np.where(split, self.bin[tree, node], 0)], 0.0),
        })


def _counter(trees: _Trees, depth: int, width: int, bins: int, seed: int):
    """Counts the classes of each open node by the bins of the features that the node looks at."""
    n_trees, nodes, classes = len(trees.feature), 2**depth, trees.stats.shape[2]
    feature, cut = np.maximum(trees.feature[:, : nodes - 1], 0), trees.bin[:, : nodes - 1]
    is_open = trees.open[:, _level(depth)]
    looked_at = math.ceil(math.sqrt(width))
    # A shuffled list of all features serves this many nodes, each with its own stretch.
    sharing = width // looked_at
    kind = np.int16 if nodes + sharing < 2**15 else np.int32

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rng = np.random.default_rng([seed % 2**32, depth])
        lists = -(-nodes // sharing)
        owner = np.full((n_trees, lists, width), -1, kind)
        for tree in range(n_trees):
            for i in range(lists):
                stretch = np.arange(width) // looked_at
                owner[tree, i, rng.permutation(width)] = np.where(stretch < sharing, i * sharing + stretch, -1)
        # The features that a tree's open nodes look at: few where most rows have reached a leaf.
        watched = [np.flatnonzero(np.append(is_open[t], np.zeros(lists * sharing - nodes + 1, bool))[owner[t]].any(axis=0)) for t in range(n_trees)]
        owner = owner.reshape(n_trees, -1)
        totals = np.zeros(n_trees * nodes * classes, np.int64)
        held, n_held = [], 0
        for batch in batches:
            for chunk in batch.itertuples(index=False):
                label, row = np.frombuffer(chunk.labels, np.int32), np.frombuffer(chunk.rows, np.int32).astype(np.intp)
                column, value = np.frombuffer(chunk.features, np.int32).astype(np.intp), np.frombuffer(chunk.bins, np.uint8)
                starts = np.searchsorted(column, np.arange(width + 1))
                weight = np.random.default_rng([seed % 2**32, chunk.chunk]).poisson(1, (n_trees, len(label)))
                node = _route(feature, cut, depth, len(label), width, row, column, value)
                code = (column * bins + value) * classes + label[row]
                live = (weight > 0) & np.take_along_axis(is_open, node.clip(0), axis=1)
                node = np.where(live, node, -2).astype(kind)
                place = (np.arange(n_trees)[:, None] * nodes + node) * classes + label
                totals += np.bincount(place[live], weight[live], len(totals)).astype(np.int64)
                for tree in range(n_trees):
                    entry = _stretches(starts[watched[tree]], starts[watched[tree] + 1])
                    of_row, feature_of = row[entry], column[entry]
                    of_entry = node[tree].take(of_row)
                    if lists > 1:
                        feature_of = (node[tree].clip(0) // sharing * np.intp(width)).take(of_row) + feature_of
                    hit = np.flatnonzero(owner[tree].take(feature_of) == of_entry)
                    keys = (tree * nodes + of_entry[hit].astype(np.int64)) * (width * bins * classes) + code[entry[hit]]
                    held.append((keys, weight[tree][of_row[hit]]))
                    n_held += len(hit)
                if n_held > HELD_COUNTS:
                    held = [_added_up(held)]
                    n_held = len(held[0][0]) // 2
        if held:
            yield from _grouped(*_added_up(held), totals.reshape(n_trees, nodes, classes), width * bins * classes)

    return count


def _stretches(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All places from each start up to its end."""
    lengths = ends - starts
    last = np.cumsum(lengths)
    return np.arange(last[-1] if len(last) else 0) + np.repeat(starts - last + lengths, lengths)


def _route(feature, cut, depth, n_rows, width, row, column, value) -> np.ndarray:
    """The node of the level ``depth`` that each row reaches, by tree."""
    node = np.zeros((len(feature), n_rows), np.intp)
    if depth:
        # Feature by feature, because most rows are at the same few nodes.
        dense, each = np.zeros(width * n_rows, np.uint8), np.arange(n_rows)
        dense[column * n_rows + row] = value
        first = (np.arange(len(feature)) * feature.shape[1])[:, None]
        feature, cut = feature.ravel() * np.intp(n_rows), cut.ravel()
        for _ in range(depth):
            here = first + node
            node = 2 * node + 1 + (dense.take(feature.take(here) + each) > cut.take(here))
    return node - (2**depth - 1)


def _added_up(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (np.concatenate(c) for c in zip(*held))
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
    return keys[starts], np.add.reduceat(counts, starts) if len(keys) else counts


def _grouped(keys: np.ndarray, counts: np.ndarray, totals: np.ndarray, node_keys: int) -> Iterator[pd.DataFrame]:
    """The counts of each group of nodes; keys start at the group's first node."""
    n_trees, nodes, _ = totals.shape
    rows = []
    for tree in range(n_trees):
        for part, start in enumerate(range(0, nodes, GROUP_NODES)):
            total = totals[tree, start : start + GROUP_NODES]
            if total.any():
                base = (tree * nodes + start) * node_keys
                lo, hi = np.searchsorted(keys, [base, base + len(total) * node_keys])
                rows.append((tree, part, (keys[lo:hi] - base).tobytes(), counts[lo:hi].astype(np.int32).tobytes(), total.tobytes()))
    yield pd.DataFrame(rows, columns=["tree", "part", "keys", "counts", "totals"])


def _chooser(classes: int, width: int, bins: int):
    """The split of each node that lowers gini impurity most, or feature -1 if none does."""

    def choose(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        totals = sum(np.frombuffer(t, np.int64).reshape(-1, classes) for t in parts["totals"]).astype(float)
        keys, counts = np.frombuffer(b"".join(parts["keys"]), np.int64), np.frombuffer(b"".join(parts["counts"]), np.int32)
        cells, cell = np.unique(keys // classes, return_inverse=True)
        table = np.bincount(cell * classes + keys % classes, counts, len(cells) * classes).reshape(-1, classes)
        # Zeros are what a node's other cells leave, so each cut is seen from the side of larger values.
        table, cells = table[cells % bins > 0], cells[cells % bins > 0]
        pair = cells // bins
        node = pair // width
        total = totals[node]
        below = np.vstack([np.zeros((1, classes)), table.cumsum(axis=0)])
        right = below[np.searchsorted(pair, pair, side="right")] - below[:-1]
        left = total - right
        n_left, n_right, n = left.sum(axis=1), right.sum(axis=1), total.sum(axis=1)
        purity = (left**2).sum(axis=1) / np.maximum(n_left, 1) + (right**2).sum(axis=1) / n_right
        gain = np.where(n_left > 0, purity / n - ((total / n[:, None]) ** 2).sum(axis=1), -1.0)
        order = np.lexsort((cells, -gain, node))
        best = order[np.unique(node[order], return_index=True)[1]]
        best = best[gain[best] > 1e-12]
        there = np.flatnonzero(totals.any(axis=1))
        feature, cut, gained, lefts = np.full(len(totals), -1), np.zeros(len(totals), int), np.full(len(totals), -1.0), totals.copy()
        at = node[best]
        feature[at], cut[at], gained[at], lefts[at] = pair[best] % width, cells[best] % bins - 1, gain[best], left[best]
        return pd.DataFrame({
            "tree": key[0], "node": key[1] * GROUP_NODES + there, "feature": feature[there], "bin": cut[there],
            "gain": gained[there], "total": list(totals[there]), "left": list(lefts[there]),
        })

    return choose


def _with_trees(spark: SparkSession, shell: RandomForestClassificationModel, nodes: pd.DataFrame) -> RandomForestClassificationModel:
    """The model with other trees, by way of a saved model, whose nodes are a Parquet table."""
    run = runs.new_run(spark, "forests", "trees")
    shell.save(f"{run}/shell")
    split = F.struct(
        F.col("feature").alias("featureIndex"),
        F.when(F.col("left") >= 0, F.array("threshold")).otherwise(F.array().cast("array<double>")).alias("leftCategoriesOrThreshold"),
        F.lit(-1).alias("numCategories"),
    )
    data = F.struct(
        "id", "prediction", "impurity", F.col("stats").alias("impurityStats"), F.col("size").alias("rawCount"), "gain",
        F.col("left").alias("leftChild"), F.col("right").alias("rightChild"), split.alias("split"),
    )
    schema = (
        "tree int, id int, prediction double, impurity double, stats array<double>, size long, gain double, "
        "left int, right int, feature int, threshold double"
    )
    rows = spark.createDataFrame(pa.Table.from_pandas(nodes, preserve_index=False), schema)
    spark.read.text(f"{run}/shell/metadata").coalesce(1).write.text(f"{run}/forest/metadata")
    spark.read.parquet(f"{run}/shell/treesMetadata").write.parquet(f"{run}/forest/treesMetadata")
    rows.select(F.col("tree").alias("treeID"), data.alias("nodeData")).write.parquet(f"{run}/forest/data")
    return RandomForestClassificationModel.load(f"{run}/forest")
