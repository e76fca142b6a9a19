"""Document fingerprints by locally consistent parsing.

A text is parsed into phrases whose borders depend only on nearby characters: deterministic coin
tossing turns each pair of neighbours into a small label, and local maxima of the labels begin
phrases. Naming each phrase by its content gives the next, shorter sequence, which is parsed in
the same way. Equal substrings therefore share all interior phrase names wherever they stand, and
the smallest hashed names of one text, kept as its fingerprint, estimate how much two texts share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVELS = 2
KEPT = 64

_MIX = np.uint64(0x9E3779B97F4A7C15)
_ONE = np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _toss(labels: np.ndarray) -> np.ndarray:
    """One coin toss: the lowest bit where a label differs from its left one, and its value there.

    Neighbours that differ keep differing; labels of b bits shrink to about log2(b) + 1 bits.
    """
    differ = labels[1:] ^ labels[:-1]
    low = differ & (~differ + _ONE)
    place = np.bitwise_count(low - _ONE).astype(np.uint64)
    bit = ((labels[1:] & low) != 0).astype(np.uint64)
    return np.concatenate([labels[:1] & _ONE, 2 * place + bit])


def parse(names: np.ndarray) -> np.ndarray:
    """Names of the phrases of a sequence of names: runs of one name, then phrases of 2 to ~12."""
    if len(names) < 2:
        return names
    start = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
    length = np.diff(np.append(start, len(names))).astype(np.uint64)
    runs = np.where(length > 1, _mixed(names[start] + length * _MIX), names[start])
    labels = runs
    for _ in range(3):  # 64-bit names to labels below 8
        labels = _toss(labels)
    inner = labels[1:-1]
    peak = np.zeros(len(runs), bool)
    peak[0] = True
    if len(runs) > 2:
        peak[1:-1] = (inner > labels[:-2]) & (inner >= labels[2:])
    begin = np.flatnonzero(peak)
    place = np.arange(len(runs)) - np.repeat(begin, np.diff(np.append(begin, len(runs))))
    with np.errstate(over="ignore"):
        return _mixed(np.add.reduceat(_mixed(runs + (place.astype(np.uint64) + _ONE) * _MIX), begin))


def fingerprint(text: str | None) -> np.ndarray:
    """The smallest distinct phrase names of a text's top level, fewer if the text has fewer."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    names = _mixed(codes + _MIX)
    for _ in range(LEVELS):
        names = parse(names)
    found = np.unique(_mixed(names ^ _MIX) >> np.uint64(32))
    return found[:KEPT]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common phrases of two texts, 1 for two without phrases."""
    union = np.union1d(a, b)[:KEPT]
    if not len(union):
        return 1.0
    return len(np.intersect1d(np.intersect1d(a, b, True), union, True)) / len(union)


def as_text(found: np.ndarray) -> str:
    """A fingerprint as hexadecimal text, 8 digits a phrase."""
    return found.astype(">u4").tobytes().hex()


def with_next(docs: DataFrame, partitions: int) -> DataFrame:
    """Rows in id order by partition, each partition ending with a copy of the next one's first row.

    Ranges come from approximate quantiles of the ids, so no task and no window holds all rows;
    the driver sees one id per partition. ``_own`` is false for copied rows. Of rows with one id
    the order is by text; null ids come first.
    """
    key = F.coalesce(F.col("doc_id"), F.lit(-(2**63)))
    docs = docs.select("doc_id", "text", key.alias("_key"))
    cuts = docs.select("_key").agg(
        F.percentile_approx("_key", [i / partitions for i in range(1, partitions)] or [0.5], 10_000).alias("c")
    ).first()["c"]
    cuts = sorted(set(cuts or []))
    if not cuts:
        return docs.select("doc_id", "text", "_key", F.lit(0).alias("_part"), F.lit(True).alias("_own"))
    edges = F.array(*[F.lit(c).cast("long") for c in cuts])
    part = F.size(F.filter(edges, lambda c: c <= F.col("_key")))
    placed = docs.withColumn("_part", part)
    used = {r["_part"]: r["m"] for r in placed.groupBy("_part").agg(F.min("_key").alias("m")).collect()}
    order = sorted(used)
    before = {used[p]: order[i - 1] for i, p in enumerate(order)}  # the first range precedes none: the last wraps to it
    heads = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])
    target = F.array(
        F.struct(F.col("_part").alias("p"), F.lit(True).alias("own")),
        F.struct(F.element_at(heads, F.col("_key")).cast("int").alias("p"), F.lit(False).alias("own")),
    )
    return placed.withColumn("_to", F.explode(F.filter(target, lambda t: t["p"].isNotNull()))).select(
        "doc_id", "text", "_key", F.col("_to.p").alias("_part"), F.col("_to.own").alias("_own")
    )


def fingerprint_documents(docs: DataFrame, partitions: int | None = None) -> DataFrame:
    """Fingerprint every text and its edited text, and compare it with that and the next document.

    The edited text has the last half of the characters replaced by the first as many of the next
    document in id order (after the last document comes the first). Null texts are empty. Returns
    (doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next).
    """
    partitions = partitions or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        previous, part = None, None
        for batch in batches:
            rows = []
            for doc_id, text, own, at in zip(batch["doc_id"], batch["text"], batch["_own"], batch["_part"]):
                text = text if isinstance(text, str) else ""
                prints = fingerprint(text)
                if previous is not None and part == at:
                    last_id, last, last_prints = previous
                    half = len(last) // 2
                    edited = last[: len(last) - half] + text[:half]
                    changed = fingerprint(edited)
                    rows.append(
                        (last_id, len(last), hashlib.sha256(edited.encode()).hexdigest(), as_text(last_prints),
                         as_text(changed), likeness(last_prints, changed), likeness(last_prints, prints))
                    )
                previous, part = ((doc_id, text, prints) if own else None), at
            found = pd.DataFrame(rows, columns=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])
            yield found.astype({"doc_id": "Int64"})

    return (
        with_next(docs, partitions)
        .repartition(partitions, "_part")
        .sortWithinPartitions("_part", F.desc("_own"), "_key", "text")
        .select("doc_id", "text", "_own", "_part")
        .mapInPandas(
            compare,
            "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
            " near_edited double, near_next double",
        )
    )
