"""Quality classifier: a factorisation machine over hashed words, structure and metadata.

Each document becomes a sparse vector: its distinct words hashed into buckets, plus a fixed set
of structure statistics (symbol, capital and digit shares, repetition, word and sentence length)
and one metadata value (the length). The machine scores ``w0 + sum(w x) + sum of pairwise
<v_i, v_j> x_i x_j``; the pair sum costs linear time as half of ``(sum v x)^2 - sum (v x)^2``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsprism.llm.text import bucket_codes, held_out, labelled_sample, text_bytes

WORD_BUCKETS = 1 << 15
FACTORS = 8
STATS = 14


def features(text: str | None, codes) -> tuple[np.ndarray, np.ndarray]:
    """Indexes and values of a document's sparse vector; statistics take the first indexes."""
    raw = text_bytes(text)
    words = raw.lower().split()
    n = max(1, len(words))
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    size = max(1, len(raw))
    upper, lower = counts[65:91].sum(), counts[97:123].sum()
    distinct = set(words)
    symbols = counts[33:48].sum() + counts[58:65].sum() + counts[91:97].sum() + counts[123:127].sum()
    plain = counts[44] + counts[46]
    stats = np.array(
        [
            1.0,
            min(1.0, 5 * (symbols - plain) / size),
            min(1.0, 5 * counts[124] / size),
            min(1.0, 5 * counts[33] / size),
            upper / max(1, upper + lower),
            counts[48:58].sum() / size,
            sum(map(eq, words, words[1:])) / n,
            len(distinct) / n,
            np.log1p(len(words)) / 10,
            np.log1p(size / n) / 5,
            min(1.0, 5 * plain / n),
            min(1.0, 50 * counts[10] / size),
            float(len(words) < 5),
            float(not words),
        ]
    )
    hashed = np.fromiter(map(codes.__getitem__, distinct), np.int64, len(distinct)) + STATS
    values = np.full(len(hashed), 1 / np.sqrt(max(1, len(hashed))))
    return np.concatenate([np.arange(STATS), hashed]), np.concatenate([stats, values])


@dataclass
class FactorisationMachine:
    """Weights of a second-order factorisation machine with a logistic output."""

    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def score(self, index: np.ndarray, value: np.ndarray) -> float:
        vx = self.factors[index] * value[:, None]
        pairs = 0.5 * float((vx.sum(0) ** 2 - (vx**2).sum(0)).sum())
        z = self.bias + float(self.linear[index] @ value) + pairs
        return 1 / (1 + float(np.exp(-np.clip(z, -30, 30))))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 12, rate: float = 0.1) -> FactorisationMachine:
    """Fit by minibatch gradient steps with per-weight rates. Without both labels, the prior."""
    rng = np.random.default_rng(7)
    size = WORD_BUCKETS + STATS
    prior = (labels.sum() + 1) / (len(labels) + 2)
    model = FactorisationMachine(float(np.log(prior / (1 - prior))), np.zeros(size), rng.normal(0, 0.02, (size, FACTORS)))
    if len(np.unique(labels)) < 2:
        return model
    seen_w, seen_v = np.full(size, 1e-3), np.full((size, FACTORS), 1e-3)
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // 64)):
            index = np.concatenate([rows[i][0] for i in batch])
            x = np.concatenate([rows[i][1] for i in batch])
            sizes = np.array([len(rows[i][0]) for i in batch])
            starts = np.append(0, np.cumsum(sizes)[:-1])
            vx = model.factors[index] * x[:, None]
            total = np.add.reduceat(vx, starts)
            pairs = 0.5 * (total**2 - np.add.reduceat(vx**2, starts)).sum(1)
            z = model.bias + np.add.reduceat(model.linear[index] * x, starts) + pairs
            error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels[batch]) / len(batch)
            each = np.repeat(error, sizes)
            used, inverse = np.unique(index, return_inverse=True)
            step_w = np.bincount(inverse, each * x, len(used))
            full = (each * x)[:, None] * (np.repeat(total, sizes, 0) - vx)
            step_v = np.stack([np.bincount(inverse, full[:, f], len(used)) for f in range(FACTORS)], 1)
            seen_w[used] += step_w**2
            seen_v[used] += step_v**2
            model.linear[used] -= rate * (step_w / np.sqrt(seen_w[used]) + 1e-4 * model.linear[used])
            model.factors[used] -= 0.3 * rate * (step_v / np.sqrt(seen_v[used]) + 1e-3 * model.factors[used])
            model.bias -= rate * error.sum()
    return model


def train_quality_model(docs: DataFrame, labels: DataFrame, rows: int = 8_000) -> FactorisationMachine:
    """Fit on at most ``rows`` labelled documents outside the held-out fold.

    The sample becomes sparse vectors on the executors; only those reach the driver.
    """

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = bucket_codes(WORD_BUCKETS)
        for batch in batches:
            pairs = [features(t, codes) for t in batch["text"]]
            yield pd.DataFrame({"i": [p[0] for p in pairs], "x": [p[1] for p in pairs], "label": batch["label"]})

    sample = labelled_sample(docs, labels, "quality", 4, rows)
    found = sample.mapInPandas(vectors, "i array<long>, x array<double>, label int").toPandas()
    return fit([(np.asarray(i), np.asarray(x)) for i, x in zip(found["i"], found["x"])], found["label"].to_numpy(float))


def score_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.7, rows: int = 8_000, whole: bool = False
) -> DataFrame:
    """Score every whole text: (doc_id, held_out, score, predicted).

    ``score`` is the probability of good quality; null and empty texts are scored like any other
    and repeated rows are scored each. Only ``doc_id`` and ``text`` are read from ``docs``; ``whole`` adds each
    row as a struct ``document``.
    """
    model = train_quality_model(docs, labels, rows)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codes = bucket_codes(WORD_BUCKETS)
        for batch in texts:
            yield pd.Series([model.score(*features(t, codes)) for t in batch], dtype=float)

    row = [F.struct("*").alias("document")] if whole else []
    rated = docs.select("doc_id", held_out(F.col("doc_id"), 4).alias("held_out"), score("text").alias("score"), *row)
    return rated.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
