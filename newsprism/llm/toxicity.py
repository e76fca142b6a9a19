"""Toxicity classifier: averaged subword embeddings under a linear softmax.

A word is the bag of its character 3- to 5-grams, so an unseen misspelling shares most vectors
with the word it hides. A passage of 3 words, which may start at any word, is the average of its
subword vectors, which a linear softmax classifies; a document is as toxic as its worst passage, so one insult counts the
same in a short and in a very long text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsprism.llm.text import WordCodes, held_out, labelled_sample, letter_words

BUCKETS = 1 << 17
DIMENSIONS = 8
PASSAGE = 3


def subwords(word: bytes) -> np.ndarray:
    """Buckets of a word's character 3- to 5-grams, its ends marked; long words keep all grams."""
    marked = f"<{word.decode('utf-8', 'replace')}>"
    grams = [marked[i : i + n] for n in (3, 4, 5) for i in range(len(marked) - n + 1)]
    return np.array([zlib.crc32(g.encode()) % BUCKETS for g in grams or [marked]], np.int64)


@dataclass
class SubwordModel:
    """Subword vectors and the softmax weights (clean, toxic) over their average."""

    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def margins(self) -> np.ndarray:
        """Each subword's share of the toxic-minus-clean logit."""
        return self.vectors @ (self.output[:, 1] - self.output[:, 0])


def _passages(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Averages over the passages that start at each word, from word sums and subword counts.

    All passages have their full length, except that a shorter text is one passage.
    """
    size = min(PASSAGE, len(sums))
    ends = np.cumsum([np.append(0.0, sums), np.append(0.0, counts)], axis=1)
    total, number = ends[:, size:] - ends[:, :-size]
    return total / number


def fit(texts: list[str], labels: np.ndarray, epochs: int = 15, rate: float = 0.5) -> SubwordModel:
    """Train vectors and softmax together on each document's most toxic passage.

    Vectors start along the softmax direction by the log-odds of toxic documents among those with
    the subword. Without both labels the model gives the prior everywhere.
    """
    rng = np.random.default_rng(11)
    output = np.zeros((DIMENSIONS, 2))
    output[0] = (-1, 1)
    output[1:] = rng.normal(0, 0.1, (DIMENSIONS - 1, 2))
    model = SubwordModel(rng.normal(0, 0.01, (BUCKETS, DIMENSIONS)), output, np.zeros(2))
    prior = (labels.sum() + 1) / (len(labels) + 2)
    model.bias[1] = np.log(prior / (1 - prior))
    if len(np.unique(labels)) < 2:
        return model
    vocabulary: dict[bytes, int] = {}
    words = [np.array([vocabulary.setdefault(w, len(vocabulary)) for w in letter_words(t)], np.int64) for t in texts]
    grams = [subwords(w) for w in vocabulary]
    sizes = np.array([len(g) for g in grams])
    flat, starts = np.concatenate(grams), np.append(0, np.cumsum(sizes)[:-1])
    seen = np.zeros((2, BUCKETS))
    for ids, label in zip(words, labels):
        if len(ids):
            seen[int(label), np.unique(np.concatenate([grams[i] for i in np.unique(ids)]))] += 1
    toxic, clean = labels.sum(), len(labels) - labels.sum()
    odds = np.log((seen[1] + 0.5) / (toxic + 1)) - np.log((seen[0] + 0.5) / (clean + 1))
    model.vectors[:, 0] += 4 * np.where(seen.sum(0) >= 3, np.clip(odds, -1, 6), 0)
    used_rows = [i for i in range(len(texts)) if len(words[i])]
    for _ in range(epochs):
        sums = np.add.reduceat(model.margins()[flat], starts)
        for batch in np.array_split(rng.permutation(used_rows), max(1, len(used_rows) // 128)):
            chosen = []
            for i in batch:
                worst = int(np.argmax(_passages(sums[words[i]], sizes[words[i]])))
                chosen.append(np.concatenate([grams[w] for w in words[i][worst : worst + PASSAGE]]))
            lengths = np.array([len(c) for c in chosen])
            index = np.concatenate(chosen)
            mean = np.add.reduceat(model.vectors[index], np.append(0, np.cumsum(lengths)[:-1])) / lengths[:, None]
            z = mean @ model.output + model.bias
            p = np.exp(z - z.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[np.arange(len(batch)), labels[batch].astype(int)] -= 1
            back = np.repeat((p @ model.output.T) / lengths[:, None], lengths, 0)
            model.output -= 0.02 * rate * mean.T @ p / len(batch)
            model.bias -= rate * p.mean(0)
            np.subtract.at(model.vectors, index, 8 * rate * back)
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, rows: int = 8_000) -> DataFrame:
    """Score every whole text: (doc_id, held_out, score, predicted).

    ``score`` is the probability that the text is toxic. The model is fitted on at most ``rows``
    labelled documents outside the held-out fold. A text without words (null and empty ones
    included) scores 0; repeated rows are scored each.
    """
    sample = labelled_sample(docs, labels, "toxic", 4, rows).toPandas()
    model = fit(list(sample["text"]), sample["label"].to_numpy(float))
    margins, bias = model.margins().astype(np.float32), float(model.bias[1] - model.bias[0])

    def scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def weigh(word: bytes) -> complex:
            found = subwords(word)
            return complex(float(margins[found].sum()), len(found))

        codes = WordCodes(weigh)
        for batch in batches:
            found = []
            for text in batch["text"]:
                words = letter_words(text)
                if words:
                    each = np.fromiter(map(codes.__getitem__, words), np.complex128, len(words))
                    z = bias + float(_passages(each.real, each.imag).max())
                    found.append(1 / (1 + float(np.exp(-np.clip(z, -30, 30)))))
                else:
                    found.append(0.0)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "held_out": batch["held_out"], "score": found})

    rated = docs.select("doc_id", held_out(F.col("doc_id"), 4).alias("held_out"), "text").mapInPandas(
        scores, "doc_id long, held_out boolean, score double"
    )
    return rated.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
