"""Word splitting and helpers shared by the training-data operators."""

from __future__ import annotations

import functools
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD_TABLE = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
    for b in range(256)
)


def text_bytes(text: str | bytes | None) -> bytes:
    """UTF-8 bytes of a text, which may be given as such; null is empty."""
    if isinstance(text, str):
        return text.encode("utf-8", "replace")
    return text if isinstance(text, bytes) else b""


def byte_texts(batch: pa.RecordBatch) -> Iterator[bytes | None]:
    """The texts of a batch in UTF-8, one at a time."""
    return (text.as_py() for text in batch["text"].cast(pa.binary()))


def space_words(text: str | bytes | None) -> list[bytes]:
    """Words between ASCII whitespace, A-Z lower-cased, punctuation attached."""
    return text_bytes(text).lower().split()


def letter_words(text: str | None) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, A-Z lower-cased."""
    return text_bytes(text).translate(_WORD_TABLE).split()


_WHITE = re.compile(rb"[ \t\n\v\f\r]")
_CHUNK = 1 << 16
#: A random odd code for each byte, 0 for white space, and an odd base with its inverse modulo 2^64.
_BYTES = np.random.default_rng(17).integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES[list(b" \t\n\v\f\r")] = 0
_BASE = 0x9E3779B97F4A7C15


@functools.lru_cache(2)
def _powers(base: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(_CHUNK, base, np.uint64)))


def mixed(x: np.ndarray) -> np.ndarray:
    """A permutation of the 64-bit integers that leaves no visible order."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str | bytes | None) -> np.ndarray:
    """64-bit hashes of the words of ``space_words``, computed for many words at a time."""
    data, found, at = text_bytes(text).lower(), [np.empty(0, np.uint64)], 0
    while at < len(data):
        cut = _WHITE.search(data, at + _CHUNK - 1) if len(data) - at > _CHUNK else None
        end = cut.end() if cut else len(data)
        codes = _BYTES[np.frombuffer(data, np.uint8, end - at, at)]
        at = end
        edges = np.flatnonzero(np.diff(codes != 0, prepend=False, append=False))
        up, down = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))
        if len(codes) >= len(up):
            up, down = (np.cumprod(np.append(np.uint64(1), np.full(len(codes), b[1], np.uint64))) for b in (up, down))
        sums = np.append(np.uint64(0), np.cumsum(codes * up[: len(codes)]))
        first, last = edges[::2], edges[1::2]
        found.append((sums[last] - sums[first]) * down[first])
    return mixed(np.concatenate(found))


def ngram_set(text: str | bytes | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit n-gram codes; a shorter text is one n-gram, none without words."""
    h = word_hashes(text)
    n = min(words, len(h))
    if not n:
        return h
    total = np.full(len(h) - n + 1, n, np.uint64)
    for i in range(n):
        total = mixed(total * np.uint64(_BASE) + h[i : len(h) - n + 1 + i])
    total.sort()
    return total[np.append(True, total[1:] != total[:-1])]


def in_slices(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Slices of neighbouring items whose sizes add up to about ``most``, one item at least."""
    ends = np.cumsum(sizes)
    at = 0
    while at < len(sizes):
        stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + most, "right")))
        yield slice(at, stop)
        at = stop


class WordCodes(dict):
    """A bounded cache of word codes: ``codes[word]`` computes a missing code once."""

    def __init__(self, code, most: int = 100_000):
        super().__init__()
        self._code, self._most = code, most

    def __missing__(self, word):
        if len(self) >= self._most:
            self.clear()
        value = self[word] = self._code(word)
        return value


def bucket_codes(buckets: int) -> WordCodes:
    """Codes that hash a word into one of ``buckets``."""
    return WordCodes(lambda word: zlib.crc32(word) % buckets)


def held_out(doc_id: Column, folds: int) -> Column:
    """Whether a document is in the held-out fold (remainder 2); a null id never is."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 2, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, rows: int) -> DataFrame:
    """At most ``rows`` labelled documents outside the held-out fold: (text, label).

    The choice is by a hash of the id, so it repeats and does not depend on partitioning. Rows
    with a null id or label teach nothing and are left out.
    """
    known = labels.select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("label")).where(
        F.col("label").isNotNull()
    )
    chosen = (
        known.where(~held_out(F.col("_id"), folds))
        .groupBy("_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("text", "label")


def joined(values: Iterable[str]) -> str:
    """Distinct values, sorted and comma-joined."""
    return ",".join(sorted(set(values)))
