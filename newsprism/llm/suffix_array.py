"""Suffix arrays by prefix doubling.

Suffixes are ranked by their first symbol, then by more symbols in every round: the ranks of a suffix
and of those that start where the known symbols of the one before end are packed into one number,
which gives the next rank. Every round is a sort of a whole array.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: list[int]) -> list[int]:
    """Start positions of the suffixes of ``text`` in ascending order."""
    return suffix_order(np.array(text, np.int64), len(text)).tolist()


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes, in ascending order of at least their first ``depth`` symbols.

    Suffixes that agree in so many symbols are next to each other, in any order.
    """
    key, length = symbols, 1
    while True:
        order = np.argsort(key)
        ranked = key[order]
        rank = np.empty(len(key), np.int64)
        rank[order] = np.cumsum(np.append(True, ranked[1:] != ranked[:-1])[: len(key)])
        different = int(rank.max(initial=0))
        if length >= depth or different == len(key):
            return order
        width = different.bit_length()
        packed, key = 63 // width, np.zeros(len(rank), np.int64)
        for start in range(0, packed * length, length):
            key <<= width
            key[: max(len(rank) - start, 0)] += rank[start:]
        length *= packed
