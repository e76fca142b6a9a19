"""A log-bilinear model of which unit follows two others, in numpy.

Units are numbered by falling frequency and dealt into about as many classes as a class has
members. The vectors of the two units before, weighted by position, add up to a prediction; its
products with the class vectors score the classes, and its products with the members' vectors
score the units of the class. Exact sums over the classes and over the members normalise the
probabilities, in training too.

All parameters are rows of one matrix: the context vectors of all units, their vectors as members,
the class vectors, and the weights of both positions. The last column holds biases.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np

SIZE = 16
_BLOCK = 256


class LogBilinear:
    """The shape of a model over units with the given masses, and what can be done with its rows."""

    def __init__(self, masses: np.ndarray):
        self.width = max(1, math.isqrt(len(masses) - 1) + 1)
        self.classes = -(-len(masses) // self.width)
        self.units = self.classes * self.width
        share = np.zeros(self.units)
        share[: len(masses)] = masses / masses.sum()
        of_class = share.reshape(self.classes, self.width).sum(1)
        with np.errstate(divide="ignore"):
            self.log_share = np.maximum(np.log(share / np.repeat(of_class, self.width)), -60).astype(np.float32)
        self.log_class = np.log(of_class).astype(np.float32)
        #: Examples behind one step; a small corpus needs small ones to take enough steps.
        self.batch = int(np.clip(masses.sum() / 2000, 512, 16_384))
        self.first_class = 2 * self.units
        self.place = self.first_class + self.classes

    def start(self) -> np.ndarray:
        """Rows that predict each unit by its share of the mass, whatever comes before it."""
        rows = np.random.default_rng(3).normal(0, 0.1, (self.place + 2, SIZE + 1)).astype(np.float32)
        rows[:, SIZE] = 0
        rows[self.units : self.first_class, SIZE] = self.log_share
        rows[self.first_class : self.place, SIZE] = self.log_class
        rows[self.place :, :SIZE] = 1
        return rows

    def train(self, rows: np.ndarray, trigrams: np.ndarray, rate: float, seen: np.ndarray, batch: int | None = None) -> None:
        """Change ``rows`` by one pass over (unit, unit, next unit); ``seen`` holds past squared steps."""
        batch = batch or self.batch

        def improve(some: slice | np.ndarray, step: np.ndarray) -> None:
            step /= batch
            seen[some] += step**2
            rows[some] -= rate * step / np.sqrt(seen[some] + 1e-8)

        for at in range(0, len(trigrams), batch):
            part = trigrams[at : at + batch]
            a, b, unit = part[np.argsort(part[:, 2].astype(np.int32) // self.width, kind="stable")].T
            x, y = rows[a, :SIZE], rows[b, :SIZE]
            p, q = rows[self.place :, :SIZE].copy()
            wish = np.column_stack([x * p + y * q, np.ones(len(unit), np.float32)])
            kind = unit // self.width
            classes = slice(self.first_class, self.place)
            back, step = _errors(wish, rows[classes], kind)
            improve(classes, step)
            edges = np.append(np.flatnonzero(np.diff(kind, prepend=-1)), len(kind))
            for lo, hi in pairwise(edges.tolist()):
                first = self.units + int(kind[lo]) * self.width
                members = slice(first, first + self.width)
                more, step = _errors(wish[lo:hi], rows[members], unit[lo:hi] % self.width)
                back[lo:hi] += more
                improve(members, step)
            touched = np.concatenate([a, b])
            order = np.argsort(touched, kind="stable")
            start = np.flatnonzero(np.diff(touched[order], prepend=-1))
            step = np.zeros((len(start), SIZE + 1), np.float32)
            step[:, :SIZE] = np.add.reduceat(np.concatenate([back * p, back * q])[order], start, axis=0)
            improve(touched[order[start]], step)
            improve(slice(self.place, self.place + 2), np.pad([(back * x).sum(0), (back * y).sum(0)], ((0, 0), (0, 1))))

    def log_probabilities(self, rows: np.ndarray, a: np.ndarray, b: np.ndarray, unit: np.ndarray) -> np.ndarray:
        """Natural logarithms of the probability of each unit after the units ``a`` and ``b``."""
        p, q = rows[self.place :, :SIZE]
        wish = np.column_stack([rows[a, :SIZE] * p + rows[b, :SIZE] * q, np.ones(len(a), np.float32)])
        kind = unit // self.width
        found = _log_softmax_at(wish, rows[self.first_class : self.place], kind)
        order = np.argsort(kind, kind="stable")
        for some in np.split(order, np.flatnonzero(np.diff(kind[order])) + 1):
            if len(some):
                first = self.units + kind[some[0]] * self.width
                found[some] += _log_softmax_at(wish[some], rows[first : first + self.width], unit[some] % self.width)
        return found


def _errors(wish: np.ndarray, rows: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the predictions' and of the rows' vectors, where ``chosen`` are the right rows."""
    error = rows @ wish.T
    error -= error.max(0)
    np.exp(error, out=error)
    error /= error.sum(0)
    error[chosen, np.arange(len(chosen))] -= 1
    return error.T @ rows[:, :SIZE], error @ wish


def _log_softmax_at(wish: np.ndarray, rows: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Log-probability of each prediction's chosen row.

    Predictions are columns, so that sums run along memory, in blocks small enough for the processor's cache.
    """
    found = np.empty(len(wish), np.float32)
    for lo in range(0, len(wish), _BLOCK):
        scores = rows @ wish[lo : lo + _BLOCK].T
        scores -= scores.max(0)
        picked = scores[chosen[lo : lo + _BLOCK], np.arange(scores.shape[1])]
        found[lo : lo + _BLOCK] = picked - np.log(np.exp(scores, out=scores).sum(0))
    return found
