"""Embedding whitening: vectors in terms of their strongest uncorrelated components, at unit variance.

Entries are taken on a fixed integer grid, so sums and products over all vectors are exact and do
not depend on how rows are partitioned. The components are eigenvectors of the covariance, found by
contour integration (FEAST): solving complex shifted systems around a circle filters a few random
vectors down to the eigenspace of the interval that the circle spans, and a Rayleigh-Ritz step
takes the eigenvectors from it. The inertia of a shifted covariance, which is the number of
eigenvalues above the shift, places the interval and proves that none in it was missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Entries worked on at once in a task, whatever the length of the vectors.
SLICE = 1 << 18
SCHEMA = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """The inertia of ``matrix - shift``: positive pivots of its LDL' factorisation."""
    rest = matrix - shift * np.eye(len(matrix))
    tiny = np.finfo(float).eps * max(np.abs(matrix).max(), abs(shift))
    positive = 0
    for i in range(len(rest)):
        pivot = rest[i, i] if abs(rest[i, i]) > tiny else -tiny
        positive += pivot > 0
        column = rest[i + 1 :, i]
        rest[i + 1 :, i + 1 :] -= np.outer(column / pivot, column)
    return positive


def interval_of_largest(matrix: np.ndarray, wanted: int) -> tuple[float, float, int]:
    """An interval that holds the ``wanted`` largest eigenvalues, and how many it holds.

    It holds more only where the last wanted one is equal to others, and fewer where the remaining
    ones are zero to working precision.
    """
    high = float(np.abs(matrix).sum(1).max()) * (1 + 1e-9)
    low, above = len(matrix) * np.finfo(float).eps * high, high
    number = eigenvalues_above(matrix, low)
    while number > wanted and above - low > 1e-13 * high:
        middle = (low + above) / 2
        found = eigenvalues_above(matrix, middle)
        low, above, number = (middle, above, found) if found >= wanted else (low, middle, number)
    return low, high, number


def largest_eigenpairs(matrix: np.ndarray, wanted: int, nodes: int = 12, rounds: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest positive eigenvalues, falling, and their unit eigenvectors as columns."""
    if not matrix.any():
        return np.empty(0), np.empty((len(matrix), 0))
    low, high, number = interval_of_largest(matrix, wanted)
    centre, radius = (low + high) / 2, (high - low) / 2
    place, weight = np.polynomial.legendre.leggauss(nodes)
    turns = radius * np.exp(0.5j * np.pi * (1 - place))
    space = np.random.default_rng(5).normal(size=(len(matrix), min(len(matrix), number + max(8, number // 2))))
    for _ in range(rounds):
        filtered = sum(w / 2 * (t * np.linalg.solve((centre + t) * np.eye(len(matrix)) - matrix, space)).real for w, t in zip(weight, turns))
        basis, _ = np.linalg.qr(filtered)
        values, inner = np.linalg.eigh(basis.T @ matrix @ basis)
        values, space = values[::-1], basis @ inner[:, ::-1]
        inside = int(((values > low) & (values < high)).sum())
        left = np.linalg.norm(matrix @ space[:, :number] - space[:, :number] * values[:number], axis=0)
        if inside == number and left.max(initial=0) <= 8 * len(matrix) * np.finfo(float).eps * high:
            kept = min(wanted, number)
            return values[:kept], space[:, :kept]
    raise ArithmeticError(f"found {inside} of {number} eigenvalues above {low}, to a residual of {left.max(initial=0)}")


def _grid(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and integer entries, floor(1024 c) + 100000, of a few vectors at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, max(1, SLICE // dims)):
            part = batch.slice(at, max(1, SLICE // dims))
            entries = part.column(1).flatten().to_numpy(zero_copy_only=False).astype(float)
            yield part.column(0), np.floor(1024 * entries.reshape(-1, dims)).astype(np.int64) + 100_000


def _products(vectors: DataFrame, dims: int, rows: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """R'R summed over all vectors, where ``rows`` turns integer entries into rows of R."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for _, x in _grid(batches, dims):
            r = rows(x)
            total += r.T @ r
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"cell": cell, "total": total.ravel()[cell]})

    found = vectors.mapInArrow(multiply, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    total = np.zeros(width * width)
    total[found["cell"].to_numpy()] = found["total"].to_numpy()
    return total.reshape(width, width)


def whiten(table: DataFrame, components: int = 8) -> DataFrame:
    """Whitened coordinates of every usable vector of ``table`` (vec_id, embedding).

    One row per vector and component: how many vectors there are, the vector's squared distance
    from their mean times n squared (``deviation``, null beyond the range of a long), its whitened
    coordinate, the component's share of the variance, and how far the covariance of all whitened
    coordinates is from the identity.

    Null vectors and those with null or non-finite entries are left out, and so are vectors of
    another length than most. Repeated rows and null ids count and return like others. Directions
    without variance are no components, so a table of equal vectors, like an empty one, gives no
    rows. Only tables of dimension by dimension numbers reach the driver.
    """
    usable = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    vectors = table.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where(usable & (F.size("embedding") > 0))
    usual = vectors.groupBy(F.size("embedding").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    if usual is None:
        return table.sparkSession.createDataFrame([], SCHEMA)
    dims, n = usual
    vectors = vectors.where(F.size("embedding") == dims)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((x.sum(0) for _, x in _grid(batches, dims)), np.zeros(dims, np.int64))
        yield pa.RecordBatch.from_pydict({"place": np.arange(dims), "total": total})

    sums = vectors.mapInArrow(add, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").toArrow()["total"].to_numpy()
    near = (2 * sums + n) // (2 * n)
    rest = (sums - n * near) / n
    # Products of small integers are exact; the mean's fraction is taken off their average.
    covariance = _products(vectors, dims, lambda x: (x - near).astype(float), dims) / n - np.outer(rest, rest)
    values, axes = largest_eigenpairs(covariance, min(components, dims))
    found, scaled, explained = len(values), axes / np.sqrt(values), values / max(np.trace(covariance), np.finfo(float).tiny)

    def project(x: np.ndarray) -> np.ndarray:
        return (x - near - rest) @ scaled

    with_one = _products(vectors, dims, lambda x: np.column_stack([project(x), np.ones(len(x))]), found + 1) / n
    mean = with_one[:found, found]
    error = float(np.abs(with_one[:found, :found] - np.outer(mean, mean) - np.eye(found)).max(initial=0))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x in _grid(batches, dims):
            apart = n * (x - near) - (sums - n * near)
            fits = (apart.astype(float) ** 2).sum(1) < 2.0**63
            row = np.repeat(np.arange(len(x)), found)
            yield pa.RecordBatch.from_pydict(
                {
                    "vec_id": ids.take(pa.array(row)),
                    "component": np.tile(np.arange(1, found + 1, dtype=np.int32), len(x)),
                    "n": np.full(len(row), n),
                    "deviation": pa.array((apart * apart).sum(1)[row], mask=~fits[row]),
                    "whitened": project(x).ravel(),
                    "explained": np.tile(explained, len(x)),
                    "identity_error": np.full(len(row), error),
                }
            )

    return vectors.mapInArrow(describe, SCHEMA)
