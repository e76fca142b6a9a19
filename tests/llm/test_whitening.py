"""Whitening against a dense eigensolver and exact integer sums, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from newsprism.llm.whitening import eigenvalues_above, largest_eigenpairs, whiten

SCHEMA = "vec_id long, embedding array<float>, component string, n string"


def table(spark, rows):
    return spark.createDataFrame([(i, v, "x", "y") for i, v in rows], SCHEMA).repartition(5)


@pytest.mark.parametrize("values", [[9, 7, 5, 3, 2, 1, 0.5, 0.1], [4, 4, 4, 4, 1, 1, 1, 0], [1e6, 1, 1e-3, 0, 0, 0, 0, 0], [2] * 8])
def test_eigenpairs_of_any_spectrum(values):
    turn, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(8, 8)))
    matrix = turn * values @ turn.T
    matrix = (matrix + matrix.T) / 2
    assert eigenvalues_above(matrix, 0.05) == sum(v > 0.05 for v in values)
    found, axes = largest_eigenpairs(matrix, 3)
    assert np.allclose(found, values[:3], rtol=1e-7)
    assert np.allclose(matrix @ axes, axes * found, atol=1e-12 * values[0])
    assert np.allclose(axes.T @ axes, np.eye(3), atol=1e-12)


def test_whitened_vectors_equal_a_dense_solution(spark):
    rng = np.random.default_rng(2)
    made = (rng.normal(size=(400, 12)) * np.linspace(3, 0.2, 12) @ rng.normal(size=(12, 12)) + 5).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(made)]
    rows += [(7, made[7].tolist()), (None, made[8].tolist())]
    odd = [(900, None), (901, []), (902, [None] + [0.0] * 11), (903, [math.nan] * 12), (904, [math.inf] * 12), (905, [1.0, 2.0])]
    found = whiten(table(spark, rows + odd)).toPandas()
    x = np.floor(1024 * np.array([v for _, v in rows], np.float32).astype(float)).astype(int) + 100_000
    n, sums = len(x), x.sum(0)
    centred = x - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    assert len(found) == 8 * n and set(found["n"]) == {n} and found["identity_error"].max() < 1e-9
    deviations = {i: sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for (i, _), row in zip(rows, x)}
    for component, part in found.groupby("component"):
        want = dict(zip((i for i, _ in rows), centred @ axes[:, -component] / np.sqrt(values[-component])))
        known = part[part["vec_id"].notna()]
        got, ids = known["whitened"].to_numpy(), known["vec_id"].astype(int)
        want = np.array([want[i] for i in ids])
        assert min(np.abs(got - want).max(), np.abs(got + want).max()) < 1e-8
        assert np.allclose(part["explained"], values[-component] / values.sum(), rtol=1e-9)
        assert [deviations[i] for i in ids] == known["deviation"].astype(int).tolist()


def test_tables_without_variance_give_no_rows(spark):
    assert whiten(table(spark, [])).count() == 0
    assert whiten(table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0
    two = whiten(table(spark, [(1, [0.0, 2.0]), (2, [1.0, 2.0])])).orderBy("vec_id").collect()
    assert [(r["component"], abs(round(r["whitened"], 9)), round(r["explained"], 9)) for r in two] == [(1, 1.0, 1.0)] * 2
