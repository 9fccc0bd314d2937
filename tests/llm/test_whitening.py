"""Whitening against numpy's eigenvectors, over vectors made up here."""

from __future__ import annotations

import numpy as np
import pytest

from switchyard.llm import whitening
from switchyard.llm.bidiagonal import right_singular


def whole(rng, n: int, dims: int) -> list[list[int]]:
    return (1_000_000 + np.floor(rng.normal(size=(n, dims)) * 64 / np.arange(1, dims + 1))).astype(int).tolist()


def test_whitened_parts_equal_eigenvectors(spark):
    x = whole(np.random.default_rng(1), 400, 20)
    rows = [*x, *[x[3]] * 300, [5, 5], [], None]
    vectors = spark.createDataFrame([(i, v, "kept") for i, v in enumerate(rows)], "vec_id long, x array<long>, n string")
    result = whitening.whiten(vectors.repartition(70), "x").toPandas()
    assert sorted(result["vec_id"].unique()) == list(range(700))
    assert (result["n"] == "kept").all()

    distinct = np.unique(np.array(x), axis=0)
    n, sums = len(distinct), distinct.sum(0)
    centred = (n * distinct - sums) / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    assert (result["n_"] == n).all() and (result["identity_error"] < 1e-9).all()
    for component, rows_of in result.groupby("component"):
        rows_of = rows_of.sort_values("vec_id")
        own = (n * np.array(rows[:700]) - sums) / n @ directions[:, component - 1] / np.sqrt(values[component - 1])
        sign = np.sign(own @ rows_of["whitened"].to_numpy())
        np.testing.assert_allclose(rows_of["whitened"], sign * own, atol=1e-8)
        np.testing.assert_allclose(rows_of["explained"], values[component - 1] / values.sum(), rtol=1e-9)
    exact = [sum((n * int(c) - int(s)) ** 2 for c, s in zip(v, sums)) for v in rows[:700]]
    assert result[result["component"] == 1].sort_values("vec_id")["deviation"].tolist() == exact
    assert result["component"].nunique() == whitening.COMPONENTS


def test_few_or_equal_vectors(spark):
    schema = "vec_id long, x array<long>"
    for rows, components in (([], 0), ([(1, None)], 0), ([(1, [4, 4]), (2, [4, 4])], 0), ([(1, [4, 4]), (2, [4, 9]), (2, [4, 9])], 1)):
        result = whitening.whiten(spark.createDataFrame(rows, schema), "x").collect()
        assert len(result) == components * len(rows)
        assert all(abs(abs(r.whitened) - 1) < 1e-12 and r.explained == 1 for r in result)


def test_too_large_deviation_is_null(spark):
    vectors = spark.createDataFrame([([0, 1],), ([2**34, 1],)], "x array<long>")
    assert [r.deviation for r in whitening.whiten(vectors, "x").collect()] == [None, None]


def test_only_finite_vectors_become_whole_numbers(spark):
    rows = [([0.51, -0.51],), ([float("nan"), 1.0],), ([1.0, None],), ([float("-inf")],), (None,)]
    found = spark.createDataFrame(rows, "e array<float>").select(whitening.whole_numbers("e").alias("x")).collect()
    assert [r.x for r in found] == [[1_000_032, 999_967], None, None, None, None]


def equal_squares(rng) -> np.ndarray:
    turned, _ = np.linalg.qr(rng.normal(size=(30, 30)))
    return np.diag([5.0] * 10 + [5 + 1e-9] * 5 + [1.0] * 15) @ turned.T


@pytest.mark.parametrize(
    "make",
    [
        lambda rng: rng.normal(size=(90, 30)),
        lambda rng: rng.normal(size=(90, 30)) * 10.0 ** -np.arange(30),
        lambda rng: rng.normal(size=(90, 5)) @ rng.normal(size=(5, 30)),
        equal_squares,
        lambda rng: np.diag([3.0, 3, 3, 2, 2, 1, 0, 0]),
        lambda rng: np.zeros((3, 3)),
    ],
    ids=["random", "graded", "rank 5", "close", "diagonal", "zero"],
)
def test_singular_vectors_of_odd_matrices(make):
    r = np.linalg.qr(make(np.random.default_rng(2)), mode="r")
    squares, vectors = right_singular(r, 16)
    largest = np.linalg.norm(r, 2) ** 2
    np.testing.assert_allclose(squares, np.linalg.svd(r, compute_uv=False)[: len(squares)] ** 2, rtol=1e-8)
    np.testing.assert_allclose(vectors @ vectors.T, np.eye(len(squares)), atol=1e-11)
    np.testing.assert_allclose(r.T @ (r @ vectors.T), vectors.T * squares, atol=1e-11 * largest)
    assert len(squares) == min(16, np.linalg.matrix_rank(r))
