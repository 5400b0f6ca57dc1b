"""Whitening and exact eigenvectors, against floating-point routines on small matrices."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellmeter.llm.exact_eigen import PLACES, characteristic_polynomial, eigenvectors, largest_roots
from cellmeter.llm.whitening import whiten


def scatter(x):
    return [[int(v) for v in row] for row in (x.T @ x).tolist()]


def test_polynomials_equal_the_product_of_their_roots():
    assert characteristic_polynomial([[2, 0, 0], [0, 2, 0], [0, 0, 5]]) == [-20, 24, -9, 1]
    assert characteristic_polynomial([[0, 0], [0, 0]]) == [0, 0, 1]
    assert characteristic_polynomial([[2, 1], [1, 2]]) == [3, -4, 1]
    assert characteristic_polynomial([[10**20]]) == [-(10**20), 1] and characteristic_polynomial([]) == [1]


def test_eigenvectors_of_random_matrices():
    rng = np.random.default_rng(3)
    for size in (1, 2, 3, 7, 20):
        m = scatter(rng.integers(-50, 50, (30, size)))
        roots = largest_roots(characteristic_polynomial(m), size)
        values, vectors = np.linalg.eigh(np.array(m, float))
        assert [r / 2**PLACES for r in roots] == pytest.approx(values[::-1].tolist(), rel=1e-9)
        assert np.abs((eigenvectors(m, roots) * vectors[:, ::-1].T).sum(axis=1)) == pytest.approx(np.ones(size), abs=1e-9)


def test_equal_and_missing_roots():
    for m, wanted in (([[3, 0, 0], [0, 3, 0], [0, 0, 3]], [3, 3, 3]), ([[1, 1], [1, 1]], [2]), ([[0]], []), ([[4, 0], [0, 1]], [4, 1])):
        roots = largest_roots(characteristic_polynomial(m), 16)
        v = eigenvectors(m, roots)
        assert [r / 2**PLACES for r in roots] == wanted
        assert v @ v.T == pytest.approx(np.eye(len(roots)), abs=1e-12)
        assert np.array(m) @ v.T == pytest.approx(v.T * np.array(wanted), abs=1e-12)


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(5)
    rows = [(i, (rng.normal(size=6) * [3, 2, 1, 1, 0.5, 0.2]).tolist()) for i in range(400)]
    rows += [(400 + i, rows[3][1]) for i in range(300)]  # copies weigh nothing
    rows += [(800, None), (801, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (802, [math.nan] * 6), (803, [math.inf] * 6), (804, []), (805, [1.0]), (806, [1e30] * 6)]
    rows += [(None, [0.0] * 6), (7, rows[7][1])]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumns({c: F.lit("taken") for c in ("x", "n", "i", "whitened")})


def test_whitened_vectors(vectors):
    got = whiten(vectors, 4).collect()
    given = {r["vec_id"]: r["embedding"] for r in vectors.collect()}
    assert len(got) == 702 and not {r["vec_id"] for r in got} & set(range(800, 807))
    x = np.floor(64 * np.array([given[r["vec_id"]] for r in got])).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    values, turn = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True))
    wanted = (x - fit.mean(axis=0)) @ turn[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = np.array([r["whitened"] for r in got])
    signs = np.sign((found * wanted).sum(axis=0))
    assert found * signs == pytest.approx(wanted, abs=1e-8)
    assert got[0]["explained"] == pytest.approx((values[::-1][:4] / values.sum()).tolist())
    assert {r["n"] for r in got} == {len(fit)} and got[0]["identity_error"] < 1e-9
    assert [int(r["deviation"]) for r in got] == ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_vectors_without_variance_and_no_vectors(spark, vectors):
    same = spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0])], "vec_id long, embedding array<float>")
    assert [(r["n"], r["deviation"], r["whitened"]) for r in whiten(same).collect()] == [(1, 0, [])] * 2
    assert whiten(vectors.limit(0)).count() == whiten(vectors.where("vec_id = 800")).count() == 0


def test_large_entries_stay_exact(spark):
    big = spark.createDataFrame([(1, [2.0**39, 0.0]), (2, [-(2.0**39), 1.0]), (3, [3.0, 2.0])], "vec_id long, embedding array<double>")
    x = [[2**45, 0], [-(2**45), 64], [192, 128]]
    total = [sum(c) for c in zip(*x)]
    assert [int(r["deviation"]) for r in whiten(big).collect()] == [sum((3 * v - s) ** 2 for v, s in zip(row, total)) for row in x]
