"""Whitening against plain NumPy. All vectors are made up for the test."""

import numpy as np
import pytest

from cardiolens.llm import whitening

VECTORS = "vec_id long, embedding array<double>, n string"


@pytest.mark.parametrize("values", [[9, 5, 2, 1], [4, 4, 4, 1], [3, 3 + 1e-9, 1, 1 - 1e-10], [1, 0, 0, 0], [2, 2, 2, 2]])
def test_eigenvectors(values):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((4, 4)))[0]
    matrix = (turn * values) @ turn.T * 1e6
    found, vectors = whitening.eigenvectors((matrix + matrix.T) / 2)
    assert np.allclose(found, np.sort(values)[::-1] * 1e6, rtol=0, atol=1e-7)
    assert np.abs(vectors.T @ vectors - np.eye(4)).max() < 1e-14
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-14 * 1e6 * 50


def test_whiten(spark):
    rng = np.random.default_rng(2)
    plain = (rng.standard_normal((300, 5)) * [5, 3, 3, 1, 0.2]) @ rng.standard_normal((5, 5)) * 0.05
    rows = [(i, [float(v) for v in x], "extra") for i, x in enumerate(plain)]
    rows += [(1000, rows[0][1], "repeated"), (1001, None, None), (1002, [], None), (1003, [1.0, None, 0.0, 0.0, 0.0], None), (1004, [float("nan")] * 5, None), (1005, [1.0, float("inf"), 0.0, 0.0, 0.0], None)]
    rows += [(2000, [0.5, 0.25], None), (2001, [0.5, 0.5], None)]
    got = {r["vec_id"]: r for r in whitening.whiten(spark.createDataFrame(rows, VECTORS).repartition(5), most=3).collect()}
    assert set(got) == {*range(300), 1000, 2000, 2001}

    x = np.floor(1024 * np.vstack([plain, plain[:1]])).astype(np.int64) + 100_000
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    white = np.array([got[i]["whitened"] for i in [*range(300), 1000]])
    expected = (x - x.mean(axis=0)) @ vectors[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    assert np.allclose(np.abs(white), np.abs(expected), atol=1e-8)
    assert np.allclose(white.T @ white / 301, np.eye(3), atol=1e-9)
    assert [got[i]["deviation"] for i in range(300)] == ((301 * x - x.sum(axis=0)) ** 2).sum(axis=1)[:300].tolist()
    assert np.allclose(got[0]["explained"], values[::-1][:3] / values.sum())
    assert got[0]["n"] == 301 and got[0]["identity_error"] < 1e-9
    # Two vectors vary along one line only.
    assert got[2000]["n"] == 2 and abs(got[2000]["whitened"][0]) == pytest.approx(1) and got[2000]["whitened"][1] == 0 and got[2000]["identity_error"] == pytest.approx(1)


def test_whiten_odd_tables(spark):
    assert whitening.whiten(spark.createDataFrame([], VECTORS)).collect() == []
    same = whitening.whiten(spark.createDataFrame([(1, [0.5, 0.5], ""), (2, [0.5, 0.5], "")], VECTORS)).collect()
    assert [r["whitened"] for r in same] == [[0, 0]] * 2 and same[0]["deviation"] == 0


def test_distances_beyond_64_bits():
    own = whitening.Whitening(3 * 10**9, np.array([0, 0]), np.eye(2), np.ones(2), np.ones(2))
    assert own.distances(np.array([[0, 1], [2, 0]])) == [9 * 10**18, None]
