"""Whitening against a direct eigendecomposition, on small made-up vectors."""

import numpy as np
import pytest

from matchflow.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, n int, component string"  # the last two only clash


@pytest.mark.parametrize("values", [[5.0], [3, 3, 3], [9, 4, 4, 4, 1e-9, 0], list(range(1, 41)), [1 + 1e-7 * i for i in range(8)]])
def test_components_match_the_spectrum(values):
    random = np.random.default_rng(len(values))
    q, _ = np.linalg.qr(random.normal(size=(len(values), len(values))))
    a = (q * np.array(values)) @ q.T
    a = (a + a.T) / 2
    found, vectors = whitening.components(a)
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-12 * max(values))
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
    assert np.allclose(a @ vectors, vectors * found, atol=1e-12 * max(values))


def test_whitened_rows(spark):
    random = np.random.default_rng(9)
    made = (random.normal(size=(500, 40)) @ random.normal(size=(40, 40))).astype(np.float32)
    made[7] = made[8]
    wrong = [(600, None, 1, "x"), (601, [float("nan")] * 40, 1, "x"), (602, [None] * 40, 1, "x"), (603, [], 1, "x"), (604, [float("inf")] * 40, 1, "x")]
    table = spark.createDataFrame([(i, v.tolist(), 1, "x") for i, v in enumerate(made)] + wrong, SCHEMA).repartition(3)
    got = {}
    for r in whitening.whitened_components(table).collect():
        got.setdefault(r["vec_id"], []).append(r)
    x = np.floor(64 * made.astype(float)).astype(np.int64) + 1_000_000
    covariance = np.cov(x.T, bias=True)
    values, vectors = np.linalg.eigh(covariance)
    expected = (x - x.mean(axis=0)) @ vectors[:, ::-1] / np.sqrt(values[::-1])
    sign = np.sign([got[0][k]["whitened"] for k in range(32)]) * np.sign(expected[0, :32])
    assert sorted(got) == list(range(500))
    for i in range(500):
        rows = sorted(got[i], key=lambda r: r["component"])
        assert [r["component"] for r in rows] == list(range(1, 33)) and {r["n"] for r in rows} == {500}
        assert {r["deviation"] for r in rows} == {sum((500 * int(a) - int(s)) ** 2 for a, s in zip(x[i], x.sum(axis=0)))}
        assert np.allclose([r["whitened"] for r in rows], expected[i, :32] * sign, atol=1e-7)
        assert np.allclose([r["explained"] for r in rows], values[::-1][:32] / values.sum())
        assert rows[0]["identity_error"] < 1e-6


def test_few_vectors(spark):
    assert whitening.whitened_components(spark.createDataFrame([], SCHEMA)).collect() == []
    one = whitening.whitened_components(spark.createDataFrame([(1, [1.0, 2.0], 1, "x")], SCHEMA)).collect()
    assert [(r["component"], r["deviation"], r["whitened"]) for r in one] == [(1, 0, 0.0), (2, 0, 0.0)]
