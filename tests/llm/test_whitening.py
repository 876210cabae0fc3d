"""Whitening against numpy's own eigenvectors, on made-up vectors with odd rows among them."""

from __future__ import annotations

import numpy as np
import pytest

from snaplake.llm import whitening as W


@pytest.mark.parametrize("spectrum", [np.ones(40), np.exp(-np.arange(90) / 6), np.repeat([3.0, 1.0, 0.0], [20, 15, 5]), np.ones(1)], ids=["flat", "steep", "clusters", "single"])
def test_components_equal_a_full_decomposition(spectrum):
    turn, _ = np.linalg.qr(np.random.default_rng(2).standard_normal((len(spectrum), len(spectrum))))
    matrix = (turn * spectrum) @ turn.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = W.strongest_components(matrix, 32)
    assert len(values) == min(32, (spectrum > 1e-12 * spectrum.sum()).sum())
    assert np.allclose(values, np.sort(spectrum)[::-1][: len(values)], atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


@pytest.mark.parametrize("strong", [0, 9])
def test_components_are_found_among_nearly_equal_ones(strong):
    # Covariances as many vectors without a preferred direction give them, some with a few strong directions added.
    for seed in range(40):
        rng = np.random.default_rng(seed)
        noise, axes = rng.standard_normal((64, 64)), rng.standard_normal((64, strong))
        matrix = 100 * np.eye(64) + (noise + noise.T) / 10 ** (seed % 4) + axes @ axes.T
        values, vectors = W.strongest_components(matrix, 32)
        assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:32], rtol=1e-12)
        assert np.allclose(matrix @ vectors, vectors * values, atol=1e-9)


def test_inertia_counts_eigenvalues():
    a = np.random.default_rng(3).standard_normal((30, 30))
    shifts = np.linspace(-12, 12, 25)
    expected = (np.linalg.eigvalsh(a + a.T)[None] > shifts[:, None]).sum(axis=1)
    assert (W.count_above(*W._tridiagonal(a + a.T), shifts) == expected).all()


def test_whitened_vectors_equal_numpy(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((300, 6)) * [3, 2, 1, 0.5, 0.3, 0.2]
    odd = [(900, None), (901, []), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (903, [float("nan")] * 6), (904, [float("inf")] * 6), (905, [1.0, 2.0])]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>").repartition(3)
    model = W.fit_whitening(rows, most=4)
    found = {r.vec_id: r for r in W.whiten(rows, model).collect()}
    assert sorted(found) == list(range(300))
    steps = np.floor(vectors * 64).astype(int) + 1_000_000
    centred = steps - steps.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / 300)
    expected = (centred @ axes / np.sqrt(values))[:, ::-1][:, :4]
    whitened = np.array([found[i].whitened for i in range(300)])
    assert np.allclose(whitened, expected * np.sign((whitened * expected).sum(axis=0)), atol=1e-9)
    assert [found[i].deviation for i in range(300)] == ((300 * steps - steps.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert W.identity_error(rows, model) < 1e-12


def test_vectors_without_variance_or_beyond_64_bits(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (None, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert [(r.whitened, r.deviation) for r in W.whiten(same, W.fit_whitening(same)).collect()] == [([], 0), ([], 0)]
    assert W.fit_whitening(same.where("false")) is None
    huge = spark.createDataFrame([(1, [1e300]), (2, [-1e300])], "vec_id long, embedding array<double>")
    assert {r.deviation for r in W.whiten(huge, W.fit_whitening(huge)).collect()} == {None}
