"""Whitening against numpy's eigendecomposition."""

import numpy as np
import pytest

from roastery.llm.whitening import bidiagonalise, fit_whitening, whiten, whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>, deviation string"


def plain(vectors, components):
    """n, sums, variances (falling) and whitened vectors up to sign."""
    steps = np.floor(64 * np.asarray(vectors, np.float32).astype(np.float64))
    fit = np.unique(steps, axis=0)
    centred = fit - fit.mean(axis=0)
    e, v = np.linalg.eigh(centred.T @ centred / len(fit))
    e, v = e[::-1][:components], v[:, ::-1][:, :components]
    return fit, e, (steps - fit.mean(axis=0)) @ v / np.sqrt(e)


def test_equals_eigendecomposition(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((700, 12)) * np.linspace(3, 0.2, 12) + rng.standard_normal(12)
    vectors = np.concatenate([vectors, np.repeat(vectors[:1], 400, axis=0)])
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(-1, None, "x"), (-2, [None] * 12, "x"), (-3, [float("inf")] * 12, "x"), (-4, [float("nan")] * 12, "x"), (-5, [1.0], "x"), (-6, [], None)]
    df = spark.createDataFrame(rows + odd, SCHEMA)
    model = fit_whitening(df, components=5)
    fit, e, z = plain(vectors, 5)
    assert model.n == len(fit) == 700 and model.identity_error < 1e-9
    np.testing.assert_allclose(model.variances, e, rtol=1e-10)
    assert model.total == pytest.approx(fit.var(axis=0).sum(), rel=1e-12)
    found = {r["vec_id"]: r for r in whiten(df, model).collect()}
    assert sorted(found) == list(range(len(vectors)))
    got = np.array([found[i]["whitened"] for i in range(len(vectors))])
    np.testing.assert_allclose(got * np.sign(got[0]), z * np.sign(z[0]), atol=1e-8)
    steps = np.floor(64 * vectors.astype(np.float32).astype(np.float64)).astype(int)
    assert [found[i]["deviation"] for i in range(50)] == [int(sum((700 * x - s) ** 2 for x, s in zip(v, model.sums, strict=True))) for v in steps[:50]]


@pytest.mark.parametrize("spread", [[5, 5, 5, 5, 1, 1], [9, 4, 0, 0, 0, 0], [1e4, 1, 1e-2, 1e-3, 0, 0], [1, 1, 1, 1, 1, 1]])
def test_equal_and_flat_directions(spread):
    rng = np.random.default_rng(1)
    turn = np.linalg.qr(rng.standard_normal((6, 6)))[0]
    x = np.linalg.qr(rng.standard_normal((50, 6)))[0] * spread @ turn

    def multiply(w):
        p = x @ w
        return x.T @ p, float(p @ p)
    values, vectors = bidiagonalise(multiply, 6, 4)
    np.testing.assert_allclose(values, sorted(spread, reverse=True)[:4], atol=1e-9 * max(spread))
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(4), atol=1e-12)
    np.testing.assert_allclose(np.linalg.norm(x @ vectors, axis=0), values, atol=1e-9 * max(spread))


def test_few_or_no_vectors(spark, scratch):
    for rows in ([], [(1, None, None)], [(1, [0.5, 0.5], None)], [(1, [0.5, 0.5], None), (2, [0.5, 1.5], None)]):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{scratch}/embeddings.parquet")
        found = whitened_embeddings(spark, scratch).collect()
        assert sorted((r["vec_id"], r["component"], round(abs(r["whitened"]), 9)) for r in found) == ([(1, 1, 1.0), (2, 1, 1.0)] if len(rows) == 2 else [])
