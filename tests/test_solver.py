"""The classifier's optimiser against a small Newton solver, and cleaning
against Python's ASCII codec on random text."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from stargaze.functions.text import strip_non_ascii
from stargaze.operators import modeling


def _newton(x: np.ndarray, y: np.ndarray, iterations: int = 50, ridge: float = 0.0) -> np.ndarray:
    """Intercept and weights; ``ridge`` penalises the weights of standardised features."""
    a = np.hstack([np.ones((len(x), 1)), x])
    penalty = len(x) * ridge * np.append(0, x.var(axis=0, ddof=1))
    w = np.zeros(a.shape[1])
    for _ in range(iterations):
        p = 1 / (1 + np.exp(-a @ w))
        grad = a.T @ (y - p) - penalty * w
        hess = a.T @ (a * (p * (1 - p))[:, None]) + np.diag(penalty)
        w = w + np.linalg.solve(hess, grad)
    return w


def _noisy(spark, scale=(1.0, 1.0, 1.0)):
    """Made-up, non-separable data: three features and noisy labels."""
    rng = np.random.default_rng(11)
    x = rng.normal(size=(600, 3))
    truth = np.array([-0.3, 1.2, -0.8, 0.5])
    p = 1 / (1 + np.exp(-(truth[0] + x @ truth[1:])))
    y = (rng.random(600) < p).astype(float)
    x = x * scale
    df = spark.createDataFrame([(Vectors.dense(row.tolist()), float(label)) for row, label in zip(x, y)], ["features", "label"])
    return x, y, df


def test_unpenalised_fit_matches_newton(spark):
    x, y, df = _noisy(spark)
    model = modeling.logistic(modeling.Candidate(max_iter=200, tol=1e-12)).fit(df)
    want = _newton(x, y)
    assert model.intercept == pytest.approx(want[0], abs=1e-4)
    assert model.coefficients.toArray() == pytest.approx(want[1:], abs=1e-4)


def test_ridge_fit_matches_newton(spark):
    x, y, df = _noisy(spark, (1.0, 20.0, 0.1))
    model = modeling.logistic(modeling.Candidate(0.4, 0.0, max_iter=1000, tol=1e-12)).fit(df)
    want = _newton(x, y, ridge=0.4)
    assert model.intercept == pytest.approx(want[0], abs=1e-5)
    assert model.coefficients.toArray() == pytest.approx(want[1:], rel=1e-4)


def test_lasso_fit_is_optimal(spark):
    """Zero weights have a gradient within the penalty, the others one that equals it."""
    x, y, df = _noisy(spark, (1.0, 20.0, 0.1))
    model = modeling.logistic(modeling.Candidate(0.1, 1.0, max_iter=1000, tol=1e-12)).fit(df)
    weights = model.coefficients.toArray()
    gradient = x.T @ (y - 1 / (1 + np.exp(-model.intercept - x @ weights))) / len(x) / x.std(axis=0, ddof=1)
    assert 0 < np.count_nonzero(weights) < 3
    assert np.where(weights == 0, np.abs(gradient) <= 0.1, np.isclose(gradient, 0.1 * np.sign(weights), atol=1e-4)).all()


def test_cleaning_matches_the_ascii_codec_on_random_text(spark):
    rng = random.Random(5)
    alphabet = [chr(c) for c in list(range(32, 127)) + list(range(160, 800)) + list(range(0x3040, 0x30FF))] + ["😀", "🎉", "\t", "\n"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 40))) for _ in range(300)]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(strip_non_ascii("s")).collect()]
    assert got == [t.encode("ascii", "ignore").decode("ascii") for t in texts]
