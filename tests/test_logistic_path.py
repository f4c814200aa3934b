"""Logistic regressions fitted together: the same optimum as one fit at a time, in few passes."""

import numpy as np
import pytest

from riskframe.operators import logistic_path as LP

SETTINGS = [(0.05, "l1"), (0.05, "l2"), (10.0, "l1"), (10.0, "l2")]


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up inputs; the fourth repeats the first, and the last is rarely set.
    rng = np.random.default_rng(5)
    x = rng.normal(size=(500, 5))
    x[:, 3], x[:, 4] = x[:, 0], rng.random(500) < 0.02
    y = (x @ [1.0, -2.0, 0.1, 0.0, 3.0] + rng.normal(size=500) > 0.5).astype(float)
    return spark.createDataFrame([(i, t, 0.5 + i % 2, r) for i, (t, r) in enumerate(zip(y.tolist(), x.tolist()))],
                                 "id long, TARGET double, weight double, inputs array<double>").repartition(3).cache()


def test_weak_penalties_are_solved_exactly():
    rng = np.random.default_rng(1)
    a = rng.normal(size=(60, 40)) * np.logspace(0, -3, 40)
    curvature, slope = a.T @ a + 1e-6 * np.eye(40), a.T @ rng.normal(size=60)
    l1 = np.append(np.full(39, 1e-3), 0.0)
    b = LP.penalised_minimum(curvature, slope, l1, np.zeros(40))
    pull = slope - curvature @ b
    assert np.allclose(pull[b != 0], (l1 * np.sign(b))[b != 0], atol=1e-9)
    assert (np.abs(pull[b == 0]) <= l1[b == 0] * (1 + 1e-6)).all()
