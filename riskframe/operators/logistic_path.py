"""Logistic regressions with several penalties over the same rows, fitted together.

Each pass over the rows sums, for every setting, the loss, its gradient and
its curvature at that setting's coefficients; the sums of all tasks meet in
one group per setting, which solves for the next coefficients. A handful of
such passes reaches the optimum that gradient methods need hundreds for, and
only coefficients and losses come back to the driver.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Setting = tuple[float, str]  # C and penalty, as in scikit-learn
TOLERANCE = 1e-9
# Rows multiplied at once; their matrix of inputs fits a core's cache.
SLICE_ROWS = 1000

# Workers receive these functions by value, so they don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def penalised_minimum(curvature: np.ndarray, slope: np.ndarray, l1: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The ``b`` with the least ``b'Hb / 2 - slope'b + sum(l1 * |b|)``, for positive definite H.

    With known signs the minimum is a linear system. A coefficient that would
    change its sign on the way there stops at zero and leaves the system; once
    none does, the zero coefficient with most to gain joins, until none gains.
    """
    b, sign = start.copy(), np.sign(start)
    used = (sign != 0) | (l1 == 0)
    for _ in range(20 * len(b)):
        exact = np.zeros_like(b)
        exact[used] = np.linalg.solve(curvature[np.ix_(used, used)], (slope - l1 * sign)[used])
        crossing = np.flatnonzero(used & (l1 > 0) & (exact * sign < 0))
        if len(crossing):
            shares = b[crossing] / (b[crossing] - exact[crossing])
            b += shares.min() * (exact - b)
            first = crossing[shares.argmin()]
            b[first], sign[first], used[first] = 0.0, 0.0, False
            continue
        b = exact
        pull = slope - curvature @ b
        gain = np.where(used, -np.inf, np.abs(pull) - l1 * (1 + 1e-9))
        best = gain.argmax()
        if gain[best] <= 0:
            break
        sign[best], used[best] = np.sign(pull[best]), True
    return b


def _penalties(setting: Setting, width: int) -> tuple[np.ndarray, np.ndarray]:
    """L1 and L2 strength per coefficient; the last one, the intercept, is free."""
    strength = np.append(np.full(width - 1, 1.0 / setting[0]), 0.0)
    none = np.zeros(width)
    return (strength, none) if setting[1] == "l1" else (none, strength)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The batch's ``inputs`` with a column of ones for the intercept."""
    x = batch.column("inputs").flatten().to_numpy().reshape(batch.num_rows, -1)
    return np.hstack([x, np.ones((len(x), 1))])


def _next_coefficients(rows: DataFrame, label: str, weight: str, settings: Sequence[Setting],
                       points: dict[int, np.ndarray]) -> dict[int, tuple[float, np.ndarray]]:
    """Per setting, the penalised loss at its point and the minimum of the quadratic model around it."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {}
        for batch in (b.slice(at, SLICE_ROWS) for b in batches for at in range(0, b.num_rows, SLICE_ROWS)):
            x = _matrix(batch)
            y, w = (batch.column(c).to_numpy(zero_copy_only=False).astype(float) for c in (label, weight))
            for i, b in points.items():
                margin = x @ b
                p = 1.0 / (1.0 + np.exp(-np.clip(margin, -500, 500)))
                root = x * np.sqrt(w * p * (1 - p))[:, None]
                part = np.concatenate([[w @ (np.logaddexp(0, margin) - y * margin)], x.T @ (w * (p - y)),
                                       (root.T @ root).ravel()])
                total[i] = total[i] + part if i in total else part
        if total:
            yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(list(total.values()))],
                                             ["setting", "sums"])

    def solve(parts: pd.DataFrame) -> pd.DataFrame:
        i = int(parts["setting"].iloc[0])
        b = points[i]
        n = len(b)
        total = np.sum(np.stack(parts["sums"].to_list()), axis=0)
        gradient, curvature = total[1:n + 1], total[n + 1:].reshape(n, n)
        l1, l2 = _penalties(settings[i], n)
        loss = total[0] + l1 @ np.abs(b) + l2 @ b ** 2 / 2
        # Inputs may depend on each other. This keeps the system solvable; it holds steps back, not the optimum.
        curvature = curvature + np.eye(n) * (1e-9 * np.trace(curvature) / n + 1e-12)
        step = penalised_minimum(curvature + np.diag(l2), curvature @ b - gradient, l1, b)
        return pd.DataFrame({"setting": [i], "loss": [loss], "coefficients": [step]})

    found = (rows.mapInArrow(sums, "setting int, sums array<double>").groupBy("setting")
             .applyInPandas(solve, "setting int, loss double, coefficients array<double>").collect())
    return {r["setting"]: (r["loss"], np.array(r["coefficients"])) for r in found}


def fit_settings(rows: DataFrame, width: int, settings: Sequence[Setting], max_iter: int,
                 label: str, weight: str) -> list[np.ndarray]:
    """Coefficients, the intercept last, of a weighted logistic regression per setting.

    ``rows`` hold ``label``, ``weight`` and an array ``inputs`` of ``width``
    numbers. A step that makes the loss worse is halved. A setting is done
    when a step no longer lowers its loss by a billionth, or after
    ``max_iter`` steps.
    """
    best = [np.zeros(width + 1) for _ in settings]
    least = [np.inf] * len(settings)
    points = dict(enumerate(best))
    for _ in range(max_iter + 1):
        following = {}
        for i, (loss, step) in _next_coefficients(rows, label, weight, settings, points).items():
            if loss > least[i] * (1 + TOLERANCE):
                following[i] = (best[i] + points[i]) / 2
                continue
            if least[i] - loss > TOLERANCE * loss:
                following[i] = step
            best[i], least[i] = points[i], loss
        points = following
        if not points:
            break
    return best


def score_settings(rows: DataFrame, keep: Sequence[str], settings: Sequence[Setting],
                   coefficients: Sequence[np.ndarray]) -> DataFrame:
    """``C, penalty``, the ``keep`` columns and the probability ``score`` of every row under every setting."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins = _matrix(batch) @ np.column_stack(coefficients)
            for (c, penalty), margin in zip(settings, margins.T):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(margin), float(c))), pa.array([penalty] * len(margin), pa.string()),
                     *[batch.column(k) for k in keep], pa.array(1.0 / (1.0 + np.exp(-np.clip(margin, -500, 500))))],
                    ["C", "penalty", *keep, "score"])

    kept = "".join(f"`{k}` {rows.schema[k].dataType.simpleString()}, " for k in keep)
    return rows.select(*keep, F.col("inputs")).mapInArrow(score, f"C double, penalty string, {kept}score double")
