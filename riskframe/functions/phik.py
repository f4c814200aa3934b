"""Phi-k correlation from a contingency table's size and Pearson chi-square.

Phi-k (Baak, Koopman, Snoek and Klous, 2020) is the correlation ``rho`` of a
standard bivariate normal which, cut on an even ``r x k`` grid over
``[-5, 5]^2``, reproduces the observed excess chi-square:

    S(rho) / S(1) = (chi2 - dof) / (n (min(r, k) - 1) - dof),
    S(rho) = sum over cells of (p_rho - p_0)^2 / p_0,   dof = (r - 1)(k - 1).

It depends only on ``(r, k, n, chi2)``, so Spark computes the contingency
tables and chi-square, and this helper only solves for ``rho`` (a handful of
numbers per column pair).

The bivariate normal cell masses use the identity
``Phi2(x, y; rho) - Phi(x) Phi(y) = (1 / 2 pi) * integral_0^asin(rho)
exp(-(x^2 + y^2 - 2 x y sin t) / (2 cos^2 t)) dt``, evaluated with
Gauss-Legendre quadrature, and the root is found by bisection (``S`` grows
with ``rho``).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(200)
_GRID_LIMIT = 5.0


def _phi(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.vectorize(math.erf)(x / math.sqrt(2.0)))


_GRIDS: dict = {}


def _grid(r: int, k: int):
    if (r, k) not in _GRIDS:
        _GRIDS[(r, k)] = _make_grid(r, k)
    return _GRIDS[(r, k)]


def _make_grid(r: int, k: int):
    xs = np.linspace(-_GRID_LIMIT, _GRID_LIMIT, r + 1)
    ys = np.linspace(-_GRID_LIMIT, _GRID_LIMIT, k + 1)
    px, py = np.diff(_phi(xs)), np.diff(_phi(ys))
    p0 = np.outer(px, py)
    # Mass of each cell when the two variables are equal (rho = 1).
    lo = np.maximum.outer(xs[:-1], ys[:-1])
    hi = np.minimum.outer(xs[1:], ys[1:])
    p1 = np.where(hi > lo, _phi(np.where(hi > lo, hi, 0.0)) - _phi(np.where(hi > lo, lo, 0.0)), 0.0)
    s1 = float(np.sum((p1 - p0) ** 2 / p0))
    return xs, ys, p0, s1


def _excess(xs: np.ndarray, ys: np.ndarray, rho: float) -> np.ndarray:
    """Phi2(x, y; rho) - Phi(x) Phi(y) at every grid corner."""
    theta = math.asin(rho)
    t = 0.5 * theta * (_NODES + 1.0)
    w = 0.5 * theta * _WEIGHTS
    x = xs[:, None, None]
    y = ys[None, :, None]
    s, c2 = np.sin(t), np.cos(t) ** 2
    integrand = np.exp(-(x * x + y * y - 2.0 * x * y * s) / (2.0 * c2))
    return (integrand * w).sum(axis=2) / (2.0 * math.pi)


def excess_ratio(r: int, k: int, rho: float) -> float:
    """``S(rho) / S(1)`` on the even ``r x k`` grid."""
    xs, ys, p0, s1 = _grid(r, k)
    d = _excess(xs, ys, rho)
    cell = d[1:, 1:] - d[:-1, 1:] - d[1:, :-1] + d[:-1, :-1]
    return float(np.sum(cell ** 2 / p0)) / s1


def phik_from_chi2(r: int, k: int, n: int, chi2: float, tol: float = 1e-6) -> float | None:
    """Phi-k of an ``r x k`` table with ``n`` rows and Pearson chi-square ``chi2``.

    None when either side has fewer than two levels; 0 at or below the
    degrees of freedom; 1 at or above the maximum ``n (min(r, k) - 1)``.
    """
    if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in (r, k, n, chi2)):
        return None
    r, k, n = int(r), int(k), int(n)
    if r < 2 or k < 2 or n <= 0:
        return None
    dof = (r - 1) * (k - 1)
    top = n * (min(r, k) - 1)
    if chi2 <= dof:
        return 0.0
    if chi2 >= top:
        return 1.0
    target = (chi2 - dof) / (top - dof)
    lo, hi = 0.0, 1.0
    while hi - lo > tol:
        mid = 0.5 * (lo + hi)
        if excess_ratio(r, k, mid) < target:
            lo = mid
        else:
            hi = mid
    return 0.5 * (lo + hi)


def phik_series(r: pd.Series, k: pd.Series, n: pd.Series, chi2: pd.Series) -> pd.Series:
    """Phi-k for each row of four aligned Series (the body of an Arrow-batched UDF)."""
    out = [phik_from_chi2(a, b, c, d) for a, b, c, d in zip(r, k, n, chi2)]
    return pd.Series(out, dtype="float64")
