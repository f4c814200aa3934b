"""Exact quantiles through the bracket-and-select path, against NumPy."""

import numpy as np
import pytest

from riskframe.operators.quantiles import exact_quantiles, exact_quantiles_long, stack_values


@pytest.mark.parametrize("accuracy", [50, 500, 10000])
def test_bracketed_quantiles_equal_numpy(spark, accuracy):
    rng = np.random.default_rng(7)
    # Made-up values with many ties and two groups of different sizes.
    a = np.round(rng.gamma(2.0, 3.0, size=6000), 1)
    b = rng.integers(0, 40, size=2501).astype(float)
    rows = [("a", float(v)) for v in a] + [("b", float(v)) for v in b] + [("b", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in exact_quantiles(df, ["v"], [0.25, 0.5, 0.75], by=["g"], accuracy=accuracy).collect()}
    for g, vals in (("a", a), ("b", b)):
        assert got[g].n == len(vals)
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert getattr(got[g], name) == pytest.approx(np.quantile(vals, p), abs=1e-12)


def test_extreme_probabilities(spark):
    vals = [float(v) for v in range(1, 1001)]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    long = exact_quantiles_long(stack_values(df, ["v"]), [0.0, 0.001, 0.999, 1.0], accuracy=50).collect()
    got = {r.p: r.q for r in long}
    for p in (0.0, 0.001, 0.999, 1.0):
        assert got[p] == pytest.approx(np.quantile(vals, p), abs=1e-12)
