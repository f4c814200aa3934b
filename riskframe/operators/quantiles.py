"""Exact and approximate quantiles that scale with the data.

Spark's exact ``percentile``/``median`` aggregates hold every distinct value of
a group in one task.  ``exact_quantiles`` avoids that with two passes:

1. ``percentile_approx`` (rank error at most n / accuracy) brackets each
   target rank by two values ``[lo, hi]`` whose true ranks lie below and above
   the target. The brackets are computed once and broadcast.
2. A second pass counts the values below ``lo`` and counts each distinct value
   inside ``[lo, hi]``; only that narrow window (about 6n / accuracy values)
   is ordered to pick the exact order statistics.

Quantiles use linear interpolation between order statistics, at 0-based
position ``p * (n - 1)`` (the usual definition of ``median`` and pandas'
``quantile``).  Groups smaller than ``accuracy`` skip the bracket and are
ordered whole, which is cheap at that size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.expressions import quote, sql_string, value_sql
from riskframe.operators.joins import bounded_broadcast

DEFAULT_ACCURACY = 10000


def quantile_name(p: float) -> str:
    """Result column of probability ``p``: ``q50`` for 0.5, ``q25`` for 0.25."""
    return "q" + format(p * 100, "g").replace(".", "_")


def stack_values(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (),
                 name: str = "column_name", value: str = "value") -> DataFrame:
    """Long form ``by..., column_name, value`` of numeric columns, missing values removed."""
    pairs = ", ".join(
        f"named_struct('{name}', {sql_string(c)}, '{value}', CAST({value_sql(df, c)} AS DOUBLE))"
        for c in cols)
    stacked = df.selectExpr(*[quote(b) for b in by], f"inline(array({pairs}))")
    return stacked.where(F.col(value).isNotNull())


def exact_quantiles_long(stacked: DataFrame, probs: Sequence[float], by: Sequence[str] = (),
                         name: str = "column_name", value: str = "value",
                         accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Exact interpolated quantiles of a long table.

    Returns one row per ``by..., column_name, p`` with ``n`` (values) and ``q``.
    """
    keys = [*by, name]
    margin = 3.0 / accuracy
    lo_probs = [max(0.0, p - margin) for p in probs]
    hi_probs = [min(1.0, p + margin) for p in probs]
    brackets = stacked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, lo_probs, accuracy).alias("_lo"),
        F.percentile_approx(value, hi_probs, accuracy).alias("_hi"),
    )
    # One row per (group, column, p) with the bracket; small groups are taken whole.
    small = F.col("n") <= F.lit(accuracy)
    per_p = brackets.select(*keys, "n", F.posexplode(F.array(*[F.lit(p) for p in probs])).alias("_i", "p"),
                            "_lo", "_hi")
    per_p = per_p.select(
        *keys, "n", "p",
        F.when(small | (F.col("p") - F.lit(margin) <= 0), F.lit(float("-inf")))
         .otherwise(F.element_at("_lo", F.col("_i") + 1)).alias("_lo"),
        F.when(small | (F.col("p") + F.lit(margin) >= 1), F.lit(float("inf")))
         .otherwise(F.element_at("_hi", F.col("_i") + 1)).alias("_hi"),
        (F.col("p") * (F.col("n") - 1)).alias("_pos"),
    )
    per_p = bounded_broadcast(per_p)
    tagged = stacked.join(per_p, on=keys, how="inner")
    below = tagged.groupBy(*keys, "p").agg(F.count_if(F.col(value) < F.col("_lo")).alias("_below"))
    window = (tagged.where((F.col(value) >= F.col("_lo")) & (F.col(value) <= F.col("_hi")))
              .groupBy(*keys, "p", value).agg(F.count(F.lit(1)).alias("_c")))
    order = Window.partitionBy(*keys, "p").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (window.join(below, on=[*keys, "p"], how="inner")
              .withColumn("_cum", F.sum("_c").over(order) + F.col("_below")))
    meta = per_p.select(*keys, "p", "n", "_pos")
    picked = ranked.join(meta, on=[*keys, "p"], how="inner").groupBy(*keys, "p", "n", "_pos").agg(
        F.min(F.when(F.col("_cum") > F.floor("_pos"), F.col(value))).alias("_v_lo"),
        F.min(F.when(F.col("_cum") > F.ceil("_pos"), F.col(value))).alias("_v_hi"),
    )
    frac = F.col("_pos") - F.floor("_pos")
    return picked.select(
        *keys, "p", "n",
        (F.col("_v_lo") + frac * (F.col("_v_hi") - F.col("_v_lo"))).alias("q"),
    )


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float],
                    by: Sequence[str] = (), accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Exact quantiles of numeric columns, optionally per group.

    One row per ``by..., column_name`` with ``n`` and one column per
    probability named by :func:`quantile_name` (``q50`` for the median).
    Groups or columns without values get no row.
    """
    long = exact_quantiles_long(stack_values(df, cols, by), probs, by, accuracy=accuracy)
    wide = long.groupBy(*by, "column_name", "n").agg(*[
        F.first(F.when(F.col("p") == F.lit(p), F.col("q")), ignorenulls=True).alias(quantile_name(p))
        for p in probs])
    return wide


def exact_medians(df: DataFrame, cols: Sequence[str], accuracy: int = DEFAULT_ACCURACY) -> dict:
    """Exact median of each column over all rows, as Python numbers (None when empty)."""
    rows = exact_quantiles(df, cols, [0.5], accuracy=accuracy).collect()
    found = {r["column_name"]: r["q50"] for r in rows}
    return {c: found.get(c) for c in cols}
