"""Mixed-type association: binned contingency tables, chi-square, phi-k, Pearson.

Numeric columns (flags too) are cut into equal-width bins over their observed
range; strings are their own levels.  Chosen column pairs are counted in one
pass: each row emits one ``(pair, level_a, level_b)`` record per pair, and
partial aggregation collapses them map-side, so the shuffle carries at most
one record per occupied cell per task.  For all pairs of many columns, each
row is a sparse vector of the levels it holds instead, and the Gram matrix of
those vectors has every cell of every pair.  Chi-square comes from the small
table of cells; only the phi-k root solve, which needs four numbers per pair,
runs in Python (an Arrow-batched pandas UDF).
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark import cloudpickle
from pyspark.ml.feature import CountVectorizerModel
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from riskframe.functions.expressions import quote, sql_string
from riskframe.functions import phik as phik_module
from riskframe.session import materialize

# A Gram matrix of so many levels takes 32 MB in each task.
MAX_GRAM_LEVELS = 2000


def _is_numeric(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, NumericType)


def binned_levels(df: DataFrame, cols: Sequence[str], bins: int = 10) -> DataFrame:
    """Replace each column by its level as text: a bin number for numbers, the value for strings.

    Bin ``k`` covers ``(lo + (k-1)w, lo + kw]`` and the first also holds
    ``lo``; a constant column has one bin.  NULL and NaN stay NULL.  The
    ranges are two numbers per column, read with one aggregate.
    """
    numeric = [c for c in cols if _is_numeric(df, c)]
    ranges = {}
    if numeric:
        exprs = []
        for i, c in enumerate(numeric):
            v = f"CAST({_value(df, c)} AS DOUBLE)"
            exprs += [f"min({v}) AS lo{i}", f"max({v}) AS hi{i}"]
        row = df.agg(*[F.expr(e) for e in exprs]).first()
        ranges = {c: (row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(numeric)}
    out = []
    for c in cols:
        if c in ranges:
            lo, hi = ranges[c]
            v = f"CAST({_value(df, c)} AS DOUBLE)"
            if lo is None:
                expr = "CAST(NULL AS STRING)"
            elif hi == lo:
                expr = f"CASE WHEN {v} IS NULL THEN NULL ELSE '1' END"
            else:
                w = (hi - lo) / bins
                expr = (f"CASE WHEN {v} IS NULL THEN NULL ELSE CAST(greatest(1, least({bins}, "
                        f"CAST(ceil(({v} - ({lo!r})) / ({w!r})) AS INT))) AS STRING) END")
            out.append(f"{expr} AS {quote(c)}")
        elif isinstance(df.schema[c].dataType, StringType):
            out.append(quote(c))
        else:
            out.append(f"CAST({quote(c)} AS STRING) AS {quote(c)}")
    return df.selectExpr(*out)


def _value(df: DataFrame, c: str) -> str:
    q = quote(c)
    if isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
        return f"(CASE WHEN isnan({q}) THEN NULL ELSE {q} END)"
    return q


def pair_cells(levels: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Occupied cells of every pair's contingency table: ``col_a, col_b, la, lb, o``.

    Each row's levels go into one array, and a ``transform`` over the pair
    indices emits one ``(pair, la, lb)`` record per pair.  The expression
    stays the same size however many pairs there are, so it compiles into
    whole-stage code even for hundreds of pairs.
    """
    cols = sorted({c for p in pairs for c in p})
    pos = {c: i + 1 for i, c in enumerate(cols)}
    left = ", ".join(str(pos[a]) for a, _ in pairs)
    right = ", ".join(str(pos[b]) for _, b in pairs)
    values = ", ".join(quote(c) for c in cols)
    stacked = levels.selectExpr(f"array({values}) AS _lv").selectExpr(
        f"inline(transform(arrays_zip(array({left}), array({right})), "
        f"(p, i) -> named_struct('pair', i, 'la', _lv[p['0'] - 1], 'lb', _lv[p['1'] - 1])))")
    cells = (stacked.where(F.col("la").isNotNull() & F.col("lb").isNotNull())
             .groupBy("pair", "la", "lb").agg(F.count(F.lit(1)).alias("o")))
    names_a = ", ".join(sql_string(a) for a, _ in pairs)
    names_b = ", ".join(sql_string(b) for _, b in pairs)
    return cells.selectExpr(f"element_at(array({names_a}), pair + 1) AS col_a",
                            f"element_at(array({names_b}), pair + 1) AS col_b", "la", "lb", "o")


def chi_square(cells: DataFrame) -> DataFrame:
    """Per pair: ``n``, occupied levels ``r`` (a side) and ``k`` (b side), Pearson ``chi2``.

    ``chi2 = n * (sum of O^2 / (row total * column total) - 1)`` over occupied cells.
    """
    pair = ["col_a", "col_b"]
    with_totals = cells.select(
        *pair, "la", "lb", "o",
        F.sum("o").over(Window.partitionBy(*pair, "la")).alias("_row"),
        F.sum("o").over(Window.partitionBy(*pair, "lb")).alias("_col"),
    )
    return with_totals.groupBy(*pair).agg(
        F.sum("o").cast("long").alias("n"),
        F.count_distinct("la").cast("long").alias("r"),
        F.count_distinct("lb").cast("long").alias("k"),
        F.sum(F.col("o").cast("double") * F.col("o") / (F.col("_row").cast("double") * F.col("_col"))).alias("_s"),
    ).select(*pair, "n", "r", "k", (F.col("n") * (F.col("_s") - F.lit(1.0))).alias("chi2"))


def level_gram(levels: DataFrame, cols: Sequence[str], max_levels: int = MAX_GRAM_LEVELS
               ) -> tuple[np.ndarray, list[slice]] | None:
    """How many rows hold each two levels, and which rows of that matrix are the levels of each column.

    None if the columns have more than ``max_levels`` levels together.
    """
    held = levels.select(F.array_compact(F.array(*(
        F.concat(F.lit(f"{i:05d}="), F.col(quote(c))) for i, c in enumerate(cols)))).alias("held"))
    distinct = held.select(F.explode("held").alias("level")).distinct().limit(max_levels + 1).collect()
    names = sorted(r["level"] for r in distinct)
    if not names or len(names) > max_levels:
        return None
    vectors = CountVectorizerModel.from_vocabulary(names, "held", "vector").transform(held).select("vector")
    gram = RowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "vector")).computeGramianMatrix().toArray()
    ends = np.searchsorted([int(n[:5]) for n in names], range(len(cols) + 1))
    return gram, [slice(a, b) for a, b in zip(ends, ends[1:])]


def gram_chi_square(gram: np.ndarray, places: Sequence[slice], cols: Sequence[str]) -> list[tuple]:
    """:func:`chi_square` of every pair of columns that have rows in common, from their Gram matrix."""
    out = []
    for (a, at_a), (b, at_b) in combinations(zip(cols, places), 2):
        cells = gram[at_a, at_b]
        cells = cells[cells.any(axis=1)][:, cells.any(axis=0)]
        if cells.size:
            n, (r, k) = cells.sum(), cells.shape
            expected = np.outer(cells.sum(axis=1), cells.sum(axis=0))
            out.append((a, b, int(n), r, k, float(n * ((cells ** 2 / expected).sum() - 1))))
    return out


def with_phik(stats: DataFrame) -> DataFrame:
    """Add ``phik`` from ``r, k, n, chi2`` (one small solve per pair, Arrow-batched).

    The solver module is shipped to the Python workers with the function, so
    they need nothing installed beyond NumPy and pandas.
    """
    cloudpickle.register_pickle_by_value(phik_module)
    phik_udf = F.pandas_udf(phik_module.phik_series, "double")
    return stats.withColumn("phik", phik_udf("r", "k", "n", "chi2"))


def pair_association(df: DataFrame, pairs: Sequence[tuple[str, str]], bins: int = 10) -> DataFrame:
    """``col_a, col_b, n, r, k, chi2, phik`` for each requested pair."""
    cols = sorted({c for p in pairs for c in p})
    levels = binned_levels(df.select(*cols), cols, bins)
    return with_phik(chi_square(pair_cells(levels, pairs)))


def association_with_target(df: DataFrame, features: Sequence[str], target: str,
                            bins: int = 10) -> DataFrame:
    """Association of each feature with the target: ``feature, n, r, k, chi2, phik``."""
    res = pair_association(df, [(f, target) for f in features], bins)
    return res.select(F.col("col_a").alias("feature"), "n", "r", "k", "chi2", "phik")


def association_matrix(df: DataFrame, cols: Sequence[str], bins: int = 10) -> DataFrame:
    """Every unordered pair ``col_a < col_b`` by name, with ``n, chi2, phik``."""
    cols = sorted(cols)
    rows = materialize(df.select(*cols))
    counted = level_gram(binned_levels(rows, cols, bins), cols)
    if counted is None:
        out = pair_association(rows, list(combinations(cols, 2)), bins)
    else:
        out = with_phik(df.sparkSession.createDataFrame(
            gram_chi_square(*counted, cols), "col_a string, col_b string, n long, r long, k long, chi2 double"))
    return out.select("col_a", "col_b", "n", "chi2", "phik")


def rank_by_association(assoc: DataFrame, feature: str = "feature", value: str = "phik") -> DataFrame:
    """Add ``importance_rank`` from 1 by descending association, ties by name, NULL last."""
    w = Window.orderBy(F.col(value).desc_nulls_last(), F.col(feature).asc())
    return assoc.withColumn("importance_rank", F.row_number().over(w))


def high_association_pairs(matrix: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Pairs strictly above ``threshold``, strongest first (each unordered pair once)."""
    return (matrix.where((F.col("col_a") < F.col("col_b")) & (F.col("phik") > F.lit(threshold)))
            .orderBy(F.col("phik").desc(), "col_a", "col_b"))


def pearson_pairs(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation per pair with pairwise deletion: ``col_a, col_b, n, corr``.

    One aggregate computes every pair; a pair with fewer than two complete
    rows, or a constant column among them, gets NULL.
    """
    pairs = list(combinations(sorted(cols), 2))
    exprs = []
    for i, (a, b) in enumerate(pairs):
        va, vb = _value(df, a), _value(df, b)
        both = f"({va} IS NOT NULL AND {vb} IS NOT NULL)"
        exprs += [f"count_if({both}) AS n{i}",
                  f"corr(CASE WHEN {both} THEN {va} END, CASE WHEN {both} THEN {vb} END) AS c{i}",
                  f"stddev_pop(CASE WHEN {both} THEN {va} END) AS sa{i}",
                  f"stddev_pop(CASE WHEN {both} THEN {vb} END) AS sb{i}"]
    structs = ", ".join(
        f"named_struct('col_a', {sql_string(a)}, 'col_b', {sql_string(b)}, 'n', CAST(n{i} AS BIGINT), "
        f"'corr', CASE WHEN n{i} >= 2 AND sa{i} > 0 AND sb{i} > 0 THEN c{i} END)"
        for i, (a, b) in enumerate(pairs))
    return df.agg(*[F.expr(e) for e in exprs]).selectExpr(f"inline(array({structs}))")


def drop_redundant(features: Sequence[str], drop: Sequence[str]) -> list[str]:
    """The feature list without the named redundant features (an explicit choice, not a rule)."""
    return [f for f in features if f not in set(drop)]
