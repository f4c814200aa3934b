"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str, floating: bool = True) -> Column:
    """True for NULL and, for floating-point columns, NaN.

    Pass ``floating=False`` for non-numeric columns, where NaN cannot occur.
    """
    c = col_or_name(c)
    return (c.isNull() | F.isnan(c)) if floating else c.isNull()


def missing_in(df, name: str) -> Column:
    """``is_missing`` for a column of ``df``, NaN-aware only where the type allows."""
    return F.expr(missing_sql(df, name))


def quote(name: str) -> str:
    """A column name quoted for SQL expression text."""
    return "`" + name.replace("`", "``") + "`"


def is_floating(df, name: str) -> bool:
    from pyspark.sql.types import DoubleType, FloatType
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def missing_sql(df, name: str) -> str:
    """SQL text of "value is missing" (NULL, or NaN for floating columns)."""
    q = quote(name)
    return f"({q} IS NULL OR isnan({q}))" if is_floating(df, name) else f"({q} IS NULL)"


def value_sql(df, name: str) -> str:
    """SQL text of the value with NaN turned into NULL."""
    q = quote(name)
    return f"(CASE WHEN isnan({q}) THEN NULL ELSE {q} END)" if is_floating(df, name) else q


def sql_string(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def round_half_away(c: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals with halves away from zero, never -0.0.

    Spark's ``round`` rounds half up (away from zero) on the decimal value.
    Adding 0.0 turns a negative zero into a positive one.
    """
    return F.round(col_or_name(c), digits) + F.lit(0.0)


def days_to_years(c: Column | str, sentinel: int | None = None) -> Column:
    """A day offset before the application as years, one decimal.

    ``sentinel`` marks "not applicable" (365243 for never employed) and
    becomes NULL.
    """
    c = col_or_name(c)
    years = round_half_away(c / F.lit(-365.0), 1)
    if sentinel is None:
        return years
    return F.when(c == F.lit(sentinel), F.lit(None).cast("double")).otherwise(years)


def exact_count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true; 0 (never NULL) when none are."""
    return F.count_if(cond).cast("long")


def sum_or_zero(c: Column | str) -> Column:
    """Sum that is 0.0 rather than NULL when every value is missing."""
    return F.coalesce(F.sum(col_or_name(c)), F.lit(0.0))


def max_or_zero(c: Column | str) -> Column:
    return F.coalesce(F.max(col_or_name(c)), F.lit(0.0))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def tier_expr(score: Column | str, edges: Sequence[float], labels: Sequence[str],
              lowest: float = 0.0) -> Column:
    """Place a value into right-closed tiers.

    The first tier is ``[lowest, edges[0]]`` and tier ``i`` is
    ``(edges[i-1], edges[i]]``.  NULL and values outside
    ``[lowest, edges[-1]]`` get NULL.
    """
    s = col_or_name(score)
    if len(edges) != len(labels):
        raise ValueError("need one label per upper edge")
    expr = None
    lower = None
    for edge, label in zip(edges, labels):
        cond = (s >= F.lit(lowest)) & (s <= F.lit(edge)) if lower is None else (s > F.lit(lower)) & (s <= F.lit(edge))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
        lower = edge
    return expr.otherwise(F.lit(None).cast("string"))


def tier_order_expr(tier: Column | str, labels: Sequence[str]) -> Column:
    """1-based position of a tier label, NULL for NULL."""
    t = col_or_name(tier)
    expr = None
    for i, label in enumerate(labels, start=1):
        expr = F.when(t == F.lit(label), F.lit(i)) if expr is None else expr.when(t == F.lit(label), F.lit(i))
    return expr.otherwise(F.lit(None).cast("int"))


def unit_hash(tag: str, key: Column | str) -> Column:
    """A stable pseudo-random number in [0, 1) from a tag and a key.

    The first 8 hex digits of ``md5(tag || ':' || key)`` over 2^32.  It depends
    only on the key, never on row order or partitioning, and other engines can
    reproduce it.
    """
    k = col_or_name(key).cast("string")
    digest = F.md5(F.concat(F.lit(f"{tag}:"), k))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
