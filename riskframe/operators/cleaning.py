"""Column cleaning and recoding steps.

Each step is a projection (no shuffle) except those that learn a statistic
from the data (median, rare-level counts); those compute a one-row or
small-per-level table that is joined back by broadcast, its size bounded by
the number of columns or levels, not by the rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.expressions import days_to_years, missing_in, round_half_away
from riskframe.operators.joins import is_small
from riskframe.operators.quantiles import exact_medians

# Never-employed marker in DAYS_EMPLOYED.
NEVER_EMPLOYED_DAYS = 365243


def drop_columns(df: DataFrame, cols: Iterable[str], strict: bool = True) -> DataFrame:
    """Remove columns; with ``strict`` an unknown name is an error, not a no-op."""
    cols = list(cols)
    if strict:
        missing = [c for c in cols if c not in df.columns]
        if missing:
            raise KeyError(f"columns not in the table: {missing}")
    return df.drop(*cols)


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols)


def filter_rows(df: DataFrame, predicate: Column, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows matching ``predicate``, optionally projected to ``cols``."""
    out = df.where(predicate)
    return out.select(*cols) if cols else out


def days_columns_to_years(df: DataFrame, cols: Sequence[str],
                          sentinels: Mapping[str, int] | None = None) -> DataFrame:
    """Replace each ``DAYS_x`` column by ``YEARS_x`` in the same position.

    Years = days / -365 rounded to one decimal, halves away from zero; a
    column's sentinel value (if any) becomes NULL.
    """
    sentinels = dict(sentinels or {})
    out = []
    for name in df.columns:
        if name in cols:
            out.append(days_to_years(name, sentinels.get(name)).alias(name.replace("DAYS_", "YEARS_", 1)))
        else:
            out.append(F.col(name))
    return df.select(*out)


def flags_to_int(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Boolean (or Y/N text) flags to 0/1 longs; NULL stays NULL."""
    return df.withColumns({c: F.col(c).cast("boolean").cast("long") for c in cols})


def fill_zero(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType)) for c in cols})


def missing_flag(df: DataFrame, probe: str, name: str) -> DataFrame:
    """1 when ``probe`` is missing, else 0.  Must run before ``probe`` is filled."""
    return df.withColumn(name, missing_in(df, probe).cast("long"))


def fill_label(df: DataFrame, col: str, label: str) -> DataFrame:
    """NULL becomes a category of its own."""
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(label)))


def null_when(df: DataFrame, col: str, condition: Column) -> DataFrame:
    """NULL where ``condition`` is true; a NULL condition keeps the value."""
    return df.withColumn(col, F.when(condition, F.lit(None).cast(df.schema[col].dataType)).otherwise(F.col(col)))


def row_completeness(df: DataFrame, cols: Sequence[str], name: str) -> DataFrame:
    """Per row, the percentage of ``cols`` that hold a value (NaN is missing), 1 decimal."""
    filled = sum((~missing_in(df, c)).cast("int") for c in cols)
    return df.withColumn(name, round_half_away(F.lit(100.0) * filled / F.lit(float(len(cols))), 1))


def recode_expr(col: str, mapping: Mapping[str, str]) -> Column:
    """Exact-text replacement; all other values, NULL included, pass through."""
    c = F.col(col)
    expr = None
    for old, new in mapping.items():
        expr = F.when(c == F.lit(old), F.lit(new)) if expr is None else expr.when(c == F.lit(old), F.lit(new))
    return c if expr is None else expr.otherwise(c)


def recode(df: DataFrame, mappings: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """Apply exact-text recodes to several columns in one projection."""
    return df.withColumns({c: recode_expr(c, m) for c, m in mappings.items()})


def collapse_listed(df: DataFrame, col: str, levels: Sequence[str], other: str = "Other") -> DataFrame:
    """Map a fixed list of levels to ``other`` (exact text)."""
    return df.withColumn(col, F.when(F.col(col).isin(list(levels)), F.lit(other)).otherwise(F.col(col)))


def level_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows per non-NULL value of each column: ``column_name, value, rows``.

    One pass over the data: the columns are stacked and counted together.
    """
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("_s")).select("_s.*")
    return (stacked.where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))


def rare_level_map(df: DataFrame, cols: Sequence[str], min_count: int = 500,
                   other: str = "Other") -> DataFrame:
    """For each column and value: its row count and the value it maps to.

    Values held by fewer than ``min_count`` rows map to ``other``.
    """
    counts = level_counts(df, cols)
    return counts.select(
        "column_name", "value", F.col("rows").alias("applicants"),
        F.when(F.col("rows") < F.lit(min_count), F.lit(other)).otherwise(F.col("value")).alias("mapped_value"),
    )


def collapse_rare(df: DataFrame, cols: Sequence[str], min_count: int = 500,
                  other: str = "Other") -> DataFrame:
    """Merge rarely seen levels into ``other`` by a minimum row count.

    The map holds one row per rare level; it is broadcast when its counted
    size is within the broadcast bound and shuffle-joined otherwise.
    """
    mapping = rare_level_map(df, cols, min_count, other).where(F.col("mapped_value") != F.col("value")).cache()
    small = is_small(mapping)
    out = df
    for c in cols:
        m = (mapping.where(F.col("column_name") == F.lit(c))
             .select(F.col("value").alias(f"_rare_{c}"), F.lit(True).alias(f"_is_rare_{c}")))
        out = (out.join(F.broadcast(m) if small else m, out[c] == m[f"_rare_{c}"], "left")
               .withColumn(c, F.when(F.col(f"_is_rare_{c}"), F.lit(other)).otherwise(F.col(c)))
               .drop(f"_rare_{c}", f"_is_rare_{c}"))
    return out


def column_medians(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Exact median of each column's non-missing values, as Python numbers.

    The result is one number per column (a bounded statistic, like a fitted
    imputer's surrogate), so it is brought to the driver and used as literals.
    The medians are computed without holding a column's values in one task.
    """
    return exact_medians(df, cols)


def impute_with(df: DataFrame, values: Mapping[str, object], flag: str | None = None) -> DataFrame:
    """Fill missing values from fitted per-column values; optionally flag filled rows."""
    fills = {c: F.when(missing_in(df, c), F.lit(v).cast(df.schema[c].dataType)).otherwise(F.col(c))
             for c, v in values.items()}
    if flag:
        any_missing = F.lit(False)
        for c in values:
            any_missing = any_missing | missing_in(df, c)
        fills[flag] = any_missing
    return df.withColumns(fills)


def impute_median(df: DataFrame, cols: Sequence[str], flag: str | None = None) -> DataFrame:
    """Fill missing values with each column's exact median over all rows."""
    return impute_with(df, column_medians(df, cols), flag)
