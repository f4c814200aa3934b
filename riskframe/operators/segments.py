"""Risk tiers and the profiles that describe them.

Tier reports aggregate applicants by tier, a handful of groups, so every
report here is a grouped aggregate with partial aggregation; the
``Overall Population`` row comes from the same pass via grouping sets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.expressions import safe_ratio, tier_expr, tier_order_expr
from riskframe.operators.deliveries import VALUE_SKETCH_SIZE
from riskframe.operators.quantiles import exact_quantiles_long, stack_values


def assign_tiers(df: DataFrame, score: str, edges: Sequence[float], labels: Sequence[str],
                 tier: str = "risk_segment", order: str | None = "segment_order") -> DataFrame:
    """Add a right-closed tier (first tier includes 0) and optionally its 1-based order."""
    out = df.withColumn(tier, tier_expr(score, edges, labels))
    if order:
        out = out.withColumn(order, tier_order_expr(tier, labels))
    return out


def tier_distribution(df: DataFrame, labels: Sequence[str], tier: str = "risk_segment",
                      count_name: str = "applicants") -> DataFrame:
    """Count and percentage per tier; rows without a tier form a NULL row and stay in the denominator."""
    counts = df.groupBy(tier).agg(F.count(F.lit(1)).alias(count_name))
    return counts.select(
        tier, tier_order_expr(tier, labels).alias("segment_order"), count_name,
        (F.lit(100.0) * safe_ratio(F.col(count_name), F.sum(count_name).over(Window.partitionBy()))).alias("pct"),
    )


def tier_default_rate(df: DataFrame, labels: Sequence[str], tier: str = "risk_segment",
                      label: str = "TARGET") -> DataFrame:
    """Observed default percentage per non-empty tier, over applicants with a known outcome."""
    known = df.where(F.col(tier).isNotNull() & F.col(label).isNotNull())
    return known.groupBy(tier).agg(
        F.count(F.lit(1)).alias("applicants"),
        F.count_if(F.col(label) == 1).cast("long").alias("defaults"),
    ).select(tier, tier_order_expr(tier, labels).alias("segment_order"), "applicants", "defaults",
             (F.lit(100.0) * safe_ratio(F.col("defaults"), F.col("applicants"))).alias("default_rate_pct"))


def _with_overall(df: DataFrame, tier: str, overall: str) -> DataFrame:
    """Each row twice: once under its tier (when it has one) and once under ``overall``."""
    return df.select("*", F.explode(F.array(F.col(tier), F.lit(overall))).alias("group_name")).where(
        F.col("group_name").isNotNull())


def numeric_profile(df: DataFrame, cols: Sequence[str], tier: str = "risk_segment",
                    overall: str = "Overall Population") -> DataFrame:
    """Mean of each column per tier plus an overall row (unscored applicants included there)."""
    grouped = _with_overall(df.select(tier, *cols), tier, overall).groupBy("group_name")
    return grouped.agg(*[F.avg(c).alias(c) for c in cols])


def mode_profile(df: DataFrame, cols: Sequence[str], tier: str = "risk_segment",
                 overall: str = "Overall Population") -> DataFrame:
    """Modal value and its share per tier (and overall) for each column.

    The share's denominator is every applicant of the group, NULLs included;
    ties go to the smallest value.  ``label`` reads like ``F (65.2%)`` with
    the percentage rounded half to even.
    """
    rows = _with_overall(df.select(tier, *cols), tier, overall)
    sizes = rows.groupBy("group_name").agg(F.count(F.lit(1)).alias("_size"))
    stacked = rows.select("group_name", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("_kv")).select("group_name", "_kv.column_name", "_kv.value")
    counts = (stacked.where(F.col("value").isNotNull())
              .groupBy("group_name", "column_name", "value").agg(F.count(F.lit(1)).alias("_c")))
    modes = counts.groupBy("group_name", "column_name").agg(
        F.min_by(F.struct("value", "_c"), F.struct(-F.col("_c"), F.col("value"))).alias("_m"))
    grid = sizes.select("group_name", "_size", F.explode(F.array(*[F.lit(c) for c in cols])).alias("column_name"))
    joined = grid.join(modes, on=["group_name", "column_name"], how="left")
    pct = F.lit(100.0) * safe_ratio(F.col("_m._c"), F.col("_size"))
    return joined.select(
        "group_name", "column_name", F.col("_m.value").alias("mode_value"), pct.alias("mode_pct"),
        F.when(F.col("_m.value").isNotNull(),
               F.concat(F.col("_m.value"), F.lit(" ("), F.format_number(F.bround(pct, 1), 1), F.lit("%)")))
        .alias("label"),
    )


def box_stats(df: DataFrame, cols: Sequence[str], tier: str = "risk_segment") -> DataFrame:
    """Quartiles (linear interpolation) and 1.5-IQR whiskers per tier and column.

    Quartiles are exact without holding a tier in one task; the whiskers are
    then a conditional min and max joined back on (tier, column).
    """
    stacked = stack_values(df.where(F.col(tier).isNotNull()), cols, [tier])
    q = exact_quantiles_long(stacked, [0.25, 0.5, 0.75], [tier])
    wide = q.groupBy(tier, "column_name", "n").agg(*[
        F.first(F.when(F.col("p") == F.lit(p), F.col("q")), ignorenulls=True).alias(name)
        for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))])
    fences = wide.select(tier, "column_name", "n", "q1", "median", "q3",
                         (F.col("q3") - F.col("q1")).alias("_iqr"))
    fences = fences.select("*", (F.col("q1") - 1.5 * F.col("_iqr")).alias("_lf"),
                           (F.col("q3") + 1.5 * F.col("_iqr")).alias("_uf"))
    whiskers = stacked.join(fences.select(tier, "column_name", "_lf", "_uf"), on=[tier, "column_name"]).groupBy(
        tier, "column_name").agg(
        F.min(F.when(F.col("value") >= F.col("_lf"), F.col("value"))).alias("whisker_low"),
        F.max(F.when(F.col("value") <= F.col("_uf"), F.col("value"))).alias("whisker_high"))
    return fences.join(whiskers, on=[tier, "column_name"], how="inner").select(
        tier, "column_name", F.col("n").cast("long").alias("n"), "q1", "median", "q3",
        "whisker_low", "whisker_high")


def value_sketches(df: DataFrame, cols: Sequence[str], tier: str = "risk_segment") -> DataFrame:
    """A small summary of each column's values per tier: ``tier, column_name, n, sketch``.

    Summaries of several deliveries can be stored, put together with a union
    and read by :func:`sketched_quartiles`; the rows aren't needed again.
    """
    return stack_values(df.where(F.col(tier).isNotNull()), cols, [tier]).groupBy(tier, "column_name").agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("value", F.lit(VALUE_SKETCH_SIZE)).alias("sketch"))


def sketched_quartiles(sketches: DataFrame, tier: str = "risk_segment") -> DataFrame:
    """Quartiles per tier and column over all rows behind the ``sketches``.

    Each is a value present in the data whose rank is within 1 % of the exact one.
    """
    merged = sketches.groupBy(tier, "column_name").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sketch").alias("sketch"))
    quartiles = F.kll_sketch_get_quantile_double("sketch", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return merged.select(tier, "column_name", "n", quartiles.alias("_q")).select(
        tier, "column_name", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(("q1", "median", "q3"))])


def crosstab_shares(df: DataFrame, col: str, levels: Sequence[str], tier: str = "risk_segment",
                    prefix: str = "pct_") -> DataFrame:
    """Row-normalised percentages of the listed levels within each tier; absent cells are 0."""
    rows = df.where(F.col(tier).isNotNull() & F.col(col).isin(list(levels)))
    agg = rows.groupBy(tier).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(col) == F.lit(v)).alias(f"_c_{i}") for i, v in enumerate(levels)])
    return agg.select(tier, *[
        (F.lit(100.0) * safe_ratio(F.col(f"_c_{i}"), F.col("_n"))).alias(f"{prefix}{v.lower()}")
        for i, v in enumerate(levels)])
