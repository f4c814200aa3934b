"""Credit-history rollups and their attachment to applicants.

History tables hold many rows per applicant and one applicant may hold a large
share of them.  Every operator here therefore aggregates to one row per key
(or per key and category) *before* any join, so the skewed key is reduced by
map-side partial aggregation and never reaches a single join task whole.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.expressions import (
    exact_count_if, max_or_zero, safe_ratio, sum_or_zero,
)

KEY = "SK_ID_CURR"

# Bureau credit statuses counted per applicant: output column -> exact status text.
BUREAU_STATUS_COUNTS = {
    "bur_cnt_closed": "Closed",
    "bur_cnt_active": "Active",
    "bur_cnt_sold": "Sold",
    "bur_bad_debt_count": "Bad debt",
}
# Earlier-application contract types: column tag -> exact type text.
PREVIOUS_CONTRACT_TYPES = {
    "cash": "Cash loans",
    "revolving": "Revolving loans",
    "consumer": "Consumer loans",
    "xna": "XNA",
}
# Earlier-application decisions: column tag -> exact status text.
PREVIOUS_DECISIONS = {
    "approved": "Approved",
    "refused": "Refused",
    "canceled": "Canceled",
    "unused": "Unused offer",
}

BUREAU_AMOUNT_COLUMNS = ["bur_sum_max_overdue", "bur_max_single_overdue", "bur_sum_debt"]
BUREAU_ROLLUP_COLUMNS = list(BUREAU_STATUS_COUNTS) + BUREAU_AMOUNT_COLUMNS
PREVIOUS_COUNT_COLUMNS = [
    f"prev_cnt_{t}_{s}" for t in PREVIOUS_CONTRACT_TYPES for s in PREVIOUS_DECISIONS
]


def status_count_exprs(status_col: str, levels: Mapping[str, str]) -> list:
    """One exact-text count per status level; case and padding match nothing."""
    return [exact_count_if(F.col(status_col) == F.lit(text)).alias(name)
            for name, text in levels.items()]


def bureau_rollup_exprs(status_col: str = "CREDIT_ACTIVE") -> list:
    """Aggregate expressions of the bureau rollup (counts by status, amounts)."""
    return status_count_exprs(status_col, BUREAU_STATUS_COUNTS) + [
        sum_or_zero("AMT_CREDIT_MAX_OVERDUE").alias("bur_sum_max_overdue"),
        max_or_zero("AMT_CREDIT_MAX_OVERDUE").alias("bur_max_single_overdue"),
        sum_or_zero("AMT_CREDIT_SUM_DEBT").alias("bur_sum_debt"),
    ]


def bureau_rollup(bureau: DataFrame, key: str = KEY) -> DataFrame:
    """Per applicant: credits by exact status, and overdue and debt totals.

    Every row counts, repeats included.  NULL amounts are skipped and a key
    without any amount gets 0.  One shuffle, with partial aggregation.
    """
    return bureau.groupBy(key).agg(*bureau_rollup_exprs())


def previous_count_exprs(type_col: str = "NAME_CONTRACT_TYPE",
                         status_col: str = "NAME_CONTRACT_STATUS") -> list:
    """The 16 contract type x decision counts, exact text."""
    exprs = []
    for t_tag, t_text in PREVIOUS_CONTRACT_TYPES.items():
        for s_tag, s_text in PREVIOUS_DECISIONS.items():
            cond = (F.col(type_col) == F.lit(t_text)) & (F.col(status_col) == F.lit(s_text))
            exprs.append(exact_count_if(cond).alias(f"prev_cnt_{t_tag}_{s_tag}"))
    return exprs


def previous_counts(previous: DataFrame, key: str = KEY) -> DataFrame:
    """Per applicant: earlier applications in each type x decision cell."""
    return previous.groupBy(key).agg(*previous_count_exprs())


def key_rollup_sample(history: DataFrame, modulus: int = 1000, key: str = KEY) -> DataFrame:
    """Rows whose key is a multiple of ``modulus``.

    Sampling by key keeps all rows of a sampled applicant, so samples of
    different history tables agree on who is in them.
    """
    return history.where(F.pmod(F.col(key), F.lit(modulus)) == 0)


def attach_rollup(entity: DataFrame, rollup: DataFrame, flag: str | None,
                  key: str = KEY, fill: Sequence[str] | None = None) -> DataFrame:
    """Left-join a per-key rollup; the entity keeps every row.

    ``flag`` (when given) is 1 for entity rows that found a rollup row and 0
    otherwise; it is derived before the fill.  Rollup columns of unmatched
    rows become 0.
    """
    cols = [c for c in rollup.columns if c != key]
    fill = cols if fill is None else list(fill)
    right = rollup.withColumn(flag, F.lit(1).cast("long")) if flag else rollup
    joined = entity.join(right, on=key, how="left")
    fills = {c: F.coalesce(F.col(c), F.lit(0).cast(joined.schema[c].dataType)) for c in fill}
    if flag:
        fills[flag] = F.coalesce(F.col(flag), F.lit(0).cast("long"))
    return joined.withColumns(fills)


def history_keys(history: DataFrame, key: str = KEY) -> DataFrame:
    """Distinct keys of a history table (partial aggregation absorbs skew)."""
    return history.select(key).distinct()


def presence_flags(entity: DataFrame, histories: Mapping[str, DataFrame],
                   key: str = KEY) -> DataFrame:
    """Add one 0/1 column per history table: does the key occur there?"""
    out = entity
    for flag, history in histories.items():
        out = attach_rollup(out, history_keys(history, key), flag, key, fill=[])
    return out


def outcome_by_category(history: DataFrame, applicants: DataFrame,
                        attributes: Sequence[str], key: str = KEY,
                        label: str = "TARGET") -> DataFrame:
    """Default rate per category of history rows, weighted by history row.

    History rows are first counted per (key, attribute values) so that a
    heavy applicant becomes a handful of rows; those join to distinct
    applicants (rows without an applicant drop out) and are summed per
    attribute and value.

    Returns ``attribute, value, row_count, pct_total, null_target,
    pct_default`` with ``pct_total`` relative to the attribute's joined rows.
    """
    counted = history.groupBy(key, *attributes).agg(F.count(F.lit(1)).alias("_rows"))
    outcomes = applicants.select(key, label)
    joined = counted.join(outcomes, on=key, how="inner")
    stacked = joined.select(
        F.explode(F.array(*[
            F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value"))
            for a in attributes
        ])).alias("_a"),
        "_rows", label,
    ).select("_a.attribute", "_a.value", "_rows", label)
    grouped = stacked.groupBy("attribute", "value").agg(
        F.sum("_rows").cast("long").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col(label).isNull(), F.col("_rows"))), F.lit(0)).cast("long").alias("null_target"),
        F.sum(F.when(F.col(label).isNotNull(), F.col("_rows"))).alias("_known"),
        F.sum(F.col("_rows") * F.col(label)).alias("_defaults"),
    )
    per_attribute = Window.partitionBy("attribute")
    return grouped.select(
        "attribute", "value", "row_count",
        (F.lit(100.0) * safe_ratio(F.col("row_count"), F.sum("row_count").over(per_attribute))).alias("pct_total"),
        "null_target",
        (F.lit(100.0) * safe_ratio(F.col("_defaults"), F.col("_known"))).alias("pct_default"),
    )


def orphan_counts(history: DataFrame, applicants: DataFrame, table_name: str,
                  key: str = KEY) -> DataFrame:
    """Rows and keys of a history table whose applicant is unknown.

    A join to applicants silently drops these rows; this makes them visible.
    """
    per_key = history.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    known = applicants.select(key).distinct()
    flagged = per_key.join(known.withColumn("_known", F.lit(True)), on=key, how="left")
    return flagged.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("_rows"))), F.lit(0)).cast("long").alias("orphan_rows"),
        F.count_if(F.col("_known").isNull()).cast("long").alias("orphan_keys"),
    ).select(F.lit(table_name).alias("table_name"), "total_rows", "orphan_rows", "orphan_keys")
