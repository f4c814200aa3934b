"""Running totals and ranks in a global order without one big partition.

A window ordered over a whole table (or over a handful of groups such as two
classes or two models) runs in one task per group.  These helpers instead cut
the order into buckets that are contiguous in that order, total each bucket
(a small table), turn the bucket totals into offsets with a window over that
small table, and finish with a window partitioned by bucket.  Every task then
handles one bucket, and ties stay together because the bucket is a function
of the ordering value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.expressions import quote
from riskframe.operators.joins import bounded_broadcast

DEFAULT_BUCKETS = 256


def value_buckets(df: DataFrame, by: Sequence[str], order: str, buckets: int = DEFAULT_BUCKETS,
                  accuracy: int = 10000) -> DataFrame:
    """Add ``_bucket``: the position of ``order`` among per-group approximate quantiles.

    Buckets hold roughly equal row counts and are contiguous in ``order``. The
    bounds, one row per group, are computed once and broadcast, so a group's
    rows are not gathered to find their buckets.
    """
    probs = [i / buckets for i in range(1, buckets)]
    keys = list(by) or ["_one_group"]
    base = df if by else df.withColumn("_one_group", F.lit(0))
    bounds = base.groupBy(*keys).agg(F.percentile_approx(order, probs, accuracy).alias("_bounds"))
    joined = base.join(bounded_broadcast(bounds), on=keys, how="inner")
    out = joined.withColumn(
        "_bucket", F.expr(f"size(filter(_bounds, b -> b < {quote(order)}))")).drop("_bounds")
    return out if by else out.drop("_one_group")


def running_totals(df: DataFrame, by: Sequence[str], order: str, cols: Sequence[str],
                   descending: bool = False, bucket_col: str = "_bucket") -> DataFrame:
    """Add ``<col>_cum``: the sum of ``col`` over rows at or before this one in the order.

    Rows with equal ``order`` values are peers and share the total (a range
    frame).  ``bucket_col`` must be contiguous in ``order`` (see
    :func:`value_buckets` or a hash-derived bucket for random orders).
    """
    by = list(by)
    sign = -1 if descending else 1
    totals = df.groupBy(*by, bucket_col).agg(*[F.sum(c).alias(f"_bt_{c}") for c in cols])
    offset_window = (Window.partitionBy(*by).orderBy(F.col(bucket_col) * sign)
                     .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*by, bucket_col, *[
        F.coalesce(F.sum(f"_bt_{c}").over(offset_window), F.lit(0)).alias(f"_off_{c}") for c in cols])
    ordered = F.col(order).desc() if descending else F.col(order).asc()
    within = (Window.partitionBy(*by, bucket_col).orderBy(ordered)
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    joined = df.join(offsets, on=[*by, bucket_col], how="inner")
    return joined.select(
        *df.columns,
        *[(F.sum(c).over(within) + F.col(f"_off_{c}")).alias(f"{c}_cum") for c in cols])


def hash_bucket(u_col: str, buckets: int) -> F.Column:
    """Bucket of a uniform [0, 1) value: contiguous in that value, equal-sized on average."""
    return F.least(F.floor(F.col(u_col) * buckets), F.lit(buckets - 1)).cast("int")


def global_row_number(df: DataFrame, by: Sequence[str], order: Sequence[str],
                      bucket_col: str) -> DataFrame:
    """Add ``_rank``: 1-based row number within ``by`` in ``order``, ties broken by ``order``'s later keys.

    ``bucket_col`` must be non-decreasing in the order (e.g. from
    :func:`hash_bucket` on the first ordering key).
    """
    by = list(by)
    sizes = df.groupBy(*by, bucket_col).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*by).orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*by, bucket_col, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*by, bucket_col).orderBy(*order)
    return (df.join(offsets, on=[*by, bucket_col], how="inner")
            .withColumn("_rank", F.row_number().over(within) + F.col("_offset"))
            .drop("_offset"))
