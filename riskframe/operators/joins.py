"""Joins whose small side is broadcast only when its size is proven."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.session import materialize

# Largest table (rows) that is broadcast to every task.
MAX_BROADCAST_ROWS = 200_000


def bounded_broadcast(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``small`` with a broadcast hint if it holds at most ``max_rows`` rows, else unchanged.

    The side is checkpointed, so it is computed once and every use of it sees
    the same values, also after an executor is lost. Beyond the bound the join
    falls back to a shuffle join on the key, which AQE may still turn into a
    broadcast at run time.
    """
    kept = materialize(small)
    return F.broadcast(kept) if is_small(kept, max_rows) else kept


def is_small(table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Whether ``table`` (cache it first if it is reused) holds at most ``max_rows`` rows."""
    return table.limit(max_rows + 1).count() <= max_rows
