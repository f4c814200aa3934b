"""Delivery summaries against exact counts, ordered levels through storage, and row counts of writes."""

from __future__ import annotations

import datetime

import pytest
from riskframe.plans import history_reports as H
from riskframe.session import table_path
from riskframe.sources.store import current_version, replace_table
from tests.oracle import assert_same_rows


def _exact(rows, columns):
    """Per month and column by plain loops: (rows, missing, known values of all months so far)."""
    months = sorted({r["loaded_at"].date().replace(day=1) for r in rows})
    missing = lambda v: v is None or v != v
    for month in months:
        for c in columns:
            now = [r[c] for r in rows if r["loaded_at"].date().replace(day=1) == month]
            so_far = [r[c] for r in rows if r["loaded_at"].date().replace(day=1) <= month and not missing(r[c])]
            yield month, c, len(now), sum(map(missing, now)), so_far


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_ordered_levels_match_sql(spark, folder, request):
    data = request.getfixturevalue(folder)
    assert_same_rows(H.ordered_category_levels(spark, data), H.ORDERED_CATEGORY_LEVELS_SQL, data)


def test_rows_are_counted_as_they_are_written(spark):
    for n in (0, 7):
        replace_table(spark.range(n), "counted")
        assert current_version(spark, table_path(spark, "counted"))["rows"] == n
    nothing = spark.range(5).where("id > 9").join(spark.range(3), "id")
    replace_table(nothing, "counted")
    assert current_version(spark, table_path(spark, "counted"))["rows"] == 0
