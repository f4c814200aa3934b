"""Model monitoring, checked against SQL and small hand cases."""

import pytest

from riskframe.plans import monitoring as M
from tests.oracle import assert_same_rows

CASES = [
    (M.auc_difference_interval, M.AUC_DIFFERENCE_INTERVAL_SQL),
    (M.model_performance_by_group, M.MODEL_PERFORMANCE_BY_GROUP_SQL),
    (M.feature_drift_by_month, M.FEATURE_DRIFT_BY_MONTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_sf01(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01), sql, sf01)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def _difference(spark, rows):
    return M.auc_difference(spark.createDataFrame(rows, "a double, b double, TARGET long"), "a", "b").first()


def test_auc_difference_of_small_tables(spark):
    # Defaults are placed at (1, 1/2) and (1, 1), the others at (1, 1) and (1, 1/2).
    got = _difference(spark, [(0.9, 0.5, 1), (0.8, 0.9, 1), (0.1, 0.1, 0), (0.2, 0.7, 0)])
    assert (got.applicants, got.defaults, got.auc_first, got.auc_second) == (4, 2, 1.0, 0.75)
    assert got.std_error == pytest.approx(0.125 ** 0.5)
    squared = _difference(spark, [(0.81, 0.5, 1), (0.64, 0.9, 1), (0.01, 0.1, 0), (0.04, 0.7, 0)])
    assert squared == got
    one_default = _difference(spark, [(0.9, 0.5, 1), (0.1, 0.1, 0), (0.2, 0.7, 0)])
    assert one_default.difference == 0.5 and one_default.std_error is None and one_default.lower is None
    for rows in ([], [(0.1, 0.2, 0)]):
        assert list(_difference(spark, rows)) == [len(rows), 0] + [None] * 6
