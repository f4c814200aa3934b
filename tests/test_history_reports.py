"""History rollups and the reports built on them, checked against SQL."""

import pytest

from riskframe.plans import history_reports as H
from tests.oracle import assert_same_rows

CASES = [
    (H.history_default_rates, H.HISTORY_DEFAULT_RATES_SQL),
    (H.bureau_history_rollup, H.BUREAU_HISTORY_ROLLUP_SQL),
    (H.sampled_history_preview, H.SAMPLED_HISTORY_PREVIEW_SQL),
    (H.previous_application_counts, H.PREVIOUS_APPLICATION_COUNTS_SQL),
    (H.bureau_status_default_rate, H.BUREAU_STATUS_DEFAULT_RATE_SQL),
    (H.previous_category_default_rate, H.PREVIOUS_CATEGORY_DEFAULT_RATE_SQL),
    (H.orphan_history_counts, H.ORPHAN_HISTORY_COUNTS_SQL),
    (H.days_to_years, H.DAYS_TO_YEARS_SQL),
    (H.housing_completeness, H.HOUSING_COMPLETENESS_SQL),
    (H.recode_placeholders, H.RECODE_PLACEHOLDERS_SQL),
    (H.xna_gender_rows, H.XNA_GENDER_ROWS_SQL),
    (H.median_impute, H.MEDIAN_IMPUTE_SQL),
    (H.collapse_rare_categories, H.COLLAPSE_RARE_CATEGORIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_sf01(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01), sql, sf01)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_minimum_slice_expected_rows(spark, sf001):
    rows = {(r.bur_has_history, r.prev_has_history): (r.applicants, r.defaults)
            for r in H.history_default_rates(spark, sf001).collect()}
    assert sum(a for a, _ in rows.values()) == spark.read.parquet(
        f"{sf001}/application.parquet").select("SK_ID_CURR").distinct().count()
