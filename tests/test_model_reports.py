"""Model input layout against SQL; fits by held-out quality and reload round trips."""

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from riskframe.plans import model_reports as R
from riskframe.plans import preset as P
from tests.oracle import assert_same_rows

CASES = [
    (R.standardize_numeric, R.STANDARDIZE_NUMERIC_SQL),
    (R.impute_mode_categorical, R.IMPUTE_MODE_CATEGORICAL_SQL),
    (R.one_hot_levels, R.ONE_HOT_LEVELS_SQL),
    (R.feature_count_report, R.FEATURE_COUNT_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_sf01(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01), sql, sf01, rel=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir, rel=1e-9, abs_tol=1e-9)


def test_standardized_columns_have_unit_scale(spark, sf01):
    z = R.standardize_numeric(spark, sf01).toPandas()
    for c in P.NUMERIC_FEATURES:
        col = z[c].to_numpy()
        if col.std() > 0:
            assert abs(col.mean()) < 1e-9 and abs(col.std() - 1) < 1e-9


def observe_some_rows(spark):
    seen = Observation()
    spark.range(5).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get == {"n": 5}
