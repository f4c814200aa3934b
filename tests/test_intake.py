"""Deliveries: rows set aside with a reason, and periods of versions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from riskframe.plans import intake as I
from riskframe.sources.schemas import TABLE_KEY
from riskframe.sources.tables import read_raw
from tests.oracle import assert_same_rows

CASES = [
    (I.quarantine_bad_rows, I.QUARANTINE_BAD_ROWS_SQL),
    (I.bureau_version_periods, I.BUREAU_VERSION_PERIODS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_sf01(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01), sql, sf01)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_accepted_rows_pass_again(spark, sf001):
    report = I.quarantine_bad_rows(spark, sf001).groupBy("table_name").agg(F.sum("quarantined")).collect()
    aside = dict(map(tuple, report))
    accepted = {t: I.accepted_rows(spark, t) for t in TABLE_KEY}
    for t, rows in accepted.items():
        assert rows.count() + aside.get(t, 0) == read_raw(spark, sf001, t).count()
    assert I.check_delivery(spark, accepted).count() == 0


def test_late_version_ends_the_period_before_it(spark):
    # Made up for the test: three versions of one credit, the middle one delivered last.
    def row(day, status):
        return (7, dt.datetime(2026, 1, day), 1, status, 5.0, -day)
    schema = ("SK_ID_BUREAU long, loaded_at timestamp_ntz, SK_ID_CURR long, CREDIT_ACTIVE string, "
              "AMT_CREDIT_SUM_DEBT double, DAYS_CREDIT_UPDATE long")
    first = spark.createDataFrame([row(1, "Active"), row(9, None), row(9, None)], schema)
    late = spark.createDataFrame([row(4, "Active"), row(1, "Active")], schema)
    I.add_versions(first, "test_periods")
    for _ in range(2):
        got = I.add_versions(late, "test_periods").orderBy("version").collect()
        assert [(r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r.status_changed) for r in got] == [
            (1, 1, 4, False), (2, 4, 9, False), (3, 9, None, True)]
    periods = I.add_versions(late, "test_periods")
    at = {d: [r.version for r in I.current_at(periods, dt.datetime(2026, 1, d)).collect()] for d in (1, 4, 8, 9, 20)}
    assert at == {1: [1], 4: [2], 8: [2], 9: [3], 20: [3]}
