"""Gains by score decile and history as of each score, checked against SQL and small hand cases."""

import datetime as dt

import pytest

from riskframe.plans.gains import SCORE_GAINS_SQL, gains_by_decile, score_gains_table
from riskframe.plans.point_in_time import HISTORY_AT_SCORING_SQL, history_as_of, history_at_scoring
from tests.oracle import assert_same_rows

CASES = [(score_gains_table, SCORE_GAINS_SQL), (history_at_scoring, HISTORY_AT_SCORING_SQL)]


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, job, sql, folder):
    data = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data), sql, data)


def test_small_gains(spark):
    rows = [("m", k, 1.0 - k / 100, int(k in (1, 2, 9))) for k in range(1, 12)] + [("none", 1, 0.5, 0)]
    df = spark.createDataFrame(rows, "model_name string, SK_ID_CURR long, score double, TARGET long")
    got = {(r.model_name, r.decile): r for r in gains_by_decile(df).collect()}
    assert [got["m", d].applicants for d in range(1, 11)] == [2] + [1] * 9
    assert got["m", 1].defaults == 2 and got["m", 1].captured == pytest.approx(2 / 3)
    assert got["m", 1].lift == pytest.approx(11 / 3) and got["m", 10].captured == 1.0
    assert got["none", 1].lift is None and got["none", 1].captured is None


def test_history_loaded_later_is_unknown(spark):
    day = lambda d: dt.datetime(2026, 1, d)
    scores = spark.createDataFrame(
        [(1, 7, "m", day(2)), (1, 7, "m", day(2)), (2, 7, "m", day(5)), (3, 8, "m", day(5)), (4, None, "m", None)],
        "score_id long, SK_ID_CURR long, model_name string, scored_at timestamp_ntz")
    bureau = spark.createDataFrame(
        [(7, "Active", day(2)), (7, "Active", day(3)), (7, "active ", day(3)), (7, "Active", day(6)), (8, "Active", None)],
        "SK_ID_CURR long, CREDIT_ACTIVE string, loaded_at timestamp_ntz")
    previous = spark.createDataFrame(
        [(7, "Cash loans", "Refused", day(4)), (8, "Cash loans", None, day(1))],
        "SK_ID_CURR long, NAME_CONTRACT_TYPE string, NAME_CONTRACT_STATUS string, loaded_at timestamp_ntz")
    got = {r.score_id: (r.bur_cnt_active, r.prev_cnt_cash_refused, r.bur_has_history, r.prev_has_history)
           for r in history_as_of(scores, bureau, previous).collect()}
    assert got == {1: (1, 0, 1, 0), 2: (2, 1, 1, 1), 3: (0, 0, 0, 1), 4: (0, 0, 0, 0)}
