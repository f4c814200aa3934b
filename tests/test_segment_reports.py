"""Risk tiers and their profiles, checked against SQL and small hand cases."""

import bisect

import pytest

from riskframe.operators import segments as G
from riskframe.plans import feature_table as FT
from riskframe.plans import segment_reports as R
from tests.oracle import assert_same_rows, duckdb_result

CASES = [
    (R.applicant_tiers, R.SEGMENT_APPLICANTS_SQL),
    (R.segment_distribution, R.SEGMENT_DISTRIBUTION_SQL),
    (R.segment_default_rate, R.SEGMENT_DEFAULT_RATE_SQL),
    (R.segment_numeric_profile, R.SEGMENT_NUMERIC_PROFILE_SQL),
    (R.segment_mode_profile, R.SEGMENT_MODE_PROFILE_SQL),
    (R.segment_box_stats, R.SEGMENT_BOX_STATS_SQL),
    (R.segment_gender_crosstab, R.SEGMENT_GENDER_CROSSTAB_SQL),
    (R.segment_history_profile, R.SEGMENT_HISTORY_PROFILE_SQL),
    (FT.model_table, FT.PREPARE_MODEL_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_sf01(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01), sql, sf01, rel=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir, rel=1e-9, abs_tol=1e-9)


def test_segment_applicants_stores_table(spark, sf01):
    stored = R.segment_applicants(spark, sf01)
    assert_same_rows(stored, R.SEGMENT_APPLICANTS_SQL, sf01)


def test_approx_quartiles_within_rank_bound(spark, sf01):
    got = R.approx_segment_quartiles(spark, sf01).collect()
    values = duckdb_result(R.SEGMENT_BOX_STATS_SQL.split("\nSELECT q.risk_segment")[0]
                           + "\nSELECT risk_segment, column_name, value FROM st", sf01)
    groups = {}
    for r in values.itertuples(index=False):
        groups.setdefault((r.risk_segment, r.column_name), []).append(r.value)
    assert len(got) == len(groups)
    for r in got:
        vals = sorted(groups[(r.risk_segment, r.column_name)])
        n = len(vals)
        assert r.n == n
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            lo, hi = bisect.bisect_left(vals, q), bisect.bisect_right(vals, q)
            assert lo < hi, "value must occur in the data"
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1


def test_quartiles_of_deliveries_from_their_sketches(spark):
    def delivery(low, high):
        return spark.range(low, high).selectExpr("if(id % 3 = 0, 'a', 'b') AS risk_segment", "id * 1.0D AS v")
    parts = [G.value_sketches(delivery(*r), ["v"]) for r in ((0, 20_000), (20_000, 21_000), (21_000, 90_000))]
    got = G.sketched_quartiles(parts[0].union(parts[1]).union(parts[2])).collect()
    assert {r.risk_segment: r.n for r in got} == {"a": 30_000, "b": 60_000}
    for r in got:
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert abs(q / 90_000 - p) <= 0.01 and (q % 3 == 0) == (r.risk_segment == "a")


def test_tier_edges(spark):
    vals = [0.0, 0.05, 0.0500001, 0.1, 0.2, 0.2000001, 1.0, 1.1, None, -0.01]
    df = spark.createDataFrame([(v,) for v in vals], "score double")
    got = [r.risk_segment for r in G.assign_tiers(df, "score", [0.05, 0.1, 0.2, 1.0],
                                                  ["Very Low Risk", "Low Risk", "Medium Risk", "High Risk"]).collect()]
    assert got == ["Very Low Risk", "Very Low Risk", "Low Risk", "Low Risk", "Medium Risk", "High Risk",
                   "High Risk", None, None, None]


def test_box_stats_small_case(spark):
    df = spark.createDataFrame([("x", float(v)) for v in [1, 2, 3, 4, 5, 6, 7, 8, 100]],
                               "risk_segment string, v double")
    r = G.box_stats(df, ["v"]).first()
    assert (r.q1, r.median, r.q3, r.whisker_low, r.whisker_high) == (3.0, 5.0, 7.0, 1.0, 8.0)


def test_mode_and_crosstab_small_cases(spark):
    df = spark.createDataFrame([("t", "b"), ("t", "a"), ("t", "b"), ("t", "a"), ("t", None)],
                               "risk_segment string, c string")
    rows = {r.group_name: r for r in G.mode_profile(df, ["c"]).collect()}
    assert rows["t"].mode_value == "a" and rows["t"].label == "a (40.0%)"
    ct = spark.createDataFrame([("x", "F"), ("x", "M"), ("x", None), ("y", "F")], "risk_segment string, g string")
    got = {r.risk_segment: (r.pct_f, r.pct_m) for r in G.crosstab_shares(ct, "g", ["F", "M"]).collect()}
    assert got == {"x": (50.0, 50.0), "y": (100.0, 0.0)}
