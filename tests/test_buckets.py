"""Tables stored in buckets by applicant: same features, no exchange."""

from riskframe.plans import feature_table as FT
from riskframe.plans import preset as P
from riskframe.sources.store import current_version, read_bucketed
from tests.oracle import assert_same_rows


def test_features_match_sql(spark, sf01, odd_dir):
    for folder in (sf01, odd_dir):
        assert_same_rows(FT.feature_table_from_buckets(spark, folder), FT.BUILD_FEATURE_TABLE_SQL, folder)


def test_joins_exchange_nothing(spark, sf001):
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = FT.feature_table_from_buckets(spark, sf001, 4)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert "Exchange" in FT.feature_table(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)


def test_unchanged_delivery_is_stored_once_and_found_by_a_new_session(spark, sf001):
    folder = FT.store_by_applicant(spark, sf001, 3)
    before = current_version(spark, f"{folder}/bureau_rollup")
    assert FT.store_by_applicant(spark, sf001, 3) == folder
    assert current_version(spark, f"{folder}/bureau_rollup") == before
    stored = read_bucketed(spark, f"{folder}/bureau_rollup", P.KEY)
    rows = sorted(map(tuple, stored.collect()))
    name = next(t.name for t in spark.catalog.listTables() if spark.table(t.name).inputFiles() == stored.inputFiles())
    spark.sql(f"DROP TABLE {name}")  # what a session with another catalog sees; the files stay
    again = read_bucketed(spark, f"{folder}/bureau_rollup", P.KEY)
    assert sorted(map(tuple, again.collect())) == rows and len(rows) == before["rows"]
    assert "Exchange" not in again.groupBy(P.KEY).count()._jdf.queryExecution().executedPlan().toString()
