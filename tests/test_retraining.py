"""A model that knows the history of scoring time, against one that knows today's."""

import shutil

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from riskframe.plans import preset as P
from riskframe.plans import retraining as R
from riskframe.sources.tables import read_raw
from tests.oracle import duckdb_result


@pytest.fixture(scope="module")
def result(spark, sf01):
    # Jobs that count the rows they write observe them too; models must still score afterwards.
    spark.range(5).observe(Observation(), F.count("*").alias("n")).collect()
    return R.retrain_without_later_knowledge(spark, sf01).toPandas().sort_values(P.KEY, ignore_index=True)


def test_rows_split_and_balance(result, sf01):
    want = duckdb_result("""
        SELECT a.SK_ID_CURR, any_value(TARGET) AS TARGET, min(scored_at) AS scored_at FROM application a
        JOIN model_scores USING (SK_ID_CURR) WHERE TARGET IS NOT NULL GROUP BY a.SK_ID_CURR ORDER BY 1""", sf01)
    for c in want.columns:
        assert (result[c].to_numpy() == want[c].to_numpy()).all()
    for _, rows in result.groupby("TARGET"):
        assert (rows.split == "test").sum() == int(0.2 * len(rows) + 0.5)
    train = result[result.split == "train"]
    for c in ("probability_then", "probability_now"):
        assert result[c].between(0, 1, inclusive="neither").all()
        assert abs(train.groupby("TARGET")[c].mean().mean() - 0.5) < 0.03


def test_later_history_changes_nothing_then(spark, sf01, tmp_path, result):
    for name in ("application", "previous_application", "model_scores"):
        shutil.copy(f"{sf01}/{name}.parquet", tmp_path)
    last = result.scored_at.max()
    bureau = read_raw(spark, sf01, "bureau")
    later = bureau.limit(500).withColumns({"loaded_at": F.lit(str(last)).cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY"),
                                           "CREDIT_ACTIVE": F.lit("Active")})
    bureau.unionByName(later).write.parquet(str(tmp_path / "bureau.parquet"))
    before = R.scored_applicants(spark, sf01).select(P.KEY, "then.*")
    after = R.scored_applicants(spark, str(tmp_path)).select(P.KEY, "then.*")
    assert set(before.collect()) == set(after.collect())
