"""The dashboard table against SQL, and odd texts through its CSV form."""

import pytest

from riskframe.plans import dashboard as D
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_matches_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_same_rows(D.segmented_feature_table(spark, data), D.SEGMENTED_FEATURE_TABLE_SQL, data)


def test_texts_and_tiers_come_back(spark, tmp_path):
    # Made-up rows: texts that CSV files often damage, and labels that only look like tiers.
    rows = [(1, "", 0.5, "High Risk"), (2, None, None, None), (3, " a, \"b\" ", 0.1, "high risk"),
            (4, "two\nlines\r\nmore", 0.2, "High Risk "), (5, "back\\slash\\", 1e-17, "Very Low Risk"),
            (6, "\"", 0.3, ""), (7, "é é", 0.1, "Low Risk")]
    table = spark.createDataFrame(rows, "SK_ID_CURR long, note string, score double, risk_segment string")
    path = str(tmp_path / "table")
    table.write.options(**D.CSV_FORMAT).csv(path)
    back = D.read_segmented(spark, path, table.schema).orderBy("SK_ID_CURR").collect()
    assert [tuple(r)[:3] for r in back] == [r[:3] for r in rows]
    assert [r.risk_segment for r in back] == ["High Risk", None, None, None, "Very Low Risk", None, "Low Risk"]
    assert [r.segment_order for r in back] == [4, None, None, None, 1, None, 2]
