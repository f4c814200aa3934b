"""Physical-plan checks: no Python in the hot path, pruned scans."""

import pytest

from riskframe.plans import history_reports as H
from riskframe.plans import selection as A


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_phik_uses_one_arrow_udf_over_pairs(spark, sf001):
    text = plan_text(A.phik_with_target(spark, sf001))
    assert "BatchEvalPython" not in text
    assert text.count("ArrowEvalPython") == 1


def test_history_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(H.bureau_status_default_rate(spark, sf001))
    assert "ReadSchema: struct<SK_ID_CURR:bigint,CREDIT_ACTIVE:string>" in text
