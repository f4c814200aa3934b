"""Loading, CSV export, current versions, streams and late arrivals."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from riskframe.plans import history_reports as H
from riskframe.streaming import jobs as S
from riskframe.streaming import late
from tests.oracle import assert_same_rows


def _split_delivery(src: str, parts: int) -> str:
    """Copy a table into ``parts`` files, in row order, to stream it in several batches."""
    out = tempfile.mkdtemp(prefix="deliveries-")
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(out, f"part-{i:03d}.parquet"))
    return out


def test_stream_in_many_batches_equals_batch(spark, sf01):
    folder = _split_delivery(f"{sf01}/bureau.parquet", 7)
    got = S.stream_bureau_rollup_from(spark, folder, max_files=2)
    assert_same_rows(got, H.BUREAU_HISTORY_ROLLUP_SQL, sf01)
    scores = _split_delivery(f"{sf01}/model_scores.parquet", 5)
    assert_same_rows(S.current_model_scores_from(spark, scores, max_files=1), S.CURRENT_MODEL_SCORES_SQL, sf01)


def test_stream_goes_on_in_a_new_session(spark, sf01):
    folder = _split_delivery(f"{sf01}/bureau.parquet", 3)
    later = tempfile.mkdtemp(prefix="later-")
    os.rename(f"{folder}/part-002.parquet", f"{later}/part-002.parquet")
    S.stream_bureau_rollup_from(spark, folder)
    os.rename(f"{later}/part-002.parquet", f"{folder}/part-002.parquet")
    assert_same_rows(S.stream_bureau_rollup_from(spark.newSession(), folder), H.BUREAU_HISTORY_ROLLUP_SQL, sf01)


def test_stream_goes_on_after_a_stop_before_its_own_commit(spark, sf01):
    from riskframe.session import output_root
    folder = _split_delivery(f"{sf01}/bureau.parquet", 2)
    S.stream_bureau_rollup_from(spark, folder, max_files=1)
    root = f"{output_root(spark).removeprefix('file:')}/streams/bureau_rollup/{S.source_digest(folder)}/_progress/commits"
    for name in ("1", ".1.crc"):  # the result is stored, but the stream doesn't know
        os.remove(f"{root}/{name}")
    assert_same_rows(S.stream_bureau_rollup_from(spark, folder, max_files=1), H.BUREAU_HISTORY_ROLLUP_SQL, sf01)


def test_late_records_of_three_batches(spark):
    folder = tempfile.mkdtemp(prefix="late-")

    def deliver(*days):
        rows = spark.createDataFrame([(dt.datetime(2026, 1, d, 12),) for d in days], "loaded_at timestamp_ntz")
        rows.write.mode("append").parquet(folder)
        return {r.load_day.day: (r.rows, r.late_rows, r.max_lag_hours)
                for r in late.late_arrivals_from(spark, folder, "bureau").collect()}

    # Days 1 and 9 come together: nothing is late yet.
    assert deliver(1, 9, 2) == {1: (1, 0, None), 2: (1, 0, None), 9: (1, 0, None)}
    # The watermark stands at day 8: day 7 is late by 24 hours, day 8 isn't; day 20 moves it for later batches only.
    second = deliver(7, 8, 20, 9)
    assert second == {1: (1, 0, None), 2: (1, 0, None), 7: (1, 1, 24.0), 8: (1, 0, None), 9: (2, 0, None), 20: (1, 0, None)}
    assert deliver(9, 19) == second | {9: (3, 1, 240.0), 19: (1, 0, None)}
