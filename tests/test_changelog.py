"""The changelog table: what readers open, and what a stop half way leaves."""

import os

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from riskframe.streaming.changelog import ChangelogTable

SCHEMA = StructType([StructField("k", LongType()), StructField("v", StringType())])


def _run(spark, table, batches):
    for i in batches:
        # Key 0 changes in every batch, key i + 1 only in its own.
        table.upsert_batch(spark.createDataFrame([(0, f"new{i}"), (i + 1, f"only{i}")], SCHEMA), i)


def _rows(table):
    return {r.k: r.v for r in table.current(SCHEMA).collect()}


def _wanted(last):
    return {0: f"new{last}"} | {i + 1: f"only{i}" for i in range(last + 1)}


def test_reads_few_files_however_many_batches(spark, tmp_path):
    table = ChangelogTable(spark, str(tmp_path), ["k"], compact_every=4)
    assert _rows(table) == {}
    _run(spark, table, range(10))
    assert _rows(table) == _wanted(9)
    assert [b for b, _ in sorted(table.live())] == [7, 8, 9]
    # A reader that compacts at another pace, or not at all, sees the same rows.
    assert len(list(os.scandir(tmp_path / "data"))) == 12


def test_replayed_batches_change_nothing(spark, tmp_path):
    table = ChangelogTable(spark, str(tmp_path), ["k"], compact_every=3)
    _run(spark, table, range(3))
    _run(spark, table, [2, 3, 3])
    assert _rows(table) == _wanted(3)


def test_stop_before_the_base_is_committed(spark, tmp_path, monkeypatch):
    table = ChangelogTable(spark, str(tmp_path), ["k"], compact_every=3)
    _run(spark, table, range(2))
    commit = table._commit
    monkeypatch.setattr(table, "_commit", lambda folder, *a: commit(folder, *a) if folder == "_commits" else 1 / 0)
    with pytest.raises(ZeroDivisionError):
        _run(spark, table, [2])
    again = ChangelogTable(spark, str(tmp_path), ["k"], compact_every=3)
    assert _rows(again) == _wanted(2)
    _run(spark, again, [2, 3])
    assert _rows(again) == _wanted(3) and len(again.live()) == 2
