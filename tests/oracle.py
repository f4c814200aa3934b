"""Compare a Spark result with the same query written in SQL and run in DuckDB."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

TABLES = ("application", "bureau", "previous_application", "model_scores")


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame, cols) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in pdf[list(cols)].itertuples(index=False)]


def _sort_value(v):
    if v is None:
        return (1, "", 0)
    if isinstance(v, float):
        return (0, "n", float(f"{v:.6g}"))
    if isinstance(v, (int, bool)):
        return (0, "n", v)
    return (0, "s", str(v))


def _sort_key(row):
    return tuple(_sort_value(v) for v in row)


def assert_same_rows(spark_df, sql: str, data_dir: str, rel: float = 1e-9, abs_tol: float = 1e-9):
    """Same columns, same multiset of rows; floats compared with a tolerance."""
    got = spark_df.toPandas()
    want = duckdb_result(sql, data_dir)
    assert list(got.columns) == list(want.columns) or sorted(got.columns) == sorted(want.columns), \
        f"columns differ: {list(got.columns)} vs {list(want.columns)}"
    cols = list(want.columns)
    g = sorted(rows_of(got, cols), key=_sort_key)
    w = sorted(rows_of(want, cols), key=_sort_key)
    assert len(g) == len(w), f"row counts differ: spark {len(g)} vs sql {len(w)}"
    for a, b in zip(g, w):
        for col, x, y in zip(cols, a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, f"{col}: {a} vs {b}"
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), f"{col}: {a} vs {b}"
            else:
                assert x == y, f"{col}: {a} vs {b}"
