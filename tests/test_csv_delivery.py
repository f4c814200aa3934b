"""CSV deliveries: inferred types, exact texts, and whole replacement."""

import pytest

from riskframe.plans.csv_delivery import load_csv_delivery
from riskframe.session import table_path
from riskframe.sources.store import read_current

# Made up for the test: every type, and texts that CSV readers like to change.
PEOPLE = '''id,owner,rate,seen,note,nothing,mixed
1,Y,1.5,2026-01-02 03:04:05.123456,"a, ""b""",,1
2,N,-0.0,2026-01-02 00:00:00," two
lines ",,Y
3,,0.0,,"",,
'''


def test_types_and_texts(spark, tmp_path):
    (tmp_path / "people.csv").write_text(PEOPLE)
    (tmp_path / "empty.csv").write_text("a,b\n")
    (tmp_path / "readme.txt").write_text("no table")
    for _ in range(2):
        rows = load_csv_delivery(spark, str(tmp_path)).collect()
        got = {(r.table_name, r.column_name): tuple(r)[2:] for r in rows}
        assert got == {
            ("people", "id"): (1, "bigint", 3, 3, 3), ("people", "owner"): (2, "boolean", 3, 2, 2),
            ("people", "rate"): (3, "double", 3, 3, 2), ("people", "seen"): (4, "timestamp", 3, 2, 2),
            ("people", "note"): (5, "string", 3, 3, 3), ("people", "nothing"): (6, "string", 3, 0, 0),
            ("people", "mixed"): (7, "string", 3, 2, 2),
            ("empty", "a"): (1, "string", 0, 0, 0), ("empty", "b"): (2, "string", 0, 0, 0)}
        stored = read_current(spark, table_path(spark, "csv/people")).orderBy("id").collect()
        assert [r.note for r in stored] == ['a, "b"', " two\nlines ", ""]
        assert [r.owner for r in stored] == [True, False, None] and stored[0].seen.microsecond == 123456


def test_folder_without_tables(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_csv_delivery(spark, str(tmp_path))
