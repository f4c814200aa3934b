"""Vector links against brute force, and revisits with known sources."""

from __future__ import annotations

import datetime

import numpy as np

from riskframe.llm import vectors
from riskframe.llm.revisits import resolve_revisits


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((500, 16))
    near = base[:60] + 0.08 * rng.standard_normal((60, 16))
    dense = base[0] + 0.05 * rng.standard_normal((120, 16))
    rows = np.concatenate([base, near, dense, base[:3]]).astype(np.float32)
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15]
    table = [(i, x) for i, x in enumerate([*rows.tolist(), *odd])]
    frame = spark.createDataFrame(table, "vec_id long, embedding array<float>")
    got = {r["vec_id"]: r for r in vectors.link_vectors(frame, shard_rows=150).collect()}
    assert len(got) == len(table)
    unit = vectors.unit(rows)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    want = linked.sum(axis=1)
    found = np.array([got[i]["n_links"] for i in range(len(rows))])
    assert (found <= want).all() and found.sum() >= 0.99 * want.sum()
    for i in range(len(rows), len(table)):
        assert (got[i]["n_links"], got[i]["component_id"]) == (0, i)
    assert got[0]["component_id"] == got[len(rows) - 3]["component_id"] == 0
    assert vectors.link_vectors(frame.limit(0)).count() == 0


def test_revisits_take_the_latest_earlier_response(spark):
    at = lambda h: datetime.datetime(2026, 1, 1) + datetime.timedelta(hours=h)
    url = "http://www.example.com/a?utm_source=x#top"
    rows = [  # made-up captures
        (1, "https://EXAMPLE.com/a/", at(0), False, 200, {"ETag": "x", "Server": "s", "Date": "0"}, "d1"),
        (2, url, at(5), False, 200, {"etag": "y", "Server": "s", "Date": "5"}, "d2"),
        (3, url, at(4), True, 304, {"ETag": "x", "DATE": "4", "Server": "other"}, None),
        (4, url, at(5), True, 304, {"ETag": "x", "Date": "5"}, None),
        (5, url, at(6), True, 304, {"ETag": "x"}, None),
        (6, url, at(7), True, 304, None, "d2"),
        (7, "http://example.com/b", at(7), True, 304, {"ETag": "x"}, None),
        (8, None, at(7), True, 304, {"ETag": "x"}, None),
        (9, url, None, True, 304, {"ETag": "x"}, None),
    ]
    frame = spark.createDataFrame(rows, "capture_id long, url string, captured_at timestamp, revisit boolean, "
                                        "status int, headers map<string,string>, digest string")
    for span in (3600, 10**6):
        got = {r["capture_id"]: r for r in resolve_revisits(frame, span).collect()}
        assert {i: (r["source_id"], r["resolved"]) for i, r in got.items()} == {
            3: (1, True), 4: (1, True), 5: (2, False), 6: (2, True), 7: (None, False), 8: (None, False), 9: (None, False)}
        assert got[3]["headers"] == {"etag": "x", "server": "s", "date": "4"} and got[3]["digest"] == "d1"
        assert got[5]["status"] == 304 and got[6]["status"] == 200
    assert resolve_revisits(frame.limit(0)).count() == 0
