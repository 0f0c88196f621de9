"""Content and behaviour tables against their reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest


def _events(spark, rows):
    # Made-up delivered records for the test.
    cols = ["Id", "CreationTime", "UserId", "ReportId", "Operation", "DatasetId", "IsSuccess",
            "page_id", "landed_at"]
    landed = dt.datetime(2024, 5, 1)
    data = [(r[0], r[1], r[2], r[3], r[4], r[5], r[6], 1, landed) for r in rows]
    return spark.createDataFrame(
        data, "Id string, CreationTime string, UserId string, ReportId string, Operation string,"
              " DatasetId string, IsSuccess boolean, page_id long, landed_at timestamp")


def _brute_sessions(rows, gap_minutes=30):
    by_user = {}
    for _, t, u, r, *_ in rows:
        by_user.setdefault(u.strip().lower(), []).append((dt.datetime.fromisoformat(t), r))
    out = set()
    for u, evs in by_user.items():
        evs.sort(key=lambda e: e[0])
        start, last, n, reps = None, None, 0, set()
        for t, r in evs:
            if last is not None and (t - last).total_seconds() > gap_minutes * 60:
                out.add((u, start, last, n, len(reps)))
                start, n, reps = None, 0, set()
            start = start or t
            last, n = t, n + 1
            if r:
                reps.add(r)
        out.add((u, start, last, n, len(reps)))
    return out


def test_components_of_a_long_chain_and_separate_groups(spark):
    from auditlake.operators.graph import bipartite_components

    # Made-up collaboration graph: a chain u00-w0-u01-w1-...-u29 and a pair.
    edges = [(f"u{i:02d}", f"w{i}") for i in range(29)] + \
            [(f"u{i + 1:02d}", f"w{i}") for i in range(29)] + [("x1", "wx"), ("x2", "wx")]
    df = spark.createDataFrame(edges, "user string, ws string")
    got = {r.user: r.component for r in bipartite_components(df, "user", "ws").collect()}
    assert got == {**{f"u{i:02d}": "u00" for i in range(30)}, "x1": "x1", "x2": "x1"}
