"""Recommendations against held-out views, and frequent paths against counting all of them."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

from auditlake.plans import paths
from auditlake.sources.tables import ACTIVITY_EVENTS, read_table


def test_paths_equal_counting_all_subsequences(spark, odd_dir):
    records = read_table(spark, odd_dir, ACTIVITY_EVENTS)
    sessions = [r.steps for r in paths.session_steps(records).collect()]
    assert all(a != b for s in sessions for a, b in zip(s, s[1:])) and max(map(len, sessions)) <= 14
    times = Counter(p for s in sessions for p in {c for n in range(2, len(s) + 1) for c in combinations(s, n)})
    frequent = {p: n for p, n in times.items() if n >= 5 and n >= 0.01 * len(sessions)}
    nested = {(p[:i] + p[i + 1:], n) for p, n in frequent.items() for i in range(len(p))}
    want = {(p, n) for p, n in frequent.items() if (p, n) not in nested}
    got = {(tuple(r.path), r.sessions) for r in paths.usage_paths_job(spark, odd_dir).collect()}
    assert got == want and got
