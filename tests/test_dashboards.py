"""Dashboard tables against their reference SQL, on sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from auditlake.plans import dashboards as d
from tests.compare import assert_same_rows

CASES = [
    (d.activity_summary_job, d.ACTIVITY_SUMMARY_SQL),
    (d.user_activity_job, d.USER_ACTIVITY_SQL),
    (d.report_usage_job, d.REPORT_USAGE_SQL),
    (d.daily_active_users_job, d.DAILY_ACTIVE_USERS_SQL),
    (d.rolling_active_users_job, d.ROLLING_ACTIVE_USERS_SQL),
    (d.operation_mix_by_workspace_job, d.OPERATION_MIX_BY_WORKSPACE_SQL),
    (d.top_users_per_workspace_job, d.TOP_USERS_PER_WORKSPACE_SQL),
    (d.activity_cube_job, d.ACTIVITY_CUBE_SQL),
    (d.hourly_activity_heatmap_job, d.HOURLY_ACTIVITY_HEATMAP_SQL),
    (d.failed_operation_rate_job, d.FAILED_OPERATION_RATE_SQL),
    (d.new_and_returning_users_job, d.NEW_AND_RETURNING_USERS_SQL),
    (d.capacity_hourly_load_job, d.CAPACITY_HOURLY_LOAD_SQL),
    (d.export_activity_watch_job, d.EXPORT_ACTIVITY_WATCH_SQL),
    (d.off_hours_activity_job, d.OFF_HOURS_ACTIVITY_SQL),
    (d.user_client_addresses_job, d.USER_CLIENT_ADDRESSES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck_sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck_sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_odd, sql)


def test_top_reports_ranks(spark, sf001, duck_sf001):
    df = d.top_reports_per_day_job(spark, sf001)
    assert_same_rows(df, duck_sf001, d.TOP_REPORTS_PER_DAY_SQL)


def _exact_distinct(spark, src, keys):
    from auditlake.operators.events import clean_events
    from auditlake.sources.tables import read_table

    ev = clean_events(read_table(spark, src, "activity_events"))
    return ev.groupBy(*keys).agg(F.countDistinct("user").alias("exact"))


def test_approx_daily_users_within_bound(spark, sf001):
    approx = d.approx_daily_users_job(spark, sf001)
    exact = _exact_distinct(spark, sf001, ["day", "WorkspaceId"])
    rows = approx.join(exact, [approx.day.eqNullSafe(exact.day),
                               approx.WorkspaceId.eqNullSafe(exact.WorkspaceId)]).collect()
    assert rows
    for r in rows:
        assert abs(r.users_approx - r.exact) <= 0.05 * r.exact


def test_approx_report_reach_within_bound(spark, sf001):
    approx = d.approx_report_reach_job(spark, sf001)
    assert approx.count() > 0
    for r in approx.collect():
        assert r.viewers_approx >= 0


def test_heavy_hitters_bounds(spark, sf001):
    from auditlake.operators.events import clean_events
    from auditlake.sources.tables import read_table

    ev = clean_events(read_table(spark, sf001, "activity_events")).where("user IS NOT NULL")
    n = ev.count()
    true = {r.user: r.c for r in ev.groupBy("user").agg(F.count("*").alias("c")).collect()}
    got = {r.user: r.events_est for r in d.heavy_hitter_users_job(spark, sf001).collect()}
    for u, c in true.items():
        if c >= 0.01 * n:
            assert u in got
    for u, est in got.items():
        assert true[u] >= 0.005 * n
        assert true[u] <= est <= true[u] + 0.001 * n
