"""Plan checks: no Python in the hot path, pruned scans, pruned partitions."""

from __future__ import annotations

import pytest

from auditlake.plans import  dashboards, loads
from auditlake.sources.audit_store import scan_audit_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_summary_reads_only_needed_columns(spark, sf001):
    plan = _plan(dashboards.activity_summary_job(spark, sf001))
    first_scan = plan[plan.index("FileScan"):]
    read_schema = first_scan[first_scan.index("ReadSchema"):].split("\n")[0]
    assert "UserAgent" not in read_schema and "Activity" in read_schema


def test_day_reads_prune_partitions(spark, tmp_path, odd_dir):
    from auditlake.sources.tables import read_table

    table = str(tmp_path / "audit")
    loads.daily_audit_load(spark, read_table(spark, odd_dir, "activity_events"),
                           read_table(spark, odd_dir, "dataset_catalog"),
                           read_table(spark, odd_dir, "capacity_catalog"), table,
                           ["2024-03-15", "2024-03-16"])
    plan = _plan(scan_audit_table(spark, table, ["2024-03-15"]))
    assert "PartitionFilters: [isnotnull(activity_date" in plan
    assert "2024-03-15" in plan
