"""The plan of hours to fetch again, and the legacy table's move into a clean one."""

from __future__ import annotations

import datetime as dt

from auditlake.operators.duplicates import dedup_collated
from auditlake.plans import migration, refetch
from auditlake.plans.legacy import normalize_legacy_spellings, with_activity_date
from auditlake.schema import AUDIT_COLUMNS
from auditlake.sources.tables import AUDIT_LOG, read_table
from tests.compare import assert_same_rows, spark_rows


def test_plan_matches_reference_sql(spark, sf001, duck_sf001, odd_dir, duck_odd):
    for folder, duck in ((sf001, duck_sf001), (odd_dir, duck_odd)):
        assert_same_rows(refetch.feed_refetch_plan_job(spark, folder), duck, refetch.FEED_REFETCH_PLAN_SQL)


def test_each_legacy_event_moves_once(spark, odd_dir, tmp_path):
    rows = read_table(spark, odd_dir, AUDIT_LOG)
    table, aside = str(tmp_path / "table"), str(tmp_path / "aside")
    report = migration.migrate_legacy_table(spark, rows, table, aside)
    want = with_activity_date(dedup_collated(normalize_legacy_spellings(rows)))
    assert report.read == rows.count() == report.merged + report.quarantined + report.written
    assert spark_rows(spark.read.parquet(table), [*AUDIT_COLUMNS, "activity_date"]) == spark_rows(
        want.where("activity_date is not null"), [*AUDIT_COLUMNS, "activity_date"])
    again = migration.migrate_legacy_table(spark, rows.union(rows), table, aside)
    assert again.written == 0 and spark.read.parquet(aside).count() == report.quarantined
