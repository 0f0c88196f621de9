"""Move the legacy audit table into a clean table partitioned by day."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.functions.text import collation_key
from auditlake.operators.duplicates import dedup_collated
from auditlake.plans.legacy import normalize_legacy_spellings, with_activity_date
from auditlake.schema import ACTIVITY_DATE, AUDIT_COLUMNS
from auditlake.session import new_work_path
from auditlake.sources.audit_store import LEGACY_TABLE_SCHEMA, append_unlisted, create_audit_table, scan_audit_table
from auditlake.sources.tables import AUDIT_LOG, read_table


@dataclass
class MigrationReport:
    """Rows read, merged into others, set aside for their time, and written."""

    read: int
    merged: int
    quarantined: int
    written: int


def migrate_legacy_table(spark: SparkSession, rows: DataFrame, table_path: str, quarantine_path: str) -> MigrationReport:
    """Write each event of the legacy rows once, spelled plainly, into the partition of its day.

    Rows that differ only in letter case and trailing spaces are one event. Those without a
    readable CreationTime go to ``quarantine_path``. Events stored before are left alone, so a
    rerun writes nothing.
    """
    create_audit_table(spark, table_path, LEGACY_TABLE_SCHEMA)
    staged = new_work_path(spark, "migration")
    with_activity_date(dedup_collated(normalize_legacy_spellings(rows))).write.parquet(staged)
    events = spark.read.parquet(staged)
    undated = events.where(F.col(ACTIVITY_DATE).isNull()).drop(ACTIVITY_DATE)
    append_unlisted(undated, quarantine_path)
    same = F.to_json(F.array(*[collation_key(c) for c in AUDIT_COLUMNS])).alias("same")
    stored = scan_audit_table(spark, table_path, schema=LEGACY_TABLE_SCHEMA)
    before = stored.count()
    new = (events.where(F.col(ACTIVITY_DATE).isNotNull()).select("*", same)
           .join(stored.select(ACTIVITY_DATE, same), [ACTIVITY_DATE, "same"], "left_anti"))
    (new.select(*LEGACY_TABLE_SCHEMA.fieldNames()).hint("rebalance", ACTIVITY_DATE)
     .write.mode("append").partitionBy(ACTIVITY_DATE).parquet(table_path))
    read = rows.count()
    return MigrationReport(read, read - events.count(), undated.count(),
                           scan_audit_table(spark, table_path, schema=LEGACY_TABLE_SCHEMA).count() - before)


def legacy_table_migration_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Migrate the whole legacy table into a new one; return its rows."""
    root = new_work_path(spark, "legacy-migration")
    migrate_legacy_table(spark, read_table(spark, source_dir, AUDIT_LOG), f"{root}/audit", f"{root}/quarantine")
    return scan_audit_table(spark, f"{root}/audit", schema=LEGACY_TABLE_SCHEMA)
