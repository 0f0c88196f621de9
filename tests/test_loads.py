"""Audit enrichment, the daily load and the export split."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from auditlake.plans import loads as ld
from auditlake.schema import AUDIT_COLUMNS
from auditlake.sources.audit_store import scan_audit_table
from auditlake.sources.tables import read_table
from tests.compare import assert_same_rows


def _inputs(spark, src):
    return (read_table(spark, src, "activity_events"), read_table(spark, src, "dataset_catalog"),
            read_table(spark, src, "capacity_catalog"))


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_enriched_day_matches_reference(spark, request, which):
    src = request.getfixturevalue(which)
    con = request.getfixturevalue("duck_sf001" if which == "sf001" else "duck_odd")
    assert_same_rows(ld.enriched_audit_day_job(spark, src), con, ld.ENRICHED_AUDIT_DAY_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_export_candidates_match_reference(spark, request, which):
    src = request.getfixturevalue(which)
    con = request.getfixturevalue("duck_sf001" if which == "sf001" else "duck_odd")
    assert_same_rows(ld.export_audit_relational_job(spark, src), con, ld.EXPORT_AUDIT_RELATIONAL_SQL)


def test_daily_load_is_idempotent_and_matches(spark, odd_dir, duck_odd, tmp_path):
    records, datasets, capacities = _inputs(spark, odd_dir)
    table = str(tmp_path / "audit")
    first = ld.daily_audit_load(spark, records, datasets, capacities, table, ["2024-03-15"],
                                str(tmp_path / "q"), str(tmp_path / "c"))
    assert first.rows_added > 0
    again = ld.daily_audit_load(spark, records, datasets, capacities, table, ["2024-03-15"])
    assert again.rows_added == 0
    rest = ld.daily_audit_load(spark, records, datasets, capacities, table)
    stored = scan_audit_table(spark, table)
    assert stored.count() == first.rows_added + rest.rows_added
    assert stored.select("EventId").distinct().count() == stored.count()
    cols = AUDIT_COLUMNS + ["activity_date"]
    assert_same_rows(stored.select(*cols), duck_odd, ld.AUDIT_ROWS_SQL, cols)
    ids = stored.where(F.col("EventId").isNotNull()).join(
        records.where(F.col("Id").isNotNull()).select(F.col("Id").alias("EventId")).distinct(),
        "EventId", "left_anti")
    assert ids.count() == stored.where("length(EventId) = 64").count()
    assert spark.read.parquet(str(tmp_path / "q")).count() > 0


def test_wide_values_are_rejected_not_cut(spark, tmp_path):
    row = {c: "x" for c in AUDIT_COLUMNS}
    row["ItemName"] = "é" * 2001  # made-up value: 4002 bytes, 2001 characters
    df = spark.createDataFrame([tuple(row[c] for c in AUDIT_COLUMNS)],
                               ", ".join(f"{c} string" for c in AUDIT_COLUMNS))
    from auditlake.sources.audit_store import fits_width, width_rejects

    assert fits_width(df).count() == 0
    rej = width_rejects(df).collect()
    assert [(r.column_name, r.bytes) for r in rej] == [("ItemName", 4002)]
