"""Legacy audit table queries against their reference SQL, plus cleanup laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from auditlake.plans import legacy as lg
from auditlake.schema import AUDIT_COLUMNS
from auditlake.sources.tables import read_table
from tests.compare import assert_same_rows, spark_rows

CASES = [
    (lg.scan_audit_days_job, lg.SCAN_AUDIT_DAYS_SQL),
    (lg.legacy_spelling_profile_job, lg.LEGACY_SPELLING_PROFILE_SQL),
    (lg.normalize_legacy_spellings_job, lg.NORMALIZE_LEGACY_SPELLINGS_SQL),
    (lg.number_duplicate_rows_job, lg.NUMBER_DUPLICATE_ROWS_SQL),
    (lg.surplus_audit_rows_job, lg.SURPLUS_AUDIT_ROWS_SQL),
    (lg.legacy_delete_set_job, lg.LEGACY_DELETE_SET_SQL),
    (lg.dedup_audit_rows_collated_job, lg.DEDUP_AUDIT_ROWS_COLLATED_SQL),
    (lg.sorted_audit_rows_job, lg.SORTED_AUDIT_ROWS_SQL),
    (lg.remove_stored_duplicates_job, lg.REMOVE_STORED_DUPLICATES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_reference_sql(spark, sf001, duck_sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck_sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_odd, sql)


def _rows(spark, values):
    # Made-up legacy audit rows: each dict sets a few of the 27 columns.
    data = [tuple(v.get(c) for c in AUDIT_COLUMNS) for v in values]
    return spark.createDataFrame(data, ", ".join(f"{c} string" for c in AUDIT_COLUMNS))


def test_surplus_plus_distinct_is_input(spark, sf001):
    rows = read_table(spark, sf001, "audit_log").select(*AUDIT_COLUMNS)
    both = lg.surplus_audit_rows(rows).unionByName(rows.distinct())
    assert spark_rows(both) == spark_rows(rows)


def test_delete_set_cases(spark):
    full = {c: "v" for c in AUDIT_COLUMNS}
    three_same = [full, full, full]
    assert lg.legacy_delete_set(_rows(spark, three_same)).count() == 3
    with_null = {**full, "sku": None}
    rows = _rows(spark, [with_null, with_null])
    assert lg.legacy_delete_set(rows).count() == 0
    assert lg.legacy_delete_set(rows, null_safe=True).count() == 2
    other_report = {**full, "ReportId": "other"}
    rows = _rows(spark, [full, full, other_report])
    assert lg.dedup_audit_rows_collated(rows).count() == 2
    assert lg.legacy_delete_set(rows).count() == 3


def test_collated_dedup_keeps_smallest(spark):
    base = {c: "x" for c in AUDIT_COLUMNS}
    rows = _rows(spark, [{**base, "UserId": "a"}, {**base, "UserId": "A "},
                         {**base, "UserId": " a"}])
    got = sorted(r.UserId for r in lg.dedup_audit_rows_collated(rows).collect())
    assert got == [" a", "A "]


def test_normalize_is_idempotent(spark, odd_dir):
    rows = read_table(spark, odd_dir, "audit_log").select(*AUDIT_COLUMNS)
    once = lg.normalize_legacy_spellings(rows)
    assert spark_rows(lg.normalize_legacy_spellings(once)) == spark_rows(once)


def test_sorted_positions_are_dense(spark, sf001):
    out = lg.sorted_audit_rows_job(spark, sf001)
    n = out.count()
    agg = out.agg(F.min("row_pos"), F.max("row_pos"), F.countDistinct("row_pos")).first()
    assert tuple(agg) == (1, n, n)


def test_cleanup_rewrites_only_affected_days(spark, tmp_path):
    base = {c: "x" for c in AUDIT_COLUMNS}
    day1 = {**base, "CreationTime": "2024-03-01T10:00:00"}
    day2 = {**base, "CreationTime": "2024-03-02T10:00:00"}
    bad = {**base, "CreationTime": "nan"}
    path = str(tmp_path / "legacy")
    lg.store_legacy_rows(_rows(spark, [day1, day1, day1, day2, bad, bad]), path)
    import glob
    import os

    before = {p: os.path.getmtime(p) for p in glob.glob(f"{path}/activity_date=2024-03-02/*")}
    removed = lg.delete_duplicates(spark, path)
    assert removed == 3
    after = {p: os.path.getmtime(p) for p in glob.glob(f"{path}/activity_date=2024-03-02/*")}
    assert before == after
    assert lg.delete_duplicates(spark, path) == 0


def test_large_groups_expand_in_chunks(spark, monkeypatch):
    from auditlake.operators import duplicates

    monkeypatch.setattr(duplicates, "COPY_CHUNK", 3)
    groups = spark.createDataFrame([("a", 7), ("b", 1), ("c", 3)], "k string, _copies long")
    numbered = sorted((r.k, r.n) for r in duplicates.expand_copies(groups, 1, "n").collect())
    assert numbered == [("a", i) for i in range(1, 8)] + [("b", 1)] + [("c", 1), ("c", 2), ("c", 3)]
    surplus = sorted((r.k, r.n) for r in duplicates.expand_copies(groups, 2, "n").collect())
    assert surplus == [("a", i) for i in range(2, 8)] + [("c", 2), ("c", 3)]
