"""Two copies of the audit table compared, against reference SQL and on made-up differences."""

from __future__ import annotations

from auditlake.plans import reconciliation as r
from auditlake.schema import AUDIT_COLUMNS
from tests.compare import assert_same_rows


def test_matches_reference_sql(spark, sf001, duck_sf001, odd_dir, duck_odd):
    for folder, duck in ((sf001, duck_sf001), (odd_dir, duck_odd)):
        assert_same_rows(r.audit_reconciliation_job(spark, folder), duck, r.AUDIT_RECONCILIATION_SQL)


def _table(spark, *rows):
    """Made-up rows that set a few columns."""
    return spark.createDataFrame([tuple(row.get(c) for c in AUDIT_COLUMNS) for row in rows],
                                 ", ".join(f"{c} string" for c in AUDIT_COLUMNS))


def test_only_differing_copies_are_listed(spark):
    same = {"CreationTime": "2024-03-01T10:00:00", "Operation": "a"}
    nan, null = {**same, "ItemName": "nan"}, {**same, "ItemName": None}
    swapped = {"CreationTime": "2024-03-01T10:00:00", "Activity": "a"}
    undated = {"Operation": "x "}
    log = _table(spark, same, same, nan, swapped, undated)
    mirror = _table(spark, null, same, same, undated, {"Operation": "x"})
    found = {(x.CreationTime, x.Operation, x.Activity, x.ItemName): (x.log_copies, x.mirror_copies)
             for x in r.audit_reconciliation(log, mirror).collect()}
    day = same["CreationTime"]
    assert found == {(day, "a", None, None): (2, 3), (day, "a", None, "nan"): (1, 0), (day, None, "a", None): (1, 0),
                     (None, "x", None, None): (0, 1)}
    assert r.audit_reconciliation(log, log.repartition(3)).count() == 0
    places = r.differing_places(r.table_digest(log), r.table_digest(mirror))
    assert places.count() <= len(found)
