"""Rules at their edges: day loads, time and number formats, spans of days, page ids, estimates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from auditlake.functions.text import is_legacy_number
from auditlake.functions.times import parse_event_time
from auditlake.operators.events import clean_events
from auditlake.plans import dashboards, loads
from auditlake.sources.feed_source import page_number
from auditlake.sources.tables import read_table


def test_formats_end_with_the_text(spark):
    rows = spark.createDataFrame([("2024-03-01T10:00:00Z", "20.0"), ("2024-03-01T10:00:00Z\n", "20.0\n")], "t string, n string")
    got = [tuple(r) for r in rows.select(parse_event_time("t").isNotNull(), is_legacy_number("n")).collect()]
    assert got == [(True, True), (False, False)]


def _records(spark, odd_dir, rows):
    """Made-up records (Id, CreationTime, UserId) with the landed table's columns."""
    schema = read_table(spark, odd_dir, "activity_events").schema
    landed = dt.datetime(2024, 3, 9)
    data = [tuple({"Id": i, "CreationTime": t, "UserId": u, "page_id": n, "landed_at": landed + dt.timedelta(hours=n)}
                  .get(f.name) for f in schema) for n, (i, t, u) in enumerate(rows)]
    return spark.createDataFrame(data, schema)


def test_rolling_users_cover_days_without_users(spark, odd_dir):
    records = _records(spark, odd_dir, [("a", "2024-03-01T10:00:00", None), ("b", "2024-03-02T10:00:00", "u@example.com"),
                                        ("c", "2024-03-04T10:00:00", None)])
    got = {r.day.day: (r.dau, r.wau) for r in dashboards.rolling_active_users(records).collect()}
    assert got == {1: (0, 0), 2: (1, 1), 3: (0, 1), 4: (0, 1)}


def test_day_load_sees_copies_of_other_days(spark, odd_dir):
    # The first copy of "a" says 1 March, a later one 2 March; the first copy decides.
    records = _records(spark, odd_dir, [("a", "2024-03-01T10:00:00", "u"), ("a", "2024-03-02T10:00:00", "u"),
                                        ("b", "2024-03-02T11:00:00", "v"), (None, "2024-03-02T12:00:00", "w"),
                                        (None, "2024-03-03T12:00:00", "w")])
    datasets = read_table(spark, odd_dir, "dataset_catalog")
    per_day = {day: loads.audit_rows(records, datasets, None, days=[day]).count()
               for day in ("2024-03-01", "2024-03-02", "2024-03-03")}
    assert per_day == {"2024-03-01": 1, "2024-03-02": 2, "2024-03-03": 1}


def test_page_ids_last(spark):
    first, second = dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 2)
    day = dt.timedelta(days=1)
    ids = [page_number(start, start + day, seq) for start in (first, second) for seq in (0, 1)]
    assert len(set(ids)) == 4 and max(ids) < 1 << 63
    assert page_number(first, first + day, 0) == ids[0]
    assert page_number(first, first + day / 24, 0) not in ids


def test_estimates_stay_within_five_percent(spark, odd_dir):
    import os

    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    records = read_table(spark, source, "activity_events")
    exact = clean_events(records, columns=["WorkspaceId"]).groupBy("day", "WorkspaceId").agg(
        F.countDistinct("user").alias("exact")).alias("e")
    both = dashboards.approx_daily_users(records).alias("a").join(
        exact, (F.col("a.day") == F.col("e.day")) & F.col("a.WorkspaceId").eqNullSafe(F.col("e.WorkspaceId")))
    assert both.where(F.abs(F.col("users_approx") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0
