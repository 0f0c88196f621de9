"""Streaming jobs: final results equal the batch answers, across restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from auditlake.functions.times import utc_date
from auditlake.plans import loads
from auditlake.operators.events import clean_events, first_deliveries
from auditlake.functions.times import utc_hour_start
from auditlake.streaming import landing as st
from auditlake.sources.tables import read_table
from tests.compare import spark_rows


@pytest.fixture(scope="module")
def landed(spark, odd_dir, tmp_path_factory):
    """The odd records split into one landing file per landing fortnight, oldest first."""
    root = tmp_path_factory.mktemp("landing")
    records = read_table(spark, odd_dir, "activity_events")
    period = F.floor(F.unix_date(utc_date("landed_at")) / 14)
    periods = sorted(r[0] for r in records.select(period).distinct().collect())
    first_half, second_half = str(root / "part1"), str(root / "all")
    for i, p in enumerate(periods):
        part = records.where(period == F.lit(p)).coalesce(1)
        if i < len(periods) // 2:
            part.write.mode("append").parquet(first_half)
        part.write.mode("append").parquet(second_half)
    return records, first_half, second_half


def _copy_new_files(src, dst):
    import shutil
    for name in sorted(os.listdir(src), key=lambda n: os.path.getmtime(os.path.join(src, n))):
        if name.endswith(".parquet") and not os.path.exists(os.path.join(dst, name)):
            shutil.copy2(os.path.join(src, name), os.path.join(dst, name))


def test_event_dedup_survives_restart(spark, landed, tmp_path):
    records, part1, everything = landed
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    _copy_new_files(part1, landing)
    store, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    st._run(st.start_event_dedup(spark, landing, store, ckpt, records.schema,
                                 max_files_per_trigger=1))
    _copy_new_files(everything, landing)
    st._run(st.start_event_dedup(spark, landing, store, ckpt, records.schema,
                                 max_files_per_trigger=1))
    got = st.read_event_store(spark, store)
    want = first_deliveries(records).select(*st.DEDUP_COLUMNS)
    assert spark_rows(got) == spark_rows(want)


def test_replayed_batch_adds_nothing(spark, landed, tmp_path):
    records, _, _ = landed
    store = str(tmp_path / "store")
    events = st._ensure_store(spark, store)
    firsts = st.first_arrivals_batch(records)
    staged = st.store_first_arrivals(firsts, events, f"{store}/_staging/1").count()
    n = st.read_event_store(spark, store).count()
    assert n == staged > 0
    # Replaying the batch, with its staging committed or not, adds nothing.
    st.store_first_arrivals(firsts, events, f"{store}/_staging/1")
    st.store_first_arrivals(firsts, events, f"{store}/_staging/1b")
    assert st.read_event_store(spark, store).count() == n


def test_hourly_counts_equal_batch(spark, landed, tmp_path):
    records, _, everything = landed
    st._run(st.start_hourly_counts(spark, everything, str(tmp_path / "s"), str(tmp_path / "c"),
                                   str(tmp_path / "k"), records.schema, max_files_per_trigger=2))
    got = st.read_hourly_counts(spark, str(tmp_path / "c"))
    want = (clean_events(records).groupBy(utc_hour_start("event_time").alias("hour_start"),
                                          "Operation").agg(F.count("*").alias("events")))
    assert spark_rows(got) == spark_rows(want)


def test_incremental_load_equals_daily_load(spark, landed, odd_dir, tmp_path):
    records, _, everything = landed
    datasets = read_table(spark, odd_dir, "dataset_catalog")
    capacities = read_table(spark, odd_dir, "capacity_catalog")
    table = str(tmp_path / "audit")
    st._run(st.start_incremental_audit_load(
        spark, everything, datasets, capacities, table, str(tmp_path / "k"), str(tmp_path / "w"),
        records.schema, max_files_per_trigger=2))
    from auditlake.sources.audit_store import scan_audit_table

    got = scan_audit_table(spark, table)
    batch_table = str(tmp_path / "batch")
    loads.daily_audit_load(spark, records, datasets, capacities, batch_table)
    want = scan_audit_table(spark, batch_table)
    assert spark_rows(got) == spark_rows(want)


def _people(spark, rows):
    # Made-up session events: (user, time, report, key).
    data = [(u, dt.datetime.fromisoformat(t), r, k, 0) for u, t, r, k in rows]
    return spark.createDataFrame(data, st.SESSION_EVENT_SCHEMA).withColumn(
        st.USER_BUCKET, st.user_bucket())


def test_late_event_bridges_two_sessions(spark, tmp_path):
    events, sessions = str(tmp_path / "e"), str(tmp_path / "s")
    st._ensure(spark, events, st.SESSION_EVENT_SCHEMA, st.USER_BUCKET)
    st._ensure(spark, sessions, st.SESSION_SCHEMA, st.USER_BUCKET)
    first = _people(spark, [("u", "2024-03-01T10:00:00", "r1", "a"),
                            ("u", "2024-03-01T10:50:00", "r2", "b"),
                            ("v", "2024-03-01T10:20:00", None, "c")])
    st.update_sessions(first, events, sessions, str(tmp_path / "stage1"))
    got = sorted((r.user, r.events) for r in st.read_sessions(spark, sessions).collect())
    assert got == [("u", 1), ("u", 1), ("v", 1)]
    late = _people(spark, [("u", "2024-03-01T10:25:00", "r1", "d")])
    st.update_sessions(late, events, sessions, str(tmp_path / "stage2"))
    st.update_sessions(late, events, sessions, str(tmp_path / "stage3"))
    got = sorted((r.user, r.session_start.isoformat(), r.events, r.reports)
                 for r in st.read_sessions(spark, sessions).collect())
    assert got == [("u", "2024-03-01T10:00:00", 3, 2), ("v", "2024-03-01T10:20:00", 1, 0)]


def test_sessions_survive_a_crash_while_buckets_are_replaced(spark, tmp_path):
    events, sessions = str(tmp_path / "e"), str(tmp_path / "s")
    st._ensure(spark, events, st.SESSION_EVENT_SCHEMA, st.USER_BUCKET)
    st._ensure(spark, sessions, st.SESSION_SCHEMA, st.USER_BUCKET)
    st.update_sessions(_people(spark, [("u", "2024-03-01T10:00:00", "r1", "a")]), events, sessions,
                       str(tmp_path / "stage1"))
    later = _people(spark, [("u", "2024-03-05T10:00:00", "r1", "b")])
    st.update_sessions(later, events, sessions, str(tmp_path / "stage2"))
    want = spark_rows(st.read_sessions(spark, sessions))
    assert len(want) == 2
    # The crash came after the old files of the bucket were gone and before the new ones came.
    for part in (tmp_path / "s").glob(f"{st.USER_BUCKET}=*/*.parquet"):
        part.unlink()
    assert st.read_sessions(spark, sessions).count() == 0
    st.update_sessions(later, events, sessions, str(tmp_path / "stage2"))
    assert spark_rows(st.read_sessions(spark, sessions)) == want
    # A batch without people changes nothing.
    st.update_sessions(later.limit(0), events, sessions, str(tmp_path / "stage3"))
    assert spark_rows(st.read_sessions(spark, sessions)) == want


def test_nothing_is_lost_when_the_clock_was_ahead(spark, landed, tmp_path):
    import json

    records, part1, everything = landed
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    _copy_new_files(part1, landing)
    store, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    st._run(st.start_event_dedup(spark, landing, store, ckpt, records.schema))
    # Rewrite the stored progress as a machine whose clock is an hour ahead leaves it.
    hour = 3_600_000
    for name in os.listdir(f"{ckpt}/offsets"):
        if name.isdigit():
            version, progress, *rest = open(f"{ckpt}/offsets/{name}").read().split("\n")
            progress = json.loads(progress)
            progress["batchTimestampMs"] += hour
            if progress["batchWatermarkMs"]:
                progress["batchWatermarkMs"] += hour
            with open(f"{ckpt}/offsets/{name}", "w") as out:
                out.write("\n".join([version, json.dumps(progress), *rest]))
            os.remove(f"{ckpt}/offsets/.{name}.crc")
    _copy_new_files(everything, landing)
    st._run(st.start_event_dedup(spark, landing, store, ckpt, records.schema))
    want = first_deliveries(records).select(*st.DEDUP_COLUMNS)
    assert spark_rows(st.read_event_store(spark, store)) == spark_rows(want)
