"""Sources: the paged feed data source, admin-list responses, time parsing."""

from __future__ import annotations

import datetime as dt
import json

from auditlake.functions.times import parse_event_time
from auditlake.operators.events import filter_day_window
from auditlake.sources.audit_store import conform_columns
from auditlake.sources.catalogs import flatten_records, scan_datasets, trim_column_names
from auditlake.sources.feed_source import response_file_name

BASE = "https://feed.example.test/v1/activityevents"


def _store(root, uri, doc):
    (root / response_file_name(uri)).write_text(json.dumps(doc))


def test_admin_list_responses(spark, tmp_path):
    # Made-up admin-list response with a nested object and outer spaces in a name.
    (tmp_path / "datasets.json").write_text(json.dumps({"value": [
        {"id": "d1", "name": "Sales", "isRefreshable": True,
         "queryScaleOutSettings": {"autoSyncReadOnlyReplicas": True, "maxReadOnlyReplicas": 2}},
        {"id": "d2", "name": "Ops"}]}))
    rows = scan_datasets(spark, str(tmp_path / "datasets.json"), "2024-03-01 02:00:00")
    assert rows.count() == 2
    assert "queryScaleOutSettings.maxReadOnlyReplicas" in rows.columns
    assert rows.where("id = 'd1'").first()["queryScaleOutSettings.maxReadOnlyReplicas"] == 2
    (tmp_path / "empty.json").write_text(json.dumps({"value": []}))
    assert scan_datasets(spark, str(tmp_path / "empty.json")).count() == 0


def test_flatten_and_trim(spark):
    df = spark.createDataFrame([(1, (2, (3,)), [4, 5])],
                               "` a` int, b struct<c: int, d: struct<e: int>>, tags array<int>")
    out = trim_column_names(flatten_records(df))
    assert out.columns == ["a", "b.c", "b.d.e", "tags"]
    assert tuple(out.first()) == (1, 2, 3, [4, 5])


def test_event_time_rules(spark):
    cases = {
        "2024-03-05T10:22:31": dt.datetime(2024, 3, 5, 10, 22, 31),
        "2024-03-05T10:22:31Z": dt.datetime(2024, 3, 5, 10, 22, 31),
        "2024-03-05T10:22:31.1234567Z": dt.datetime(2024, 3, 5, 10, 22, 31, 123456),
        "2024-02-30T10:00:00": None,
        "2024-03-05T24:00:00": None,
        "2024-03-05T23:59:60": None,
        "31/03/2024 10:15": None,
        "nan": None,
        "": None,
        " 2024-03-05T10:22:31": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.t for r in df.select("s", parse_event_time("s").alias("t")).collect()}
    assert got == cases


def test_day_window_is_half_open(spark):
    df = spark.createDataFrame(
        [("2024-01-15T00:00:00",), ("2024-01-15T23:59:59.500",), ("2024-01-16T00:00:00",)], "s string")
    ev = df.withColumn("event_time", parse_event_time("s"))
    assert sorted(r.s for r in filter_day_window(ev, "2024-01-15").collect()) == \
        ["2024-01-15T00:00:00", "2024-01-15T23:59:59.500"]


def test_conform_columns(spark):
    df = spark.createDataFrame([("x", 20, "c")], "capacityName string, RecordType int, extra string")
    out = conform_columns(df, ["RecordType", "CapacityName", "region"])
    assert out.columns == ["RecordType", "CapacityName", "region"]
    assert tuple(out.first()) == ("20", "x", None)
    strict = conform_columns(df, ["RecordType", "CapacityName"], case_sensitive=True)
    assert tuple(strict.first()) == ("20", None)


def test_stringify_styles(spark):
    from auditlake.operators.events import stringify_events

    df = spark.createDataFrame([(20, True, None), (None, False, "x")],
                               "RecordType int, IsSuccess boolean, ClientIP string")
    spark_style = [tuple(r) for r in stringify_events(df).collect()]
    assert spark_style == [("20", "true", None), (None, "false", "x")]
    python_style = [tuple(r) for r in stringify_events(df, "python").collect()]
    assert python_style == [("20", "True", "nan"), ("nan", "False", "x")]


def test_error_response_fails_the_read(spark, tmp_path):
    import pytest

    # Made-up error body in place of an admin-list response.
    (tmp_path / "bad.json").write_text(json.dumps({"error": {"code": "Unauthorized"}}))
    with pytest.raises(Exception, match="unreadable admin-list response"):
        scan_datasets(spark, str(tmp_path / "bad.json")).collect()


def test_commit_marker_check(spark, tmp_path):
    from auditlake.streaming.landing import _committed

    assert not _committed(spark, str(tmp_path / "nothing"))
    spark.range(3).write.parquet(str(tmp_path / "done"))
    assert _committed(spark, str(tmp_path / "done"))


def test_feed_token_never_leaves_the_configured_host():
    import pytest

    from auditlake.sources.feed_source import FeedReader

    reader = FeedReader({"baseUri": BASE, "start": "2024-01-15T00:00:00",
                         "end": "2024-01-17T00:00:00", "token": "made-up-token"})
    assert len(reader.partitions()) == 2
    with pytest.raises(ValueError, match="leaves the configured host"):
        reader._fetch("https://elsewhere.example.net/next")
