"""Fetched metadata lists become snapshots, and with feed pages a whole audit table."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

from auditlake.plans import loads
from auditlake.sources import metadata_lists as m
from auditlake.sources.audit_store import scan_audit_table
from auditlake.sources.tables import FEED_PAGES, METADATA_RESPONSES, read_table
from tests.compare import spark_rows

RUN = dt.datetime(2024, 3, 2, 3)
SCHEMA = "response_id long, list_name string, run_at timestamp, request_uri string, status_code int, body string"


def test_items_are_flattened_as_written():
    body = ('{"value": [{"id": 7, " a ": {"b": {"c": 1.50, "d": null}, "e": {}}, "f": [1e2, {"g": "é"}, true], "h": false,'
            ' "i": " x "}, 3]}')
    assert m.read_items(200, body) == (None, [
        {"id": "7", "a.b.c": "1.50", "f": '[1e2,{"g":"é"},true]', "h": "false", "i": " x "}, {}])
    assert [m.read_items(*r)[0] for r in ((429, "{}"), (200, '{"value": ['), (200, '{"value": [NaN]}'), (200, "[]"),
                                          (200, '{"value": {}}'), (200, None))] == [
        "status", "malformed", "malformed", "malformed", "no_items", "malformed"]


def test_only_complete_snapshots_and_clear_items_are_stored(spark, tmp_path):
    # Made-up responses.
    def response(number, name, uri, *items, run=RUN, status=200):
        return number, name, run, uri, status, json.dumps({"value": list(items)})

    a, b = {"id": "a", "n": 1}, {"id": "b", "n": 1}
    later = RUN + dt.timedelta(days=7)
    responses = spark.createDataFrame([
        response(1, "datasets", "1", a, b), response(2, "datasets", "2", {"n": 1, "id": "a"}, {"id": "b", "n": 2}, {"n": 3}),
        response(3, "datasets", "3", status=429), response(4, "datasets", "3", {"id": "A"}),
        response(5, "datasets", "1", a, run=later), response(6, "datasets", "2", status=429, run=later),
        response(7, "reports", "1", a)], SCHEMA)
    table, aside = str(tmp_path / "table"), str(tmp_path / "aside")
    assert m.load_metadata_lists(spark, responses, table, aside) == 3
    assert m.load_metadata_lists(spark, responses, table, aside) == 0
    assert {(r.list_name, r.id, tuple(r.fields.items())) for r in m.read_snapshots(spark, table).collect()} == {
        ("datasets", "a", (("n", "1"),)), ("datasets", "A", ()), ("reports", "a", (("n", "1"),))}
    assert {r.id for r in spark.read.parquet(f"{aside}/rejects").collect()} == {"b", None}
    assert [r.request_uri for r in spark.read.parquet(f"{aside}/unanswered").collect()] == ["2"]
    assert {r.response_id for r in spark.read.parquet(f"{aside}/responses").collect()} == {3, 6}


def test_snapshots_equal_plain_python(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        answered, items = defaultdict(bool), defaultdict(lambda: defaultdict(set))
        for r in read_table(spark, folder, METADATA_RESPONSES).collect():
            reason, found = m.read_items(r.status_code, r.body)
            answered[r.list_name, r.run_at, r.request_uri] |= reason is None
            for fields in found:
                name = fields.pop("id", None)
                items[r.list_name, r.run_at][name].add(tuple(sorted(fields.items())))
        lost = {key[:2] for key, ok in answered.items() if not ok}
        want = {(*key, name, *versions) for key, ids in items.items() if key not in lost
                for name, versions in ids.items() if name is not None and len(versions) == 1}
        got = {(r.list_name, r.snapshot_at, r.id, tuple(sorted(r.fields.items())))
               for r in m.metadata_list_load_job(spark, folder).collect()}
        assert got == want and got


def test_one_job_loads_lists_and_events(spark, sf0001, tmp_path):
    pages, responses = (read_table(spark, sf0001, t) for t in (FEED_PAGES, METADATA_RESPONSES))
    days, root = sorted(loads.feed_days(pages)), str(tmp_path / "by-day")
    for day in days[:2]:
        assert loads.service_response_load(spark, pages, responses, root, [day]).rows_added > 0
    assert loads.service_response_load(spark, pages, responses, root, days[:2]).rows_added == 0
    whole = loads.service_response_load_job(spark, sf0001)
    assert spark_rows(scan_audit_table(spark, f"{root}/audit")) == spark_rows(whole.where(whole.activity_date.isin(days[:2])))
    assert whole.where("isRefreshable is not null").count() > 0 and whole.where("sku is not null").count() > 0
