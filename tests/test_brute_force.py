"""Queries without reference SQL, checked against brute-force Python versions."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from auditlake.operators.events import clean_events
from auditlake.plans import dashboards, legacy_rows
from auditlake.schema import EVENT_FIELDS
from auditlake.sources.tables import read_table


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, sort_keys=True, separators=(",", ":"))
    return str(v)


def _expected_events(pages):
    first = {}
    for p in sorted(pages, key=lambda p: (p.landed_at, p.chain_id, p.seq, p.body or "")):
        first.setdefault(p.page_id, p)
    out = {}
    for p in first.values():
        if p.status_code != 200:
            continue
        try:
            doc = json.loads(p.body)
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("activityEventEntities"), list):
            continue
        for pos, ev in enumerate(doc["activityEventEntities"]):
            used, row = set(), {}
            for f in EVENT_FIELDS:
                key = f if f in ev else next(
                    (k for k in sorted(ev) if k.lower() == f.lower()), None)
                if key is not None:
                    used.add(key)
                row[f] = _text(ev.get(key)) if key is not None else None
            row["extras"] = sorted(k for k in ev if k not in used)
            out[(p.page_id, pos)] = row
    return out


def test_approx_report_reach_within_five_percent(spark, sf001):
    records = read_table(spark, sf001, "activity_events")
    views = clean_events(records).where(
        (F.col("Operation") == "ViewReport") & F.col("ReportId").isNotNull())
    exact = {r.ReportId: (r.views, r.viewers) for r in views.groupBy("ReportId").agg(
        F.count("*").alias("views"), F.countDistinct("user").alias("viewers")).collect()}
    got = dashboards.approx_report_reach(records).collect()
    assert {r.ReportId for r in got} == set(exact)
    for r in got:
        views_n, viewers = exact[r.ReportId]
        assert r.views == views_n
        assert abs(r.viewers_approx - viewers) <= 0.05 * viewers


def _records(spark, rows):
    # Made-up delivered records: (Id, CreationTime, UserId, Operation, UserType).
    landed = dt.datetime(2024, 5, 1)
    data = [(i, t, u, op, ut, "Viewed in Web", "192.0.2.1", 1, landed) for i, t, u, op, ut in rows]
    return spark.createDataFrame(
        data, "Id string, CreationTime string, UserId string, Operation string, UserType int, "
              "ConsumptionMethod string, ClientIP string, page_id long, landed_at timestamp")


def test_legacy_rows_lose_first_page_and_spell_like_pandas(spark):
    def body(events, cont):
        return json.dumps({"activityEventEntities": events, "continuationUri": cont})

    # Made-up pages of one request: the first page's event is lost; the second
    # page has a gap in RecordType, so its integers are spelled as floats.
    landed = dt.datetime(2024, 3, 5, 1)
    pages = spark.createDataFrame([
        (1, 7, 0, "u0", 200, landed, body([{"Id": "x", "RecordType": 20}], "u1")),
        (2, 7, 1, "u1", 200, landed, body([{"Id": "y", "RecordType": 20, "ClientIP": None},
                                           {"Id": "z", "CapacityName": "C"}], "u2")),
        (3, 7, 2, "u2", 200, landed, body([{"Id": "w", "RecordType": 20, "UserType": 0,
                                            "capacityName": "c"}], None)),
        (4, 8, 0, "v0", 200, landed, body([{"Id": "q"}], "v1")),
        (5, 8, 1, "v1", 429, landed, json.dumps({"error": {}})),
    ], "page_id long, chain_id long, seq int, request_uri string, status_code int, "
       "landed_at timestamp, body string")
    empty = spark.createDataFrame(
        [], "id string, snapshot_at timestamp, isRefreshable boolean, configuredBy string, "
            "name string")
    rows = legacy_rows.legacy_audit_rows(pages, empty, empty).collect()
    got = sorted((r.RecordType, r.UserType, r.ClientIP, r.CapacityName, r.CapacityId)
                 for r in rows)
    assert got == [("20", "0", "nan", "c", None), ("20.0", "nan", "None", "nan", None),
                   ("nan", "nan", "nan", "nan", None)]
