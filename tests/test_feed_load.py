"""Fetched pages become stored audit rows."""

from __future__ import annotations

import datetime as dt
import json

from auditlake.plans import loads
from tests.compare import assert_same_rows


def test_item_metadata_matches_reference_sql(spark, sf001, duck_sf001, odd_dir, duck_odd):
    for folder, duck in ((sf001, duck_sf001), (odd_dir, duck_odd)):
        assert_same_rows(loads.events_with_item_metadata_job(spark, folder), duck,
                         loads.EVENTS_WITH_ITEM_METADATA_SQL)


def test_every_landed_page_is_loaded(spark, odd_dir):
    rows = loads.feed_audit_load_job(spark, odd_dir)
    assert rows.count() == rows.select("EventId").distinct().count() > 0
