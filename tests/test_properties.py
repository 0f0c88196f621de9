"""Property tests: results do not depend on how records are split or repeated."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from auditlake.operators.duplicates import dedup_rows, number_duplicates, surplus_rows
from auditlake.plans import dashboards
from tests.compare import spark_rows

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

# Made-up events: a handful of ids, users and times, with deliberate repeats.
event = st.fixed_dictionaries({
    "Id": st.sampled_from(["e1", "e2", "e3", "e4", None]),
    "CreationTime": st.sampled_from(["2024-03-01T10:00:00", "2024-03-01T23:59:59Z",
                                     "2024-03-02T00:00:00.5", "bad", None]),
    "UserId": st.sampled_from(["a@x", "A@x ", "b@x", "", None]),
    "Activity": st.sampled_from(["ViewReport", "RefreshDataset", None]),
})


@SETTINGS
@given(events=st.lists(event, min_size=1, max_size=10), repeats=st.integers(1, 3))
def test_redelivery_does_not_change_summary(spark, events, repeats):
    schema = ("Id string, CreationTime string, UserId string, Activity string, "
              "page_id long, landed_at timestamp")
    base = [(e["Id"], e["CreationTime"], e["UserId"], e["Activity"], i, dt.datetime(2024, 3, 3))
            for i, e in enumerate(events)]
    # Later copies of events that carry an Id, landed a day later.
    again = [(r[0], r[1], r[2], r[3], 100 + r[4], dt.datetime(2024, 3, 4))
             for r in base if r[0] is not None] * repeats
    once = dashboards.activity_summary(spark.createDataFrame(base, schema))
    twice = dashboards.activity_summary(spark.createDataFrame(base + again, schema))
    assert spark_rows(once) == spark_rows(twice)


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from(["x", "X "])),
                     min_size=1, max_size=15))
def test_distinct_plus_surplus_is_input(spark, rows):
    df = spark.createDataFrame(rows, "p string, q string")
    assert spark_rows(dedup_rows(df).unionByName(surplus_rows(df))) == spark_rows(df)
    numbered = number_duplicates(df)
    assert spark_rows(numbered.drop("RowNum")) == spark_rows(df)
    assert spark_rows(dedup_rows(dedup_rows(df))) == spark_rows(dedup_rows(df))
