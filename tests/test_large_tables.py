"""What a task holds, a shuffle moves or a checkpoint stores must stay small as tables grow."""

from __future__ import annotations

import os
import tracemalloc

import numpy as np
import pyarrow as pa

from auditlake.plans import  loads, recommendations
from auditlake.sources import metadata_lists


def peak_mb(work) -> tuple[float, object]:
    tracemalloc.start()
    try:
        result = work()
        return tracemalloc.get_traced_memory()[1] / 1e6, result
    finally:
        tracemalloc.stop()


def test_scores_of_many_reports_are_held_for_few_users_at_a_time():
    rng = np.random.default_rng(3)
    n, taste = 60_000, rng.integers(-3, 4, (256, 2)).astype(float)  # whole numbers, so that many scores tie
    factors = rng.integers(-3, 4, (n, 2)).astype(float)
    reports = pa.table({"report_no": np.arange(1, n + 1), "ReportId": [f"r{i:06}" for i in range(n)],
                        "features": factors.tolist(), "users": np.ones(n, int)})
    seen = [rng.integers(1, n + 1, 20).tolist() for _ in taste]
    users = pa.RecordBatch.from_pydict({"user": [f"u{i:03}" for i in range(256)], "features": taste.tolist(), "seen": seen})
    score = recommendations._scorer(reports, [1.0], 10)
    peak, found = peak_mb(lambda: pa.Table.from_batches(score([users])))
    assert peak < 200
    value = taste @ factors.T
    for row, own in enumerate(seen):
        value[row, np.array(own) - 1] = -np.inf
    best = np.argsort(-value, axis=1, kind="stable")[:, :10]
    assert found["ReportId"].to_pylist() == [f"r{i:06}" for i in best.ravel()]
    assert found["user"].to_pylist() == [f"u{i:03}" for i in range(256) for _ in range(10)]


def test_items_of_a_response_are_converted_a_few_at_a_time():
    items = [{"id": f"d{i}", "owner": {"name": f"n{i}"}, "size": metadata_lists.Number(i), "none": None} for i in range(30_000)]
    peak, found = peak_mb(lambda: metadata_lists.item_table([*items, 5]))
    assert peak < 5
    assert found.to_pylist() == [[("id", f"d{i}"), ("owner.name", f"n{i}"), ("size", str(i))] for i in range(30_000)] + [[]]


def test_numbers_of_a_response_take_no_more_than_their_text():
    assert not hasattr(metadata_lists.Number("1"), "__dict__")


def test_records_of_other_days_are_not_shuffled(spark):
    rows = [("a", "2024-03-15T10:00:00"), ("a", "2024-03-17T10:00:00"), ("b", "2024-03-14T10:00:00"),
            (None, "2024-03-15T11:00:00"), (None, "2024-03-16T11:00:00")]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if the records were many
    try:
        found = loads.records_of_days(spark.createDataFrame(rows, "Id string, CreationTime string"), ["2024-03-15"])
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(tuple, found.collect()), key=str) == sorted([rows[0], rows[1], rows[3]], key=str)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def shuffled_records(plan) -> int:
    """Rows written by all exchanges of a plan that has run."""
    name = plan.getClass().getSimpleName()
    if name == "AdaptiveSparkPlanExec":
        return shuffled_records(plan.executedPlan())
    if name.endswith("QueryStageExec"):
        return shuffled_records(plan.plan())
    own = plan.metrics().apply("shuffleRecordsWritten").value() if name == "ShuffleExchangeExec" else 0
    return own + sum(shuffled_records(plan.children().apply(i)) for i in range(plan.children().size()))
