"""Overlaps from stored sketches against exact counts."""

from __future__ import annotations
from auditlake.plans import audiences as a


def test_large_audiences_are_estimated_closely(spark):
    views = spark.range(200_000).selectExpr("date'2024-03-01' as day", "string(id) as user", "id % 4 = 0 as few")
    sketch = a.F.theta_sketch_agg("user", a.SKETCH_BITS)
    both = views.agg(sketch.alias("x")).crossJoin(views.where("few").agg(sketch.alias("y")))
    shared = both.select(a.F.theta_sketch_estimate(a.F.theta_intersection("x", "y"))).first()[0]
    assert abs(shared - 50_000) < 0.05 * 200_000
