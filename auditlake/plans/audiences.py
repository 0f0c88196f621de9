"""Who uses which reports: stored daily audiences, and overlaps over any span of days.

A report's audience of a day is stored as a theta sketch, a bounded sample of its users' hashes.
Sketches unite over days and intersect between reports without reading events again. Up to
``SKETCH_USERS`` users a sketch holds them all and answers exactly; beyond that the standard error
is below 1% of the users in question.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.operators.enrich import unique_latest
from auditlake.plans.content import report_views
from auditlake.session import new_work_path
from auditlake.sources.tables import ACTIVITY_EVENTS, REPORT_CATALOG, read_table

SKETCH_BITS = 14
SKETCH_USERS = 1 << SKETCH_BITS


def daily_audiences(records: DataFrame) -> DataFrame:
    """(day, ReportId, audience): the users who viewed a report on a day, as a sketch."""
    return (report_views(records).where("user is not null").groupBy("day", "ReportId")
            .agg(F.theta_sketch_agg("user", SKETCH_BITS).alias("audience")))


def store_daily_audiences(records: DataFrame, path: str) -> None:
    """Store the audiences of all days in ``records``, replacing those days only."""
    (daily_audiences(records).hint("rebalance", "day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def audiences_between(audiences: DataFrame, first_day=None, last_day=None) -> DataFrame:
    """(ReportId, audience) over a span of days, both ends included; by default all days."""
    if first_day is not None:
        audiences = audiences.where(F.col("day") >= F.lit(first_day).cast("date"))
    if last_day is not None:
        audiences = audiences.where(F.col("day") <= F.lit(last_day).cast("date"))
    return audiences.groupBy("ReportId").agg(F.theta_union_agg("audience", SKETCH_BITS).alias("audience"))


def audience_overlap(audiences: DataFrame, reports: DataFrame, first_day=None, last_day=None) -> DataFrame:
    """For each pair of reports on one dataset: users of either one and of both, over a span of days.

    ``audiences`` are stored daily ones. Reports count that the latest snapshot lists once, with
    a dataset, and that had views in the span.
    """
    dataset = unique_latest(reports).where("datasetId is not null").select(F.col("id").alias("ReportId"), "datasetId")
    used = audiences_between(audiences, first_day, last_day).join(dataset, "ReportId")
    a, b = used.alias("a"), used.alias("b")
    return a.join(b, (F.col("a.datasetId") == F.col("b.datasetId")) & (F.col("a.ReportId") < F.col("b.ReportId"))).select(
        F.col("a.ReportId").alias("report_a"), F.col("b.ReportId").alias("report_b"),
        F.theta_sketch_estimate("a.audience").alias("users_a"), F.theta_sketch_estimate("b.audience").alias("users_b"),
        F.theta_sketch_estimate(F.theta_intersection("a.audience", "b.audience")).alias("shared"))


def audience_overlap_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the audiences of every day, then compare reports over the whole span."""
    path = new_work_path(spark, "audiences")
    store_daily_audiences(read_table(spark, source_dir, ACTIVITY_EVENTS), path)
    return audience_overlap(spark.read.parquet(path), read_table(spark, source_dir, REPORT_CATALOG))
