"""Recommend to each user reports that they haven't seen but are likely to need.

Users and reports get factors from who viewed what (alternating least squares on implicit
feedback). Factors know a user's taste, popularity knows what everybody needs; how much each
counts is settled on the last week of the known views, held back for that purpose.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditlake.operators.ordering import with_global_position
from auditlake.plans.content import report_views
from auditlake.session import checkpoint_root
from auditlake.sources.tables import ACTIVITY_EVENTS, read_table

BEST = 10
HELD_OUT_DAYS = 7
RANK = 12
TASTES = [0.0, 0.3, 1.0, 3.0]
# Reports scored at a time; their factors are sent to all tasks.
MOST_REPORTS = 200_000
# Scores that a task holds at a time (8 bytes each).
MOST_SCORES = 2_000_000


def user_report_views(views: DataFrame) -> DataFrame:
    """(user, ReportId, views) with a number for each user and report."""
    pairs = views.where("user is not null").groupBy("user", "ReportId").agg(F.count("*").cast("double").alias("views"))
    for column, number in (("user", "user_no"), ("ReportId", "report_no")):
        numbers = with_global_position(pairs.select(column).distinct(), [F.col(column)], number)
        pairs = pairs.join(numbers.withColumn(number, F.col(number).cast("int")), column)
    return pairs.checkpoint()


def recommend(pairs: DataFrame, tastes: list[float], most: int = BEST, seed: int = 5) -> DataFrame:
    """(taste, user, rank, ReportId): the best unseen reports of each user for each weight of taste."""
    model = ALS(rank=RANK, maxIter=8, regParam=0.1, alpha=5.0, implicitPrefs=True, seed=seed, userCol="user_no",
                itemCol="report_no", ratingCol="views").fit(pairs)
    reports = (pairs.groupBy("report_no", "ReportId").agg(F.count("*").alias("users"))
               .join(model.itemFactors, F.col("report_no") == F.col("id")).drop("id"))
    users = (pairs.groupBy("user_no", "user").agg(F.collect_list("report_no").alias("seen"))
             .join(model.userFactors, F.col("user_no") == F.col("id")))
    found = None
    for part in range(-(-reports.count() // MOST_REPORTS)):
        low = part * MOST_REPORTS
        table = reports.where(F.col("report_no").between(low + 1, low + MOST_REPORTS)).orderBy("ReportId").toArrow()
        scores = users.mapInArrow(_scorer(table, tastes, most), "taste double, user string, ReportId string, score double")
        found = scores if found is None else found.union(scores)
    order = Window.partitionBy("taste", "user").orderBy(F.desc("score"), "ReportId")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).drop("score")


def _best(value: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the highest values of each row above minus infinity, best first, ties by column."""
    least = np.full(len(value), -np.inf)
    if most < value.shape[1]:
        least = np.partition(value, value.shape[1] - most, axis=1)[:, value.shape[1] - most]
    row, column = np.nonzero((value >= least[:, None]) & (value > -np.inf))
    order = np.lexsort((column, -value[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < most], column[place < most]


def _scorer(reports: pa.Table, tastes: list[float], most: int):
    number, names = reports["report_no"].to_numpy(), reports["ReportId"].combine_chunks()
    factors = np.array(reports["features"].to_pylist(), np.float64)
    popular = np.log1p(reports["users"].to_numpy())
    place = np.full(int(number.max()) + 1, -1)
    place[number] = np.arange(len(number))
    users = min(256, max(1, MOST_SCORES // len(number)))

    def score(batches):
        for batch in batches:
            for at in range(0, len(batch), users):
                part = batch.slice(at, users)
                taste = np.array(part.column("features").to_pylist(), np.float64) @ factors.T
                seen = [place[[n for n in s if n < len(place)]] for s in part.column("seen").to_pylist()]
                for weight in tastes:
                    value = popular + weight * taste
                    for row, own in enumerate(seen):
                        value[row, own[own >= 0]] = -np.inf
                    row, chosen = _best(value, most)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(row), weight)), part.column("user").take(pa.array(row)),
                         names.take(pa.array(chosen)), pa.array(value[row, chosen])], ["taste", "user", "ReportId", "score"])

    return score


def report_recommendations(records: DataFrame, held_out_days: int = HELD_OUT_DAYS) -> DataFrame:
    """(user, rank, ReportId) from all views but those of the last ``held_out_days`` days."""
    checkpoint_root(records.sparkSession)
    views = report_views(records).select("day", "user", "ReportId").checkpoint()
    last = views.select(F.max("day")).scalar()
    known = views.where(F.col("day") <= F.date_sub(last, held_out_days))
    before = known.where(F.col("day") <= F.date_sub(last, 2 * held_out_days))
    if before.isEmpty():
        weight = 0.0
    else:
        trial = recommend(user_report_views(before), TASTES)
        later = known.where(F.col("day") > F.date_sub(last, 2 * held_out_days)).select("user", "ReportId").distinct()
        hits = {r["taste"]: r["n"] for r in trial.join(later, ["user", "ReportId"]).groupBy("taste").agg(F.count("*").alias("n")).collect()}
        weight = max(TASTES, key=lambda taste: (hits.get(taste, 0), -taste))
    if known.where("user is not null").isEmpty():
        return known.select("user", F.lit(0).alias("rank"), "ReportId").limit(0)
    return recommend(user_report_views(known), [weight]).select("user", "rank", "ReportId")


def report_recommendations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return report_recommendations(read_table(spark, source_dir, ACTIVITY_EVENTS))
