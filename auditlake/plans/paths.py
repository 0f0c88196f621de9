"""Orders of steps that many people follow within a session."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.operators.events import clean_events
from auditlake.operators.ordered import sessionize
from auditlake.plans.behaviour import SESSION_GAP_SECONDS
from auditlake.schema import SERVICE_PRINCIPAL_USER_TYPE
from auditlake.session import checkpoint_root
from auditlake.sources.tables import ACTIVITY_EVENTS, read_table

LEAST_SHARE = 0.01
LEAST_SESSIONS = 5
ANY_LENGTH = 2**31 - 1


def session_steps(records: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """One row per session of a person with its ``steps``: operations in order, repeats in a row as one."""
    events = clean_events(records, columns=["Operation", "UserType"]).where(
        F.col("user").isNotNull() & F.col("Operation").isNotNull()
        & ~F.col("UserType").eqNullSafe(F.lit(SERVICE_PRINCIPAL_USER_TYPE)))
    marked = sessionize(events.select("user", "event_time", "Operation"), "user", "event_time", gap_seconds)
    ordered = marked.groupBy("user", "session_start").agg(
        F.array_sort(F.collect_list(F.struct("event_time", "Operation")))["Operation"].alias("all"))
    steps = F.filter("all", lambda step, i: (i == 0) | (step != F.get("all", i - 1)))
    return ordered.select(steps.alias("steps")).where(F.size("steps") >= 2)


def closed_paths(paths: DataFrame) -> DataFrame:
    """Those (path, sessions) of all frequent paths that no longer path with as many sessions contains.

    It is enough to look one step further: of two nested paths with equal counts, every path
    between them has that count too.
    """
    shorter = paths.where(F.size("path") > 2).select("sessions", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("path")), lambda i: F.concat(
            F.slice("path", F.lit(1), i - 1), F.slice("path", i + 1, F.size("path"))))).alias("path"))
    return paths.join(shorter, ["path", "sessions"], "left_anti")


def usage_paths(records: DataFrame, least_share: float = LEAST_SHARE, least_sessions: int = LEAST_SESSIONS) -> DataFrame:
    """(path, sessions, share): closed paths of two or more steps that enough sessions contain."""
    checkpoint_root(records.sparkSession)
    steps = session_steps(records).checkpoint()
    total = steps.count()
    least = max(least_share, least_sessions / max(total, 1))
    # Rounding must not lose paths at the limit; the exact limits follow.
    finder = PrefixSpan(minSupport=min(least * (1 - 1e-9), 1.0), maxPatternLength=ANY_LENGTH, sequenceCol="sequence")
    found = finder.findFrequentSequentialPatterns(steps.select(F.transform("steps", lambda s: F.array(s)).alias("sequence")))
    paths = (found.select(F.flatten("sequence").alias("path"), F.col("freq").alias("sessions"))
             .where((F.size("path") >= 2) & (F.col("sessions") >= least_sessions)
                    & (F.col("sessions") >= F.lit(least_share) * total)).checkpoint())
    return closed_paths(paths).withColumn("share", F.col("sessions") / F.lit(float(max(total, 1))))


def usage_paths_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return usage_paths(read_table(spark, source_dir, ACTIVITY_EVENTS))
