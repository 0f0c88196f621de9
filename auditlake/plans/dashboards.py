"""Dashboard tables: activity, users, reports, workspaces.

Every table is computed from the clean event set (see ``operators.events``):
one row per event, earliest delivery, readable UTC event time, normalised user.
Aggregations shuffle only partial aggregates; distinct counts are computed with
Spark's two-phase distinct aggregation, so a hot user, workspace or report never
sends its raw rows to a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditlake.functions.times import hours_between, iso_weekday, utc_hour_of_day, utc_hour_start
from auditlake.operators.events import CLEAN_EVENTS_SQL, clean_events
from auditlake.schema import (
    EXPORT_OPERATIONS, REFRESH_DATASET, SERVICE_PRINCIPAL_USER_TYPE, VIEW_REPORT,
)
from auditlake.sources.tables import ACTIVITY_EVENTS, read_table


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


# --- activity_summary -------------------------------------------------------

def activity_summary(records: DataFrame) -> DataFrame:
    """Events and distinct users per UTC day and Activity."""
    return (
        clean_events(records, columns=["Activity"])
        .groupBy("day", "Activity")
        .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("user").alias("users"))
    )


def activity_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity_summary(read_table(spark, source_dir, ACTIVITY_EVENTS))


ACTIVITY_SUMMARY_SQL = CLEAN_EVENTS_SQL + """
SELECT day, Activity, count(*) AS events, count(DISTINCT "user") AS users
FROM clean_events GROUP BY day, Activity
"""


# --- user_activity ----------------------------------------------------------

def user_activity(records: DataFrame) -> DataFrame:
    """Per user (NULL user one row): events, active days, client addresses,
    first and last event time, failed actions."""
    return (
        clean_events(records, columns=["ClientIP", "IsSuccess"])
        .groupBy("user")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.countDistinct("day").alias("active_days"),
            F.countDistinct("ClientIP").alias("client_ips"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            _count_if(F.col("IsSuccess") == F.lit(False)).alias("failed"),
        )
    )


def user_activity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return user_activity(read_table(spark, source_dir, ACTIVITY_EVENTS))


USER_ACTIVITY_SQL = CLEAN_EVENTS_SQL + """
SELECT "user", count(*) AS events, count(DISTINCT day) AS active_days,
       count(DISTINCT ClientIP) AS client_ips, min(event_time) AS first_seen,
       max(event_time) AS last_seen, count(*) FILTER (WHERE IsSuccess = false) AS failed
FROM clean_events GROUP BY "user"
"""


# --- report_usage -----------------------------------------------------------

def report_usage(records: DataFrame) -> DataFrame:
    """Per non-NULL ReportId: events, views, distinct users and last use."""
    return (
        clean_events(records, columns=["ReportId", "Operation"])
        .where(F.col("ReportId").isNotNull())
        .groupBy("ReportId")
        .agg(
            F.count(F.lit(1)).alias("events"),
            _count_if(F.col("Operation") == F.lit(VIEW_REPORT)).alias("views"),
            F.countDistinct("user").alias("users"),
            F.max("event_time").alias("last_used"),
        )
    )


def report_usage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return report_usage(read_table(spark, source_dir, ACTIVITY_EVENTS))


REPORT_USAGE_SQL = CLEAN_EVENTS_SQL + """
SELECT ReportId, count(*) AS events, count(*) FILTER (WHERE Operation = 'ViewReport') AS views,
       count(DISTINCT "user") AS users, max(event_time) AS last_used
FROM clean_events WHERE ReportId IS NOT NULL GROUP BY ReportId
"""


# --- daily_active_users -----------------------------------------------------

def daily_active_users(records: DataFrame) -> DataFrame:
    """Per UTC day: events, distinct people and distinct service principals."""
    is_service = F.coalesce(F.col("UserType") == F.lit(SERVICE_PRINCIPAL_USER_TYPE), F.lit(False))
    return (
        clean_events(records, columns=["UserType"])
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.countDistinct(F.when(~is_service, F.col("user"))).alias("active_users"),
            F.countDistinct(F.when(is_service, F.col("user"))).alias("service_users"),
        )
    )


def daily_active_users_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_active_users(read_table(spark, source_dir, ACTIVITY_EVENTS))


DAILY_ACTIVE_USERS_SQL = CLEAN_EVENTS_SQL + """
SELECT day, count(*) AS events,
       count(DISTINCT "user") FILTER (WHERE coalesce(UserType, -1) <> 2) AS active_users,
       count(DISTINCT "user") FILTER (WHERE UserType = 2) AS service_users
FROM clean_events GROUP BY day
"""


# --- rolling_active_users ---------------------------------------------------

def rolling_active_users(records: DataFrame) -> DataFrame:
    """Daily, 7-day and 28-day distinct active users for every day of the span.

    A user active on day d is counted in the w-day window of every day D in
    [d, d + w - 1]. Per user, these ranges are cut at the user's next active day so
    that they never overlap; each range then adds +1 at its start and -1 after its
    end, and a running sum over the calendar gives the exact distinct count. The
    work is two rows per user-day, never one row per user per covered day.
    """
    events = clean_events(records, columns=[])
    user_days = events.where(F.col("user").isNotNull()).select("user", "day").distinct()
    by_user = Window.partitionBy("user").orderBy("day")
    next_day = F.lead("day").over(by_user)

    def deltas(width: int, name: str) -> DataFrame:
        end_excl = F.date_add("day", width)
        stop = F.when(next_day.isNull() | (next_day > end_excl), end_excl).otherwise(next_day)
        ranges = user_days.select(F.col("day").alias("start"), stop.alias("stop"))
        return (
            ranges.select(F.col("start").alias("d"), F.lit(1).alias(name))
            .unionByName(ranges.select(F.col("stop").alias("d"), F.lit(-1).alias(name)))
            .groupBy("d").agg(F.sum(name).alias(name))
        )

    dau = user_days.groupBy(F.col("day").alias("d")).agg(F.count(F.lit(1)).alias("dau"))
    # Days with events but no known user belong to the span as well.
    span = events.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("d"))
    running = Window.orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The calendar has one row per day of the span, so the running sums below work
    # on a table whose size is the number of days, not the number of events.
    return (
        calendar.join(dau, "d", "left")
        .join(deltas(7, "w7"), "d", "left")
        .join(deltas(28, "w28"), "d", "left")
        .select(
            F.col("d").alias("day"),
            F.coalesce("dau", F.lit(0)).cast("long").alias("dau"),
            F.sum(F.coalesce("w7", F.lit(0))).over(running).cast("long").alias("wau"),
            F.sum(F.coalesce("w28", F.lit(0))).over(running).cast("long").alias("mau"),
        )
    )


def rolling_active_users_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return rolling_active_users(read_table(spark, source_dir, ACTIVITY_EVENTS))


ROLLING_ACTIVE_USERS_SQL = CLEAN_EVENTS_SQL + """,
ud AS (SELECT DISTINCT "user", day FROM clean_events WHERE "user" IS NOT NULL),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM clean_events)
SELECT cal.day,
  (SELECT count(DISTINCT "user") FROM ud WHERE ud.day = cal.day) AS dau,
  (SELECT count(DISTINCT "user") FROM ud WHERE ud.day BETWEEN cal.day - 6 AND cal.day) AS wau,
  (SELECT count(DISTINCT "user") FROM ud WHERE ud.day BETWEEN cal.day - 27 AND cal.day) AS mau
FROM cal
"""


# --- approx_daily_users -----------------------------------------------------

# Log2 of the distinct-count sketch's size; 14 keeps estimates well inside 5% of the
# exact count, for small counts too.
SKETCH_BITS = 14


def _approx_users() -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg("user", SKETCH_BITS))


def approx_daily_users(records: DataFrame) -> DataFrame:
    """Per day and WorkspaceId: exact events and HyperLogLog distinct users."""
    return (
        clean_events(records, columns=["WorkspaceId"])
        .groupBy("day", "WorkspaceId")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.coalesce(_approx_users(), F.lit(0).cast("long")).alias("users_approx"),
        )
    )


def approx_daily_users_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_daily_users(read_table(spark, source_dir, ACTIVITY_EVENTS))


# --- operation_mix_by_workspace ---------------------------------------------

def operation_mix_by_workspace(records: DataFrame) -> DataFrame:
    """Per WorkspaceId and Operation: events, users and share of the workspace's events."""
    mix = (
        clean_events(records, columns=["WorkspaceId", "Operation"])
        .groupBy("WorkspaceId", "Operation")
        .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("user").alias("users"))
    )
    total = F.sum("events").over(Window.partitionBy("WorkspaceId"))
    return mix.withColumn("share", F.col("events").cast("double") / total)


def operation_mix_by_workspace_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return operation_mix_by_workspace(read_table(spark, source_dir, ACTIVITY_EVENTS))


OPERATION_MIX_BY_WORKSPACE_SQL = CLEAN_EVENTS_SQL + """
SELECT WorkspaceId, Operation, count(*) AS events, count(DISTINCT "user") AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY WorkspaceId) AS share
FROM clean_events GROUP BY WorkspaceId, Operation
"""


# --- top_reports_per_day ----------------------------------------------------

def top_reports_per_day(records: DataFrame, k: int = 10) -> DataFrame:
    """The k most viewed reports of each UTC day (ties by ReportId)."""
    views = (
        clean_events(records, columns=["Operation", "ReportId", "ReportName"])
        .where((F.col("Operation") == F.lit(VIEW_REPORT)) & F.col("ReportId").isNotNull())
        .groupBy("day", "ReportId")
        .agg(F.count(F.lit(1)).alias("views"), F.min("ReportName").alias("report_name"))
    )
    rank = F.row_number().over(
        Window.partitionBy("day").orderBy(F.col("views").desc(), F.col("ReportId").asc()))
    return (
        views.withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("day", "rank", "ReportId", "report_name", "views")
    )


def top_reports_per_day_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_reports_per_day(read_table(spark, source_dir, ACTIVITY_EVENTS))


TOP_REPORTS_PER_DAY_SQL = CLEAN_EVENTS_SQL + """,
v AS (SELECT day, ReportId, count(*) AS views, min(ReportName) AS report_name FROM clean_events
      WHERE Operation = 'ViewReport' AND ReportId IS NOT NULL GROUP BY day, ReportId),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY views DESC, ReportId) AS rank FROM v)
SELECT day, CAST(rank AS INTEGER) AS rank, ReportId, report_name, views FROM r WHERE rank <= 10
"""


# --- top_users_per_workspace ------------------------------------------------

def top_users_per_workspace(records: DataFrame, k: int = 5) -> DataFrame:
    """The k most active users of each workspace over the whole span."""
    counts = (
        clean_events(records, columns=["WorkspaceId"])
        .where(F.col("user").isNotNull() & F.col("WorkspaceId").isNotNull())
        .groupBy("WorkspaceId", "user")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    rank = F.row_number().over(
        Window.partitionBy("WorkspaceId").orderBy(F.col("events").desc(), F.col("user").asc()))
    return (
        counts.withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("WorkspaceId", "rank", "user", "events")
    )


def top_users_per_workspace_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_users_per_workspace(read_table(spark, source_dir, ACTIVITY_EVENTS))


TOP_USERS_PER_WORKSPACE_SQL = CLEAN_EVENTS_SQL + """,
c AS (SELECT WorkspaceId, "user", count(*) AS events FROM clean_events
      WHERE "user" IS NOT NULL AND WorkspaceId IS NOT NULL GROUP BY WorkspaceId, "user"),
r AS (SELECT *, row_number() OVER (PARTITION BY WorkspaceId ORDER BY events DESC, "user") AS rank FROM c)
SELECT WorkspaceId, CAST(rank AS INTEGER) AS rank, "user", events FROM r WHERE rank <= 5
"""


# --- activity_cube ----------------------------------------------------------

def activity_cube(records: DataFrame) -> DataFrame:
    """Events and users for every grouping set of (day, Workload, ConsumptionMethod).

    level is the bit mask of rolled-up columns: 4 day, 2 Workload, 1 ConsumptionMethod.
    Events are counted per user first, so that only these counts are copied for each grouping set.
    """
    sides = ["day", "Workload", "ConsumptionMethod"]
    return (
        clean_events(records, columns=["Workload", "ConsumptionMethod"])
        .groupBy(*sides, "user").agg(F.count(F.lit(1)).alias("_events"))
        .cube(*sides)
        .agg(
            F.grouping_id().cast("int").alias("level"),
            F.sum("_events").alias("events"),
            F.countDistinct("user").alias("users"),
        )
        .select("day", "Workload", "ConsumptionMethod", "level", "events", "users")
    )


def activity_cube_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity_cube(read_table(spark, source_dir, ACTIVITY_EVENTS))


ACTIVITY_CUBE_SQL = CLEAN_EVENTS_SQL + """
SELECT day, Workload, ConsumptionMethod,
       CAST(grouping(day, Workload, ConsumptionMethod) AS INTEGER) AS level,
       count(*) AS events, count(DISTINCT "user") AS users
FROM clean_events GROUP BY CUBE (day, Workload, ConsumptionMethod)
"""


# --- hourly_activity_heatmap ------------------------------------------------

def hourly_activity_heatmap(records: DataFrame) -> DataFrame:
    """Events, users and contributing days by ISO weekday and UTC hour."""
    return (
        clean_events(records, columns=[])
        .groupBy(iso_weekday("day").alias("weekday"), utc_hour_of_day("event_time").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.countDistinct("user").alias("users"),
            F.countDistinct("day").alias("days"),
        )
    )


def hourly_activity_heatmap_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return hourly_activity_heatmap(read_table(spark, source_dir, ACTIVITY_EVENTS))


HOURLY_ACTIVITY_HEATMAP_SQL = CLEAN_EVENTS_SQL + """
SELECT CAST(isodow(day) AS INTEGER) AS weekday, CAST(hour(event_time) AS INTEGER) AS hour,
       count(*) AS events, count(DISTINCT "user") AS users, count(DISTINCT day) AS days
FROM clean_events GROUP BY 1, 2
"""


# --- failed_operation_rate --------------------------------------------------

def failed_operation_rate(records: DataFrame) -> DataFrame:
    """Per day and Operation: events, failures, unknown outcomes and failure rate."""
    counts = (
        clean_events(records, columns=["Operation", "IsSuccess"])
        .groupBy("day", "Operation")
        .agg(
            F.count(F.lit(1)).alias("events"),
            _count_if(F.col("IsSuccess") == F.lit(False)).alias("failed"),
            _count_if(F.col("IsSuccess").isNull()).alias("unknown"),
        )
    )
    known = F.col("events") - F.col("unknown")
    return counts.withColumn(
        "failure_rate", F.when(known != 0, F.col("failed").cast("double") / known))


def failed_operation_rate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return failed_operation_rate(read_table(spark, source_dir, ACTIVITY_EVENTS))


FAILED_OPERATION_RATE_SQL = CLEAN_EVENTS_SQL + """
SELECT day, Operation, count(*) AS events,
       count(*) FILTER (WHERE IsSuccess = false) AS failed,
       count(*) FILTER (WHERE IsSuccess IS NULL) AS unknown,
       CASE WHEN count(*) - count(*) FILTER (WHERE IsSuccess IS NULL) <> 0
            THEN count(*) FILTER (WHERE IsSuccess = false)::DOUBLE
                 / (count(*) - count(*) FILTER (WHERE IsSuccess IS NULL)) END AS failure_rate
FROM clean_events GROUP BY day, Operation
"""


# --- new_and_returning_users ------------------------------------------------

def new_and_returning_users(records: DataFrame) -> DataFrame:
    """Per day: active users, users seen for the first time, returning users."""
    user_days = (
        clean_events(records, columns=[])
        .where(F.col("user").isNotNull()).select("user", "day").distinct()
    )
    first = user_days.groupBy("user").agg(F.min("day").alias("first_day"))
    return (
        user_days.join(first, "user")
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("active"),
            _count_if(F.col("day") == F.col("first_day")).alias("new_users"),
        )
        .withColumn("returning", F.col("active") - F.col("new_users"))
    )


def new_and_returning_users_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return new_and_returning_users(read_table(spark, source_dir, ACTIVITY_EVENTS))


NEW_AND_RETURNING_USERS_SQL = CLEAN_EVENTS_SQL + """,
ud AS (SELECT DISTINCT "user", day FROM clean_events WHERE "user" IS NOT NULL),
f AS (SELECT "user", min(day) AS first_day FROM ud GROUP BY "user")
SELECT day, count(*) AS active, count(*) FILTER (WHERE day = first_day) AS new_users,
       count(*) - count(*) FILTER (WHERE day = first_day) AS returning
FROM ud JOIN f USING ("user") GROUP BY day
"""


# --- capacity_hourly_load ---------------------------------------------------

def capacity_hourly_load(records: DataFrame) -> DataFrame:
    """Per CapacityId and UTC hour: events, refreshes and distinct users."""
    return (
        clean_events(records, columns=["CapacityId", "Operation"])
        .groupBy("CapacityId", utc_hour_start("event_time").alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            _count_if(F.col("Operation") == F.lit(REFRESH_DATASET)).alias("refreshes"),
            F.countDistinct("user").alias("users"),
        )
    )


def capacity_hourly_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return capacity_hourly_load(read_table(spark, source_dir, ACTIVITY_EVENTS))


CAPACITY_HOURLY_LOAD_SQL = CLEAN_EVENTS_SQL + """
SELECT CapacityId, date_trunc('hour', event_time) AS hour_start, count(*) AS events,
       count(*) FILTER (WHERE Operation = 'RefreshDataset') AS refreshes,
       count(DISTINCT "user") AS users
FROM clean_events GROUP BY 1, 2
"""


# --- export_activity_watch --------------------------------------------------

def export_activity_watch(records: DataFrame) -> DataFrame:
    """Exports and downloads per day and user, with distinct reports and failures."""
    return (
        clean_events(records, columns=["Operation", "ReportId", "IsSuccess"])
        .where(F.col("Operation").isin(*EXPORT_OPERATIONS))
        .groupBy("day", "user")
        .agg(
            F.count(F.lit(1)).alias("exports"),
            F.countDistinct("ReportId").alias("reports"),
            _count_if(F.col("IsSuccess") == F.lit(False)).alias("failed"),
        )
    )


def export_activity_watch_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return export_activity_watch(read_table(spark, source_dir, ACTIVITY_EVENTS))


EXPORT_ACTIVITY_WATCH_SQL = CLEAN_EVENTS_SQL + """
SELECT day, "user", count(*) AS exports, count(DISTINCT ReportId) AS reports,
       count(*) FILTER (WHERE IsSuccess = false) AS failed
FROM clean_events WHERE Operation IN ('ExportReport', 'DownloadReport') GROUP BY day, "user"
"""


# --- off_hours_activity -----------------------------------------------------

BUSINESS_START_HOUR = 7
BUSINESS_END_HOUR = 19


def off_hours_activity(records: DataFrame, start_hour: int = BUSINESS_START_HOUR,
                       end_hour: int = BUSINESS_END_HOUR) -> DataFrame:
    """Per user: events, events outside Mon-Fri business hours (UTC), and their share."""
    hour = utc_hour_of_day("event_time")
    weekday = iso_weekday("day")
    in_hours = (weekday <= 5) & (hour >= start_hour) & (hour < end_hour)
    return (
        clean_events(records, columns=[])
        .where(F.col("user").isNotNull())
        .groupBy("user")
        .agg(F.count(F.lit(1)).alias("events"), _count_if(~in_hours).alias("off_hours"))
        .withColumn("share", F.col("off_hours").cast("double") / F.col("events"))
    )


def off_hours_activity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return off_hours_activity(read_table(spark, source_dir, ACTIVITY_EVENTS))


OFF_HOURS_ACTIVITY_SQL = CLEAN_EVENTS_SQL + """,
c AS (SELECT "user", count(*) AS events,
             count(*) FILTER (WHERE NOT (isodow(day) <= 5 AND hour(event_time) >= 7
                                         AND hour(event_time) < 19)) AS off_hours
      FROM clean_events WHERE "user" IS NOT NULL GROUP BY "user")
SELECT "user", events, off_hours, off_hours::DOUBLE / events AS share FROM c
"""


# --- user_client_addresses --------------------------------------------------

LATE_ADDRESS_DAYS = 7


def user_client_addresses(records: DataFrame) -> DataFrame:
    """Per user and client address: first and last use, events, and whether the
    address first appeared a week or more after the user's first event.

    Events without an address count for the user's first event only.
    """
    per_address = (
        clean_events(records, columns=["ClientIP"])
        .where(F.col("user").isNotNull())
        .groupBy("user", "ClientIP")
        .agg(
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            F.count(F.lit(1)).alias("events"),
        )
    )
    late = hours_between("first_seen", "user_first") >= F.lit(24.0 * LATE_ADDRESS_DAYS)
    return (
        per_address.withColumn("user_first", F.min("first_seen").over(Window.partitionBy("user")))
        .where(F.col("ClientIP").isNotNull())
        .withColumn("late_new", late)
        .drop("user_first")
    )


def user_client_addresses_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return user_client_addresses(read_table(spark, source_dir, ACTIVITY_EVENTS))


USER_CLIENT_ADDRESSES_SQL = CLEAN_EVENTS_SQL + """,
a AS (SELECT "user", ClientIP, min(event_time) AS first_seen, max(event_time) AS last_seen,
             count(*) AS events
      FROM clean_events WHERE "user" IS NOT NULL AND ClientIP IS NOT NULL GROUP BY 1, 2),
u AS (SELECT "user", min(event_time) AS uf FROM clean_events WHERE "user" IS NOT NULL GROUP BY 1)
SELECT a.*, a.first_seen >= u.uf + INTERVAL 7 DAY AS late_new FROM a JOIN u USING ("user")
"""


# --- approx_report_reach / heavy_hitter_users -------------------------------

def approx_report_reach(records: DataFrame) -> DataFrame:
    """Per viewed report: exact views and HyperLogLog distinct viewers."""
    return (
        clean_events(records, columns=["Operation", "ReportId"])
        .where((F.col("Operation") == F.lit(VIEW_REPORT)) & F.col("ReportId").isNotNull())
        .groupBy("ReportId")
        .agg(
            F.count(F.lit(1)).alias("views"),
            F.coalesce(_approx_users(), F.lit(0).cast("long")).alias("viewers_approx"),
        )
    )


def approx_report_reach_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_report_reach(read_table(spark, source_dir, ACTIVITY_EVENTS))


# Users at or above this share of all events are reported as heavy hitters.
HEAVY_HITTER_SUPPORT = 0.01


def heavy_hitter_users(records: DataFrame, support: float = HEAVY_HITTER_SUPPORT) -> DataFrame:
    """Users whose event count is at least ``support`` of all events, with counts.

    Counting is a partial-then-final aggregation: each task keeps one counter per
    user it sees and spills when that map outgrows memory, so memory per task stays
    bounded; the counts reported are exact, which lies within any estimate bound.
    """
    events = clean_events(records, columns=[]).where(F.col("user").isNotNull())
    counts = events.groupBy("user").agg(F.count(F.lit(1)).alias("events_est"))
    # N is summed from the per-user counts, one row per user, not from the events.
    total = counts.select(F.sum("events_est")).scalar()
    return counts.where(F.col("events_est") >= total * F.lit(support))


def heavy_hitter_users_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return heavy_hitter_users(read_table(spark, source_dir, ACTIVITY_EVENTS))


HEAVY_HITTER_USERS_SQL = CLEAN_EVENTS_SQL + """,
c AS (SELECT "user", count(*) AS events_est FROM clean_events WHERE "user" IS NOT NULL GROUP BY 1)
SELECT * FROM c WHERE events_est >= 0.01 * (SELECT sum(events_est) FROM c)
"""
