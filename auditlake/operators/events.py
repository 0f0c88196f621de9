"""From delivered records to events.

The feed delivers some events more than once (re-deliveries with a later
``landed_at``, pages fetched twice, exact repeated rows). An event is one ``Id``,
represented by its earliest delivered copy; records without an ``Id`` are one
event per distinct content, landing columns excluded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlake.functions.text import audit_text, normalize_user, python_text
from auditlake.functions.times import day_start, parse_event_time, utc_date
from auditlake.schema import BOOLEAN_EVENT_FIELDS, EVENT_FIELDS, LANDING_COLUMNS

_RN = "_delivery_rank"


def content_columns(records: DataFrame) -> list[str]:
    """Every column except the landing columns."""
    return [c for c in records.columns if c not in LANDING_COLUMNS]


def first_deliveries(records: DataFrame, include_null_ids: bool = True,
                     columns: list[str] | None = None) -> DataFrame:
    """One row per event: the earliest-landed copy of each Id (ties: smallest
    page_id), and, for records without Id, the earliest copy of each distinct content.
    Copies that still tie are ordered by their field values, non-NULL first, so the
    choice is the same on every run.

    ``columns`` names the fields the caller needs (all by default). Only those,
    with Id and the landing columns, are read and shuffled for records with an
    Id; records without one are still compared on their whole content.

    Both halves shuffle once on their key; an Id has only a handful of copies, so
    no partition grows with a hot user, workspace or report.
    """
    if columns is None:
        keep = list(records.columns)
    else:
        wanted = set(columns) | {"Id", *LANDING_COLUMNS}
        keep = [c for c in records.columns if c in wanted]
    order = [F.col("landed_at").asc_nulls_last(), F.col("page_id").asc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in EVENT_FIELDS if c in keep]
    with_id = (
        records.where(F.col("Id").isNotNull()).select(*keep)
        .withColumn(_RN, F.row_number().over(Window.partitionBy("Id").orderBy(*order)))
        .where(F.col(_RN) == 1)
        .drop(_RN)
    )
    if not include_null_ids:
        return with_id
    without_id = (
        records.where(F.col("Id").isNull())
        .withColumn(_RN, F.row_number().over(
            Window.partitionBy(*content_columns(records)).orderBy(*order)))
        .where(F.col(_RN) == 1)
        .select(*keep)
    )
    return with_id.unionByName(without_id)


def with_event_fields(events: DataFrame) -> DataFrame:
    """Add event_time (UTC, NULL when unreadable), day and normalised user."""
    return (
        events.withColumn("event_time", parse_event_time("CreationTime"))
        .withColumn("day", utc_date("event_time"))
        .withColumn("user", normalize_user("UserId"))
    )


def clean_events(records: DataFrame, include_null_ids: bool = True,
                 columns: list[str] | None = None) -> DataFrame:
    """Deduplicated events with a readable event time, plus event_time, day and user.

    This is the event set every dashboard table is computed from. ``columns``
    names the fields a query needs besides CreationTime and UserId (all by default).
    """
    needed = None if columns is None else [*columns, "CreationTime", "UserId"]
    events = with_event_fields(first_deliveries(records, include_null_ids, needed))
    return events.where(F.col("event_time").isNotNull())


# Reference SQL (DuckDB dialect, tables as views under their names) for the
# event set above; the query reference SQL in plans/ builds on it.
EVENT_TIME_SQL = (
    "CASE WHEN regexp_full_match(CreationTime, "
    "'\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,7})?Z?') "
    "AND substr(CreationTime, 18, 2) < '60' "
    "THEN try_strptime(substr(CreationTime, 1, 19), '%Y-%m-%dT%H:%M:%S') "
    "+ to_microseconds(CAST(left(rpad(regexp_extract(CreationTime, '\\.(\\d+)', 1), 6, '0'), 6) "
    "AS BIGINT)) END"
)

_CONTENT_SQL = (
    "Id, RecordType, CreationTime, Operation, OrganizationId, UserType, UserKey, Workload, "
    "UserId, ClientIP, UserAgent, Activity, IsSuccess, RequestId, ActivityId, ItemName, "
    "WorkSpaceName, DatasetName, ReportName, WorkspaceId, ObjectId, DatasetId, ReportId, "
    "ReportType, DistributionMethod, ConsumptionMethod, CapacityId, CapacityName, "
    "DataConnectivityMode, ArtifactId, ArtifactName, LastRefreshTime, ArtifactKind, extra_fields"
)

_TIE_ORDER_SQL = "landed_at, page_id, " + ", ".join(f"{c} NULLS LAST" for c in EVENT_FIELDS)

FIRST_DELIVERIES_SQL = f"""
first_deliveries AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY Id ORDER BY {_TIE_ORDER_SQL}) AS rn
    FROM activity_events WHERE Id IS NOT NULL) WHERE rn = 1
  UNION ALL
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY {_CONTENT_SQL} ORDER BY {_TIE_ORDER_SQL}) AS rn
    FROM activity_events WHERE Id IS NULL) WHERE rn = 1
)"""

CLEAN_EVENTS_SQL = f"""WITH {FIRST_DELIVERIES_SQL},
timed AS (
  SELECT *, {EVENT_TIME_SQL} AS event_time, nullif(lower(trim(UserId)), '') AS "user"
  FROM first_deliveries
),
clean_events AS (
  SELECT *, CAST(event_time AS DATE) AS day FROM timed WHERE event_time IS NOT NULL
)
"""


def filter_day_window(events: DataFrame, day, time_col: str = "event_time") -> DataFrame:
    """Events of one UTC day: event time in [day, day + 1), half open."""
    start = day_start(F.lit(day).cast("date"))
    end = day_start(F.date_add(F.lit(day).cast("date"), 1))
    return events.where((F.col(time_col) >= start) & (F.col(time_col) < end))


def stringify_events(events: DataFrame, style: str = "spark") -> DataFrame:
    """Every named event field as text.

    ``style="spark"`` keeps NULL and writes integers as digits and booleans as
    'true'/'false'. ``style="python"`` writes the old notebook's spellings for
    comparison with tables it filled: missing values as 'nan' and booleans as
    'True'/'False'.
    """
    if style not in ("spark", "python"):
        raise ValueError(f"unknown style: {style}")

    def text(c: str):
        if style == "spark":
            return audit_text(c)
        return python_text(c, "boolean" if c in BOOLEAN_EVENT_FIELDS else "text")

    return events.select(*[
        text(c).alias(c) if c in EVENT_FIELDS else F.col(c) for c in events.columns
    ])
