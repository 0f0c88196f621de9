"""Loading the audit table: enrichment, daily batch load and relational export.

The audit row of an event is its 21 event fields as text, two dataset fields
and four capacity fields from the latest metadata snapshots. Identity is the
event id (earliest delivered copy), so reloading a day adds only unseen events.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditlake.functions.text import audit_text
from auditlake.functions.times import parse_event_time, utc_date
from auditlake.operators.enrich import unique_latest
from auditlake.operators.events import (
    FIRST_DELIVERIES_SQL, EVENT_TIME_SQL, content_columns, first_deliveries, with_event_fields,
)
from auditlake.operators.enrich import latest_snapshot
from auditlake.plans.feed_quality import key_conflicts, unparseable_creation_times
from auditlake.schema import (
    ACTIVITY_DATE, AUDIT_COLUMNS, CAPACITY_AUDIT_COLUMNS, DATASET_AUDIT_COLUMNS, EVENT_AUDIT_COLUMNS,
    EVENT_ID,
)
from auditlake.session import new_work_path
from auditlake.sources.audit_store import (
    append_audit_jdbc, append_audit_table, append_unlisted, create_audit_table, fits_width,
    scan_audit_table, width_rejects,
)
from auditlake.sources.feed import first_landings, unnest_events, with_page_reading
from auditlake.sources.metadata_lists import catalog, load_metadata_lists, read_snapshots
from auditlake.sources.tables import (
    ACTIVITY_EVENTS, CAPACITY_CATALOG, DATASET_CATALOG, FEED_PAGES, METADATA_RESPONSES, REPORT_CATALOG, read_table,
)

DEFAULT_AUDIT_DAY = "2024-03-15"
# Up to so many ids (8 bytes each) are sent to all tasks, so that only the chosen days' records are shuffled.
MOST_IDS = 2_000_000


def _days_condition(days) -> Column | None:
    if days is None:
        return None
    return F.col(ACTIVITY_DATE).isin([F.lit(d).cast("date") for d in days])


def capacity_name(events: DataFrame) -> Column:
    """CapacityName, falling back to an undeclared field of that name in any case."""
    if "extra_fields" not in events.columns:
        return F.col("CapacityName")
    same = F.filter("extra_fields", lambda x: F.lower(x["name"]) == F.lit("capacityname"))
    return F.coalesce(F.col("CapacityName"), F.try_element_at(same, F.lit(1))["value"])


def event_id(events: DataFrame) -> Column:
    """Id, or for records without one a hash of their content: stable and unique
    per distinct content."""
    content = F.to_json(F.struct(*[F.col(c) for c in content_columns(events)]))
    return F.coalesce(F.col("Id"), F.sha2(content, 256))


def records_of_days(records: DataFrame, days) -> DataFrame:
    """All records of the events that have a copy in the chosen days.

    Copies of one Id may carry different times, so the days are looked up from two columns
    first and then all copies of these Ids are kept. A record without Id is known by its
    content, its time included. With few Ids, these are looked up by hash, which may keep
    records of a further event: check the day once an event's first copy is known.
    """
    chosen = _days_condition(days)
    timed = records.withColumn(ACTIVITY_DATE, utc_date(parse_event_time("CreationTime")))
    ids = timed.where(chosen & F.col("Id").isNotNull()).select(F.xxhash64("Id").alias("_id")).distinct()
    ids = F.broadcast(ids) if ids.count() <= MOST_IDS else ids
    return (records.where("Id is not null").withColumn("_id", F.xxhash64("Id")).join(ids, "_id", "left_semi")
            .select(*records.columns).union(timed.where(chosen & F.col("Id").isNull()).select(*records.columns)))


def audit_rows(records: DataFrame, datasets: DataFrame, capacities: DataFrame | None,
               days=None, deduplicated: bool = False) -> DataFrame:
    """Enriched audit rows of the chosen UTC days (all by default): the 27 text
    columns, EventId and activity_date. Records with unreadable times are left out.

    Dimension rows come from the latest snapshot; ids listed twice there give
    NULLs rather than extra rows. ``capacities=None`` leaves the capacity columns
    NULL, as the old notebook did. ``deduplicated=True`` skips picking first
    deliveries, for input that already holds one row per event.
    """
    cond = _days_condition(days)
    if cond is not None and not deduplicated:
        records = records_of_days(records, days)
    events = (
        (records if deduplicated else first_deliveries(records))
        .withColumn("_event_time", parse_event_time("CreationTime"))
        .where(F.col("_event_time").isNotNull())
        .withColumn(ACTIVITY_DATE, utc_date("_event_time"))
    )
    if cond is not None:
        events = events.where(cond)
    events = events.withColumn(EVENT_ID, event_id(records)).withColumn(
        "_capacity_name", capacity_name(events))
    ds = unique_latest(datasets).select(
        F.col("id").alias("DatasetId"), *[F.col(c).alias(f"_ds_{c}") for c in DATASET_AUDIT_COLUMNS])
    joined = events.join(ds, "DatasetId", "left")
    if capacities is not None:
        cap = unique_latest(capacities).select(
            F.col("id").alias("CapacityId"),
            *[F.col(c).alias(f"_cap_{c}") for c in CAPACITY_AUDIT_COLUMNS])
        joined = joined.join(cap, "CapacityId", "left")
    else:
        for c in CAPACITY_AUDIT_COLUMNS:
            joined = joined.withColumn(f"_cap_{c}", F.lit(None).cast("string"))

    def value(c: str) -> Column:
        if c == "CapacityName":
            return audit_text("_capacity_name")
        if c in DATASET_AUDIT_COLUMNS:
            return audit_text(f"_ds_{c}")
        if c in CAPACITY_AUDIT_COLUMNS:
            return audit_text(f"_cap_{c}")
        assert c in EVENT_AUDIT_COLUMNS
        return audit_text(c)

    return joined.select(*[value(c).alias(c) for c in AUDIT_COLUMNS], EVENT_ID, ACTIVITY_DATE)


_AUDIT_VALUE_SQL = {
    "CapacityName": "coalesce(e.CapacityName, list_filter(e.extra_fields, "
                    "lambda x: lower(x.name) = 'capacityname')[1].value)",
    **{c: f"CAST(ds.{c} AS VARCHAR)" for c in DATASET_AUDIT_COLUMNS},
    **{c: f"CAST(cap.{c} AS VARCHAR)" for c in CAPACITY_AUDIT_COLUMNS},
}

AUDIT_ROWS_SQL = f"""WITH {FIRST_DELIVERIES_SQL},
e AS (SELECT *, CAST({EVENT_TIME_SQL} AS DATE) AS activity_date FROM first_deliveries),
ds AS (SELECT id, any_value(isRefreshable) AS isRefreshable, any_value(configuredBy) AS configuredBy
       FROM dataset_catalog WHERE snapshot_at = (SELECT max(snapshot_at) FROM dataset_catalog)
       GROUP BY id HAVING count(*) = 1),
cap AS (SELECT id, any_value(sku) AS sku, any_value(state) AS state,
               any_value(capacityUserAccessRight) AS capacityUserAccessRight,
               any_value(region) AS region
        FROM capacity_catalog WHERE snapshot_at = (SELECT max(snapshot_at) FROM capacity_catalog)
        GROUP BY id HAVING count(*) = 1)
SELECT {", ".join(f"{_AUDIT_VALUE_SQL.get(c, f'CAST(e.{c} AS VARCHAR)')} AS {c}" for c in AUDIT_COLUMNS)},
       e.Id AS EventId, e.activity_date
FROM e LEFT JOIN ds ON ds.id = e.DatasetId LEFT JOIN cap ON cap.id = e.CapacityId
WHERE e.activity_date IS NOT NULL
"""


# --- enriched_audit_day -----------------------------------------------------

def enriched_audit_day(records: DataFrame, datasets: DataFrame, capacities: DataFrame,
                       day: str = DEFAULT_AUDIT_DAY) -> DataFrame:
    """The 27-column audit rows of one UTC day, one per event, without storing them."""
    return audit_rows(records, datasets, capacities, [day]).select(*AUDIT_COLUMNS)


def enriched_audit_day_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return enriched_audit_day(
        read_table(spark, source_dir, ACTIVITY_EVENTS), read_table(spark, source_dir, DATASET_CATALOG),
        read_table(spark, source_dir, CAPACITY_CATALOG))


ENRICHED_AUDIT_DAY_SQL = (
    f"SELECT {', '.join(AUDIT_COLUMNS)} FROM ({AUDIT_ROWS_SQL}) "
    f"WHERE activity_date = DATE '{DEFAULT_AUDIT_DAY}'")


# --- daily_audit_load -------------------------------------------------------

@dataclass
class LoadReport:
    """What a load did: rows appended and where its side outputs went."""

    rows_added: int
    days: list
    quarantine_path: str | None
    conflicts_path: str | None


def _load_days(records: DataFrame, days) -> list:
    if days is not None:
        return list(days)
    # One row per calendar day present: bounded by the span, not by the data.
    parsed = records.select(utc_date(parse_event_time("CreationTime")).alias("d"))
    return [r.d for r in parsed.where(F.col("d").isNotNull()).distinct().collect()]


def append_new_events(spark: SparkSession, rows: DataFrame, table_path: str, days: list) -> int:
    """Append the audit rows of ``days`` whose events are not stored yet; return how many."""
    stored = scan_audit_table(spark, table_path, days)
    before = stored.count()
    append_audit_table(rows.join(stored.select(ACTIVITY_DATE, EVENT_ID), [ACTIVITY_DATE, EVENT_ID], "left_anti"),
                       table_path)
    return scan_audit_table(spark, table_path, days).count() - before


def daily_audit_load(spark: SparkSession, records: DataFrame, datasets: DataFrame,
                     capacities: DataFrame, table_path: str, days=None,
                     quarantine_path: str | None = None,
                     conflicts_path: str | None = None) -> LoadReport:
    """Load the chosen UTC days (all present by default) into the audit table.

    Creates the table if absent, sets aside records with missing or unreadable
    CreationTime, lists dimension ids repeated in the latest snapshots, and
    appends only events whose EventId is not yet stored for those days. The
    stored side is read with a partition filter on the loaded days, so a daily
    run touches one day of history, and a rerun appends nothing.
    """
    create_audit_table(spark, table_path)
    if quarantine_path:
        append_unlisted(unparseable_creation_times(records), quarantine_path)
    if conflicts_path:
        latest = {"dataset": latest_snapshot(datasets), "capacity": latest_snapshot(capacities)}
        key_conflicts(latest).write.mode("append").parquet(conflicts_path)
    load_days = _load_days(records, days)
    if not load_days:
        return LoadReport(0, [], quarantine_path, conflicts_path)
    # Without chosen days every readable event counts, so none has to be looked up by day.
    rows = audit_rows(records, datasets, capacities, None if days is None else load_days)
    added = append_new_events(spark, rows, table_path, load_days)
    return LoadReport(added, load_days, quarantine_path, conflicts_path)


def daily_audit_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every day of landed activity into a new audit table; return its rows."""
    root = new_work_path(spark, "audit-load")
    table = f"{root}/audit"
    daily_audit_load(
        spark, read_table(spark, source_dir, ACTIVITY_EVENTS),
        read_table(spark, source_dir, DATASET_CATALOG), read_table(spark, source_dir, CAPACITY_CATALOG),
        table, None, f"{root}/quarantine", f"{root}/dimension_conflicts")
    return scan_audit_table(spark, table)


# --- export_audit_relational ------------------------------------------------

EXPORT_URL_CONF = "spark.auditlake.export.jdbcUrl"
EXPORT_TABLE_CONF = "spark.auditlake.export.table"


def export_audit_relational(records: DataFrame, datasets: DataFrame, capacities: DataFrame,
                            days=None, url: str | None = None, table: str = "audit_log",
                            rejects_path: str | None = None,
                            properties: dict | None = None) -> DataFrame:
    """Append enriched audit rows of the chosen days to a relational table.

    Rows with a value over 4000 UTF-8 bytes are not written and never cut: they
    go to ``rejects_path`` with the column name. Returns the rows written. Like
    the original, a rerun appends again. Without ``url`` nothing is sent and the
    rows that would be written are returned.
    """
    rows = audit_rows(records, datasets, capacities, days).select(*AUDIT_COLUMNS)
    if rejects_path:
        width_rejects(rows).write.mode("append").parquet(rejects_path)
    good = fits_width(rows)
    if url:
        append_audit_jdbc(good, url, table, properties)
    return good


def export_audit_relational_job(spark: SparkSession, source_dir: str) -> DataFrame:
    url = spark.conf.get(EXPORT_URL_CONF, None)
    table = spark.conf.get(EXPORT_TABLE_CONF, "audit_log")
    root = new_work_path(spark, "audit-export")
    return export_audit_relational(
        read_table(spark, source_dir, ACTIVITY_EVENTS), read_table(spark, source_dir, DATASET_CATALOG),
        read_table(spark, source_dir, CAPACITY_CATALOG), None, url, table, f"{root}/rejects")


EXPORT_AUDIT_RELATIONAL_SQL = (
    f"SELECT {', '.join(AUDIT_COLUMNS)} FROM ({AUDIT_ROWS_SQL}) WHERE "
    + " AND ".join(f"coalesce(octet_length(encode({c})) <= 4000, true)" for c in AUDIT_COLUMNS))

DAILY_AUDIT_LOAD_SQL = AUDIT_ROWS_SQL


# --- feed_audit_load --------------------------------------------------------

def feed_records(read_pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One record per event object of the readable pages, its fields as text, with its EventId.

    Records without an Id are one event per distinct content. ``keep`` names further columns of
    the page to carry along.
    """
    records = unnest_events(read_pages, keep=("landed_at", *keep)).withColumn(
        "extras", F.array_sort(F.map_entries("extras")))
    return records.withColumn(EVENT_ID, event_id(records.drop("chain_id", "seq", "position", *keep)))


def first_copies(records: DataFrame) -> DataFrame:
    """Of each event's records the earliest landed one (ties: least page_id, then position)."""
    first = Window.partitionBy(EVENT_ID).orderBy("landed_at", "page_id", "position")
    return records.withColumn("_copy", F.row_number().over(first)).where("_copy = 1").drop(
        "_copy", EVENT_ID, "chain_id", "seq", "position")


def feed_events(read_pages: DataFrame) -> DataFrame:
    """The events of the readable pages, one record each."""
    return first_copies(feed_records(read_pages))


def feed_audit_load(spark: SparkSession, pages: DataFrame, datasets: DataFrame, capacities: DataFrame,
                    table_path: str, days=None, quarantine_path: str | None = None) -> LoadReport:
    """Load the events of fetched feed pages into the audit table.

    ``days`` are UTC days; without any, the day before today is loaded. Unreadable pages and
    records of unreadable time go to ``pages`` and ``records`` below ``quarantine_path``.
    Only events not yet stored are appended, so a rerun adds nothing.
    """
    create_audit_table(spark, table_path)
    load_days = [dt.datetime.now(dt.timezone.utc).date() - dt.timedelta(days=1)] if days is None else list(days)
    read = with_page_reading(first_landings(pages, ["page_id"]))
    events = feed_events(read)
    if quarantine_path:
        append_unlisted(read.where("reason is not null").select(
            "page_id", "chain_id", "seq", "status_code", "reason", "landed_at"), f"{quarantine_path}/pages")
        append_unlisted(events.where(parse_event_time("CreationTime").isNull()), f"{quarantine_path}/records")
    rows = audit_rows(events, datasets, capacities, load_days, deduplicated=True)
    return LoadReport(append_new_events(spark, rows, table_path, load_days), load_days, quarantine_path, None)


def feed_days(pages: DataFrame) -> list:
    """The UTC days of all events in the pages."""
    return _load_days(unnest_events(with_page_reading(first_landings(pages, ["page_id"])), ["CreationTime"]), None)


def feed_audit_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every day found in the landed feed pages into a new audit table; return its rows."""
    root = new_work_path(spark, "feed-load")
    pages = read_table(spark, source_dir, FEED_PAGES)
    feed_audit_load(spark, pages, read_table(spark, source_dir, DATASET_CATALOG),
                    read_table(spark, source_dir, CAPACITY_CATALOG), f"{root}/audit", feed_days(pages), f"{root}/quarantine")
    return scan_audit_table(spark, f"{root}/audit")


# --- service_response_load --------------------------------------------------

def service_response_load(spark: SparkSession, pages: DataFrame, responses: DataFrame, root: str,
                          days=None) -> LoadReport:
    """From stored service responses to metadata snapshots and enriched audit rows, below ``root``.

    ``pages`` answer requests to the activity feed, ``responses`` those for the lists of datasets,
    reports and capacities. Events take their metadata from the latest complete snapshot of each
    list. Without ``days`` the UTC day before today is loaded. A rerun adds nothing.
    """
    load_metadata_lists(spark, responses, f"{root}/snapshots", f"{root}/aside")
    snapshots = read_snapshots(spark, f"{root}/snapshots")
    return feed_audit_load(
        spark, pages, catalog(snapshots, "datasets", DATASET_AUDIT_COLUMNS),
        catalog(snapshots, "capacities", CAPACITY_AUDIT_COLUMNS), f"{root}/audit", days, f"{root}/quarantine")


def service_response_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every day found in the stored responses into new tables; return the audit rows."""
    root = new_work_path(spark, "service-load")
    pages = read_table(spark, source_dir, FEED_PAGES)
    service_response_load(spark, pages, read_table(spark, source_dir, METADATA_RESPONSES), root, feed_days(pages))
    return scan_audit_table(spark, f"{root}/audit")


# --- events_with_item_metadata ----------------------------------------------

_DATASET_METADATA = ["isRefreshable", "isEffectiveIdentityRolesRequired", "isInPlaceSharingEnabled",
                     "configuredBy", "createdDate"]


def events_with_item_metadata(records: DataFrame, datasets: DataFrame, reports: DataFrame) -> DataFrame:
    """Every event with the latest metadata of its dataset and its report.

    Ids that are unmatched, or listed twice in the latest snapshot, give NULLs. Events of
    unreadable time stay, with a NULL event_time.
    """
    events = with_event_fields(first_deliveries(
        records, columns=["CreationTime", "UserId", "Operation", "DatasetId", "ReportId"]))
    dataset = unique_latest(datasets).select(
        F.col("id").alias("DatasetId"), F.col("name").alias("dataset_name"), *_DATASET_METADATA)
    report = unique_latest(reports).select(
        F.col("id").alias("ReportId"), F.col("name").alias("report_name"), "reportType",
        F.col("datasetId").alias("report_datasetId"), "modifiedBy")
    return events.join(dataset, "DatasetId", "left").join(report, "ReportId", "left").select(
        "Id", "event_time", "user", "Operation", "DatasetId", "ReportId", "dataset_name", *_DATASET_METADATA,
        "report_name", "reportType", "report_datasetId", "modifiedBy")


def events_with_item_metadata_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return events_with_item_metadata(
        read_table(spark, source_dir, ACTIVITY_EVENTS), read_table(spark, source_dir, DATASET_CATALOG),
        read_table(spark, source_dir, REPORT_CATALOG))


EVENTS_WITH_ITEM_METADATA_SQL = f"""WITH {FIRST_DELIVERIES_SQL},
ds AS (SELECT * FROM dataset_catalog WHERE snapshot_at = (SELECT max(snapshot_at) FROM dataset_catalog)
       QUALIFY count(*) OVER (PARTITION BY id) = 1),
rp AS (SELECT * FROM report_catalog WHERE snapshot_at = (SELECT max(snapshot_at) FROM report_catalog)
       QUALIFY count(*) OVER (PARTITION BY id) = 1)
SELECT e.Id, {EVENT_TIME_SQL} AS event_time, nullif(lower(trim(e.UserId)), '') AS "user", e.Operation,
       e.DatasetId, e.ReportId, ds.name AS dataset_name,
       {", ".join(f"ds.{c}" for c in _DATASET_METADATA)},
       rp.name AS report_name, rp.reportType, rp.datasetId AS report_datasetId, rp.modifiedBy
FROM first_deliveries e LEFT JOIN ds ON ds.id = e.DatasetId LEFT JOIN rp ON rp.id = e.ReportId
"""
