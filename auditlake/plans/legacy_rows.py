"""The old notebook's rows, reproduced from the landed feed pages.

The notebook this table used to be filled by had several quirks, all kept here
so that its output can be compared with tables it filled:

* each paged request lost its first page (the first page's rows were never kept),
  and a request with any unreadable page failed as a whole, adding nothing;
* the event id was dropped;
* values were turned into text the pandas way, page by page: an absent value
  became 'nan', a JSON null 'None', and an integer column with a gap on the page
  was spelled '20.0' instead of '20';
* optional fields appeared only if some event of the request carried them
  (otherwise they were NULL), looked up by exact, case-sensitive name, so an
  event's ``CapacityName`` was never found (the notebook asked for
  ``capacityName``);
* datasets and reports were joined from the metadata current at fetch time, so an
  id listed twice multiplied rows, and capacities were never joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.operators.enrich import SNAPSHOT_AT, with_snapshot_in_effect
from auditlake.schema import AUDIT_COLUMNS, DECLARED_EVENT_FIELDS, INTEGER_EVENT_FIELDS
from auditlake.sources.feed import event_fields, event_texts, first_landings, with_page_reading
from auditlake.sources.tables import DATASET_CATALOG, FEED_PAGES, REPORT_CATALOG, read_table

# Audit columns the notebook took from events by exact name; the notebook asked
# for 'capacityName' where the table says 'CapacityName'.
_EVENT_SOURCES = {c: c for c in AUDIT_COLUMNS if c not in ("isRefreshable", "configuredBy")}
_EVENT_SOURCES["CapacityName"] = "capacityName"


def _field(event: Column, name: str, kind: str) -> Column:
    value = F.try_element_at(event, F.lit(name))
    return value.try_cast("double").try_cast("long") if kind == "long" else value


def _present(event: Column, name: str) -> Column:
    return F.coalesce(F.array_contains(F.map_keys(event), F.lit(name)), F.lit(False))


def legacy_audit_rows(pages: DataFrame, datasets: DataFrame, reports: DataFrame) -> DataFrame:
    """The 27-column rows the old notebook appended for each landed paged request."""
    read = with_page_reading(first_landings(pages, ["chain_id", "page_id"])).withColumn(
        "_events", F.transform(F.transform("_events", event_fields), event_texts))
    chains = read.groupBy("chain_id").agg(
        F.min(F.col("reason").isNull().cast("int")).alias("_all_readable"),
        F.min("landed_at").alias("_fetched_at"))
    kept_pages = read.where(F.col("seq") > 0)
    # Per page: which integer columns have a gap (pandas then used floats), and
    # which event fields occur at all.
    def has_gap(name: str) -> Column:
        return F.exists("_events", lambda e: _field(e, name, "long").isNull())

    def occurs(name: str) -> Column:
        return F.exists("_events", lambda e: _present(e, name))

    gap = {f: has_gap(f) for f in INTEGER_EVENT_FIELDS}
    sources = sorted(set(_EVENT_SOURCES.values()))
    seen = {f: occurs(f) for f in sources}
    kept_pages = kept_pages.select(
        "chain_id", "page_id", "_events",
        *[g.alias(f"_gap_{f}") for f, g in gap.items()],
        *[s.cast("int").alias(f"_seen_{f}") for f, s in seen.items()])
    run_fields = kept_pages.groupBy("chain_id").agg(
        *[F.max(f"_seen_{f}").alias(f"_run_{f}") for f in sources])
    events = (
        kept_pages.join(chains.where(F.col("_all_readable") == 1), "chain_id")
        .join(run_fields, "chain_id")
        .select("*", F.explode("_events").alias("_e"))
    )

    def text(audit_col: str) -> Column:
        name = _EVENT_SOURCES[audit_col]
        present = _present(F.col("_e"), name)
        if name in INTEGER_EVENT_FIELDS:
            value = _field(F.col("_e"), name, "long").cast("string")
            spelled = F.when(F.col(f"_gap_{name}"), F.concat(value, F.lit(".0"))).otherwise(value)
            return F.coalesce(spelled, F.lit("nan"))
        value = _field(F.col("_e"), name, "string")
        spelled = (F.when(~present, F.lit("nan"))
                   .when(value.isNull(), F.lit("None")).otherwise(value))
        if name in DECLARED_EVENT_FIELDS:
            return spelled
        return F.when(F.col(f"_run_{name}") == 1, spelled)

    rows = events.select(
        "_fetched_at",
        *[text(c).alias(c) for c in AUDIT_COLUMNS if c in _EVENT_SOURCES],
        text("ReportId").alias("_report_key"),
        _field(F.col("_e"), "DatasetId", "string").alias("_dataset_key"),
    )
    rows = with_snapshot_in_effect(rows, "_fetched_at", datasets, "_ds_snapshot")
    rows = with_snapshot_in_effect(rows, "_fetched_at", reports, "_rp_snapshot")
    ds = datasets.select(F.col("id").alias("_dataset_key"), F.col(SNAPSHOT_AT).alias("_ds_snapshot"),
                         "isRefreshable", "configuredBy")
    rp = reports.select(F.col("id").alias("_report_key"), F.col(SNAPSHOT_AT).alias("_rp_snapshot"))
    joined = (rows.join(ds, ["_dataset_key", "_ds_snapshot"], "left")
              .join(rp, ["_report_key", "_rp_snapshot"], "left"))
    return joined.select(*[
        (F.col(c).cast("string") if c in ("isRefreshable", "configuredBy") else F.col(c)).alias(c)
        for c in AUDIT_COLUMNS
    ])


def legacy_audit_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return legacy_audit_rows(read_table(spark, source_dir, FEED_PAGES),
                             read_table(spark, source_dir, DATASET_CATALOG),
                             read_table(spark, source_dir, REPORT_CATALOG))
