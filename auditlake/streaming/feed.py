"""Follow the activity feed: pages become rows of the audit table as they land.

Pages arrive in any order. A page fetched again counts by its earliest landing, and an event
delivered by several pages by its earliest copy, so a page that comes late can change which
copy is right. Every batch therefore

1. stores its landings and all records of its pages,
2. decides anew on the events it touches: those in its pages, and those in earlier landings of
   the same pages,
3. stores the audit rows of these events, and notes which older rows they replace.

Each step writes one folder per batch, so a batch that is repeated after a failure overwrites
its own files and nothing else. Readers see a batch once all of its folders are complete. A
lookup into the past reads ids and landing times only, not whole records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from auditlake.functions.times import parse_event_time
from auditlake.operators.enrich import unique_latest
from auditlake.plans.loads import audit_rows, feed_records, first_copies
from auditlake.schema import ACTIVITY_DATE, EVENT_FIELDS, EVENT_ID
from auditlake.session import new_work_path
from auditlake.sources.audit_store import AUDIT_TABLE_SCHEMA
from auditlake.sources.feed import with_page_reading
from auditlake.sources.tables import (
    CAPACITY_CATALOG, DATASET_CATALOG, FEED_PAGES, read_table, table_stream_path,
)

# What tells the landings of one page apart, in the order in which they count.
LANDING_ORDER = ["landed_at", "chain_id", "seq", "body_hash"]
_LANDING = "page_id long, landed_at timestamp, chain_id long, seq int, body_hash long"
SCHEMAS = {
    "landings": _LANDING,
    "records": f"{_LANDING}, position int, {EVENT_ID} string, "
               + ", ".join(f"{c} string" for c in EVENT_FIELDS)
               + ", extras array<struct<key: string, value: string>>",
    "audit": AUDIT_TABLE_SCHEMA,
    "replaced": f"{EVENT_ID} string, version long",
    "done": "events long",
}


def _stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of all batches, with the number of the batch."""
    schema = SCHEMAS[name]
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.read.schema(T.StructType([*schema.fields, T.StructField("batch", T.LongType())])).parquet(f"{root}/{name}")


def _store(rows: DataFrame, root: str, name: str, batch: int) -> None:
    rows.write.mode("overwrite").parquet(f"{root}/{name}/batch={batch}")


def _create(spark: SparkSession, root: str) -> None:
    """Empty tables, in a batch before the first one."""
    for name, schema in SCHEMAS.items():
        _store(spark.createDataFrame([], schema), root, name, -1)


def valid_records(records: DataFrame, landings: DataFrame) -> DataFrame:
    """Records of the landing that counts for their page."""
    first = landings.groupBy("page_id").agg(F.min(F.struct(*LANDING_ORDER)).alias("_first"))
    return records.join(first, "page_id").where(F.struct(*LANDING_ORDER) == F.col("_first")).drop("_first")


def store_pages(pages: DataFrame, batch: int, datasets: DataFrame, capacities: DataFrame, root: str) -> None:
    """Take a batch of fetched pages into the tables below ``root``."""
    spark = pages.sparkSession
    landed = pages.withColumn("body_hash", F.xxhash64("body"))
    _store(landed.select("page_id", *LANDING_ORDER), root, "landings", batch)
    read = with_page_reading(landed)
    _store(read.where("reason is not null").select("page_id", "chain_id", "seq", "status_code", "reason", "landed_at"),
           root, "unreadable_pages", batch)
    columns = T.StructType.fromDDL(SCHEMAS["records"]).fieldNames()
    _store(feed_records(read, ("body_hash",)).select(*columns), root, "records", batch)

    known = F.col("batch") <= batch
    landings, records = _stored(spark, root, "landings").where(known), _stored(spark, root, "records").where(known)
    fetched = landings.where(F.col("batch") == batch).select("page_id").distinct()
    touched = records.join(fetched, "page_id", "left_semi").select(EVENT_ID).distinct()
    copies = records.join(touched, EVENT_ID, "left_semi").drop("batch")
    events = first_copies(valid_records(copies, landings.drop("batch")).drop("body_hash"))
    _store(events.where(parse_event_time("CreationTime").isNull()), root, "undated_records", batch)
    _store(audit_rows(events, datasets, capacities, deduplicated=True).sortWithinPartitions(ACTIVITY_DATE),
           root, "audit", batch)
    older = _stored(spark, root, "audit").where(F.col("batch") < batch)
    _store(older.join(touched, EVENT_ID, "left_semi").select(EVENT_ID, F.col("batch").alias("version")),
           root, "replaced", batch)
    _store(_stored(spark, root, "audit").where(F.col("batch") == batch).agg(F.count("*").alias("events")),
           root, "done", batch)


def read_audit_rows(spark: SparkSession, root: str) -> DataFrame:
    """The audit rows of all complete batches, one per event. Files are sorted by day."""
    last = _stored(spark, root, "done").where("events is not null").select(F.max("batch")).scalar()
    complete = F.col("batch") <= last
    replaced = _stored(spark, root, "replaced").where(complete).select(EVENT_ID, F.col("version").alias("batch"))
    return (_stored(spark, root, "audit").where(complete).join(replaced, [EVENT_ID, "batch"], "left_anti")
            .select(*AUDIT_TABLE_SCHEMA.fieldNames()))


def start_activity_feed(spark: SparkSession, pages: DataFrame, datasets: DataFrame, capacities: DataFrame,
                        root: str, checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Load a stream of fetched pages; ``read_audit_rows`` gives the result at any time.

    ``pages`` is a stream with the columns of the landed page table: a folder of landed pages,
    or the feed itself (see ``follow_activity_feed``). Metadata is that of the latest
    snapshots when ``root`` is first used. Unreadable pages and records of unreadable time go to
    ``unreadable_pages`` and ``undated_records``.
    """
    metadata = {"datasets": datasets, "capacities": capacities}
    for name, catalog in metadata.items():
        unique_latest(catalog).write.mode("ignore").parquet(f"{root}/{name}_at_start")
    _create(spark, root)
    datasets, capacities = (spark.read.parquet(f"{root}/{name}_at_start") for name in metadata)

    def handle(batch: DataFrame, number: int) -> None:
        store_pages(batch, number, datasets, capacities, root)

    writer = pages.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_path)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def activity_feed_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream all landed pages into a new audit table; return its rows."""
    root = new_work_path(spark, "feed-stream")
    schema = read_table(spark, source_dir, FEED_PAGES).schema
    pages = spark.readStream.schema(schema).parquet(table_stream_path(source_dir, FEED_PAGES))
    start_activity_feed(
        spark, pages, read_table(spark, source_dir, DATASET_CATALOG), read_table(spark, source_dir, CAPACITY_CATALOG),
        root, f"{root}/checkpoint").awaitTermination()
    return read_audit_rows(spark, root)
