"""Structured Streaming jobs over the landing folder of delivered activity records.

Every job reads landed Parquet files as a stream and first reduces it to first
arrivals: each event once, its earliest delivered copy. Within a micro-batch the
copies of an event are reduced by an aggregation keyed by (event key, arrival
time of the batch) with a zero-delay watermark on that arrival time, so each
batch's choice is final one trigger later; across batches a deduplication on the
event key, without watermark, keeps each key in the state store for good, so a
copy arriving weeks later is still recognised and nothing late is dropped. Both
steps run in the JVM, and their per-batch cost follows the batch, not the
history (keep the state in RocksDB for large tenants).

The first arrivals of a batch are handled in ``foreachBatch``: staged under the
batch id, appended to a day-partitioned event table, and used to update the
derived tables. A replayed batch produces the same first arrivals from the same
state version, and every write only adds what is missing or replaces what it
recomputes, so the sinks hold each event exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

from auditlake.functions.text import normalize_user
from auditlake.functions.times import parse_event_time, utc_date, utc_hour_start
from auditlake.operators.enrich import unique_latest
from auditlake.operators.events import first_deliveries
from auditlake.operators.events import CLEAN_EVENTS_SQL, FIRST_DELIVERIES_SQL
from auditlake.plans.behaviour import SESSION_GAP_SECONDS, USER_SESSIONS_SQL, sessions_from_events
from auditlake.plans.feed_quality import unparseable_creation_times
from auditlake.plans.loads import audit_rows, event_id
from auditlake.schema import ACTIVITY_DATE, EVENT_FIELDS, EVENT_ID
from auditlake.session import new_work_path
from auditlake.sources.audit_store import (
    append_audit_table, create_audit_table, scan_audit_table,
)
from auditlake.sources.tables import (
    ACTIVITY_EVENTS, CAPACITY_CATALOG, DATASET_CATALOG, read_table, table_stream_path,
)

EVENT_DAY = "event_day"
EVENT_KEY = "_event_key"
USER_BUCKET = "user_bucket"

# Columns kept for each first-arrived event.
DEDUP_COLUMNS = ["Id", "CreationTime", "Operation", "UserId", "DatasetId", "ReportId",
                 "page_id", "landed_at"]
STORE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in DEDUP_COLUMNS[:6]]
    + [T.StructField("page_id", T.LongType(), True),
       T.StructField("landed_at", T.TimestampType(), True),
       T.StructField(EVENT_KEY, T.StringType(), True),
       T.StructField(EVENT_DAY, T.DateType(), True)])
HOURLY_SCHEMA = T.StructType([
    T.StructField("hour_start", T.TimestampType(), True),
    T.StructField("Operation", T.StringType(), True),
    T.StructField("events", T.LongType(), True),
    T.StructField(EVENT_DAY, T.DateType(), True)])
SESSION_EVENT_SCHEMA = T.StructType([
    T.StructField("user", T.StringType(), True),
    T.StructField("event_time", T.TimestampType(), True),
    T.StructField("ReportId", T.StringType(), True),
    T.StructField(EVENT_KEY, T.StringType(), True),
    T.StructField(USER_BUCKET, T.IntegerType(), True)])
SESSION_SCHEMA = T.StructType([
    T.StructField("user", T.StringType(), True),
    T.StructField("session_start", T.TimestampType(), True),
    T.StructField("session_end", T.TimestampType(), True),
    T.StructField("events", T.LongType(), True),
    T.StructField("reports", T.LongType(), True),
    T.StructField(USER_BUCKET, T.IntegerType(), True)])

# Sessions are recomputed per bucket of users touched by a batch.
SESSION_USER_BUCKETS = 64
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
DEFAULT_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def user_bucket(user: str = "user"):
    """Hash bucket of a user, the partition of the session tables."""
    return F.pmod(F.xxhash64(user), F.lit(SESSION_USER_BUCKETS)).cast("int")


def landing_stream(spark: SparkSession, landing_path: str, schema: T.StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed record files as a stream, oldest files first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_path)


def _committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its _SUCCESS marker exists)."""
    try:
        spark.read.format("text").load(f"{path}/_SUCCESS")
    except AnalysisException:
        return False
    return True


def _ensure(spark: SparkSession, path: str, schema: T.StructType, partition: str) -> None:
    spark.createDataFrame([], schema).write.mode("append").partitionBy(partition).parquet(path)


def _values_in(col: str, values: list):
    present = [v for v in values if v is not None]
    cond = F.col(col).isin(present) if present else F.lit(False)
    return cond | F.col(col).isNull() if None in values else cond


def _copy_order(records: DataFrame):
    """Earliest landing first, then smallest page id, then field values with
    non-NULL values first: the same order as the batch event set."""
    parts = [F.col("landed_at"), F.col("page_id")]
    for c in EVENT_FIELDS:
        if c in records.columns:
            parts += [F.col(c).isNull(), F.col(c)]
    return F.struct(*parts)


def first_arrivals(stream: DataFrame) -> DataFrame:
    """Streaming, in update mode: each event once, as its earliest copy in the batch that
    brings it first, with its event key and UTC event day.

    There is no watermark: an event is never too late, whatever the clock says. The state
    remembers when a key came first and last; only keys new to this batch come out.
    """
    columns = stream.columns
    best = (
        stream.withColumn(EVENT_KEY, event_id(stream))
        .withColumn("_batch", F.current_timestamp())
        .groupBy(EVENT_KEY)
        .agg(F.min_by(F.struct(*[F.col(c) for c in columns]), _copy_order(stream)).alias("_first"),
             F.min("_batch").alias("_came"), F.max("_batch").alias("_came_last"))
    )
    return (
        best.where(F.col("_came") == F.col("_came_last"))
        .select(EVENT_KEY, *[F.col(f"_first.{c}").alias(c) for c in columns])
        .withColumn(EVENT_DAY, utc_date(parse_event_time("CreationTime")))
    )


def first_arrivals_batch(records: DataFrame) -> DataFrame:
    """The batch equivalent of ``first_arrivals`` over a whole table."""
    events = first_deliveries(records)
    return (
        events.withColumn(EVENT_KEY, event_id(records))
        .withColumn(EVENT_DAY, utc_date(parse_event_time("CreationTime")))
    )


def _append_unseen(rows: DataFrame, path: str, schema: T.StructType, partition: str,
                   key: list[str]) -> None:
    """Append rows whose key is not stored yet, reading only the partitions the
    rows touch; appending the same rows twice adds them once."""
    spark = rows.sparkSession
    # One value per touched partition: bounded by days or buckets.
    parts = [r[0] for r in rows.select(partition).distinct().collect()]
    if not parts:
        return
    stored = (spark.read.schema(schema).parquet(path).where(_values_in(partition, parts))
              .select(*[F.col(k).alias(f"_stored_{k}") for k in key]))
    same = F.lit(True)
    for k in key:
        same = same & rows[k].eqNullSafe(stored[f"_stored_{k}"])
    unseen = rows.join(stored, same, "left_anti")
    (unseen.select(*[f.name for f in schema.fields]).hint("rebalance", partition)
     .write.mode("append").partitionBy(partition).parquet(path))


def store_first_arrivals(batch: DataFrame, events_path: str | None,
                         staging_path: str) -> DataFrame:
    """Stage a batch of first arrivals under its batch id and, when
    ``events_path`` is given, append them to the event table (partitioned by
    event day); return the staged rows.

    The batch is computed once, by the staging write; a replayed batch reuses
    its committed staging, and the append skips events already stored.
    """
    spark = batch.sparkSession
    if not _committed(spark, staging_path):
        batch.write.mode("overwrite").parquet(staging_path)
    staged = spark.read.schema(batch.schema).parquet(staging_path)
    if events_path is not None:
        _append_unseen(staged, events_path, STORE_SCHEMA, EVENT_DAY, [EVENT_DAY, EVENT_KEY])
    return staged


def _ensure_store(spark: SparkSession, root: str) -> str:
    events_path = f"{root}/events"
    _ensure(spark, events_path, STORE_SCHEMA, EVENT_DAY)
    return events_path


def _start(spark: SparkSession, landing_path: str, records_schema: T.StructType, handle,
           checkpoint_path: str, available_now: bool,
           max_files_per_trigger: int | None) -> StreamingQuery:
    if spark.conf.get(STATE_STORE_CONF, DEFAULT_STATE_STORE) == DEFAULT_STATE_STORE:
        # Event keys stay in state for good: keep them on disk, not in memory.
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_STATE_STORE)
    stream = first_arrivals(landing_stream(spark, landing_path, records_schema,
                                           max_files_per_trigger))
    writer = (stream.writeStream.outputMode("update").foreachBatch(handle)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# --- streaming_event_dedup --------------------------------------------------

def start_event_dedup(spark: SparkSession, landing_path: str, store_path: str,
                      checkpoint_path: str, records_schema: T.StructType,
                      available_now: bool = True,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Emit each event once, its first copy to arrive, into the event store."""
    events_path = _ensure_store(spark, store_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        store_first_arrivals(batch, events_path, f"{store_path}/_staging/batch={batch_id}")

    return _start(spark, landing_path, records_schema, handle, checkpoint_path, available_now,
                  max_files_per_trigger)


def read_event_store(spark: SparkSession, store_path: str) -> DataFrame:
    return spark.read.schema(STORE_SCHEMA).parquet(f"{store_path}/events").select(*DEDUP_COLUMNS)


# --- streaming_hourly_counts ------------------------------------------------

def start_hourly_counts(spark: SparkSession, landing_path: str, store_path: str,
                        counts_path: str, checkpoint_path: str, records_schema: T.StructType,
                        available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Maintain per-hour, per-operation event counts.

    Each batch stores its new events, then recounts only the event days it
    touched from the store and overwrites those days' partitions of the counts
    table: late records update their own hour, repeats never count twice.
    """
    events_path = _ensure_store(spark, store_path)
    _ensure(spark, counts_path, HOURLY_SCHEMA, EVENT_DAY)

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = store_first_arrivals(batch, events_path, f"{store_path}/_staging/batch={batch_id}")
        # One value per event day of the new events: bounded by the calendar.
        days = [r[0] for r in new.select(EVENT_DAY).distinct().collect() if r[0] is not None]
        if not days:
            return
        stored = spark.read.schema(STORE_SCHEMA).parquet(events_path).where(
            F.col(EVENT_DAY).isin(days))
        counts = (
            stored.withColumn("_t", parse_event_time("CreationTime"))
            .groupBy(utc_hour_start("_t").alias("hour_start"), "Operation", EVENT_DAY)
            .agg(F.count(F.lit(1)).alias("events"))
        )
        staged = f"{counts_path}/_staging/batch={batch_id}"
        counts.write.mode("overwrite").parquet(staged)
        (spark.read.schema(HOURLY_SCHEMA).parquet(staged).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(EVENT_DAY).parquet(counts_path))

    return _start(spark, landing_path, records_schema, handle, checkpoint_path, available_now,
                  max_files_per_trigger)


def read_hourly_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    return (spark.read.schema(HOURLY_SCHEMA).parquet(counts_path)
            .select("hour_start", "Operation", "events"))


# --- streaming_user_sessions ------------------------------------------------

def update_sessions(people: DataFrame, session_events_path: str, sessions_path: str,
                    staging_path: str, gap_seconds: int = SESSION_GAP_SECONDS) -> None:
    """Merge new events of people into the stored sessions.

    Only sessions that a new event can touch change: those of the same user
    whose span, widened by the gap, reaches the new events' time range. The
    stored events of that user inside the union of that range and those
    sessions are sessionized again, and the result replaces the touched
    sessions in the user buckets involved. A late event that bridges two
    sessions therefore merges them, and rerunning an update changes nothing.

    ``staging_path`` belongs to this update alone. Once the new content of the
    buckets is committed there, a rerun only puts it in place: buckets that a
    crash left half replaced no longer hold all sessions to start from.
    """
    spark = people.sparkSession
    if not _committed(spark, staging_path):
        _stage_sessions(people, session_events_path, sessions_path, staging_path, gap_seconds)
    (spark.read.schema(SESSION_SCHEMA).parquet(staging_path).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(USER_BUCKET).parquet(sessions_path))


def _stage_sessions(people: DataFrame, session_events_path: str, sessions_path: str,
                    staging_path: str, gap_seconds: int) -> None:
    """Store the new events and write the full new content of their user buckets to staging."""
    spark = people.sparkSession
    _append_unseen(people, session_events_path, SESSION_EVENT_SCHEMA, USER_BUCKET,
                   [USER_BUCKET, EVENT_KEY])
    # One value per touched bucket: at most SESSION_USER_BUCKETS.
    buckets = [r[0] for r in people.select(USER_BUCKET).distinct().collect()]
    gap = F.lit(gap_seconds * 1_000_000)
    spans = people.groupBy("user").agg(F.min("event_time").alias("_lo"),
                                       F.max("event_time").alias("_hi"))
    stored = spark.read.schema(SESSION_SCHEMA).parquet(sessions_path).where(
        F.col(USER_BUCKET).isin(buckets))
    touched = (
        stored.join(spans, "user")
        .where((F.unix_micros("session_end") + gap >= F.unix_micros("_lo"))
               & (F.unix_micros("session_start") - gap <= F.unix_micros("_hi")))
        .select("user", "session_start", "session_end")
    )
    ranges = (
        spans.join(touched.groupBy("user").agg(F.min("session_start").alias("_s_lo"),
                                               F.max("session_end").alias("_s_hi")),
                   "user", "left")
        .select("user", F.least("_lo", "_s_lo").alias("_from"),
                F.greatest("_hi", "_s_hi").alias("_to"))
    )
    events = (
        spark.read.schema(SESSION_EVENT_SCHEMA).parquet(session_events_path)
        .where(F.col(USER_BUCKET).isin(buckets))
        .join(ranges, "user")
        .where(F.col("event_time").between(F.col("_from"), F.col("_to")))
    )
    redone = sessions_from_events(events, gap_seconds).withColumn(USER_BUCKET, user_bucket())
    kept = stored.join(touched.select("user", "session_start"), ["user", "session_start"],
                       "left_anti")
    merged = kept.unionByName(redone.select(*[f.name for f in SESSION_SCHEMA.fields]))
    merged.write.mode("overwrite").parquet(staging_path)


def start_user_sessions(spark: SparkSession, landing_path: str, store_path: str,
                        session_events_path: str, sessions_path: str, checkpoint_path: str,
                        records_schema: T.StructType, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Maintain user sessions equal to the batch sessions at every point.

    New events of people with readable times go to a session event store
    partitioned by user bucket, and each batch merges them into the stored
    sessions (see ``update_sessions``).
    """
    _ensure(spark, session_events_path, SESSION_EVENT_SCHEMA, USER_BUCKET)
    _ensure(spark, sessions_path, SESSION_SCHEMA, USER_BUCKET)

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = store_first_arrivals(batch, None, f"{store_path}/_staging/batch={batch_id}")
        people = (
            new.withColumn("user", normalize_user("UserId"))
            .withColumn("event_time", parse_event_time("CreationTime"))
            .where(F.col("user").isNotNull() & F.col("event_time").isNotNull())
            .withColumn(USER_BUCKET, user_bucket())
            .select(*[f.name for f in SESSION_EVENT_SCHEMA.fields])
        )
        update_sessions(people, session_events_path, sessions_path,
                        f"{sessions_path}/_staging/batch={batch_id}")

    return _start(spark, landing_path, records_schema, handle, checkpoint_path, available_now,
                  max_files_per_trigger)


def read_sessions(spark: SparkSession, sessions_path: str) -> DataFrame:
    return (spark.read.schema(SESSION_SCHEMA).parquet(sessions_path)
            .select("user", "session_start", "session_end", "events", "reports"))


# --- incremental_audit_load -------------------------------------------------

def start_incremental_audit_load(spark: SparkSession, landing_path: str, datasets: DataFrame,
                                 capacities: DataFrame, table_path: str, checkpoint_path: str,
                                 work_path: str, records_schema: T.StructType,
                                 available_now: bool = True,
                                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the audit table current as records land.

    The latest dimension snapshots are read once at start and stored, so every
    batch enriches with the same metadata. Each batch sets aside records with
    unreadable times, enriches its events, and appends those whose EventId is not
    yet stored in their own day's partition, however late they arrive.
    """
    create_audit_table(spark, table_path)
    ds_path, cap_path = f"{work_path}/datasets_at_start", f"{work_path}/capacities_at_start"
    unique_latest(datasets).write.mode("overwrite").parquet(ds_path)
    unique_latest(capacities).write.mode("overwrite").parquet(cap_path)
    ds, cap = spark.read.parquet(ds_path), spark.read.parquet(cap_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = store_first_arrivals(batch, None, f"{work_path}/_staging/batch={batch_id}")
        (unparseable_creation_times(new).write.mode("overwrite")
         .parquet(f"{work_path}/quarantine/batch={batch_id}"))
        rows = audit_rows(new.select(*records_schema.fieldNames()), ds, cap, deduplicated=True)
        # One row per event day in the batch: bounded by the calendar.
        days = [r[0] for r in rows.select(ACTIVITY_DATE).distinct().collect()]
        if not days:
            return
        stored = scan_audit_table(spark, table_path, days)
        new = rows.join(stored.select(ACTIVITY_DATE, EVENT_ID), [ACTIVITY_DATE, EVENT_ID],
                        "left_anti")
        append_audit_table(new, table_path)

    return _start(spark, landing_path, records_schema, handle, checkpoint_path, available_now,
                  max_files_per_trigger)


# --- jobs over a source folder ----------------------------------------------

def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def _records_schema(spark: SparkSession, source_dir: str) -> T.StructType:
    return read_table(spark, source_dir, ACTIVITY_EVENTS).schema


def streaming_event_dedup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the landed records once through the dedup job; return its store."""

    root = new_work_path(spark, "event-dedup")
    _run(start_event_dedup(spark, table_stream_path(source_dir, ACTIVITY_EVENTS), f"{root}/store",
                           f"{root}/checkpoint", _records_schema(spark, source_dir)))
    return read_event_store(spark, f"{root}/store")


def streaming_hourly_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the landed records through the hourly counts job; return the counts."""

    root = new_work_path(spark, "hourly-counts")
    _run(start_hourly_counts(spark, table_stream_path(source_dir, ACTIVITY_EVENTS),
                             f"{root}/store", f"{root}/counts", f"{root}/checkpoint",
                             _records_schema(spark, source_dir)))
    return read_hourly_counts(spark, f"{root}/counts")


def streaming_user_sessions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the landed records through the sessions job; return the sessions."""

    root = new_work_path(spark, "user-sessions")
    _run(start_user_sessions(spark, table_stream_path(source_dir, ACTIVITY_EVENTS),
                             f"{root}/store", f"{root}/session_events", f"{root}/sessions",
                             f"{root}/checkpoint", _records_schema(spark, source_dir)))
    return read_sessions(spark, f"{root}/sessions")


def incremental_audit_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the landed records into a new audit table; return the stored rows."""
    root = new_work_path(spark, "incremental-load")
    table = f"{root}/audit"
    _run(start_incremental_audit_load(
        spark, table_stream_path(source_dir, ACTIVITY_EVENTS),
        read_table(spark, source_dir, DATASET_CATALOG), read_table(spark, source_dir, CAPACITY_CATALOG),
        table, f"{root}/checkpoint", f"{root}/work", _records_schema(spark, source_dir)))
    return scan_audit_table(spark, table)


# Reference SQL of the final stream results: the batch answers.
STREAMING_EVENT_DEDUP_SQL = f"""WITH {FIRST_DELIVERIES_SQL}
SELECT {", ".join(DEDUP_COLUMNS)} FROM first_deliveries
"""

STREAMING_HOURLY_COUNTS_SQL = CLEAN_EVENTS_SQL + """
SELECT date_trunc('hour', event_time) AS hour_start, Operation, count(*) AS events
FROM clean_events GROUP BY 1, 2
"""

STREAMING_USER_SESSIONS_SQL = USER_SESSIONS_SQL
