"""The day-partitioned audit table and the relational export.

The stored table is a Parquet dataset partitioned by ``activity_date``: the 27
text columns of the audit table, then ``EventId`` and the partition column.
Reads name the schema, so an empty table reads as an empty typed frame, and
filters on ``activity_date`` prune whole folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditlake.schema import ACTIVITY_DATE, AUDIT_COLUMN_BYTES, AUDIT_COLUMNS, EVENT_ID

AUDIT_ROW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in AUDIT_COLUMNS])
AUDIT_TABLE_SCHEMA = T.StructType(
    AUDIT_ROW_SCHEMA.fields
    + [T.StructField(EVENT_ID, T.StringType(), True),
       T.StructField(ACTIVITY_DATE, T.DateType(), True)]
)
LEGACY_TABLE_SCHEMA = T.StructType(
    AUDIT_ROW_SCHEMA.fields + [T.StructField(ACTIVITY_DATE, T.DateType(), True)])


def _days_filter(df: DataFrame, days) -> DataFrame:
    if days is None:
        return df
    return df.where(F.col(ACTIVITY_DATE).isin([F.lit(d).cast("date") for d in days]))


def create_audit_table(spark: SparkSession, path: str, schema: T.StructType = AUDIT_TABLE_SCHEMA) -> None:
    """Create the partitioned table at ``path`` if absent; an existing table is left as is."""
    (spark.createDataFrame([], schema).write.mode("append")
     .partitionBy(ACTIVITY_DATE).parquet(path))


def scan_audit_table(spark: SparkSession, path: str, days=None,
                     schema: T.StructType = AUDIT_TABLE_SCHEMA) -> DataFrame:
    """Stored rows, optionally of chosen days only (a partition filter)."""
    return _days_filter(spark.read.schema(schema).parquet(path), days)


def append_audit_table(df: DataFrame, path: str) -> None:
    """Append rows to the partitioned table.

    Rows are clustered by day before writing so that each day gets a few large
    files; the rebalance lets adaptive execution split a day that is much larger
    than the others instead of giving it to one task.
    """
    cols = [f.name for f in AUDIT_TABLE_SCHEMA.fields]
    (df.select(*cols).hint("rebalance", ACTIVITY_DATE)
     .write.mode("append").partitionBy(ACTIVITY_DATE).parquet(path))


def append_unlisted(rows: DataFrame, path: str) -> None:
    """Append the rows that the list at ``path`` lacks, so that a rerun doesn't repeat them."""
    rows.limit(0).write.mode("append").parquet(path)
    rows.exceptAll(rows.sparkSession.read.schema(rows.schema).parquet(path)).write.mode("append").parquet(path)


def overwrite_days(df: DataFrame, path: str, schema: T.StructType) -> None:
    """Replace the partitions of the days present in ``df``; other days stay untouched."""
    cols = [f.name for f in schema.fields]
    (df.select(*cols).hint("rebalance", ACTIVITY_DATE)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(ACTIVITY_DATE).parquet(path))


# --- relational export ------------------------------------------------------

def width_rejects(rows: DataFrame, columns: list[str] = AUDIT_COLUMNS,
                  limit: int = AUDIT_COLUMN_BYTES) -> DataFrame:
    """Rows holding a value longer than ``limit`` UTF-8 bytes, one row per such
    value, with the column name and its byte length."""
    too_long = F.array(*[
        F.when(F.octet_length(c) > limit,
               F.struct(F.lit(c).alias("column_name"), F.octet_length(c).alias("bytes")))
        for c in columns
    ])
    return (
        rows.withColumn("_long", F.filter(too_long, lambda x: x.isNotNull()))
        .where(F.size("_long") > 0)
        .select(*columns, F.inline("_long"))
    )


def fits_width(rows: DataFrame, columns: list[str] = AUDIT_COLUMNS,
               limit: int = AUDIT_COLUMN_BYTES) -> DataFrame:
    """Rows whose every value fits in ``limit`` UTF-8 bytes; nothing is truncated."""
    ok = F.lit(True)
    for c in columns:
        ok = ok & F.coalesce(F.octet_length(c) <= limit, F.lit(True))
    return rows.where(ok)


def append_audit_jdbc(rows: DataFrame, url: str, table: str, properties: dict | None = None,
                      batch_size: int = 10_000, num_partitions: int = 8) -> None:
    """Append rows to a relational table of 27 text columns, creating it if absent.

    The caller removes over-long rows first (see ``fits_width``), so a value is
    never cut. Each task inserts its rows in batches over its own connection;
    ``num_partitions`` caps the number of concurrent connections.
    """
    column_types = ", ".join(f"{c} VARCHAR({AUDIT_COLUMN_BYTES})" for c in AUDIT_COLUMNS)
    (rows.select(*AUDIT_COLUMNS).coalesce(num_partitions)
     .write.mode("append")
     .option("batchsize", batch_size)
     .option("numPartitions", num_partitions)
     .option("createTableColumnTypes", column_types)
     .jdbc(url, table, properties=properties or {}))


def conform_columns(df: DataFrame, columns: list[str] = AUDIT_COLUMNS,
                    case_sensitive: bool = False) -> DataFrame:
    """Project ``df`` onto ``columns`` in that order, as text.

    Each target takes the source column of the same name (ignoring case unless
    ``case_sensitive``); a target without a source becomes a text NULL. Extra
    columns are dropped. Inserting by position into the audit table needs
    exactly this order.
    """
    by_name = {c: c for c in df.columns} if case_sensitive else {c.lower(): c for c in df.columns}

    def source(target: str):
        return by_name.get(target if case_sensitive else target.lower())

    return df.select(*[
        (F.col(f"`{source(c)}`").cast("string") if source(c) else F.lit(None).cast("string")).alias(c)
        for c in columns
    ])
