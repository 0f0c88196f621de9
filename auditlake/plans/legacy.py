"""The legacy audit table: reading, profiling, normalising and cleaning it.

The legacy table holds the 27 text columns only, filled by plain daily appends:
some days were appended twice, and on some days missing values, numbers and
flags were written in pandas' spelling ('nan', '20.0', 'True').
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.functions.text import has_legacy_spelling, normalize_legacy_value
from auditlake.functions.times import parse_event_time, utc_date
from auditlake.operators.duplicates import (
    count_copies, dedup_collated, dedup_rows, match_duplicate_rows, number_duplicates,
    surplus_rows,
)
from auditlake.operators.ordering import with_global_position
from auditlake.schema import (
    ACTIVITY_DATE, AUDIT_COLUMNS, INTEGER_EVENT_FIELDS, LEGACY_MATCH_COLUMNS,
)
from auditlake.session import new_work_path
from auditlake.sources.audit_store import (
    LEGACY_TABLE_SCHEMA, create_audit_table, overwrite_days, scan_audit_table,
)
from auditlake.sources.tables import AUDIT_LOG, read_table

_COLS_SQL = ", ".join(AUDIT_COLUMNS)


def _legacy(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, AUDIT_LOG).select(*AUDIT_COLUMNS)


def with_activity_date(rows: DataFrame) -> DataFrame:
    """Tag rows with the UTC date of their CreationTime (NULL when unreadable)."""
    return rows.withColumn(ACTIVITY_DATE, utc_date(parse_event_time("CreationTime")))


_ACTIVITY_DATE_SQL = (
    "CAST(CASE WHEN regexp_full_match(CreationTime, "
    "'\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,7})?Z?') "
    "AND substr(CreationTime, 18, 2) < '60' "
    "THEN try_strptime(substr(CreationTime, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS DATE)"
)


# --- scan_audit_days --------------------------------------------------------

def scan_audit_days(rows: DataFrame, days=None) -> DataFrame:
    """Legacy rows of the chosen UTC days (all by default), tagged with their day.

    Rows whose CreationTime cannot be read belong to no day; they are returned,
    with a NULL day, only when all days are asked for.
    """
    tagged = with_activity_date(rows.select(*AUDIT_COLUMNS))
    if days is None:
        return tagged
    return tagged.where(F.col(ACTIVITY_DATE).isin([F.lit(d).cast("date") for d in days]))


def scan_audit_days_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return scan_audit_days(_legacy(spark, source_dir))


SCAN_AUDIT_DAYS_SQL = f"SELECT {_COLS_SQL}, {_ACTIVITY_DATE_SQL} AS activity_date FROM audit_log"


# --- legacy_spelling_profile ------------------------------------------------

def legacy_spelling_profile(rows: DataFrame) -> DataFrame:
    """Per day (NULL for unreadable times): rows and rows with an old spelling."""
    old = F.lit(False)
    for c in AUDIT_COLUMNS:
        old = old | has_legacy_spelling(c, numeric=c in INTEGER_EVENT_FIELDS)
    return (
        with_activity_date(rows.select(*AUDIT_COLUMNS))
        .groupBy(F.col(ACTIVITY_DATE).alias("day"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(old, F.lit(1))).alias("old_style"))
    )


def legacy_spelling_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return legacy_spelling_profile(_legacy(spark, source_dir))


_OLD_SQL = " OR ".join(
    [f"coalesce({c} IN ('nan', 'None', 'True', 'False'), false)" for c in AUDIT_COLUMNS]
    + [f"coalesce(regexp_full_match({c}, '[0-9]+\\.0'), false)" for c in INTEGER_EVENT_FIELDS])
LEGACY_SPELLING_PROFILE_SQL = (
    f"SELECT {_ACTIVITY_DATE_SQL} AS day, count(*) AS rows, "
    f"count(*) FILTER (WHERE {_OLD_SQL}) AS old_style FROM audit_log GROUP BY 1"
)


# --- normalize_legacy_spellings ---------------------------------------------

def normalize_legacy_spellings(rows: DataFrame) -> DataFrame:
    """Rows with old spellings rewritten: 'nan'/'None' to NULL, 'True'/'False' to
    'true'/'false', and '20.0' to '20' in integer-coded columns."""
    return rows.select(*[
        normalize_legacy_value(c, numeric=c in INTEGER_EVENT_FIELDS).alias(c)
        for c in AUDIT_COLUMNS
    ])


def normalize_legacy_spellings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return normalize_legacy_spellings(_legacy(spark, source_dir))


def _norm_sql(c: str) -> str:
    num = (f"WHEN regexp_full_match({c}, '[0-9]+\\.0') THEN regexp_replace({c}, '\\.0$', '') "
           if c in INTEGER_EVENT_FIELDS else "")
    return (f"CASE WHEN {c} IN ('nan', 'None') THEN NULL WHEN {c} = 'True' THEN 'true' "
            f"WHEN {c} = 'False' THEN 'false' {num}ELSE {c} END AS {c}")


NORMALIZE_LEGACY_SPELLINGS_SQL = (
    "SELECT " + ", ".join(_norm_sql(c) for c in AUDIT_COLUMNS) + " FROM audit_log")


# --- duplicates -------------------------------------------------------------

def number_duplicate_rows(rows: DataFrame) -> DataFrame:
    """Every legacy row, numbered 1..n within its group of n identical rows."""
    return number_duplicates(rows.select(*AUDIT_COLUMNS)).withColumn(
        "RowNum", F.col("RowNum").cast("int"))


def number_duplicate_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return number_duplicate_rows(_legacy(spark, source_dir))


NUMBER_DUPLICATE_ROWS_SQL = (
    f"SELECT {_COLS_SQL}, CAST(row_number() OVER (PARTITION BY {_COLS_SQL}) AS INTEGER) AS RowNum "
    "FROM audit_log")


def surplus_audit_rows(rows: DataFrame) -> DataFrame:
    """n - 1 copies of each group of n identical legacy rows."""
    return surplus_rows(rows.select(*AUDIT_COLUMNS))


def surplus_audit_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return surplus_audit_rows(_legacy(spark, source_dir))


SURPLUS_AUDIT_ROWS_SQL = f"""
SELECT {_COLS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY {_COLS_SQL}) AS rn FROM audit_log) WHERE rn > 1
"""


def legacy_delete_set(rows: DataFrame, null_safe: bool = False) -> DataFrame:
    """Legacy rows the old duplicate-removal procedure deletes.

    The procedure numbered copies over all 27 columns but joined back on 26 (all
    but ReportId) with plain equality: it deletes every row, kept copy included,
    that equals a surplus row on those 26 columns, and never one with a NULL
    there. ``null_safe=True`` shows what it would delete with NULL equal to NULL.
    """
    return match_duplicate_rows(
        rows.select(*AUDIT_COLUMNS), LEGACY_MATCH_COLUMNS, AUDIT_COLUMNS, null_safe)


def legacy_delete_set_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return legacy_delete_set(_legacy(spark, source_dir))


LEGACY_DELETE_SET_SQL = f"""
WITH s AS (SELECT {_COLS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY {_COLS_SQL}) AS rn FROM audit_log) WHERE rn > 1)
SELECT a.* FROM audit_log a WHERE EXISTS (
  SELECT 1 FROM s WHERE {" AND ".join(f"a.{c} = s.{c}" for c in LEGACY_MATCH_COLUMNS)})
"""


def dedup_audit_rows_collated(rows: DataFrame) -> DataFrame:
    """One legacy row per class of rows equal up to case and trailing spaces."""
    return dedup_collated(rows.select(*AUDIT_COLUMNS))


def dedup_audit_rows_collated_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dedup_audit_rows_collated(_legacy(spark, source_dir))


_KEYS_SQL = ", ".join(f"lower(rtrim({c}, ' '))" for c in AUDIT_COLUMNS)
_ORDER_SQL = ", ".join(f"{c} NULLS FIRST" for c in AUDIT_COLUMNS)
DEDUP_AUDIT_ROWS_COLLATED_SQL = f"""
SELECT {_COLS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY {_KEYS_SQL} ORDER BY {_ORDER_SQL}) AS rn
  FROM audit_log) WHERE rn = 1
"""


def sorted_audit_rows(rows: DataFrame) -> DataFrame:
    """All legacy rows in ascending order of the 27 columns (binary text order,
    NULL first), with their 1-based position."""
    order = [F.col(c).asc_nulls_first() for c in AUDIT_COLUMNS]
    return with_global_position(rows.select(*AUDIT_COLUMNS), order).select(
        "row_pos", *AUDIT_COLUMNS)


def sorted_audit_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sorted_audit_rows(_legacy(spark, source_dir))


SORTED_AUDIT_ROWS_SQL = (
    f"SELECT row_number() OVER (ORDER BY {_ORDER_SQL}) AS row_pos, {_COLS_SQL} FROM audit_log")


# --- remove_stored_duplicates -----------------------------------------------

def store_legacy_rows(rows: DataFrame, path: str) -> None:
    """Write legacy rows into a table partitioned by the UTC day of CreationTime,
    so that later cleanups rewrite single days."""
    spark = rows.sparkSession
    create_audit_table(spark, path, LEGACY_TABLE_SCHEMA)
    (with_activity_date(rows.select(*AUDIT_COLUMNS)).hint("rebalance", ACTIVITY_DATE)
     .write.mode("append").partitionBy(ACTIVITY_DATE).parquet(path))


def delete_duplicates(spark: SparkSession, path: str, days=None) -> int:
    """Remove duplicate rows from a day-partitioned legacy table; return rows removed.

    Only days that hold duplicates are rewritten. Their cleaned rows are first
    written to a new staging folder; the table's partitions for those days are
    then replaced from it with a dynamic partition overwrite, so every other day's
    files stay as they are and the old rows remain until the rewrite commits.
    """
    stored = scan_audit_table(spark, path, days, LEGACY_TABLE_SCHEMA)
    groups = count_copies(stored, AUDIT_COLUMNS + [ACTIVITY_DATE]).where(F.col("_copies") > 1)
    summary = groups.groupBy(ACTIVITY_DATE).agg(F.sum(F.col("_copies") - 1).alias("surplus"))
    # One row per affected day: bounded by the number of days in the table.
    affected = summary.collect()
    if not affected:
        return 0
    removed = int(sum(r["surplus"] for r in affected))
    day_values = [r[ACTIVITY_DATE] for r in affected]
    in_days = F.col(ACTIVITY_DATE).isin([d for d in day_values if d is not None])
    if None in day_values:
        in_days = in_days | F.col(ACTIVITY_DATE).isNull()
    staging = new_work_path(spark, "dedup-staging")
    cleaned = dedup_rows(stored.where(in_days))
    (cleaned.hint("rebalance", ACTIVITY_DATE).write.mode("overwrite")
     .partitionBy(ACTIVITY_DATE).parquet(staging))
    overwrite_days(scan_audit_table(spark, staging, None, LEGACY_TABLE_SCHEMA), path,
                   LEGACY_TABLE_SCHEMA)
    return removed


def remove_stored_duplicates(rows: DataFrame, path: str) -> DataFrame:
    """Store legacy rows day-partitioned at ``path``, remove duplicates, and return
    the cleaned table's 27 columns."""
    spark = rows.sparkSession
    store_legacy_rows(rows, path)
    delete_duplicates(spark, path)
    return scan_audit_table(spark, path, None, LEGACY_TABLE_SCHEMA).select(*AUDIT_COLUMNS)


def remove_stored_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return remove_stored_duplicates(_legacy(spark, source_dir), new_work_path(spark, "legacy-audit"))


REMOVE_STORED_DUPLICATES_SQL = f"SELECT DISTINCT {_COLS_SQL} FROM audit_log"
