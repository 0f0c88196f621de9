"""Compare two copies of the audit table through digests, reading only rows that can differ.

Each copy is summed up by day and bucket: how many rows fall there, and two sums of row hashes
that don't depend on the rows' order. Where both copies have the same digest the rows agree.
Only the days and buckets that differ are opened and compared row by row, so for copies that
nearly agree the work is one pass over each and a handful of small groups. Digests are a few
numbers per bucket: a remote copy can send its own instead of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.schema import AUDIT_COLUMNS
from auditlake.session import checkpoint_root
from auditlake.sources.tables import AUDIT_LOG, AUDIT_MIRROR, read_table

BUCKETS = 256
DIGEST = ["rows", "first_sum", "second_sum"]
# Days named to the scan; beyond that all days are read.
MOST_DAYS = 1000


def with_place(rows: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Add each row's day, bucket and two hashes. Rows without a proper day share one."""
    # Hashes skip NULLs, so where they stand is hashed as well.
    missing = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in AUDIT_COLUMNS])
    return rows.select(
        *AUDIT_COLUMNS,
        F.coalesce(F.regexp_extract("CreationTime", r"^\d{4}-\d{2}-\d{2}", 0), F.lit("")).alias("day"),
        F.xxhash64(*AUDIT_COLUMNS, missing).alias("first_hash"),
        F.xxhash64(F.lit("second"), missing, *reversed(AUDIT_COLUMNS)).alias("second_hash"),
    ).withColumn("bucket", F.pmod("first_hash", F.lit(buckets)).cast("int"))


def table_digest(rows: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """(day, bucket, rows, first_sum, second_sum): equal for equal rows in any order."""
    return with_place(rows, buckets).groupBy("day", "bucket").agg(
        F.count("*").alias("rows"), F.sum(F.col("first_hash").cast("decimal(20,0)")).alias("first_sum"),
        F.sum(F.col("second_hash").cast("decimal(20,0)")).alias("second_sum"))


def differing_places(left: DataFrame, right: DataFrame) -> DataFrame:
    """The (day, bucket) whose digests differ or exist on one side only."""
    agree = F.lit(True)
    for c in DIGEST:
        agree = agree & (F.col(f"l.{c}") == F.col(f"r.{c}"))
    return (left.alias("l").join(right.alias("r"), ["day", "bucket"], "full")
            .where(~F.coalesce(agree, F.lit(False))).select("day", "bucket"))


def audit_reconciliation(log: DataFrame, mirror: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Every distinct row with a different number of copies in the two tables, with both numbers."""
    checkpoint_root(log.sparkSession)
    places = differing_places(table_digest(log, buckets), table_digest(mirror, buckets)).checkpoint()
    days = [r.day for r in places.select("day").distinct().limit(MOST_DAYS + 1).collect()]

    def opened(rows: DataFrame) -> DataFrame:
        # Naming the days lets the scan skip files by their statistics.
        if "" not in days and len(days) <= MOST_DAYS:
            wanted = F.lit(False)
            for day in days:
                wanted = wanted | F.col("CreationTime").startswith(day)
            rows = rows.where(wanted)
        return with_place(rows, buckets).join(places, ["day", "bucket"], "left_semi").select(*AUDIT_COLUMNS)

    both = (opened(log).withColumn("in_log", F.lit(1)).unionByName(opened(mirror).withColumn("in_log", F.lit(0)))
            .groupBy(*AUDIT_COLUMNS).agg(F.sum("in_log").alias("log_copies"), F.sum(1 - F.col("in_log")).alias("mirror_copies")))
    return both.where("log_copies != mirror_copies")


def audit_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit_reconciliation(read_table(spark, source_dir, AUDIT_LOG), read_table(spark, source_dir, AUDIT_MIRROR))


_COLUMNS_SQL = ", ".join(AUDIT_COLUMNS)
AUDIT_RECONCILIATION_SQL = f"""
SELECT {_COLUMNS_SQL}, count(*) FILTER (side = 1) AS log_copies, count(*) FILTER (side = 2) AS mirror_copies
FROM (SELECT {_COLUMNS_SQL}, 1 AS side FROM audit_log UNION ALL SELECT {_COLUMNS_SQL}, 2 AS side FROM audit_mirror)
GROUP BY {_COLUMNS_SQL} HAVING count(*) FILTER (side = 1) != count(*) FILTER (side = 2)
"""
