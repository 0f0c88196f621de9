"""Global order with row positions, without funnelling rows into one task.

A row number over a global order is usually written as a window without a
partition, which moves every row into a single task. Here the rows are range
partitioned and sorted by Spark's sort, each task numbers its own rows, and a
table with one row per partition turns local numbers into global positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlake.session import checkpoint_root


def with_global_position(df: DataFrame, order: list[Column], position: str = "row_pos") -> DataFrame:
    """Sort by ``order`` and add ``position`` = 1-based rank of each row.

    The sorted rows are checkpointed (in the shared checkpoint folder) so that
    partition ids and local numbers are fixed before the offsets are computed.
    """
    checkpoint_root(df.sparkSession)
    # A random last key lets the range partitioner split a large run of equal
    # rows over several tasks; equal rows are interchangeable, so their relative
    # order does not matter.
    tagged = (
        df.withColumn("_spread", F.rand(17)).orderBy(*order, F.col("_spread"))
        .drop("_spread")
        .select("*", F.spark_partition_id().alias("_part"),
                F.monotonically_increasing_id().alias("_mid"))
        .checkpoint()
    )
    per_part = tagged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: its size is bounded by the shuffle partition count.
    offsets = per_part.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(position, F.col("_offset") + (F.col("_mid") - F.col("_first")) + F.lit(1))
        .drop("_part", "_mid", "_first", "_offset")
    )


# Values are numbered within so many groups at once.
NUMBER_GROUPS = 1024


def with_number(df: DataFrame, column: str, number: str) -> DataFrame:
    """Add ``number``, from 0 without gaps, to rows whose ``column`` is distinct and never null.

    The order is arbitrary but the same whenever the rows are computed again, so nothing is stored.
    """
    placed = df.withColumn("_group", F.pmod(F.xxhash64(column), F.lit(NUMBER_GROUPS))).withColumn(
        "_place", F.row_number().over(Window.partitionBy("_group").orderBy(column)))
    before = Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    # One row per group.
    offsets = placed.groupBy("_group").agg(F.max("_place").alias("_n")).select(
        "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (placed.join(F.broadcast(offsets), "_group")
            .withColumn(number, F.col("_offset") + F.col("_place") - F.lit(1))
            .drop("_group", "_place", "_offset"))
