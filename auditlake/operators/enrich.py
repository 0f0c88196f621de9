"""Metadata snapshots and joins of events to them.

Catalogs (datasets, reports, capacities) are landed as weekly snapshots, one row
per item per snapshot. Enrichment joins events to one snapshot row per key. An
id listed twice within a snapshot cannot be matched unambiguously and is treated
as unmatched, so enrichment never multiplies event rows.

Joins here are plain equi-joins. The catalog side is far smaller than the event
side; Spark's adaptive execution measures it at run time and broadcasts it only
when it is below the broadcast threshold, otherwise the join stays a shuffle join
whose skewed partitions AQE splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SNAPSHOT_AT = "snapshot_at"


def latest_snapshot_time(catalog: DataFrame) -> Column:
    """The greatest snapshot_at, as a scalar subquery."""
    return catalog.select(F.max(SNAPSHOT_AT)).scalar()


def latest_snapshot(catalog: DataFrame) -> DataFrame:
    """Rows of the latest snapshot."""
    return catalog.where(F.col(SNAPSHOT_AT) == latest_snapshot_time(catalog))


def with_listing_count(catalog: DataFrame, key: str = "id") -> DataFrame:
    """Add ``_copies``: how many rows share this row's (snapshot_at, key)."""
    return catalog.withColumn(
        "_copies", F.count(F.lit(1)).over(Window.partitionBy(SNAPSHOT_AT, key)))


def listed_once(catalog: DataFrame, key: str = "id") -> DataFrame:
    """Rows whose (snapshot_at, key) occurs exactly once."""
    return with_listing_count(catalog, key).where(F.col("_copies") == 1).drop("_copies")


def listed_more_than_once(catalog: DataFrame, key: str = "id") -> DataFrame:
    """Rows whose (snapshot_at, key) occurs more than once."""
    return with_listing_count(catalog, key).where(F.col("_copies") > 1).drop("_copies")


def unique_latest(catalog: DataFrame, key: str = "id") -> DataFrame:
    """Latest-snapshot rows of ids listed exactly once there."""
    return listed_once(latest_snapshot(catalog), key)


def snapshot_times(catalog: DataFrame) -> Column:
    """Sorted array of the distinct snapshot times, as a scalar subquery.

    Its size is the number of snapshots taken (one a week), not the data size.
    """
    return catalog.select(F.array_sort(F.collect_set(SNAPSHOT_AT))).scalar()


def with_snapshot_in_effect(df: DataFrame, ts: str, catalog: DataFrame, out: str) -> DataFrame:
    """Add ``out`` = greatest snapshot time of ``catalog`` at or before ``ts``
    (NULL before the first snapshot)."""
    earlier = F.filter("_snapshot_times", lambda s: s <= F.col(ts))
    return (
        df.withColumn("_snapshot_times", snapshot_times(catalog))
        .withColumn(out, F.when(F.size(earlier) > 0, F.try_element_at(earlier, F.lit(-1))))
        .drop("_snapshot_times")
    )


def as_of_lookup(keys: DataFrame, key: str, epoch: str, catalog: DataFrame,
                 catalog_key: str, value_cols: list[str]) -> DataFrame:
    """Resolve (key, epoch) pairs to the latest catalog row listed once at or before
    the epoch.

    ``keys`` holds distinct (key, epoch) pairs, far fewer than events. Pairs and single
    listings of an id lie on one timeline (at most one of each per snapshot), along which
    the last listing is carried forward. Returns key, epoch, snapshot_at and the value columns.
    """
    listings = listed_once(catalog, catalog_key).select(
        F.col(catalog_key).alias(key), F.col(SNAPSHOT_AT).alias(epoch),
        F.struct(SNAPSHOT_AT, *value_cols).alias("_listing"))
    timeline = keys.select(key, epoch, F.lit(True).alias("_asked")).unionByName(
        listings, allowMissingColumns=True)
    # Equal times count as earlier, as the frame ends with the last row of the same time.
    so_far = (Window.partitionBy(key).orderBy(epoch)
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        timeline.withColumn("_latest", F.last("_listing", ignorenulls=True).over(so_far))
        .where(F.col("_asked") & F.col("_latest").isNotNull())
        .select(key, epoch, *[F.col(f"_latest.{c}").alias(c) for c in (SNAPSHOT_AT, *value_cols)]))
