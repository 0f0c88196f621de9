"""Landed tables, one Parquet dataset per table below a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ACTIVITY_EVENTS = "activity_events"
FEED_PAGES = "feed_pages"
DATASET_CATALOG = "dataset_catalog"
REPORT_CATALOG = "report_catalog"
CAPACITY_CATALOG = "capacity_catalog"
AUDIT_LOG = "audit_log"
AUDIT_MIRROR = "audit_mirror"
METADATA_RESPONSES = "metadata_responses"


def table_path(source_dir: str, name: str) -> str:
    """Location of a landed table below a source folder."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a landed table. Filters and column choices made later reach the scan."""
    return spark.read.parquet(table_path(source_dir, name))


def table_stream_path(source_dir: str, name: str) -> str:
    """Path pattern a file stream reads a landed table from: the table's Parquet
    file, or every file of its folder."""
    return f"{source_dir.rstrip('/')}/{name}.parquet*"
