"""Fetched lists of datasets, reports and capacities, landed as snapshots.

The service returns each list in several responses. A snapshot is one list as of one run, and
it counts only if every request of the run was answered: items missing from half a list would
look deleted. Responses are parsed on the executors, one at a time, into plain fields by item;
comparing items and storing snapshots is left to joins and aggregations.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.session import new_work_path
from auditlake.sources.audit_store import append_unlisted
from auditlake.sources.tables import METADATA_RESPONSES, read_table

SNAPSHOT = ["list_name", "snapshot_at"]
# Items held as Python objects at a time, besides the response they are read from.
ITEMS = 1000
ITEM_TYPE = pa.map_(pa.string(), pa.string())
SNAPSHOT_SCHEMA = "id string, fields map<string, string>, list_name string, snapshot_at timestamp"


class Number(str):
    """A JSON number as it was written."""

    __slots__ = ()


def json_text(value) -> str:
    """Compact JSON text of a parsed value, numbers as written."""
    if isinstance(value, Number):
        return value
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{json_text(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(json_text, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def item_fields(item: dict, prefix: str = "") -> dict[str, str]:
    """The fields of an item as text: nested objects by dotted names, nulls and empty objects left out."""
    fields = {}
    for name, value in item.items():
        name = prefix + name.strip()
        if isinstance(value, dict):
            fields.update(item_fields(value, name + "."))
        elif value is not None:
            fields[name] = str(value) if isinstance(value, str) else json_text(value)
    return fields


def _no_number(text: str):
    raise ValueError(f"{text} is no JSON number")


def parse_response(status: int | None, body: str | None) -> tuple[str | None, list]:
    """Why a response can't be read ('status', 'malformed', 'no_items'; None if it can), and its items as parsed."""
    if status != 200:
        return "status", []
    try:
        page = json.loads(body or "", parse_int=Number, parse_float=Number, parse_constant=_no_number)
    except (ValueError, RecursionError):
        return "malformed", []
    if not isinstance(page, dict):
        return "malformed", []
    if not isinstance(page.get("value"), list):
        return "no_items", []
    return None, page["value"]


def read_items(status: int | None, body: str | None) -> tuple[str | None, list[dict[str, str]]]:
    """Why a response can't be read, if so, and the fields of its items."""
    reason, items = parse_response(status, body)
    return reason, [*map(fields_of, items)]


def fields_of(item) -> dict[str, str]:
    return item_fields(item) if isinstance(item, dict) else {}


def item_table(items: list) -> pa.Array:
    """The fields of each item. Parsed items are dropped from the list as they are converted."""
    parts = [pa.array([], ITEM_TYPE)]
    items.reverse()
    while items:
        some = [items.pop() for _ in range(min(ITEMS, len(items)))]
        parts.append(pa.array([list(fields_of(item).items()) for item in some], ITEM_TYPE))
    return pa.concat_arrays(parts)


def with_items(responses: DataFrame) -> DataFrame:
    """Responses with ``reason``, null for readable ones, and ``items``, the fields of each item."""
    kept = ["response_id", "list_name", "run_at", "request_uri", "status_code"]

    def parse(batches):
        # One response at a time: a list of a large tenant takes many times its size once parsed.
        for one in (batch.slice(at, 1) for batch in batches for at in range(len(batch))):
            reason, parsed = parse_response(one.column("status_code")[0].as_py(), one.column("body")[0].as_py())
            items = item_table(parsed)
            yield pa.RecordBatch.from_arrays(
                [*(one.column(c) for c in kept), pa.array([reason], pa.string()),
                 pa.ListArray.from_arrays(pa.array([0, len(items)], pa.int32()), items)], [*kept, "reason", "items"])

    schema = ", ".join(f"{c} {responses.schema[c].dataType.simpleString()}" for c in kept)
    return responses.select(*kept, "body").mapInArrow(parse, f"{schema}, reason string, items array<map<string, string>>")


def unanswered_requests(read: DataFrame) -> DataFrame:
    """(list_name, snapshot_at, request_uri) without a readable response; their snapshots are incomplete."""
    return (read.groupBy("list_name", F.col("run_at").alias("snapshot_at"), "request_uri")
            .agg(F.count(F.when(F.col("reason").isNull(), 1)).alias("readable")).where("readable = 0").drop("readable"))


def snapshot_items(read: DataFrame) -> DataFrame:
    """(list_name, snapshot_at, id, versions) of complete snapshots: each id with its distinct fields."""
    incomplete = unanswered_requests(read).select(*SNAPSHOT).distinct()
    items = (read.where("reason is null").withColumn("snapshot_at", F.col("run_at"))
             .join(incomplete, SNAPSHOT, "left_anti").select(*SNAPSHOT, F.explode("items").alias("fields")))
    # Sorted entries compare equal whatever order the fields came in.
    entries = F.array_sort(F.map_entries(F.map_filter("fields", lambda k, v: k != "id")))
    return (items.select(*SNAPSHOT, F.try_element_at("fields", F.lit("id")).alias("id"), entries.alias("entries"))
            .groupBy(*SNAPSHOT, "id").agg(F.collect_set("entries").alias("versions")))


def load_metadata_lists(spark: SparkSession, responses: DataFrame, table_path: str, aside_path: str) -> int:
    """Add the complete snapshots among ``responses`` to the table at ``table_path``; return how many items.

    Snapshots stored before are left alone, so a rerun adds nothing. Below ``aside_path`` go
    ``responses`` that can't be read, requests without an answer (``unanswered``), and items
    without an id or with one that stands for different items (``rejects``), once each.
    """
    spark.createDataFrame([], SNAPSHOT_SCHEMA).write.mode("append").partitionBy(*SNAPSHOT).parquet(table_path)
    read = with_items(responses)
    append_unlisted(read.where("reason is not null").drop("items"), f"{aside_path}/responses")
    append_unlisted(unanswered_requests(read), f"{aside_path}/unanswered")
    staged = new_work_path(spark, "metadata-items")
    snapshot_items(read).write.parquet(staged)
    items = spark.read.parquet(staged)
    single = F.col("id").isNotNull() & (F.size("versions") == 1)
    append_unlisted(items.where(~single).withColumn("versions", F.array_sort("versions")), f"{aside_path}/rejects")
    new = items.where(single).join(read_snapshots(spark, table_path).select(*SNAPSHOT).distinct(), SNAPSHOT, "left_anti")
    added = new.count()
    (new.select("id", F.map_from_entries(F.col("versions")[0]).alias("fields"), *SNAPSHOT)
     .hint("rebalance", *SNAPSHOT).write.mode("append").partitionBy(*SNAPSHOT).parquet(table_path))
    return added


def read_snapshots(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(table_path).select(*SNAPSHOT, "id", "fields")


def catalog(snapshots: DataFrame, list_name: str, columns: list[str]) -> DataFrame:
    """One list as a table of text columns, with id and snapshot_at."""
    return snapshots.where(F.col("list_name") == list_name).select(
        "id", "snapshot_at", *[F.try_element_at("fields", F.lit(c)).alias(c) for c in columns])


def metadata_list_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all fetched lists into a new snapshot table; return its rows."""
    root = new_work_path(spark, "metadata-lists")
    load_metadata_lists(spark, read_table(spark, source_dir, METADATA_RESPONSES), f"{root}/snapshots", f"{root}/aside")
    return read_snapshots(spark, f"{root}/snapshots")
