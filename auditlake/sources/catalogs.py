"""Landed admin-list responses (datasets, reports, capacities) as snapshot rows.

Each response is a JSON object whose ``value`` array holds one object per item.
Items become rows with ``inline``; nested objects are flattened to
``parent.child`` columns; lists stay whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DATASET_ITEM = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()), T.StructField("workspaceId", T.StringType()),
    T.StructField("isRefreshable", T.BooleanType()),
    T.StructField("isEffectiveIdentityRolesRequired", T.BooleanType()),
    T.StructField("isInPlaceSharingEnabled", T.BooleanType()),
    T.StructField("configuredBy", T.StringType()), T.StructField("createdDate", T.StringType()),
    T.StructField("webUrl", T.StringType()), T.StructField("targetStorageMode", T.StringType()),
    T.StructField("queryScaleOutSettings", T.StructType([
        T.StructField("autoSyncReadOnlyReplicas", T.BooleanType()),
        T.StructField("maxReadOnlyReplicas", T.IntegerType())])),
])
REPORT_ITEM = T.StructType([
    T.StructField(c, T.StringType()) for c in
    ["id", "name", "reportType", "webUrl", "embedUrl", "datasetId", "appId",
     "originalReportObjectId", "modifiedBy"]
])
CAPACITY_ITEM = T.StructType([
    *[T.StructField(c, T.StringType()) for c in
      ["id", "displayName", "sku", "state", "capacityUserAccessRight", "region"]],
    T.StructField("admins", T.ArrayType(T.StringType())),
])


def flatten_records(df: DataFrame, sep: str = ".") -> DataFrame:
    """Flatten nested struct columns into ``parent<sep>child`` columns at any
    depth, in one projection; arrays and maps stay whole."""
    def walk(dtype: T.DataType, path: list[str]):
        if isinstance(dtype, T.StructType):
            for field in dtype.fields:
                yield from walk(field.dataType, path + [field.name])
        else:
            yield path

    columns = []
    for field in df.schema.fields:
        for path in walk(field.dataType, [field.name]):
            ref = F.col(path[0])
            for name in path[1:]:
                ref = ref.getField(name)
            columns.append(ref.alias(sep.join(path)))
    return df.select(*columns)


def trim_column_names(df: DataFrame) -> DataFrame:
    """Strip outer white space from column names; values are untouched.

    Raises if two columns would get the same name.
    """
    names = [c.strip() for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after trimming: {df.columns}")
    return df.toDF(*names)


def scan_catalog_responses(spark: SparkSession, path: str, item_schema: T.StructType | None,
                           snapshot_at=None) -> DataFrame:
    """Rows of the ``value`` arrays of landed admin-list responses under ``path``.

    With ``item_schema`` the items are read with that schema (no inference);
    without it Spark infers one. ``snapshot_at`` tags the rows with the time the
    list was fetched. A response without a ``value`` array fails the read rather
    than disappearing silently.
    """
    reader = spark.read.option("multiLine", True).option("mode", "PERMISSIVE")
    if item_schema is not None:
        reader = reader.schema(T.StructType([
            T.StructField("value", T.ArrayType(item_schema)),
            T.StructField("_corrupt_record", T.StringType())]))
    raw = reader.json(path)
    if "_corrupt_record" not in raw.columns:
        raw = raw.withColumn("_corrupt_record", F.lit(None).cast("string"))
    problem = F.concat(F.lit("unreadable admin-list response: "),
                       F.coalesce(F.substring("_corrupt_record", 1, 200), F.lit("no value array")))
    checked = raw.select(
        F.when(F.col("value").isNull(), F.raise_error(problem)).otherwise(F.col("value")).alias("value"))
    items = checked.select(F.inline("value"))
    rows = trim_column_names(flatten_records(items))
    if snapshot_at is not None:
        rows = rows.withColumn("snapshot_at", F.lit(snapshot_at).cast("timestamp"))
    return rows


def scan_datasets(spark: SparkSession, path: str, snapshot_at=None) -> DataFrame:
    return scan_catalog_responses(spark, path, DATASET_ITEM, snapshot_at)


def scan_reports(spark: SparkSession, path: str, snapshot_at=None) -> DataFrame:
    return scan_catalog_responses(spark, path, REPORT_ITEM, snapshot_at)


def scan_capacities(spark: SparkSession, path: str, snapshot_at=None) -> DataFrame:
    return scan_catalog_responses(spark, path, CAPACITY_ITEM, snapshot_at)
