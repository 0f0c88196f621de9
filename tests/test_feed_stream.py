"""Pages streamed into the audit table give the rows of one load, whatever their order."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from auditlake.plans import loads
from auditlake.sources.feed_source import follow_activity_feed, response_file_name, slice_request_uri
from auditlake.sources.tables import CAPACITY_CATALOG, DATASET_CATALOG, FEED_PAGES, read_table
from auditlake.streaming import feed
from tests.compare import spark_rows

HOST = "https://feed.example.test/v1/activityevents"


def test_any_order_and_restarts_give_the_rows_of_one_load(spark, odd_dir, tmp_path):
    pages = read_table(spark, odd_dir, FEED_PAGES)
    landing, root = str(tmp_path / "landing"), str(tmp_path / "store")
    catalogs = read_table(spark, odd_dir, DATASET_CATALOG), read_table(spark, odd_dir, CAPACITY_CATALOG)
    pages.limit(0).write.parquet(landing)
    stream = spark.readStream.schema(pages.schema).option("maxFilesPerTrigger", 1).parquet(landing)
    # Latest landings come first, so that later batches correct earlier ones.
    part = F.hour("landed_at") % 3
    for number in (2, 1, 0):
        pages.where(part == number).coalesce(1).write.mode("append").parquet(landing)
        query = feed.start_activity_feed(spark, stream, *catalogs, root, str(tmp_path / "checkpoint"))
        query.awaitTermination()
    want = spark_rows(loads.feed_audit_load_job(spark, odd_dir))
    assert spark_rows(feed.read_audit_rows(spark, root)) == want and len(want) > 0
    # A batch repeated after a failure changes nothing.
    last = spark.read.parquet(f"{root}/done").agg(F.max("batch")).first()[0]
    feed.store_pages(pages.where(part == 0), last, *(spark.read.parquet(f"{root}/{n}_at_start") for n in (
        "datasets", "capacities")), root)
    assert spark_rows(feed.read_audit_rows(spark, root)) == want


def test_streamed_pages_equal_one_load(spark, sf0001):
    assert spark_rows(feed.activity_feed_stream_job(spark, sf0001)) == spark_rows(loads.feed_audit_load_job(spark, sf0001))


def test_feed_is_followed_without_gaps_or_repeats(spark, tmp_path):
    responses, day = tmp_path / "responses", dt.datetime(2024, 3, 1)
    responses.mkdir()
    for hour in range(6):
        # Made-up responses: two pages per hour.
        start = day + dt.timedelta(hours=hour)
        first, second = slice_request_uri(HOST, start, start + dt.timedelta(hours=1)), f"{HOST}?next={hour}"
        for uri, after in ((first, second), (second, None)):
            (responses / response_file_name(uri)).write_text(json.dumps(
                {"activityEventEntities": [{"Id": uri, "CreationTime": start.isoformat()}], "continuationUri": after}))
    for until in (2, 6):  # the second run goes on where the first one stopped
        pages = follow_activity_feed(spark, HOST, day.isoformat(), transport="files", root=str(responses), sliceHours="1",
                                     end=(day + dt.timedelta(hours=until)).isoformat())
        query = (pages.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "checkpoint"))
                 .start(str(tmp_path / "pages")))
        query.processAllAvailable()
        query.stop()
        landed = spark.read.parquet(str(tmp_path / "pages"))
        assert landed.count() == landed.select("page_id").distinct().count() == 2 * until
