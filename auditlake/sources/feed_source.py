"""A Spark data source that pages through the activity feed, one time slice per task.

``spark.read.format("auditlake_feed")`` returns one row per fetched response
page, with the columns of the landed page table, so the page readers in
``sources.feed`` apply unchanged. The requested window is cut into slices (one
day by default); each slice is one input partition, and the task reading it
follows that slice's chain of ``continuationUri`` links until one is null. An
empty page does not end the chain. Slices run in parallel, bounded by
the number of slices.

Two transports are supported: ``http`` (the caller passes a bearer token, which
is only ever sent to the configured host) and ``files`` (responses stored as
files named by the SHA-256 of their request URI, for replays and tests).
Responses other than 200 are retried a bounded number of times, then fail the
task, which Spark retries; a body that is not JSON fails the task with the URI.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

PAGE_SCHEMA = ("page_id bigint, chain_id bigint, seq int, request_uri string, "
               "status_code int, landed_at timestamp, body string")


def slice_request_uri(endpoint: str, start: dt.datetime, end: dt.datetime) -> str:
    """First request of a slice: quoted start and end bounds, end inclusive to the second."""
    last = end - dt.timedelta(seconds=1)
    return (f"{endpoint}?startDateTime='{start:%Y-%m-%dT%H:%M:%S}'"
            f"&endDateTime='{last:%Y-%m-%dT%H:%M:%S}'")


def response_file_name(uri: str) -> str:
    """File name under which the files transport stores the response to ``uri``."""
    return hashlib.sha256(uri.encode("utf-8")).hexdigest() + ".json"


class SlicePartition(InputPartition):
    def __init__(self, index: int, start: str, end: str):
        super().__init__(index)
        self.index = index
        self.start = start
        self.end = end


class FeedReader(DataSourceReader):
    def __init__(self, options: dict, end: str | None = None):
        self.options = options
        self.base_uri = options["baseUri"]
        self.transport = options.get("transport", "http")
        self.root = options.get("root", "")
        self.slice_hours = int(options.get("sliceHours", "24"))
        self.max_retries = int(options.get("maxRetries", "3"))
        self.timeout = float(options.get("timeoutSeconds", "60"))
        self.start = dt.datetime.fromisoformat(options["start"])
        self.end = dt.datetime.fromisoformat(end or options["end"])

    def partitions(self):
        return self.slices(self.start, self.end)

    def slices(self, start: dt.datetime, end: dt.datetime) -> list[SlicePartition]:
        slices, t, i = [], start, 0
        step = dt.timedelta(hours=self.slice_hours)
        while t < end:
            nxt = min(t + step, end)
            slices.append(SlicePartition(i, t.isoformat(), nxt.isoformat()))
            t, i = nxt, i + 1
        return slices

    def _fetch(self, uri: str) -> tuple[int, str]:
        if self.transport == "files":
            path = os.path.join(self.root, response_file_name(uri))
            with open(path, encoding="utf-8") as fh:
                return 200, fh.read()
        allowed = urllib.parse.urlsplit(self.base_uri).netloc
        if urllib.parse.urlsplit(uri).netloc != allowed:
            raise ValueError(f"continuation leaves the configured host: {uri}")
        request = urllib.request.Request(
            uri, headers={"Authorization": f"Bearer {self.options.get('token', '')}"})
        for attempt in range(self.max_retries + 1):
            try:
                with urllib.request.urlopen(request, timeout=self.timeout) as resp:
                    return resp.status, resp.read().decode("utf-8")
            except urllib.error.HTTPError as err:
                if attempt == self.max_retries:
                    return err.code, err.read().decode("utf-8", "replace")
                time.sleep(min(2 ** attempt, 30))
        raise RuntimeError("unreachable")

    def read(self, partition: SlicePartition):
        start = dt.datetime.fromisoformat(partition.start)
        end = dt.datetime.fromisoformat(partition.end)
        uri = slice_request_uri(self.base_uri, start, end)
        seq = 0
        while uri is not None:
            status, body = self._fetch(uri)
            if status != 200:
                raise RuntimeError(f"feed request failed with status {status}: {uri}")
            landed = dt.datetime.now(dt.timezone.utc)
            yield (page_number(start, end, seq), chain_number(start, end), seq, uri, status, landed, body)
            try:
                doc = json.loads(body)
            except json.JSONDecodeError as err:
                raise RuntimeError(f"unreadable feed page at {uri}") from err
            if not isinstance(doc.get("activityEventEntities"), list):
                raise RuntimeError(f"feed page without events array at {uri}")
            uri = doc.get("continuationUri")
            seq += 1


class FeedStreamReader(FeedReader, DataSourceStreamReader):
    """The feed as a stream whose offset is the time up to which pages have been fetched.

    A slice is fetched once it has ended and ``delayMinutes`` have passed, so a stream that
    stops resumes with the first slice not fetched yet. With ``end`` the stream stops there.
    """

    def __init__(self, options: dict):
        super().__init__(options, options.get("end", dt.datetime.max.isoformat()))
        self.delay = dt.timedelta(minutes=float(options.get("delayMinutes", "60")))

    def initialOffset(self) -> dict:
        return {"until": self.start.isoformat()}

    def latestOffset(self) -> dict:
        ready = min(self.end, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) - self.delay)
        whole = max(0, int((ready - self.start).total_seconds() // 3600) // self.slice_hours)
        return {"until": (self.start + whole * dt.timedelta(hours=self.slice_hours)).isoformat()}

    def partitions(self, start: dict, end: dict):
        return self.slices(dt.datetime.fromisoformat(start["until"]), dt.datetime.fromisoformat(end["until"]))


def chain_number(start: dt.datetime, end: dt.datetime) -> int:
    """Id of the paged request for [start, end): the same whenever it is fetched.

    Start and length in minutes, so requests for different times never share one.
    """
    minutes = int(start.replace(tzinfo=start.tzinfo or dt.timezone.utc).timestamp()) // 60
    return (minutes << 16) + int((end - start).total_seconds()) // 60


def page_number(start: dt.datetime, end: dt.datetime, seq: int) -> int:
    """Id of the page at position ``seq`` of the request for [start, end)."""
    return (chain_number(start, end) << 16) + seq


class FeedDataSource(DataSource):
    """``spark.read.format("auditlake_feed")`` with options baseUri, start, end,
    and optionally transport ('http' or 'files'), root (folder of stored
    responses), token, sliceHours, maxRetries, timeoutSeconds."""

    @classmethod
    def name(cls) -> str:
        return "auditlake_feed"

    def schema(self) -> str:
        return PAGE_SCHEMA

    def reader(self, schema):
        return FeedReader(self.options)

    def streamReader(self, schema):
        return FeedStreamReader(self.options)


def follow_activity_feed(spark, base_uri: str, start: str, **options):
    """The feed's pages from ``start`` on as a stream, one task per time slice.

    ``options`` are those of the source: transport, root, token, sliceHours, delayMinutes and,
    for a stream that ends, end.
    """
    spark.dataSource.register(FeedDataSource)
    return (spark.readStream.format("auditlake_feed").option("baseUri", base_uri).option("start", start)
            .options(**options).load())


def scan_activity_feed(spark, base_uri: str, start: str, end: str, transport: str = "http",
                       token: str | None = None, slice_hours: int = 24, root: str | None = None):
    """Fetched feed pages for [start, end), one task per slice of ``slice_hours``.

    Land the result (write it) before further work: every action on an unlanded
    result would fetch the pages again.
    """
    spark.dataSource.register(FeedDataSource)
    reader = (spark.read.format("auditlake_feed").option("baseUri", base_uri)
              .option("start", start).option("end", end).option("transport", transport)
              .option("sliceHours", str(slice_hours)))
    if token:
        reader = reader.option("token", token)
    if root:
        reader = reader.option("root", root)
    return reader.load()
