"""Which hours of the activity feed have to be fetched again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.functions.times import MICROS_PER_DAY, MICROS_PER_HOUR, parse_event_time
from auditlake.plans.feed_quality import FEED_CHAIN_COMPLETENESS_SQL, feed_chain_completeness
from auditlake.sources.tables import FEED_PAGES, read_table

ENDPOINT = "https://feed.example.test/v1/activityevents"
WINDOW = r"startDateTime='([^']*)'.*endDateTime='([^']*)'"
LAST_SECOND = 3_599_000_000  # of an hour, in microseconds


def requested_windows(pages: DataFrame) -> DataFrame:
    """(chain_id, begins, ends) in microseconds, from the first request of each chain that names them."""
    times = [F.unix_micros(parse_event_time(F.regexp_extract("request_uri", WINDOW, k))) for k in (1, 2)]
    return (pages.where("seq = 0").select("chain_id", times[0].alias("begins"), times[1].alias("ends"))
            .where("begins is not null and ends is not null").groupBy("chain_id")
            .agg(F.min(F.struct("begins", "ends")).alias("window")).select("chain_id", "window.*"))


def feed_refetch_plan(pages: DataFrame, endpoint: str = ENDPOINT) -> DataFrame:
    """Every hour that no complete chain covers, why, and the request that would fill the gap.

    The plan spans the days of the first to the last request. An hour is covered by a request that
    holds its first and its last second.
    """
    windows = requested_windows(pages).join(feed_chain_completeness(pages).select("chain_id", "complete"), "chain_id")
    first = F.ceil(F.col("begins") / MICROS_PER_HOUR)
    last = F.floor((F.col("ends") - LAST_SECOND) / MICROS_PER_HOUR)
    asked = (windows.where(last >= first).select("complete", F.explode(F.sequence(first, last)).alias("hour"))
             .groupBy("hour").agg(F.max("complete").alias("complete")))
    # One row, and one per hour of the span.
    days = windows.agg(F.floor(F.min("begins") / MICROS_PER_DAY).alias("a"), F.floor(F.max("begins") / MICROS_PER_DAY).alias("b"))
    hours = days.where("a is not null").select(F.explode(F.sequence(F.col("a") * 24, F.col("b") * 24 + 23)).alias("hour"))
    start = F.col("hour") * MICROS_PER_HOUR

    def text(micros):
        # Days and seconds from the number itself, whatever the session's time zone.
        day = F.date_from_unix_date(F.floor(micros / MICROS_PER_DAY).cast("int")).cast("string")
        second = F.pmod(F.floor(micros / 1_000_000), F.lit(86_400))
        return F.format_string("%sT%02d:%02d:%02d", day, F.floor(second / 3600), F.floor(second / 60) % 60, second % 60)

    uri = F.concat(F.lit(f"{endpoint}?startDateTime='"), text(start), F.lit("'&endDateTime='"), text(start + LAST_SECOND), F.lit("'"))
    return (hours.join(asked, "hour", "left").where("complete is null or not complete")
            .select(F.timestamp_micros(start).alias("window_start"), uri.alias("request_uri"),
                    F.when(F.col("complete").isNull(), "missing").otherwise("incomplete").alias("reason")))


def feed_refetch_plan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed_refetch_plan(read_table(spark, source_dir, FEED_PAGES))


FEED_REFETCH_PLAN_SQL = f"""WITH chains AS ({FEED_CHAIN_COMPLETENESS_SQL}),
w AS (SELECT chain_id, min(try_cast(regexp_extract(request_uri, 'startDateTime=''([^'']*)''', 1) AS TIMESTAMP)) AS s,
             min(try_cast(regexp_extract(request_uri, 'endDateTime=''([^'']*)''', 1) AS TIMESTAMP)) AS e
      FROM feed_pages WHERE seq = 0 GROUP BY chain_id),
c AS (SELECT s, e, complete FROM w JOIN chains USING (chain_id) WHERE s IS NOT NULL AND e IS NOT NULL),
h AS (SELECT unnest(generate_series(date_trunc('day', min(s)), date_trunc('day', max(s)) + INTERVAL 23 HOUR, INTERVAL 1 HOUR)) AS h FROM c),
j AS (SELECT h, bool_or(complete) AS complete FROM h LEFT JOIN c ON s <= h AND e >= h + INTERVAL 3599 SECOND GROUP BY h)
SELECT h AS window_start, '{ENDPOINT}?startDateTime=''' || strftime(h, '%Y-%m-%dT%H:%M:%S') || '''&endDateTime=''' ||
       strftime(h + INTERVAL 3599 SECOND, '%Y-%m-%dT%H:%M:%S') || '''' AS request_uri,
       CASE WHEN complete IS NULL THEN 'missing' ELSE 'incomplete' END AS reason
FROM j WHERE complete IS NOT true
"""
