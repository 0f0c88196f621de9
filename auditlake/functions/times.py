"""Time expressions.

Event times arrive as text. They are read as UTC and every derived value (day,
hour, weekday) is computed from epoch microseconds, so results do not depend on
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-ddTHH:mm:ss, an optional fraction of 1 to 7 digits, an optional Z.
EVENT_TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,7}))?Z?\z"

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: str | Column) -> Column:
    """TIMESTAMP for a readable UTC event time, else NULL.

    Readable means the pattern above and a real calendar date and clock time
    (seconds below 60). Fractions beyond microseconds are truncated.
    """
    c = _col(text)

    def part(i: int) -> Column:
        return F.regexp_extract(c, EVENT_TIME_PATTERN, i)

    fraction = F.substring(F.rpad(part(7), 6, "0"), 1, 6)
    seconds = F.concat(part(6), F.lit("."), fraction).try_cast("decimal(8,6)")
    ts = F.try_make_timestamp(
        part(1).try_cast("int"), part(2).try_cast("int"), part(3).try_cast("int"),
        part(4).try_cast("int"), part(5).try_cast("int"), seconds, F.lit("UTC"),
    )
    return F.when(c.rlike(EVENT_TIME_PATTERN) & (part(6) < F.lit("60")), ts)


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: str | Column) -> Column:
    """The timestamp truncated to its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_hour_of_day(ts: str | Column) -> Column:
    """UTC hour 0..23."""
    micros = F.unix_micros(_col(ts))
    return F.floor(F.pmod(micros, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def iso_weekday(day: str | Column) -> Column:
    """ISO day of the week of a date: 1 Monday to 7 Sunday."""
    return (F.weekday(_col(day)) + 1).cast("int")


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    """later - earlier in hours, as a double."""
    diff = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return diff.cast("double") / F.lit(float(MICROS_PER_HOUR))


def day_start(day: str | Column) -> Column:
    """Midnight UTC at the start of a date."""
    return F.timestamp_micros(F.unix_date(_col(day)).cast("long") * F.lit(MICROS_PER_DAY))
