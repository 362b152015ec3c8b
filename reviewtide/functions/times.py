"""Time arithmetic in UTC.

All calculations use microseconds since the epoch, so results are independent of the session time zone.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    dayofweek,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
)

from reviewtide.functions.values import floor_div

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_ISO_LOCAL = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?"
_ISO_ZONE = r"(Z|[+-]\d\d:\d\d)"


def to_epoch_micros(dt: datetime) -> int:
    """Convert ``dt`` to microseconds since the epoch, treating a naive datetime as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)
    return (aware_dt - _EPOCH) // timedelta(microseconds=1)


def get_utc_date(dt: datetime | None = None) -> date:
    """Return the UTC date of ``dt``, which defaults to the current time."""
    return _EPOCH.date() + timedelta(
        to_epoch_micros(dt or datetime.now(timezone.utc)) // DAY
    )


def timestamp_literal(dt: datetime | None = None) -> Column:
    """Return a timestamp literal for ``dt``, which defaults to the current time."""
    return timestamp_micros(lit(to_epoch_micros(dt or datetime.now(timezone.utc))))


def time_bucket_index(timestamp: Column | str, width_micros: int) -> Column:
    """Return the index of the epoch-aligned bucket of ``width_micros`` microseconds containing ``timestamp``."""
    return floor_div(unix_micros(timestamp), width_micros)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the Monday that starts the week containing ``timestamp``."""
    return trunc(utc_date(timestamp), "week")


def utc_weekday(timestamp: Column | str) -> Column:
    """Return the day of the week, from 1 (Sunday) to 7 (Saturday)."""
    return dayofweek(utc_date(timestamp)).cast("long")


def utc_hour(timestamp: Column | str) -> Column:
    return pmod(time_bucket_index(timestamp, HOUR), lit(24))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return (unix_micros(end) - unix_micros(start)) / float(SECOND)


def parse_iso_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DDThh:mm:ss``, with optional fractional seconds and UTC offset, as a timestamp.

    The time zone defaults to UTC. Other formats and invalid dates or times return null. The format is
    validated first because Spark's cast would also accept a bare year, a bare time or a time zone name.
    """
    text_with_zone = when(text.rlike(_ISO_LOCAL + r"\z"), concat(text, lit("Z"))).when(
        text.rlike(_ISO_LOCAL + _ISO_ZONE + r"\z"), text
    )
    return text_with_zone.try_cast("timestamp")
