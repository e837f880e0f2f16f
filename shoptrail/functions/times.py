"""Date and time expressions.

Jobs represent times as integer epoch seconds or milliseconds and convert them only for output. All dates and
hours are therefore UTC, regardless of the session time zone, unless a job is given an explicit time zone.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MILLIS = 1000

_DAY_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d"
_MONDAY_OFFSET = 3  # 1970-01-01 was a Thursday, three days after Monday.


def floor_to(value: Column | str, step: int) -> Column:
    """Round an integer toward negative infinity to a multiple of ``step``."""
    value = F.col(value) if isinstance(value, str) else value
    return value - F.pmod(value, F.lit(step))


def floor_div(value: Column | str, divisor: int) -> Column:
    """Floor-divide an integer by ``divisor`` without converting to floating point."""
    return F.call_function("div", floor_to(value, divisor), F.lit(divisor))


def parse_second(column: str) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` UTC timestamp into epoch seconds, returning null if invalid."""
    since_epoch = F.col(column).try_cast("timestamp_ntz") - F.expr(
        "TIMESTAMP_NTZ '1970-01-01'"
    )
    return F.when(
        F.col(column).rlike(_DAY_PATTERN + r" \d\d:\d\d:[0-5]\d\z"),
        since_epoch.cast("long"),
    )


def parse_day(column: str) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string into a date, returning null if invalid."""
    return F.when(
        F.col(column).rlike(_DAY_PATTERN + r"\z"), F.col(column).try_cast("date")
    )


def day_of(epoch_seconds: Column | str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(floor_div(epoch_seconds, DAY).cast("int"))


def local_time(epoch_millis: Column | str, time_zone: str) -> Column:
    """Return a timestamp whose UTC value is the wall-clock time in a zone such as ``Asia/Shanghai`` or ``+08:00``."""
    return F.from_utc_timestamp(F.timestamp_millis(epoch_millis), time_zone)


def day_of_millis(epoch_millis: Column | str, time_zone: str = "UTC") -> Column:
    """Convert epoch milliseconds to a date in ``time_zone``."""
    return day_of(F.unix_seconds(local_time(epoch_millis, time_zone)))


def week_of(epoch_seconds: Column | str) -> Column:
    """Convert epoch seconds to the week's start date (Monday)."""
    monday = (
        floor_to(floor_div(epoch_seconds, DAY) + _MONDAY_OFFSET, 7) - _MONDAY_OFFSET
    )
    return F.date_from_unix_date(monday.cast("int"))


def hour_of(epoch_seconds: Column | str) -> Column:
    """Convert epoch seconds to a timestamp truncated to the hour."""
    return F.timestamp_seconds(floor_to(epoch_seconds, HOUR))


def hour_of_millis(epoch_millis: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp truncated to the hour."""
    return F.timestamp_millis(floor_to(epoch_millis, HOUR * MILLIS))


def epoch_second(iso_string: str) -> int:
    """Parse an ISO date or datetime job parameter into epoch seconds, assuming UTC if it has no time zone."""
    parsed = dt.datetime.fromisoformat(iso_string)
    return int(
        (
            parsed if parsed.tzinfo else parsed.replace(tzinfo=dt.timezone.utc)
        ).timestamp()
    )
