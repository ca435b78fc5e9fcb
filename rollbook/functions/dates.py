"""Column expressions for dates and wall-clock times.

College timestamps are timezone-naive. Nothing here converts them to a timezone-aware timestamp, so results are
independent of the session time zone, even across daylight saving time (DST) transitions.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    datediff,
    dayofmonth,
    expr,
    floor,
    hour,
    lit,
    minute,
    month,
    trunc,
    weekday,
    year,
)

from rollbook.functions import ColumnLike, as_column

MINUTES_PER_DAY = 24 * 60
DAY_SERIAL_ORIGIN = date(1900, 1, 1)


def moment(value: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``F.lit`` would apply the system time zone."""
    return lit(value.isoformat() if value else None).cast("timestamp_ntz")


def to_date(timestamp: ColumnLike) -> Column:
    return as_column(timestamp).cast("date")


def day_start(timestamp: ColumnLike) -> Column:
    """Return 00:00 on the day of a date or timestamp."""
    return to_date(timestamp).cast("timestamp_ntz")


def week_start(timestamp: ColumnLike) -> Column:
    """Return the first day (Monday) of the week."""
    return trunc(to_date(timestamp), "week")


def month_start(timestamp: ColumnLike) -> Column:
    """Return the first day of the calendar month."""
    return trunc(to_date(timestamp), "month")


def hour_start(timestamp: ColumnLike) -> Column:
    """Truncate a timestamp to the hour."""
    return add_minutes(day_start(timestamp), hour(timestamp) * 60)


def minute_of_day(timestamp: ColumnLike) -> Column:
    """Return the number of whole minutes since midnight."""
    return hour(timestamp) * 60 + minute(timestamp)


def minute_of_week(timestamp: ColumnLike) -> Column:
    """Return the number of whole minutes since Monday 00:00."""
    return weekday(to_date(timestamp)) * MINUTES_PER_DAY + minute_of_day(timestamp)


def add_minutes(timestamp: ColumnLike, minutes: Column | int) -> Column:
    return as_column(timestamp) + expr("INTERVAL 1 MINUTE") * minutes


def days_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the number of calendar days from ``start`` to ``end``; negative if ``end`` is earlier."""
    return datediff(to_date(end), to_date(start))


def minutes_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the number of whole minutes from ``start`` to ``end``; negative if ``end`` is earlier."""
    return (as_column(end) - as_column(start)).cast("interval minute").cast("int")


def day_serial(day: ColumnLike) -> Column:
    """Return the number of days since 1 January 1900, as used in the dashboard's keys."""
    return days_between(lit(DAY_SERIAL_ORIGIN), day).cast("long")


def time_of_day(timestamp: ColumnLike) -> Column:
    """Format the time of day as ``HH:mm:ss.SSS``."""
    # Formatting uses the session time zone, so first move the time to a date with no DST transition.
    since_midnight = as_column(timestamp) - day_start(timestamp)
    return date_format(moment(datetime(2001, 1, 10)) + since_midnight, "HH:mm:ss.SSS")


def truncate_to_minute(timestamp: ColumnLike) -> Column:
    """Truncate a timestamp to the minute."""
    return add_minutes(day_start(timestamp), minute_of_day(timestamp))


def age_at(birth_date: ColumnLike, day: ColumnLike) -> Column:
    """Return the age in whole years on ``day``. In non-leap years, a 29 February birthday falls on 1 March."""

    def to_yyyymmdd(value: Column) -> Column:
        return year(value) * 10_000 + month(value) * 100 + dayofmonth(value)

    return floor(
        (to_yyyymmdd(to_date(day)) - to_yyyymmdd(to_date(birth_date))) / 10_000
    ).cast("int")
