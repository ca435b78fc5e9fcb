"""Column expressions for teaching weeks, zero-indexed from the year's first Monday.

Timestamps are encoded as *ticks* (microseconds since that Monday), so recurrence and overlap use integer arithmetic.
A set of weeks is encoded as a ``bigint`` bitmask. This lets a recurring activity be joined, compared and counted as
one row instead of one row per lesson, which reduces shuffle volume roughly thirtyfold.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    bitwise_not,
    call_function,
    coalesce,
    conv,
    expr,
    greatest,
    least,
    lit,
    regexp_replace,
    reverse,
)

from rollbook.functions import ColumnLike, as_column
from rollbook.functions.dates import MINUTES_PER_DAY, day_start

MINUTES_PER_WEEK = 7 * MINUTES_PER_DAY

TICKS_PER_MINUTE = 60_000_000
TICKS_PER_DAY = MINUTES_PER_DAY * TICKS_PER_MINUTE
TICKS_PER_WEEK = 7 * TICKS_PER_DAY

# Exceeds the number of weeks in any year, but leaves room to shift a mask by one week without reaching the sign bit.
MAX_WEEKS = 60


def to_ticks(timestamp: ColumnLike, first_monday: date) -> Column:
    return integer_divide(
        as_column(timestamp) - day_start(lit(first_monday)),
        expr("INTERVAL 1 MICROSECOND"),
    )


def from_ticks(ticks: ColumnLike, first_monday: date) -> Column:
    return day_start(lit(first_monday)) + as_column(ticks) * expr(
        "INTERVAL 1 MICROSECOND"
    )


def ticks_at(week: ColumnLike, minute: ColumnLike) -> Column:
    """Convert a week index and a minute offset within that week to ticks."""
    return (
        as_column(week) * TICKS_PER_WEEK
        + as_column(minute).cast("long") * TICKS_PER_MINUTE
    )


def integer_divide(value: ColumnLike, divisor: Column | int) -> Column:
    """Perform integer division, truncating toward zero."""
    return call_function("div", as_column(value), lit(divisor))


def count_occurrences_until(offset: ColumnLike, limit: ColumnLike) -> Column:
    """Count weekly occurrences, ``offset`` ticks into each week, from week 0 up to and including ``limit``."""
    return greatest(
        integer_divide(
            as_column(limit) - as_column(offset) + TICKS_PER_WEEK, TICKS_PER_WEEK
        ),
        lit(0),
    ).cast("int")


def week_to_mask(week: ColumnLike) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), as_column(week).cast("int"))


def parse_week_mask(pattern: ColumnLike, first_week: ColumnLike) -> Column:
    """Parse a pattern with one character per week, starting at ``first_week``, into a bitmask. Only '1' sets a bit."""
    bits = reverse(regexp_replace(pattern, "[^1]", "0"))
    return coalesce(conv(bits, 2, 10).cast("long") * week_to_mask(first_week), lit(0))


def week_mask_until(start_minute: ColumnLike, limit: ColumnLike) -> Column:
    """Return the mask of weeks in which a weekly lesson starts at or before tick ``limit``; 0 if ``limit`` is null."""
    count = count_occurrences_until(ticks_at(lit(0), start_minute), limit)
    return week_to_mask(least(count, lit(MAX_WEEKS))) - 1


def week_mask_from(start_minute: ColumnLike, limit: ColumnLike) -> Column:
    """Return the mask of weeks in which a weekly lesson starts at or after tick ``limit``."""
    return bitwise_not(week_mask_until(start_minute, as_column(limit) - 1))


def intersect_week_masks(left_mask: ColumnLike, right_mask: ColumnLike) -> Column:
    return as_column(left_mask).bitwiseAND(as_column(right_mask))


def earliest_week(week_mask: ColumnLike) -> Column:
    """Return the index of the first week (the lowest set bit) in a non-empty mask."""
    week_mask = as_column(week_mask)
    return bit_count(week_mask.bitwiseAND(-week_mask) - 1)
