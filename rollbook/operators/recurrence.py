"""Weekly recurring series.

A *weekly series* is a row with ``start_minute`` (minutes from Monday 00:00), ``minutes`` (a duration under a day)
and ``weeks`` (see :mod:`rollbook.functions.weeks`). Plans join in this compact form and explode it into
individual lessons only as a final step, if needed.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    col,
    count,
    date_add,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    split,
    struct,
    substr,
    when,
)

from rollbook.functions import ColumnLike
from rollbook.functions.periods import Span
from rollbook.functions.weeks import (
    MAX_WEEKS,
    MINUTES_PER_WEEK,
    TICKS_PER_WEEK,
    integer_divide,
    from_ticks,
    count_occurrences_until,
    intersect_week_masks,
    ticks_at,
    to_ticks,
)
from rollbook.operators.columns import compute_once
from rollbook.operators.skew import (
    HotKeys,
    hot_keys,
    salted_fanout_join,
    with_group_aggregates,
)

SERIES_COLUMNS = ("start_minute", "minutes", "weeks")
BIN_MINUTES = 30
BINS_PER_WEEK = MINUTES_PER_WEEK // BIN_MINUTES


def slice_week_pattern(
    series: DataFrame,
    pattern_col: str,
    anchor_col: str,
    period: Span,
    first_monday: date,
) -> DataFrame:
    """Slice a week pattern of any length to the occurrences within ``period``, both ends inclusive.

    Each character represents one week, starting at week 0, at the weekday and time of ``anchor_col``. Adds that
    time as ``offset`` (ticks into the week), the slice as ``marks``, and the slice's ``first_week``.
    """
    ticks = [to_ticks(timestamp, first_monday) for timestamp in (anchor_col, *period)]
    with_ticks = compute_once(
        series, offset=pmod(ticks[0], lit(TICKS_PER_WEEK)), _from=ticks[1], _to=ticks[2]
    )
    start_index = count_occurrences_until("offset", col("_from") - 1)
    end_index = count_occurrences_until("offset", "_to")
    pattern_slice = substr(pattern_col, start_index + 1, end_index - start_index)
    return compute_once(with_ticks, first_week=start_index, marks=pattern_slice).drop(
        "_from", "_to"
    )


def explode_week_pattern(series: DataFrame) -> DataFrame:
    """Explode the output of :func:`slice_week_pattern` into one row per '1', with its start tick in ``starts``."""
    occurrences = series.select(
        "*", posexplode(split("marks", "")).alias("_position", "_mark")
    ).filter("_mark = '1'")
    start_tick = (col("first_week") + col("_position")) * TICKS_PER_WEEK + col("offset")
    return occurrences.withColumn("starts", start_tick).drop("_position", "_mark")


def timestamp_in_week(
    week: ColumnLike, minute: ColumnLike, first_monday: date
) -> Column:
    """Return the timestamp ``minute`` minutes into week number ``week``."""
    return from_ticks(ticks_at(week, minute), first_monday)


def explode_weeks(series: DataFrame) -> DataFrame:
    """Explode the ``weeks`` bitmask into one row per set bit, with the week number in ``week``."""
    exploded = series.withColumn("week", explode(sequence(lit(0), lit(MAX_WEEKS))))
    return exploded.filter(bit_get("weeks", "week") == 1).drop("weeks")


def explode_lessons(series: DataFrame, first_monday: date) -> DataFrame:
    """Explode weekly series into individual lessons.

    Adds ``lesson_start`` and ``lesson_end``, their tick equivalents ``starts`` and ``ends``, and ``week_start``.
    """
    start_tick = ticks_at("week", "start_minute")
    end_tick = ticks_at("week", col("start_minute") + col("minutes"))
    lesson_cols = {
        "starts": start_tick,
        "ends": end_tick,
        "lesson_start": from_ticks(start_tick, first_monday),
        "lesson_end": from_ticks(end_tick, first_monday),
        "week_start": date_add(lit(first_monday), col("week") * 7),
    }
    return explode_weeks(series).withColumns(lesson_cols).drop("week", "start_minute")


def explode_time_bins(series: DataFrame) -> DataFrame:
    """Explode each series into one row per half-hour bin of the week (``cell``) that it overlaps.

    A series that runs from Sunday into Monday wraps around. Its rows in Monday's bins are relative to the
    following week, with ``weeks`` shifted one week later and a negative ``start_minute``.
    """
    last_minute = col("start_minute") + col("minutes") - 1
    binned = series.withColumn(
        "cell",
        explode(
            sequence(_time_bin_index("start_minute"), _time_bin_index(last_minute))
        ),
    )
    is_next_week = col("cell") >= BINS_PER_WEEK
    return binned.withColumns(
        {
            "cell": col("cell") % BINS_PER_WEEK,
            "start_minute": col("start_minute")
            - when(is_next_week, MINUTES_PER_WEEK).otherwise(0),
            "weeks": when(is_next_week, shiftleft("weeks", 1)).otherwise(col("weeks")),
        }
    )


def clashing_series(
    bookings: DataFrame, person_key: Sequence[str], series_id_col: str, hot: HotKeys
) -> DataFrame:
    """Find pairs of distinct weekly series for which a person is booked at the same time.

    Two lessons overlap if and only if one starts while the other is running, so each booking is joined only on
    its starting half-hour bin to the person's bookings running in that bin. Bookings in other bins are never
    compared. People in ``hot`` are salted, so their pairs are spread across tasks even if all fall in one bin.

    Returns one row per person and pair: the structs ``a`` and ``b`` (``id``, ``start_minute``, ``end_minute``)
    with ``a.id < b.id``, and the ``weeks`` in which they clash.
    """

    def build_join_side(df: DataFrame, alias: str) -> DataFrame:
        end_minute = (col("start_minute") + col("minutes")).alias("end_minute")
        booking = struct(col(series_id_col).alias("id"), "start_minute", end_minute)
        return df.select(
            *person_key,
            "cell",
            booking.alias(alias),
            col("weeks").alias(f"{alias}_weeks"),
        )

    running = col("running")
    starting = col("starting")
    starts_later = (running.start_minute < starting.start_minute) | (
        (running.start_minute == starting.start_minute) & (running.id < starting.id)
    )
    starts = build_join_side(
        bookings.withColumn("cell", _time_bin_index("start_minute")), "starting"
    )
    return (
        salted_fanout_join(
            build_join_side(explode_time_bins(bookings), "running"),
            starts,
            [*person_key, "cell"],
            hot,
            sized_by=person_key,
        )
        .withColumn("weeks", intersect_week_masks("running_weeks", "starting_weeks"))
        .filter(
            starts_later
            & (starting.start_minute < running.end_minute)
            & (col("weeks") != 0)
        )
        .select(
            *person_key,
            least(running, starting).alias("a"),
            greatest(running, starting).alias("b"),
            "weeks",
        )
    )


def find_clash_groups(
    bookings: DataFrame, person_key: Sequence[str], series_id_col: str, hot: HotKeys
) -> DataFrame:
    """Return clashes as groups rather than pairs: one row per series and start (``minute``, ``week``) that it covers.

    Two of a person's series clash if and only if they cover the same booking start. This avoids quadratic output:
    1,000 simultaneous bookings produce 1,000 rows per week rather than about 500,000. Minutes at which a person
    has only one series are excluded.
    """
    starts = (
        bookings.groupBy(*person_key, col("start_minute").alias("minute"))
        .agg(bit_or("weeks").alias("start_weeks"))
        .withColumn("cell", _time_bin_index("minute"))
    )
    running = (
        salted_fanout_join(
            explode_time_bins(bookings),
            starts,
            [*person_key, "cell"],
            hot,
            sized_by=person_key,
        )
        .filter("minute >= start_minute AND minute < start_minute + minutes")
        .select(
            *person_key,
            "minute",
            series_id_col,
            intersect_week_masks("weeks", "start_weeks").alias("weeks"),
        )
        .filter("weeks != 0")
    )
    # A (person, minute) key can only be hot if the person is, so skip detection when no person is hot.
    hot_minutes = hot and hot_keys(running, *person_key, "minute")
    with_counts = with_group_aggregates(
        running, [*person_key, "minute"], hot_minutes, together=count("*")
    )
    return explode_weeks(with_counts.filter("together > 1").drop("together"))


def _time_bin_index(minute: ColumnLike) -> Column:
    return integer_divide(minute, BIN_MINUTES).cast("int")
