"""Expand recurring activities into the current year's lessons."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, greatest, least, lit, pmod, when

from rollbook.errors import CalendarError
from rollbook.functions.dates import MINUTES_PER_DAY, minute_of_day, moment
from rollbook.functions.periods import AcademicYear, Span, fills_slot
from rollbook.functions.weeks import (
    MAX_WEEKS,
    TICKS_PER_MINUTE,
    TICKS_PER_WEEK,
    integer_divide,
    from_ticks,
    parse_week_mask,
    intersect_week_masks,
    week_to_mask,
    to_ticks,
    week_mask_from,
)
from rollbook.operators.columns import compute_once
from rollbook.operators.intervals import join_all_slots, join_on_overlap
from rollbook.operators.recurrence import (
    SERIES_COLUMNS,
    explode_lessons,
    explode_week_pattern,
    slice_week_pattern,
)
from rollbook.operators.skew import repartition_for_fanout
from rollbook.sources.records import Records, Source, open_records


def week_pattern_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Expand each distinct series (start, end and week pattern) into its occurrence timestamps.

    Pattern weeks are indexed from the start of the current year. A pattern longer than the year extends past its end.
    """
    records = open_records(spark, source)
    first_monday = records.year.first_monday
    series = (
        records["activities"]
        .filter(col("a_end") >= first_monday)
        .selectExpr(
            "a_start AS actual_date",
            "a_end AS actual_end",
            "a_weekpattern AS week_pattern",
        )
        .dropna()
        .distinct()
    )
    sliced = slice_week_pattern(
        series,
        "week_pattern",
        "actual_date",
        Span.of("actual_date", "actual_end"),
        first_monday,
    )
    return explode_week_pattern(sliced).select(
        *series.columns, from_ticks("starts", first_monday).alias("mapped_date")
    )


def lesson_occurrences(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per lesson this year, at minute precision. Overnight lessons end on the following day."""
    records = open_records(spark, source)
    lessons = explode_lessons(lesson_series(records), records.year.first_monday)
    return lessons.select(
        "activity_id", "lesson_start", "lesson_end", "minutes", "week_start"
    )


def lesson_slot_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Return every slot with its overlapping lessons, flagging those that match the published timetable's slot rule."""
    records = open_records(spark, source)
    lessons = explode_lessons(
        repartition_for_fanout(lesson_series(records)), records.year.first_monday
    )
    lesson, slot = lesson_span(), slot_span()
    return join_all_slots(lessons, lesson, grid_slots(records), slot).select(
        "calendar_date",
        "lesson_num",
        "activity_id",
        "lesson_start",
        when(lesson.start.isNotNull(), _minutes_in_slot()).alias("overlap_minutes"),
        fills_slot(lesson, slot).alias("on_timetable"),
    )


def off_grid_lessons(spark: SparkSession, source: Source) -> DataFrame:
    """Return activities with teaching time outside all slots, which slot-based reports cannot show.

    ``hidden_lessons`` counts lessons that overlap no slot. ``off_grid_minutes`` also includes the uncovered minutes
    of partially overlapping lessons.
    """
    records = open_records(spark, source)
    series = repartition_for_fanout(lesson_series(records), "activity_id")
    grid_coverage = (
        join_on_overlap(
            explode_lessons(series, records.year.first_monday),
            lesson_span(),
            grid_slots(records),
            slot_span(),
        )
        .groupBy("activity_id")
        .agg(
            bit_or(week_to_mask(integer_divide("starts", TICKS_PER_WEEK))).alias(
                "shown_weeks"
            ),
            F.sum(_minutes_in_slot()).alias("shown_minutes"),
        )
    )
    return (
        series.join(grid_coverage, "activity_id", "left")
        .fillna(0)
        .selectExpr(
            "activity_id",
            "bit_count(weeks) AS lessons",
            "bit_count(weeks) - bit_count(shown_weeks) AS hidden_lessons",
            "bit_count(weeks) * minutes - shown_minutes AS off_grid_minutes",
        )
        .filter("off_grid_minutes > 0")
    )


def lesson_series(records: Records, *columns: str) -> DataFrame:
    """Return the activities that have lessons this year as weekly series, with ``activity_id`` and ``columns``."""
    year = records.year
    candidates = records["activities"].filter(
        (col("a_start") <= moment(year.end)) & (col("a_end") >= moment(year.start))
    )
    series = with_weekly_series(candidates, year).filter("weeks != 0 AND minutes > 0")
    return series.select(col("a_id").alias("activity_id"), *SERIES_COLUMNS, *columns)


def upcoming_lesson_series(
    records: Records, as_of: datetime, *columns: str
) -> DataFrame:
    """Return :func:`lesson_series` filtered to lessons that start at or after ``as_of``."""
    as_of_ticks = to_ticks(moment(as_of), records.year.first_monday)
    return filter_weeks(
        lesson_series(records, *columns), week_mask_from("start_minute", as_of_ticks)
    )


def with_weekly_series(activities: DataFrame, year: AcademicYear) -> DataFrame:
    """Add the weekly series columns. ``weeks`` is the pattern's bitmask, clipped to the activity dates and the year."""
    if (year.end.date() - year.first_monday).days >= 7 * MAX_WEEKS:
        raise CalendarError(
            f"the year {year.start_year} is longer than {MAX_WEEKS} weeks"
        )
    clipped_span = Span(
        greatest("a_start", moment(year.start)), least("a_end", moment(year.end))
    )
    return compute_once(
        slice_week_pattern(
            activities, "a_weekpattern", "a_start", clipped_span, year.first_monday
        ),
        start_minute=integer_divide("offset", TICKS_PER_MINUTE).cast("int"),
        minutes=lesson_minutes(),
        weeks=parse_week_mask("marks", "first_week"),
    )


def lesson_minutes() -> Column:
    """Return the lesson duration in minutes. An end time of day before the start is treated as an overnight lesson."""
    return pmod(minute_of_day("a_end") - minute_of_day("a_start"), lit(MINUTES_PER_DAY))


def filter_weeks(series: DataFrame, week_mask: Column) -> DataFrame:
    """Restrict each series to the weeks in ``week_mask`` and drop series with no remaining lessons."""
    return series.withColumn("weeks", intersect_week_masks("weeks", week_mask)).filter(
        "weeks != 0"
    )


def weeks_around(year: AcademicYear, week_start: date, margin: int = 0) -> Column:
    """Return a bitmask of the given week and ``margin`` weeks on either side.

    Weeks outside the mask's range are safe to omit, as they fall outside the year and have no lessons.
    """
    if week_start.weekday() != 0:
        raise CalendarError(
            f"a week begins on a Monday, not on {week_start:%A %Y-%m-%d}"
        )
    week_index = (week_start - year.first_monday).days // 7
    return lit(
        sum(1 << bit for bit in range(MAX_WEEKS) if abs(bit - week_index) <= margin)
    ).cast("long")


def grid_slots(records: Records) -> DataFrame:
    """Return the lesson grid with each slot's start (``opens``) and end (``closes``) in ticks."""
    first_monday = records.year.first_monday
    bounds = {
        "opens": to_ticks("start_time", first_monday),
        "closes": to_ticks("end_time", first_monday),
    }
    return records["timeslots"].withColumns(bounds)


def lesson_span() -> Span:
    return Span.of("starts", "ends")


def slot_span() -> Span:
    return Span.of("opens", "closes")


def _minutes_in_slot() -> Column:
    return integer_divide(
        least("ends", "closes") - greatest("starts", "opens"), TICKS_PER_MINUTE
    ).cast("int")
