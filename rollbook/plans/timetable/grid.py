"""The teacher timetable: staff and activities for each slot of the lesson grid, from the current week onwards.

Activities are joined to their staff, classes and headcounts at series level. They are exploded into
occurrences just before the join to the grid, so the large result is never shuffled.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_set,
    expr,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    substr,
    when,
)

from rollbook.clock import dated
from rollbook.functions.dates import day_serial, time_of_day, truncate_to_minute
from rollbook.functions.nulls import fill_null
from rollbook.functions.periods import fills_slot, overlaps
from rollbook.functions.text import concat_ws_strict
from rollbook.functions.weeks import TICKS_PER_MINUTE, to_ticks
from rollbook.operators.intervals import OverlapRule, join_all_slots
from rollbook.operators.keys import validate_unique_key
from rollbook.operators.recurrence import explode_lessons
from rollbook.operators.skew import salted_join, repartition_for_fanout
from rollbook.plans import links
from rollbook.plans.timetable import staging
from rollbook.plans.timetable.lessons import (
    grid_slots,
    lesson_minutes,
    lesson_series,
    lesson_span,
    filter_weeks,
    slot_span,
)
from rollbook.scratch import stage
from rollbook.sources.calendar import PlanningWindow
from rollbook.sources.records import Records, Source, open_records

LESSONS_PER_DAY = 10


def published_timetable(records: Records, as_of: datetime) -> DataFrame:
    """Build the timetable using the rules that existing consumers expect, including their known defects.

    The result has one row per slot, occurrence and class link, plus one per empty slot. Raises an error if staged
    rows violate their key constraints; use ``timetable_key_violations`` to list them.
    """
    window = PlanningWindow.read(records["timeslots"], as_of)
    series = stage(staging.staffed_series(records, window))
    # A link's occurrences are duplicated if and only if its first one is, so checking the first is enough.
    validate_unique_key(
        series,
        ["activity_id", "staff_id", "first_occurrence"],
        "staged occurrences",
        required=["a_end"],
    )
    headcounts = stage(staging.class_headcounts(records, series).drop("module_id"))
    validate_unique_key(headcounts, staging.HEADCOUNT_KEY, "staged headcounts")

    with_headcounts = series.join(headcounts, "activity_id", "left")
    bookings = links.with_classes(
        with_headcounts, links.all_module_links(records), records
    )
    offset = greatest(
        _previous_week_number(records, window) - col("first_week"), lit(0)
    )
    upcoming = bookings.withColumns(
        {"marks": substr("marks", offset + 1), "first_week": col("first_week") + offset}
    )
    occurrences = staging.explode_occurrences(
        _with_labels(upcoming, col("a_start")), records.year
    )
    return _join_to_grid(records, window, occurrences, fills_slot)


def corrected_timetable(records: Records, as_of: datetime) -> DataFrame:
    """Build the timetable without the known defects of the published version.

    A lesson appears in every slot it overlaps, series that end this week are retained, links are deduplicated, and
    an activity's students are counted across all its classes.
    """
    window = PlanningWindow.read(records["timeslots"], as_of)
    series = lesson_series(records, "a_name", "a_reference", "a_start", "a_end")
    bookings = _bookings(
        records, filter_weeks(series, lit(-1 << _previous_week_number(records, window)))
    )
    lessons = explode_lessons(
        stage(_with_labels(bookings, truncate_to_minute("a_start"))),
        records.year.first_monday,
    )
    return _join_to_grid(records, window, lessons, overlaps)


def mapped_timetable(
    records: Records, as_of: datetime, date_map: DataFrame
) -> DataFrame:
    """Build the corrected timetable using only the lesson dates that ``date_map`` lists for each series."""
    window = PlanningWindow.read(records["timeslots"], as_of)
    join_keys = ["a_start", "a_end", "a_weekpattern"]
    upcoming = date_map.filter(
        col("mapped_date") >= window.week_start - timedelta(days=1)
    )
    dates = stage(upcoming.toDF(*join_keys, "mapped_date").distinct())
    activities = (
        records["activities"]
        .join(dates, join_keys, "left_semi")
        .withColumn("minutes", lesson_minutes())
    )
    bookings = _bookings(
        records,
        activities.filter("minutes > 0").withColumnRenamed("a_id", "activity_id"),
    )

    start_time = truncate_to_minute("mapped_date")
    start_ticks = to_ticks(start_time, records.year.first_monday)
    lessons = salted_join(
        stage(repartition_for_fanout(bookings).withColumn("detls", _details())),
        dates,
        join_keys,
    ).withColumns(
        {
            "starts": start_ticks,
            "ends": start_ticks + col("minutes").cast("long") * TICKS_PER_MINUTE,
            "from_time": time_of_day(start_time),
            "to_time": time_of_day(
                start_time + col("minutes") * expr("INTERVAL 1 MINUTE")
            ),
        }
    )
    return _join_to_grid(records, window, lessons, overlaps)


@dated
def teacher_day_grid(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Pivot the published timetable for the dashboard: one row per teacher and day, one column per lesson.

    Each cell lists its distinct details, sorted and delimited by '|', with '?' in place of nulls.
    """
    timetable = published_timetable(open_records(spark, source), as_of)
    entry = struct("lesson_num", fill_null("detls", "?").alias("details"))

    def build_lesson_column(lesson_num: int) -> Column:
        details = F.filter("entries", lambda x: x.lesson_num == lesson_num).details
        return when(size(details) > 0, array_join(details, "|")).alias(
            f"lesson_{lesson_num}"
        )

    return (
        timetable.filter("staff_id IS NOT NULL")
        .groupBy("staff_id", "calendar_date")
        .agg(sort_array(collect_set(entry)).alias("entries"))
        .select(
            "staff_id",
            "calendar_date",
            *(
                build_lesson_column(lesson_num)
                for lesson_num in range(1, LESSONS_PER_DAY + 1)
            ),
            size(array_distinct("entries.lesson_num")).alias("busy_slots"),
        )
    )


def _previous_week_number(records: Records, window: PlanningWindow) -> int:
    """Return the previous week's index, clamped to zero.

    This is the earliest week to explode, because a lesson on its Sunday night may extend into the current week.
    """
    return max((window.week_start - records.year.first_monday).days // 7 - 1, 0)


def _bookings(records: Records, series: DataFrame) -> DataFrame:
    """Return one row per series, staff member and class, with the headcount across all classes of the series."""
    class_links = stage(
        links.module_links(records).join(series, "activity_id", "left_semi")
    )
    with_headcounts = series.join(
        staging.combined_headcounts(records, class_links), "activity_id", "left"
    )
    return (
        links.with_classes(
            with_headcounts.fillna(0, "no_of_students"), class_links, records
        )
        .join(links.staff_links(records), "activity_id")
        .join(records["staff"].select("staff_id", *staging.STAFF_DETAILS), "staff_id")
    )


def _details() -> Column:
    return concat_ws_strict(",", "a_reference", "staff_reference", "no_of_students")


def _with_labels(bookings: DataFrame, start_time: Column) -> DataFrame:
    """Add display labels before exploding, so they are formatted once per booking rather than per occurrence."""
    labels = {
        "from_time": time_of_day(start_time),
        "to_time": time_of_day(truncate_to_minute("a_end")),
        "detls": _details(),
    }
    return repartition_for_fanout(bookings).withColumns(labels)


def _join_to_grid(
    records: Records, window: PlanningWindow, lessons: DataFrame, rule: OverlapRule
) -> DataFrame:
    slots = (
        grid_slots(records)
        .filter(col("start_of_week") >= window.week_start)
        .withColumn(
            "slot_key", concat_ws_strict("_", day_serial("calendar_date"), "lesson_num")
        )
    )
    return join_all_slots(lessons, lesson_span(), slots, slot_span(), rule).select(
        concat_ws_strict("_", "link_id", "slot_key").alias("date_key"),
        "week_number",
        "calendar_date",
        "lesson_num",
        "day_of_week",
        "activity_id",
        "staff_id",
        "no_of_students",
        *staging.STAFF_DETAILS,
        "from_time",
        "to_time",
        col("a_name").alias("activity_name"),
        col("a_reference").alias("activity_ref"),
        "module_id",
        "detls",
    )
