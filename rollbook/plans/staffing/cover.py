"""Reports on unstaffed lessons and classes, and candidate cover teachers."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_count,
    bitwise_not,
    coalesce,
    col,
    count,
    date_add,
    explode,
    floor,
    lit,
    sequence,
    transform,
    when,
)

from rollbook.clock import dated, get_week_start
from rollbook.functions.dates import to_date, moment
from rollbook.functions.enrolments import CLASS, has_type
from rollbook.functions.nulls import fill_null
from rollbook.functions.periods import Span, overlaps
from rollbook.functions.weeks import (
    TICKS_PER_DAY,
    earliest_week,
    intersect_week_masks,
    to_ticks,
    week_mask_until,
)
from rollbook.operators.intervals import coverage_changes
from rollbook.operators.ordered import top_n_per_group
from rollbook.operators.recurrence import explode_lessons, timestamp_in_week
from rollbook.operators.skew import find_self_join_hot_keys, salted_fanout_join
from rollbook.plans.links import module_links, staff_links
from rollbook.plans.staffing.teachers import (
    appointed_teachers,
    teaching_appointment_ends,
)
from rollbook.plans.staffing.workload import staff_bookings
from rollbook.plans.timetable.lessons import (
    upcoming_lesson_series,
    lesson_series,
    lesson_span,
    filter_weeks,
    weeks_around,
)
from rollbook.scratch import stage
from rollbook.sources.records import Records, Source, open_records


@dated
def cover_candidates(
    spark: SparkSession,
    source: Source,
    as_of: datetime | None = None,
    week_start: date | None = None,
    choices: int = 3,
) -> DataFrame:
    """For each lesson in a week, return the least busy available teachers who have taught its class in any year.

    ``week_start`` defaults to the week of ``as_of``. Teachers are ranked per class reference and time interval rather
    than per lesson, which avoids a lessons-by-teachers fan-out on widely shared references. The result is the same,
    because a lesson's top candidates are always among the top candidates of one of its references.
    """
    records = open_records(spark, source)
    week_start = week_start or get_week_start(as_of)
    references = (
        records["modules"]
        .filter("m_reference IS NOT NULL")
        .selectExpr("m_id AS module_id", "m_reference")
    )
    series = filter_weeks(
        lesson_series(records), weeks_around(records.year, week_start)
    )
    demand_key = ["m_reference", "starts", "ends"]
    lessons = stage(
        explode_lessons(series, records.year.first_monday)
        .join(module_links(records), "activity_id")
        .join(references, "module_id")
        .select("activity_id", "lesson_start", *demand_key)
    )
    eligible = stage(
        records["class_teachers"]
        .join(references, col("class_id") == col("module_id"))
        .select("m_reference", "staff_id")
        .distinct()
        .join(appointed_teachers(spark, records, as_of), "staff_id", "left_semi")
    )
    busy_intervals = stage(_get_busy_intervals(records, week_start))
    week_minutes = stage(
        busy_intervals.groupBy("staff_id").agg(
            F.sum("minutes_in_week").alias("week_minutes")
        )
    )
    teachers = eligible.join(week_minutes, "staff_id", "left").fillna(0, "week_minutes")
    demand = lessons.select(*demand_key).distinct()
    hot_keys = find_self_join_hot_keys(
        demand.select("m_reference").union(eligible.select("m_reference")),
        "m_reference",
    )
    available = _without_busy(
        salted_fanout_join(teachers, demand, ["m_reference"], hot_keys), busy_intervals
    )

    sort_columns = ["week_minutes", "staff_id"]
    shortlists = stage(
        top_n_per_group(available, demand_key, sort_columns, choices, "choice")
    )
    candidates = (
        lessons.join(shortlists, demand_key)
        .select("activity_id", "lesson_start", *sort_columns)
        .distinct()
    )
    ranked = top_n_per_group(
        candidates, ["activity_id", "lesson_start"], sort_columns, choices, "choice"
    )
    return ranked.select(
        "activity_id", "lesson_start", "choice", "staff_id", "week_minutes"
    )


@dated
def unstaffed_lessons(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Return activities with upcoming lessons at which none of their linked staff will hold a teaching appointment."""
    records = open_records(spark, source)
    year = records.year
    # Treat open-ended appointments as ending with the year, since no lesson starts after that.
    teaches_until = array_max(
        transform(
            teaching_appointment_ends(), lambda end: coalesce(end, moment(year.end))
        )
    )
    staffing = (
        staff_links(records)
        .join(
            records["staff"].select("staff_id", teaches_until.alias("teaches_until")),
            "staff_id",
        )
        .groupBy("activity_id")
        .agg(
            count("*").alias("linked_staff"),
            F.max("teaches_until").alias("staffed_until"),
        )
    )
    staffed_weeks = week_mask_until(
        "start_minute", to_ticks("staffed_until", year.first_monday)
    )
    first_unstaffed = timestamp_in_week(
        earliest_week("unstaffed_weeks"), "start_minute", year.first_monday
    )
    return (
        upcoming_lesson_series(records, as_of)
        .join(staffing, "activity_id", "left")
        .withColumn(
            "unstaffed_weeks", intersect_week_masks("weeks", bitwise_not(staffed_weeks))
        )
        .filter("unstaffed_weeks != 0")
        .select(
            "activity_id",
            bit_count("weeks").cast("long").alias("coming_lessons"),
            bit_count("unstaffed_weeks").cast("long").alias("unstaffed"),
            first_unstaffed.alias("first_unstaffed"),
            fill_null("linked_staff", 0).alias("linked_staff"),
        )
    )


def class_teacher_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return the date ranges in which a class ran without an assigned teacher. Both bounds are inclusive.

    Only interval boundaries are processed, so a far-future end date adds no cost.
    """
    records = open_records(spark, source)
    assigned_classes = records["class_teachers"].select("class_id")
    enrolled_classes = (
        records["enrolments"].filter(has_type(CLASS)).selectExpr("e_module AS class_id")
    )
    class_periods = (
        records["modules"]
        .select(
            col("m_id").alias("class_id"),
            to_date("m_start").alias("first"),
            to_date("m_end").alias("last"),
        )
        .join(
            assigned_classes.unionByName(enrolled_classes).distinct(),
            "class_id",
            "left_semi",
        )
    )
    assignments = (
        records["class_teachers"]
        .filter("staff_id IS NOT NULL AND class_id IS NOT NULL")
        .select(
            "class_id",
            to_date("from_date").alias("first"),
            fill_null(to_date("to_date"), date.max).alias("last"),
        )
    )
    # Weight class periods +1 and assignments -1, so a positive running total marks a gap.
    periods = class_periods.withColumn("need", lit(1)).unionByName(
        assignments.withColumn("need", lit(-1))
    )
    date_span = Span.of("first", date_add("last", 1))
    return (
        coverage_changes(
            periods.filter("first <= last"), ["class_id"], date_span, weight=col("need")
        )
        .filter("covered")
        .selectExpr(
            "class_id",
            "point AS gap_start",
            "date_sub(until, 1) AS gap_end",
            "datediff(until, point) AS gap_days",
        )
    )


def _without_busy(candidates: DataFrame, busy_intervals: DataFrame) -> DataFrame:
    """Drop candidates with a busy interval that overlaps the lesson. Assumes lessons are shorter than a day."""
    days = sequence(
        floor(col("busy_from") / TICKS_PER_DAY) - 1,
        floor(col("busy_until") / TICKS_PER_DAY),
    )
    binned = busy_intervals.withColumnRenamed("staff_id", "busy_staff").withColumn(
        "day", explode(days)
    )
    same_day = (col("staff_id") == col("busy_staff")) & (
        floor(col("starts") / TICKS_PER_DAY) == col("day")
    )
    return candidates.join(
        binned,
        same_day & overlaps(lesson_span(), Span.of("busy_from", "busy_until")),
        "left_anti",
    )


def _get_busy_intervals(records: Records, week_start: date) -> DataFrame:
    """Return the week's busy intervals, one row per staff member and start time.

    The two adjacent weeks are included to account for overnight lessons.
    """
    week_mask = weeks_around(records.year, week_start, margin=1)
    return (
        explode_lessons(
            filter_weeks(staff_bookings(records), week_mask), records.year.first_monday
        )
        .groupBy("staff_id", col("starts").alias("busy_from"))
        .agg(
            F.max("ends").alias("busy_until"),
            F.sum(when(col("week_start") == week_start, col("minutes"))).alias(
                "minutes_in_week"
            ),
        )
    )
