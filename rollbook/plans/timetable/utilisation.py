"""Utilisation metrics for each slot of the lesson grid."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count, date_add, date_sub, lit, pmod

from rollbook.clock import dated
from rollbook.functions.weeks import (
    MAX_WEEKS,
    TICKS_PER_WEEK,
    integer_divide,
    week_to_mask,
)
from rollbook.operators.intervals import join_on_overlap
from rollbook.operators.recurrence import explode_lessons, explode_weeks
from rollbook.operators.skew import repartition_for_fanout
from rollbook.plans import links
from rollbook.plans.staffing.teachers import appointed_teachers
from rollbook.plans.timetable.lessons import (
    grid_slots,
    lesson_series,
    lesson_span,
    slot_span,
)
from rollbook.scratch import stage
from rollbook.sources.records import Records, Source, open_records

# A weekly slot is the same weekday and lesson number across consecutive weeks, keyed by its first date.
WEEKLY_SLOT_KEY = ("first_date", "lesson_num")


@dated
def slot_utilisation(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Count running activities, busy staff, busy students and free teachers for every slot of the year.

    The counts are exact. Instead of one row per person and lesson, the plan uses one row per person and weekly
    slot, with a bitmask of the weeks in which they are busy.
    """
    records = open_records(spark, source)
    activity_slots = stage(_weekly_slots_of_activities(records))
    teachers = appointed_teachers(spark, records, as_of)
    teacher_flags = teachers.selectExpr("staff_id", "true AS is_teacher")
    staff_slots = (
        links.staff_links(records)
        .join(teacher_flags, "staff_id", "left")
        .join(activity_slots, "activity_id")
    )
    class_slots = _busy_weeks(
        links.module_links(records).join(activity_slots, "activity_id"), "module_id"
    )
    slots = records["timeslots"].select("calendar_date", "lesson_num")
    for counts in (
        _count_per_slot(activity_slots, "activity_id", running_activities="*"),
        _count_per_slot(
            staff_slots,
            "staff_id",
            "is_teacher",
            busy_staff="*",
            busy_teachers="is_teacher",
        ),
        _count_per_slot(
            links.join_enrolled_students(class_slots, records),
            "student_id",
            busy_students="*",
        ),
    ):
        slots = slots.join(counts, ["calendar_date", "lesson_num"], "left")
    free_teachers = teachers.agg(count("*")).scalar() - col("busy_teachers")
    return (
        slots.fillna(0).withColumn("free_teachers", free_teachers).drop("busy_teachers")
    )


def _weekly_slots_of_activities(records: Records) -> DataFrame:
    lessons = explode_lessons(
        repartition_for_fanout(lesson_series(records), "activity_id"),
        records.year.first_monday,
    )
    return (
        join_on_overlap(lessons, lesson_span(), grid_slots(records), slot_span())
        .withColumn(
            "week",
            pmod(integer_divide("opens", TICKS_PER_WEEK), lit(MAX_WEEKS)).cast("int"),
        )
        .withColumn("first_date", date_sub("calendar_date", 7 * col("week")))
        .groupBy("activity_id", *WEEKLY_SLOT_KEY)
        .agg(bit_or(week_to_mask("week")).alias("weeks"))
    )


def _busy_weeks(bookings: DataFrame, *entity_key: str) -> DataFrame:
    return bookings.groupBy(*entity_key, *WEEKLY_SLOT_KEY).agg(
        bit_or("weeks").alias("weeks")
    )


def _count_per_slot(
    bookings: DataFrame, *entity_key: str, **count_columns: str
) -> DataFrame:
    """Count the distinct busy entities per slot that have a non-null value, for each of ``count_columns``."""
    by_week_mask = _busy_weeks(bookings, *entity_key).groupBy(*WEEKLY_SLOT_KEY, "weeks")
    return (
        explode_weeks(
            by_week_mask.agg(
                *(count(column).alias(name) for name, column in count_columns.items())
            )
        )
        .groupBy(
            date_add("first_date", 7 * col("week")).alias("calendar_date"), "lesson_num"
        )
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )
