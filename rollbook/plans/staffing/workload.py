"""Reports on staff teaching hours, caseloads and double bookings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, greatest, least, lit

from rollbook.clock import dated
from rollbook.functions.weeks import week_to_mask
from rollbook.operators.recurrence import (
    clashing_series,
    explode_weeks,
    timestamp_in_week,
)
from rollbook.operators.sets import count_distinct_members
from rollbook.operators.skew import find_self_join_hot_keys, repartition_for_fanout
from rollbook.plans.links import rosters, staff_links
from rollbook.plans.staffing.teachers import current_assignments
from rollbook.plans.timetable.lessons import lesson_series
from rollbook.sources.records import Records, Source, open_records


def teacher_weekly_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Return booked and contact minutes per staff member and week, with year-to-date contact minutes.

    Overlapping bookings count once towards contact time. Bookings are repartitioned by staff member before the series
    are exploded, so the resulting lessons need no further shuffle.
    """
    records = open_records(spark, source)
    bookings = staff_bookings(records).selectExpr(
        "staff_id",
        "weeks",
        "start_minute",
        "start_minute + minutes AS end_minute",
        "1 AS lessons",
        "minutes AS booked",
    )
    if hot_keys := records.hot_keys("staff_activities", "sa_activitystaff"):
        is_hot_key = hot_keys.include("staff_id")
        bookings = bookings.filter(~is_hot_key).unionByName(
            _aggregate_by_start_time(bookings.filter(is_hot_key))
        )
    preceding = (
        Window.partitionBy("staff_id", "week")
        .orderBy("start_minute")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    effective_start = greatest("start_minute", F.max("end_minute").over(preceding))
    return (
        explode_weeks(repartition_for_fanout(bookings, "staff_id"))
        .withColumn("contact", greatest(col("end_minute") - effective_start, lit(0)))
        .groupBy("staff_id", "week")
        .agg(
            F.sum("lessons").alias("lessons"),
            F.sum("booked").alias("booked"),
            F.sum("contact").alias("contact"),
        )
        .select(
            "staff_id",
            date_add(lit(records.year.first_monday), 7 * col("week")).alias(
                "week_start"
            ),
            "lessons",
            col("booked").alias("booked_minutes"),
            col("contact").alias("contact_minutes"),
            F.sum("contact")
            .over(Window.partitionBy("staff_id").orderBy("week"))
            .alias("contact_minutes_to_date"),
        )
    )


def teacher_clashes(spark: SparkSession, source: Source) -> DataFrame:
    """Return every pair of overlapping lessons booked for the same staff member this year."""
    records = open_records(spark, source)
    first_monday = records.year.first_monday
    overlap = least("a.end_minute", "b.end_minute") - greatest(
        "a.start_minute", "b.start_minute"
    )
    hot_keys = find_self_join_hot_keys(
        records["staff_activities"].dropna(), "sa_activitystaff"
    )
    return explode_weeks(
        clashing_series(staff_bookings(records), ["staff_id"], "activity_id", hot_keys)
    ).select(
        "staff_id",
        col("a.id").alias("activity_a"),
        col("b.id").alias("activity_b"),
        timestamp_in_week("week", "a.start_minute", first_monday).alias("start_a"),
        timestamp_in_week("week", "b.start_minute", first_monday).alias("start_b"),
        overlap.alias("overlap_minutes"),
    )


@dated
def teacher_caseload(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Count the classes, seats and distinct students currently assigned to each teacher."""
    records = open_records(spark, source)
    classes = (
        current_assignments(records, as_of)
        .selectExpr("staff_id", "class_id AS module_id")
        .dropna()
        .distinct()
    )
    caseloads = count_distinct_members(
        classes, rosters(records), "staff_id", "module_id", "student_id"
    )
    return caseloads.selectExpr(
        "staff_id",
        "groups AS classes",
        "places AS seats",
        "largest AS largest_class",
        "members AS students",
    )


def staff_bookings(records: Records) -> DataFrame:
    """Return the weekly series for each linked staff member, including those missing from the staff table."""
    return staff_links(records).join(lesson_series(records), "activity_id")


def _aggregate_by_start_time(bookings: DataFrame) -> DataFrame:
    """Pre-aggregate lessons by start time, limiting each staff member to one row per minute of the year."""
    return (
        explode_weeks(bookings)
        .groupBy("staff_id", week_to_mask("week").alias("weeks"), "start_minute")
        .agg(
            F.max("end_minute").alias("end_minute"),
            F.sum("lessons").alias("lessons"),
            F.sum("booked").alias("booked"),
        )
    )
