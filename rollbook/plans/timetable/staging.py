"""Staff occurrences and headcounts, staged before the timetable reload populates the grid."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, instr, lit

from rollbook.clock import dated
from rollbook.functions.dates import minute_of_day
from rollbook.functions.enrolments import CURRENT, has_status
from rollbook.functions.periods import AcademicYear, Span
from rollbook.functions.weeks import (
    TICKS_PER_DAY,
    TICKS_PER_MINUTE,
    TICKS_PER_WEEK,
    from_ticks,
)
from rollbook.operators.keys import find_key_violations
from rollbook.operators.recurrence import explode_week_pattern, slice_week_pattern
from rollbook.operators.sets import count_distinct_members
from rollbook.operators.skew import salted_join, repartition_for_fanout
from rollbook.plans.links import (
    all_staff_links,
    module_links,
    filter_known_modules,
    rosters,
)
from rollbook.sources.calendar import PlanningWindow
from rollbook.sources.records import Records, Source, open_records

OCCURRENCE_KEY = ("activity_id", "staff_id", "activity_time")
HEADCOUNT_KEY = ("activity_id",)
STAFF_DETAILS = ("preferred_name", "surname", "staff_reference")


@dated
def staff_occurrences(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Return each staff member's occurrences, including past ones, for series that overlap the planning horizon.

    The horizon begins next week, so a series that ends this week is excluded. An occurrence's end uses its start
    date, so an overnight occurrence ends before it starts.
    """
    records = open_records(spark, source)
    series = staffed_series(records, PlanningWindow.read(records["timeslots"], as_of))
    return explode_occurrences(repartition_for_fanout(series), records.year).select(
        *OCCURRENCE_KEY, "activity_end"
    )


@dated
def activity_headcount(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Count currently enrolled students per staged activity and class."""
    records = open_records(spark, source)
    return class_headcounts(
        records,
        staffed_series(records, PlanningWindow.read(records["timeslots"], as_of)),
    )


def activity_headcount_combined(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct current students per activity across all its classes (0 if none), for room sizing."""
    records = open_records(spark, source)
    activities = records["activities"].selectExpr("a_id AS activity_id")
    return activities.join(
        combined_headcounts(records, module_links(records)), "activity_id", "left"
    ).fillna(0)


@dated
def timetable_key_violations(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Return the staged rows whose duplicate keys would fail a timetable reload at ``as_of``, so they can be fixed.

    'occurrence_key' flags a person linked twice to the same activity; 'headcount_key' flags an activity with
    students in more than one class.
    """
    records = open_records(spark, source)
    series = staffed_series(records, PlanningWindow.read(records["timeslots"], as_of))
    # A duplicate link duplicates every occurrence of its series, so only those links need to be exploded.
    duplicate_links = find_key_violations(
        series, ["activity_id", "staff_id", "offset", "length", "first_week", "marks"]
    )
    occurrence_violations = explode_occurrences(
        duplicate_links, records.year
    ).withColumn("rule", lit("occurrence_key"))
    headcount_violations = find_key_violations(
        class_headcounts(records, series), HEADCOUNT_KEY
    ).withColumn("rule", lit("headcount_key"))
    return occurrence_violations.unionByName(
        headcount_violations, allowMissingColumns=True
    ).select("rule", *OCCURRENCE_KEY, "copies")


def staffed_series(records: Records, window: PlanningWindow) -> DataFrame:
    """Return one row per staff-activity link, for activities that occur at least once and overlap the horizon."""
    first_monday = records.year.first_monday
    in_horizon = records["activities"].filter(
        window.is_reached_by("a_start", "a_end", records.year)
    )
    first_occurrence = (
        col("first_week") + instr("marks", "1") - 1
    ) * TICKS_PER_WEEK + col("offset")
    activities = (
        slice_week_pattern(
            in_horizon,
            "a_weekpattern",
            "a_start",
            Span.of("a_start", "a_end"),
            first_monday,
        )
        .filter(col("marks").contains("1"))
        .withColumn("first_occurrence", from_ticks(first_occurrence, first_monday))
        # An occurrence's end combines its start date with the hour and minute of the series' end.
        .withColumn(
            "length",
            minute_of_day("a_end").cast("long") * TICKS_PER_MINUTE
            - col("offset") % TICKS_PER_DAY,
        )
        .withColumnRenamed("a_id", "activity_id")
        .drop("a_weekpattern")
    )
    staff = records["staff"].select("staff_id", *STAFF_DETAILS)
    return activities.join(all_staff_links(records), "activity_id").join(
        staff, "staff_id"
    )


def explode_occurrences(series: DataFrame, year: AcademicYear) -> DataFrame:
    """Explode staffed series, adding ``activity_time`` and ``activity_end`` (``starts`` and ``ends`` in ticks)."""
    return (
        explode_week_pattern(series)
        .withColumn("ends", col("starts") + col("length"))
        .withColumn("activity_time", from_ticks("starts", year.first_monday))
        .withColumn("activity_end", from_ticks("ends", year.first_monday))
    )


def class_headcounts(records: Records, series: DataFrame) -> DataFrame:
    """Count students per activity in ``series`` and enrolled class. Class sizes are aggregated once, before the join."""
    class_sizes = (
        records["enrolments"]
        .filter(has_status(CURRENT))
        .groupBy(col("e_module").alias("module_id"))
        .agg(count_distinct("e_student").cast("int").alias("no_of_students"))
    )
    links = filter_known_modules(
        module_links(records).join(series, "activity_id", "left_semi"), records
    )
    skewed_keys = records.hot_keys("module_activities", "ma_activitymodule")
    headcounts = salted_join(links, class_sizes, ["module_id"], hot=skewed_keys)
    return headcounts.select("activity_id", "module_id", "no_of_students")


def combined_headcounts(records: Records, class_links: DataFrame) -> DataFrame:
    """Count distinct students per activity across its classes. ``class_links`` must already be deduplicated."""
    valid_links = filter_known_modules(class_links, records)
    counts = count_distinct_members(
        valid_links, rosters(records), "activity_id", "module_id", "student_id"
    )
    return counts.selectExpr("activity_id", "int(members) AS no_of_students")
