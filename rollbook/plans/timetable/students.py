"""Student timetable reports. A student attends the activities of every module they are currently enrolled on."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    greatest,
    isnull,
    struct,
    try_divide,
    when,
)

from rollbook.clock import dated, get_week_start
from rollbook.functions.dates import to_date, minutes_between
from rollbook.functions.enrolments import COURSE
from rollbook.functions.nulls import fill_null
from rollbook.functions.weeks import earliest_week
from rollbook.operators.ordered import max_before, with_window_columns
from rollbook.operators.recurrence import (
    clashing_series,
    explode_lessons,
    timestamp_in_week,
)
from rollbook.operators.sets import deduplicate_groups
from rollbook.operators.skew import (
    find_self_join_hot_keys,
    salted_join,
    with_group_aggregates,
)
from rollbook.plans import links
from rollbook.plans.learners.cohort import cohort_students
from rollbook.plans.timetable.lessons import lesson_series, filter_weeks, weeks_around
from rollbook.scratch import stage
from rollbook.sources.records import Records, Source, open_records


@dated
def student_week_timetable(
    spark: SparkSession,
    source: Source,
    week_start: date | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return each student's lessons for one week, with the gap since the day's earlier lessons ended.

    ``week_start`` defaults to the week of ``as_of``. ``gap_minutes`` is null for the first lesson of a day and
    negative for a clash.
    """
    records = open_records(spark, source)
    series = filter_weeks(
        lesson_series(records, "a_name"),
        weeks_around(records.year, week_start or get_week_start(as_of)),
    )
    class_lessons = links.module_links(records).join(
        explode_lessons(series, records.year.first_monday), "activity_id"
    )
    lesson_columns = [
        "student_id",
        "activity_id",
        "lesson_start",
        "lesson_end",
        col("a_name").alias("activity_name"),
    ]
    student_lessons = (
        links.join_enrolled_students(class_lessons, records)
        .select(*lesson_columns)
        .distinct()
    )
    with_previous_end = with_window_columns(
        student_lessons.withColumn("day", to_date("lesson_start")),
        key=["student_id"],
        order=["lesson_start", "activity_id"],
        hot=records.hot_keys("enrolments", "e_student"),
        latest=max_before(struct("day", "lesson_end")),
    )
    gap = when(
        col("latest.day") == col("day"),
        minutes_between("latest.lesson_end", "lesson_start"),
    )
    return with_previous_end.select(*student_lessons.columns, gap.alias("gap_minutes"))


def student_clashes(spark: SparkSession, source: Source) -> DataFrame:
    """Return overlapping activity pairs that share students, with the student count, clash count and first clash.

    Students on the same modules have the same clashes, so clashes are computed once per distinct module set.
    """
    records = open_records(spark, source)
    rosters = deduplicate_groups(links.rosters(records), "student_id", "module_id")
    student_key = ["student_id", "equals"]
    class_series = links.module_links(records).join(
        lesson_series(records), "activity_id"
    )
    bookings = stage(
        salted_join(rosters, class_series, ["module_id"]).drop("module_id").distinct()
    )
    return (
        clashing_series(
            bookings,
            student_key,
            "activity_id",
            find_self_join_hot_keys(bookings, *student_key),
        )
        .groupBy(
            col("a.id").alias("activity_a"),
            col("b.id").alias("activity_b"),
            greatest("a.start_minute", "b.start_minute").alias("clash_minute"),
            "weeks",
        )
        .agg(F.sum("equals").alias("students"))
        .select(
            "activity_a",
            "activity_b",
            "students",
            bit_count("weeks").cast("long").alias("clashing_lessons"),
            timestamp_in_week(
                earliest_week("weeks"), "clash_minute", records.year.first_monday
            ).alias("first_clash"),
        )
    )


def planned_vs_timetabled_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each cohort student's planned first-year course hours with their timetabled time, for funding audits.

    ``coverage`` is timetabled hours divided by planned hours, or null if no hours are planned.
    """
    records = open_records(spark, source)
    course_hours = (
        records["modules"]
        .filter("mi_planlearnhoursyear1 > 0")
        .withColumnRenamed("m_id", "module_id")
    )
    planned = (
        links.rosters(records, COURSE)
        .join(course_hours, "module_id")
        .groupBy("student_id")
        .agg(F.sum("mi_planlearnhoursyear1").alias("planned_hours"))
    )
    return (
        cohort_students(records)
        .join(planned, "student_id", "left")
        .join(_timetabled_minutes(records), "student_id", "left")
        .select(
            "student_id",
            fill_null("planned_hours", 0).cast("decimal(20,2)").alias("planned_hours"),
            fill_null("timetabled_minutes", 0).alias("timetabled_minutes"),
        )
        .withColumn(
            "coverage",
            try_divide(
                col("timetabled_minutes") / 60, col("planned_hours").cast("double")
            ),
        )
    )


def _timetabled_minutes(records: Records) -> DataFrame:
    """Sum each student's minutes for the year, counting an activity once even if two of their classes attend it.

    Only activities shared between classes can be duplicated for a student. The rest (the vast majority) are
    pre-aggregated per class before the join to students.
    """
    activities = lesson_series(records).selectExpr(
        "activity_id", "bit_count(weeks) * minutes AS minutes"
    )
    class_links = links.module_links(records).join(activities, "activity_id")
    skewed_keys = records.hot_keys("module_activities", "ma_activity")
    per_class = (
        with_group_aggregates(
            class_links, ["activity_id"], skewed_keys, classes=count("*")
        )
        .groupBy(
            "module_id",
            when(col("classes") > 1, col("activity_id")).alias("shared_activity"),
        )
        .agg(F.sum("minutes").alias("minutes"))
    )
    return (
        links.join_enrolled_students(per_class, records)
        .withColumn("module_id", when(isnull("shared_activity"), col("module_id")))
        .distinct()
        .groupBy("student_id")
        .agg(F.sum("minutes").alias("timetabled_minutes"))
    )
