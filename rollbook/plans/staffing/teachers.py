"""Reports on appointed teachers and their current activities and class assignments."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bool_or,
    col,
    count_distinct,
    explode_outer,
    forall,
    isnotnull,
    isnull,
    when,
)

from rollbook.clock import dated
from rollbook.functions.nulls import count_entries
from rollbook.functions.periods import in_progress, not_ended
from rollbook.functions.text import flag_label
from rollbook.operators.lookups import decode
from rollbook.operators.skew import (
    find_self_join_hot_keys,
    left_join_skewed_right,
    salted_fanout_join,
)
from rollbook.plans.links import all_module_links, all_staff_links, with_classes
from rollbook.sources.records import Records, Source, open_records

TEACHER_GRADE = "TE"

CLASS_ACTIVITY_COLUMNS = (
    "class_id",
    "staff_id",
    "from_date",
    "to_date",
    "activity_id",
    "activity_name",
    "activity_start",
    "activity_end",
    "activity_weekpattern",
)


@dated
def appointed_teachers(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Return staff with a teaching appointment that has not ended.

    ``appointed_until`` is the latest end date, or null if any of the appointments is open-ended.
    """
    return (
        open_records(spark, source)["staff"]
        .withColumn(
            "ends",
            F.filter(teaching_appointment_ends(), lambda end: not_ended(end, as_of)),
        )
        .filter(count_entries("ends") > 0)
        .select(
            "staff_id",
            "staff_reference",
            count_entries("ends").alias("appointments"),
            when(forall("ends", isnotnull), array_max("ends")).alias("appointed_until"),
        )
    )


@dated
def teacher_activities(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Return this year's unfinished activities for appointed teachers, with class, level group and programme year.

    The result has one row per staff link, class link and programme year of that class. Unmatched columns are null.
    """
    records = open_records(spark, source)
    activities = records["activities"].filter(
        records.year.contains("a_start") & not_ended("a_end", as_of)
    )
    classes = decode(
        records["modules"], records["valid_codes"], "level", "m_level", "level_group"
    )
    staffed_activities = (
        all_staff_links(records)
        .join(appointed_teachers(spark, records, as_of), "staff_id", "left_semi")
        .join(activities.withColumnRenamed("a_id", "activity_id"), "activity_id")
    )
    return (
        with_classes(staffed_activities, all_module_links(records), records)
        .join(classes.withColumnRenamed("m_id", "module_id"), "module_id", "left")
        .select(
            "staff_id",
            "m_reference",
            explode_outer("year_of_program").alias("year_of_program"),
            col("m_level").alias("class_level"),
            "level_group",
            "activity_id",
            "a_start",
            "a_end",
            "a_name",
            "a_weekpattern",
        )
    )


@dated
def teacher_class_activities(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Join each current class assignment to all of its teacher's in-progress activities, regardless of class.

    Duplicate links between a class and an activity produce duplicate rows.
    """
    records = open_records(spark, source)
    activities = _running_activities_of_staff(records, as_of)
    assignments = current_assignments(records, as_of)
    staff_ids = (
        all_staff_links(records)
        .select("staff_id")
        .union(assignments.select("staff_id"))
        .dropna()
    )
    pairs = salted_fanout_join(
        activities,
        assignments,
        ["staff_id"],
        find_self_join_hot_keys(staff_ids, "staff_id"),
    )
    hot_link_keys = records.hot_keys(
        "module_activities", "ma_activitymodule", "ma_activity"
    )
    joined = left_join_skewed_right(
        pairs, _class_links(records), ["class_id", "activity_id"], hot_link_keys
    )
    return joined.select(*CLASS_ACTIVITY_COLUMNS)


@dated
def teacher_class_linked_activities(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Join each current class assignment to its teacher's in-progress activities for that class only.

    Activities are joined to their classes first to avoid a classes-by-activities fan-out per teacher.
    """
    records = open_records(spark, source)
    return (
        _running_activities_of_staff(records, as_of)
        .join(_class_links(records), "activity_id")
        .join(current_assignments(records, as_of), ["class_id", "staff_id"])
        .select(*CLASS_ACTIVITY_COLUMNS)
    )


@dated
def class_assignment_mismatches(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Return mismatches between class assignments and the timetable, one row per staff member and class.

    'not_timetabled' means assigned to a class but linked to none of its in-progress activities; 'not_assigned' is
    the reverse.
    """
    records = open_records(spark, source)
    keys = ["staff_id", "class_id"]
    assignments = current_assignments(records, as_of).select(*keys)
    timetabled = _running_activities_of_staff(records, as_of).join(
        _class_links(records), "activity_id"
    )
    return (
        assignments.unionByName(
            timetabled.select(*keys, "activity_id"), allowMissingColumns=True
        )
        .dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            bool_or(isnull("activity_id")).alias("assigned"),
            count_distinct("activity_id").alias("activities"),
        )
        .filter("assigned != (activities > 0)")
        .select(
            *keys,
            flag_label(col("assigned"), "not_timetabled", "not_assigned").alias(
                "mismatch"
            ),
            "activities"
        )
    )


def current_assignments(records: Records, as_of: datetime) -> DataFrame:
    """Return this year's staff-to-class assignments that are in progress at ``as_of``."""
    is_current_year = col("class_year") == records.year.start_year
    return records["class_teachers"].filter(
        is_current_year & in_progress("from_date", "to_date", as_of)
    )


def teaching_appointment_ends() -> Column:
    """Return an array of a staff member's teaching appointment end dates, with null for open-ended appointments."""
    return F.filter(
        "appointments", lambda appointment: appointment.a_grade == TEACHER_GRADE
    ).a_end


def _running_activities_of_staff(records: Records, as_of: datetime) -> DataFrame:
    return (
        records["activities"]
        .filter(
            in_progress("a_start", "a_end", as_of)
            & records.year.contains_either("a_start", "a_end")
        )
        .selectExpr(
            "a_id AS activity_id",
            "a_name AS activity_name",
            "a_start AS activity_start",
            "a_end AS activity_end",
            "a_weekpattern AS activity_weekpattern",
        )
        .join(all_staff_links(records), "activity_id")
    )


def _class_links(records: Records) -> DataFrame:
    return all_module_links(records).withColumnRenamed("module_id", "class_id")
