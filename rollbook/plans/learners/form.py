"""The learner enrolment form: a denormalised report of student details joined to their courses."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    array_repeat,
    col,
    explode_outer,
    flatten,
    lit,
)

from rollbook.clock import dated
from rollbook.functions.nulls import count_entries
from rollbook.plans.learners import cohort, courses
from rollbook.plans.learners.history import programme_start_years, time_at_address
from rollbook.sources.records import Records, Source, open_records


@dated
def learner_enrolment_form(
    spark: SparkSession,
    source: Source,
    as_of: datetime | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """Build the 83-column enrolment form for every cohort student on a current programme.

    One row per student and live course, or one with null course columns if the student has none. As on the published
    form, multiple periodic records, application forms, hours entries and applications each fan out the rows. The
    periodic record factor is squared for a student with an application form. See ``form_fanout_audit`` for a breakdown.

    Applications default to the current year's, unless a ``pattern`` for their references is given.
    """
    records = open_records(spark, source)
    periodic_count = count_entries(cohort.periodic_records(records.year))
    return _build_enrolment_form(
        records,
        as_of,
        students=cohort.explode_periodic_records(
            cohort.cohort_students(records), records.year
        ),
        live_courses=courses.live_courses(records),
        forms=flatten(array_repeat(cohort.application_forms(), periodic_count)),
        applications=cohort.applications_matching(
            pattern or records.year.application_pattern
        ),
    )


@dated
def learner_enrolment_form_corrected(
    spark: SparkSession,
    source: Source,
    as_of: datetime | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """Build the enrolment form with exactly one row per student and course, so that its hours can be summed.

    Uses the application form and the application with the highest id, and the maximum hours entry.
    """
    records = open_records(spark, source)
    return _build_enrolment_form(
        records,
        as_of,
        students=cohort.cohort_students(records),
        live_courses=courses.keep_max_hours_entry(courses.live_courses(records)),
        forms=array(array_max(cohort.application_forms())),
        applications=array(
            array_max(
                cohort.applications_matching(
                    pattern or records.year.application_pattern
                )
            )
        ),
    )


def _build_enrolment_form(
    records: Records,
    as_of: datetime,
    students: DataFrame,
    live_courses: DataFrame,
    forms: Column,
    applications: Column,
) -> DataFrame:
    """Build the form, shuffling the wide student rows once by student id and exploding their arrays after the joins."""
    address_durations = time_at_address(records.spark, records, as_of).select(
        "StudentID", "TimeAtAddress"
    )
    course_details = courses.with_planned_hours(
        courses.with_learning_aims(live_courses, records), records.year
    )
    profiles = (
        cohort.with_profile(students, records, as_of)
        .withColumns({"forms": forms, "applications": applications})
        .join(
            programme_start_years(records).filter("from_year IS NOT NULL"), "StudentID"
        )
        .join(address_durations, "StudentID", "left")
    )
    form_rows = (
        courses.left_join_courses(profiles, course_details, records)
        .withColumn("form", explode_outer("forms"))
        .withColumn("application", explode_outer("applications"))
    )
    student_id, academic_year, *personal_details = cohort.PROFILE_COLUMNS
    # These two columns are filled in manually by the member of staff who enrols the student.
    placeholder_cols = [
        lit(None).cast("int").alias(name)
        for name in ("EnrolmentStaffId", "EnrolmentStaffReference")
    ]
    return cohort.with_application_flags(form_rows, records).select(
        student_id,
        academic_year,
        col("from_year").alias("startYear"),
        "prog_start_year",
        *personal_details,
        *cohort.FLAG_COLUMNS,
        "TimeAtAddress",
        *cohort.contact_columns(),
        *courses.AIM_COLUMNS,
        *courses.MODULE_COLUMNS,
        *courses.HOURS_COLUMNS,
        col("application.sa_id").alias("ApplicationId"),
        col("application.sa_reference").alias("ApplicationReference"),
        *placeholder_cols,
        col(academic_year).alias("ay_startyear"),
        "from_year",
        *courses.study_year_hours(),
    )
