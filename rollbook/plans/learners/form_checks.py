"""Data quality checks for the enrolment form: excluded students, row fan-out, missing details and incorrect hours."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    lit,
    when,
)

from rollbook.functions.enrolments import (
    COURSE,
    MAIN_AIM,
    PROGRAMME,
    T_LEVEL,
    has_type,
    is_live,
    planned_hours_entries,
)
from rollbook.functions.nulls import count_entries, is_true, fill_null
from rollbook.functions.text import is_blank
from rollbook.plans.learners import cohort
from rollbook.plans.learners.courses import live_courses
from rollbook.plans.learners.history import programme_start_years
from rollbook.plans.learners.identity import learner_number
from rollbook.sources.records import Source, open_records

TOTAL_HOURS_TYPE = "decimal(20,2)"


def form_exclusions(spark: SparkSession, source: Source) -> DataFrame:
    """Return students excluded from the enrolment form, with the first check that each one fails."""
    records = open_records(spark, source)
    cohort_reason = (
        when(~is_true(col("student_status").isin(*cohort.COHORT_STATUSES)), "status")
        .when(isnull("category"), "no_category")
        .when(col("category").isin(*cohort.EXCLUDED_CATEGORIES), "excluded_category")
        .when(count_entries(cohort.periodic_records(records.year)) == 0, "no_periodic")
    )
    programme_reason = when(isnull("StudentID"), "no_current_programme").when(
        isnull("from_year"), "start_outside_calendar"
    )
    return (
        records["students"]
        .select("student_id", cohort_reason.alias("reason"))
        .join(
            programme_start_years(records),
            col("student_id") == col("StudentID"),
            "left",
        )
        .select("student_id", coalesce("reason", programme_reason).alias("reason"))
        .filter("reason IS NOT NULL")
    )


def form_fanout_audit(
    spark: SparkSession, source: Source, pattern: str | None = None
) -> DataFrame:
    """Return students with more enrolment form rows than courses, and the record counts that cause the fan-out.

    The row count is derived from those counts, without building the form.
    """
    records = open_records(spark, source)
    pattern = pattern or records.year.application_pattern
    student_counts = cohort.cohort_students(records).select(
        col("student_id").alias("StudentID"),
        count_entries(cohort.periodic_records(records.year))
        .cast("long")
        .alias("periodic_rows"),
        count_entries(cohort.application_forms()).cast("long").alias("addapp_entries"),
        count_entries(cohort.applications_matching(pattern))
        .cast("long")
        .alias("application_rows"),
    )
    course_counts = (
        live_courses(records)
        .groupBy("StudentID")
        .agg(
            count("*").alias("courses"),
            F.sum(greatest(count_entries("hours_entries"), lit(1))).alias("hours_rows"),
        )
    )
    return (
        student_counts.join(
            programme_start_years(records).filter("from_year IS NOT NULL"),
            "StudentID",
            "left_semi",
        )
        .join(course_counts, "StudentID", "left")
        .fillna(0, ["courses", "hours_rows"])
        .selectExpr(
            "StudentID AS student_id",
            "periodic_rows",
            "addapp_entries",
            "courses",
            "hours_rows",
            "application_rows",
            """periodic_rows * greatest(1, periodic_rows * addapp_entries)
               * greatest(1, hours_rows) * greatest(1, application_rows) AS form_rows""",
        )
        .filter("form_rows > greatest(1, courses)")
    )


def form_missing_details(spark: SparkSession, source: Source) -> DataFrame:
    """Return the required form details that each cohort student is missing, one row per item."""
    missing_checks = {
        "dob": isnull("dob"),
        "learner_number": learner_number().isNull(),
        "address": is_blank("contact.student_address")
        | is_blank("contact.student_postcode"),
        "phone": is_blank("contact.mobile_number")
        & is_blank("contact.student_home_phone"),
        "kin_phone": is_blank("nok.nok_phone") & is_blank("nok.nok2_phone"),
        "addapp": count_entries(cohort.application_forms()) == 0,
    }
    missing_items = array_compact(
        array(*(when(is_missing, item) for item, is_missing in missing_checks.items()))
    )
    return cohort.cohort_students(open_records(spark, source)).select(
        "student_id", explode(missing_items).alias("item")
    )


def tlevel_funding_check(spark: SparkSession, source: Source) -> DataFrame:
    """Return live T-Levels whose hours the form would drop or double-count.

    A valid T-Level has exactly one main aim and exactly one hours entry, which must be positive.
    """
    records = open_records(spark, source)
    live_enrolments = records["enrolments"].filter(is_live(records.year))
    main_aim_counts = (
        live_enrolments.filter(has_type(COURSE) & (col("ei_ilraimtype") == MAIN_AIM))
        .groupBy(col("e_parent").alias("e_id"))
        .agg(count("*").alias("main_aims"))
    )
    zero = lit(0).cast(TOTAL_HOURS_TYPE)
    total_hours = aggregate(
        "entries", zero, lambda acc, hours: (acc + hours).cast(TOTAL_HOURS_TYPE)
    )
    return (
        live_enrolments.filter(has_type(PROGRAMME) & (col("e_level") == T_LEVEL))
        .select(
            "e_id", "e_student", planned_hours_entries(records.year).alias("entries")
        )
        .join(main_aim_counts, "e_id", "left")
        .select(
            "e_id",
            "e_student",
            fill_null("main_aims", 0).alias("main_aims"),
            count_entries("entries").cast("long").alias("hours_entries"),
            coalesce(total_hours, zero).alias("total_hours"),
        )
        .filter("main_aims != 1 OR hours_entries != 1 OR total_hours <= 0")
    )
