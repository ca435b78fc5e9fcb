"""Time at current address and programme start years for cohort students."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull

from rollbook.clock import dated
from rollbook.functions.dates import days_between, moment
from rollbook.functions.enrolments import CURRENT, PROGRAMME, has_status, has_type
from rollbook.functions.periods import not_ended
from rollbook.operators.skew import salted_join
from rollbook.plans.audit.changes import get_first_inserts
from rollbook.plans.learners.cohort import cohort_students
from rollbook.sources.records import Records, Source, open_records


@dated
def time_at_address(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Return the number of days each cohort student has lived at their current address.

    An address with no start date falls back to its first insert in the audit trail. The trail is aggregated to
    one row per such address before the join, and hot address keys are salted, so a shared address such as a hall
    of residence never causes a many-to-many join between residents and audit rows.
    """
    records = open_records(spark, source)
    student_addresses = (
        cohort_students(records)
        .filter(has_current_address(as_of))
        .select("student_id", col("p_personaddress").alias("sat_id"), "address.*")
    )
    undated_address_ids = (
        student_addresses.filter("a_start IS NULL").select("sat_id").distinct()
    )
    first_inserts = get_first_inserts(records["audit_trail"]).join(
        undated_address_ids, "sat_id", "left_semi"
    )
    hot_keys = records.hot_keys("students", "p_personaddress")
    return salted_join(
        student_addresses, first_inserts, ["sat_id"], "left", hot_keys
    ).select(
        col("student_id").alias("StudentID"),
        "a_name",
        "a_reference",
        days_between(coalesce("a_start", "first_inserted"), moment(as_of)).alias(
            "TimeAtAddress"
        ),
    )


def first_year_started(spark: SparkSession, source: Source) -> DataFrame:
    """Return the academic year in which each cohort student started their earliest current programme.

    ``student_offset`` is that year minus the current one: 0 for a new student, negative for a continuing one.
    """
    records = open_records(spark, source)
    cohort_ids = cohort_students(records).select(col("student_id").alias("StudentID"))
    return (
        programme_start_years(records)
        .filter("from_year IS NOT NULL")
        .join(cohort_ids, "StudentID", "left_semi")
    )


def programme_start_years(records: Records) -> DataFrame:
    """Return the earliest start year of each student's current programmes; null if all start outside the calendar."""
    return (
        records["enrolments"]
        .filter(has_type(PROGRAMME) & has_status(CURRENT))
        .groupBy(col("e_student").alias("StudentID"))
        .agg(F.min(records.calendar.year_of("e_start")).alias("from_year"))
        .withColumn("student_offset", col("from_year") - records.year.start_year)
    )


def has_current_address(as_of: datetime) -> Column:
    return (
        isnotnull("p_personaddress")
        & isnotnull("address")
        & not_ended("address.a_end", as_of)
    )
