"""Reports on application and programme outcomes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    exists,
    explode,
    isnotnull,
    lit,
    median,
    right,
    struct,
    when,
)

from rollbook.functions.dates import days_between
from rollbook.functions.enrolments import (
    COMPLETED,
    PROGRAMME,
    WITHDRAWN,
    has_status,
    has_type,
)
from rollbook.functions.nulls import fill_null
from rollbook.functions.text import normalise_lower, normalise_upper
from rollbook.operators.lookups import decode
from rollbook.operators.ordered import next_value, with_window_columns
from rollbook.operators.skew import hot_keys
from rollbook.sources.records import Source, open_records


def programme_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Return programme starters, completions, withdrawals and retention rate by start year and level group.

    The median time to withdrawal is exact. It needs one counter per distinct number of days, not one per row.
    """
    records = open_records(spark, source)
    duration_days = days_between("e_start", "e_end")
    programmes = (
        records["enrolments"]
        .filter(has_type(PROGRAMME))
        .withColumn("ay_startyear", records.calendar.year_of("e_start"))
        .filter("ay_startyear IS NOT NULL")
    )
    starter_count = count("*")
    withdrawn_count = count_if(has_status(WITHDRAWN))
    return (
        decode(programmes, records["valid_codes"], "level", "e_level", "level_group")
        .groupBy(
            "ay_startyear", fill_null("level_group", "Unknown").alias("level_group")
        )
        .agg(
            starter_count.alias("starters"),
            count_if(has_status(COMPLETED)).alias("completed"),
            withdrawn_count.alias("withdrawn"),
            (1 - withdrawn_count / starter_count).alias("retention"),
            median(
                when(has_status(WITHDRAWN) & (duration_days >= 0), duration_days)
            ).alias("median_days_to_withdrawal"),
        )
    )


def level_progression(spark: SparkSession, source: Source) -> DataFrame:
    """Count level transitions after a completed programme. ``to_level`` is null if the student starts no later one.

    Programmes with the same student and start time are deduplicated, keeping the lowest ``e_id``.
    """
    enrolments = open_records(spark, source)["enrolments"]
    programmes = enrolments.filter(
        has_type(PROGRAMME) & isnotnull("e_student") & isnotnull("e_start")
    )
    level = fill_null(normalise_upper("e_level"), "UNKNOWN").alias("from_level")
    programme_starts = (
        programmes.groupBy("e_student", "e_start")
        .agg(F.min(struct("e_id", "e_status", level)).alias("first"))
        .select("e_student", "e_start", "first.*")
    )
    hot_students = hot_keys(programmes, "e_student")
    return (
        with_window_columns(
            programme_starts,
            ["e_student"],
            ["e_start"],
            hot_students,
            to_level=next_value("from_level"),
        )
        .filter(has_status(COMPLETED))
        .groupBy("from_level", "to_level")
        .agg(count("*").alias("moves"))
        .withColumn(
            "share",
            col("moves") / F.sum("moves").over(Window.partitionBy("from_level")),
        )
    )


def application_conversion(spark: SparkSession, source: Source) -> DataFrame:
    """Return, by year and previous school, the number and share of applicants who started a programme that year."""
    records = open_records(spark, source)
    years = lit([year.start_year for year in records.calendar.years]).cast("array<int>")

    def has_application_for(year: Column) -> Column:
        prefix = concat(right(year.cast("string"), lit(2)), lit("/"))
        return exists(
            "applications.sa_reference", lambda reference: reference.startswith(prefix)
        )

    applicants = records["students"].select(
        "student_id",
        explode(F.filter(years, has_application_for)).alias("ay_startyear"),
        normalise_lower("previous_school").alias("school"),
    )
    starters = (
        records["enrolments"]
        .filter(has_type(PROGRAMME))
        .groupBy(
            col("e_student").alias("student_id"),
            records.calendar.year_of("e_start").alias("ay_startyear"),
        )
        .agg(count("*").alias("programmes"))
    )
    return (
        applicants.join(starters, ["student_id", "ay_startyear"], "left")
        .groupBy("ay_startyear", "school")
        .agg(count("*").alias("applicants"), count("programmes").alias("enrolled"))
        .withColumn("conversion", col("enrolled") / col("applicants"))
    )
