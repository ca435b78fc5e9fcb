"""Data quality checks that explain why an activity is missing from some reports or has no lessons."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from rollbook.clock import dated
from rollbook.functions.dates import minute_of_day
from rollbook.functions.nulls import is_true, fill_null
from rollbook.functions.periods import in_progress, not_ended
from rollbook.plans.timetable.lessons import with_weekly_series
from rollbook.sources.calendar import PlanningWindow
from rollbook.sources.records import Source, open_records


@dated
def activity_date_tests(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Evaluate each date predicate used by the reports for every activity. Null results are returned as false."""
    records = open_records(spark, source)
    window = PlanningWindow.read(records["timeslots"], as_of, required=False)
    predicates = {
        "not_ended": not_ended("a_end", as_of),
        "in_progress": in_progress("a_start", "a_end", as_of),
        "starts_in_year": records.year.contains("a_start"),
        "endpoint_in_year": records.year.contains_either("a_start", "a_end"),
        "in_horizon": window.is_reached_by("a_start", "a_end", records.year),
    }
    return records["activities"].select(
        col("a_id").alias("activity_id"),
        *(is_true(predicate).alias(name) for name, predicate in predicates.items())
    )


def week_pattern_check(spark: SparkSession, source: Source) -> DataFrame:
    """Return this year's activities with invalid or suspect dates or week patterns, and the first check each fails."""
    records = open_records(spark, source)
    activities = records["activities"].filter(
        isnull("a_start") | records.year.contains("a_start")
    )
    fault = (
        when(isnull("a_start"), "no_start")
        .when(isnull("a_end"), "no_end")
        .when(col("a_end") < col("a_start"), "ends_before_start")
        .when(fill_null("a_weekpattern", "") == "", "no_pattern")
        .when(col("a_weekpattern").rlike("[^01]"), "bad_character")
        .when(col("minutes") == 0, "zero_length")
        .when(col("weeks") == 0, "no_lessons")
        .when(minute_of_day("a_end") < minute_of_day("a_start"), "overnight")
    )
    return (
        with_weekly_series(activities, records.year)
        .select(col("a_id").alias("activity_id"), "a_reference", fault.alias("fault"))
        .filter("fault IS NOT NULL")
    )
