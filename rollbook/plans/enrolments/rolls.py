"""Enrolment dates, durations, headcounts and class registers."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    percentile_approx,
    sequence,
    struct,
    trim,
)

from rollbook.clock import dated
from rollbook.functions.dates import age_at, to_date, days_between, moment
from rollbook.functions.enrolments import (
    CLASS,
    PROGRAMME,
    STATUSES,
    TYPES,
    has_status,
    has_type,
    is_live,
)
from rollbook.functions.nulls import is_true
from rollbook.functions.periods import Span
from rollbook.operators.intervals import coverage_changes
from rollbook.operators.ordered import with_window_columns, row_number
from rollbook.plans.learners.cohort import student_label
from rollbook.plans.links import filter_known_modules, rosters
from rollbook.sources.records import Source, open_records

# Accuracy for percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def enrolment_academic_year(spark: SparkSession, source: Source) -> DataFrame:
    """Return the academic year, duration in days and live flag of each enrolment that starts within the calendar."""
    records = open_records(spark, source)
    return (
        records["enrolments"]
        .withColumn("ay_startyear", records.calendar.year_of("e_start"))
        .filter("ay_startyear IS NOT NULL")
        .select(
            "e_id",
            "ay_startyear",
            (col("ay_startyear") - records.year.start_year).alias("year_offset"),
            days_between("e_start", "e_end").alias("enrolment_days"),
            is_true(is_live(records.year)).alias("is_live"),
        )
    )


def approx_enrolment_length_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate quantiles of enrolment duration in days by type and status, excluding negative durations."""
    percentiles = (10, 50, 90, 99)
    quantiles = percentile_approx(
        "days", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    return (
        open_records(spark, source)["enrolments"]
        .withColumn("days", days_between("e_start", "e_end"))
        .filter(has_type(*TYPES) & has_status(*STATUSES) & (col("days") >= 0))
        .groupBy("e_type", "e_status")
        .agg(
            count("*").alias("n"),
            *(quantiles[i].alias(f"p{pct}") for i, pct in enumerate(percentiles)),
        )
    )


def daily_on_roll(spark: SparkSession, source: Source) -> DataFrame:
    """Count the students on a programme, the joiners and the leavers for each day of the calendar.

    To avoid exploding programmes to one row per day, each student's programme intervals are merged into join and
    leave events. The headcount is the cumulative sum of joiners minus leavers.
    """
    records = open_records(spark, source)
    first_day = min(year.start for year in records.calendar.years).date()
    last_day = max(year.end for year in records.calendar.years).date()
    day_before_start = first_day - timedelta(days=1)
    intervals = (
        records["enrolments"]
        .filter(has_type(PROGRAMME) & isnotnull("e_student") & isnotnull("e_start"))
        .select(
            "e_student",
            greatest(to_date("e_start"), lit(day_before_start)).alias("joins"),
            date_add(least(to_date("e_end"), lit(last_day)), 1).alias("leaves"),
        )
        .filter("joins < leaves")
    )
    daily_changes = (
        coverage_changes(intervals, ["e_student"], Span.of("joins", "leaves"))
        .groupBy(col("point").alias("roll_date"))
        .agg(
            count_if("covered").alias("joiners"),
            count_if(~col("covered")).alias("leavers"),
        )
    )
    return _with_running_roll(daily_changes, day_before_start, last_day).filter(
        col("roll_date") >= first_day
    )


@dated
def class_registers(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Return class registers, numbered by surname and first name, with each student's age and emergency phone."""
    records = open_records(spark, source)
    phones = array("nok.nok_phone", "nok.nok2_phone", "contact.student_home_phone")
    sort_key = struct(
        isnull("surname"),
        lower(trim("surname")),
        isnull("first_name"),
        lower(trim("first_name")),
    )
    students = records["students"].select(
        "student_id",
        sort_key.alias("sort_key"),
        student_label().alias("student_label"),
        age_at("dob", moment(as_of)).alias("age"),
        get(F.filter(phones, lambda phone: phone.rlike("[0-9]")), 0).alias(
            "emergency_phone"
        ),
    )
    registers = with_window_columns(
        filter_known_modules(rosters(records, CLASS), records).join(
            students, "student_id"
        ),
        key=["module_id"],
        order=["sort_key", "student_id"],
        hot=records.hot_keys("enrolments", "e_module"),
        line_no=row_number(),
    )
    return registers.select(
        col("module_id").alias("class_id"),
        "student_id",
        "line_no",
        "student_label",
        "age",
        "emergency_phone",
    )


def module_rolls(enrolments: DataFrame, day: date) -> DataFrame:
    """Count the distinct ``students`` per module whose enrolment spans ``day``, regardless of status."""
    spans_day = (to_date("e_start") <= day) & (
        isnull("e_end") | (to_date("e_end") >= day)
    )
    return (
        enrolments.filter(spans_day & isnotnull("e_module") & isnotnull("e_student"))
        .groupBy(col("e_module").alias("module_id"))
        .agg(count_distinct("e_student").alias("students"))
    )


def _with_running_roll(
    daily_changes: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute the daily headcount as a running sum partitioned by calendar year, plus the total of earlier years."""
    day_offsets = daily_changes.sparkSession.range((last_day - first_day).days + 1)
    date_spine = day_offsets.select(
        date_add(lit(first_day), col("id").cast("int")).alias("roll_date")
    )
    net_change = col("joiners") - col("leavers")
    later_years = explode(sequence(F.year("roll_date") + 1, lit(last_day.year)))
    opening_balances = (
        daily_changes.filter(F.year("roll_date") < last_day.year)
        .withColumn("year", later_years)
        .groupBy("year")
        .agg(F.sum(net_change).alias("opening"))
    )
    running_total = col("opening") + F.sum(net_change).over(
        Window.partitionBy("year").orderBy("roll_date")
    )
    return (
        date_spine.withColumn("year", F.year("roll_date"))
        .join(daily_changes, "roll_date", "left")
        .join(opening_balances, "year", "left")
        .fillna(0)
        .select("roll_date", running_total.alias("on_roll"), "joiners", "leavers")
    )
