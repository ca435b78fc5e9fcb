"""Forecast student demand for each course."""

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, greatest, lit

from rollbook.functions.enrolments import COURSE, has_type
from rollbook.models.results import publish_predictions
from rollbook.scratch import scratch_folder, scratch_scope, stage
from rollbook.sources.records import Records, Source, open_records

# The prior is that a course keeps its latest relative size. The ridge penalty shrinks the weights towards it.
PRIOR_WEIGHTS = np.array([1.0, 0.0, 0.0])
RIDGE = 0.5

# Student count at which observed growth gets a credibility weight of 0.5. A college's first full year can be hundreds
# of times larger than the sparse data before it, and that jump does not predict the following year.
HALF_CREDIBLE_STUDENTS = 10


def course_demand_forecast(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Forecast this year's student count for each course that ran last year, using only earlier years.

    The average course is assumed to grow at last year's rate. A course's size relative to the average is predicted by
    a ridge regression on its latest and cumulative relative sizes, trained with last year as the label. With less
    history, both estimates shrink towards a naive baseline that repeats last year. The metrics are the mean absolute
    errors of the forecast and of that baseline.
    """
    records = open_records(spark, source)
    target = target or scratch_folder(spark, "demand-forecast")
    with scratch_scope(spark):
        demand = stage(yearly_demand(records))
        year = records.year.start_year
        forecasts = stage(
            _forecast(
                _build_course_history(demand, year - 1),
                _build_course_history(demand, year),
            )
        )
        metrics = forecasts.selectExpr(
            "avg(abs(forecast - actual_students)) AS forecast_error",
            "avg(abs(last_year_students - actual_students)) AS last_year_error",
        )
        return publish_predictions(forecasts, target, metrics.first().asDict())


def yearly_demand(records: Records) -> DataFrame:
    """Count the distinct ``students`` starting each course, by course reference and academic ``year``."""
    return (
        records["enrolments"]
        .filter(has_type(COURSE))
        .join(
            records["modules"].filter("m_reference IS NOT NULL"),
            col("e_module") == col("m_id"),
        )
        .groupBy("m_reference", records.calendar.year_of("e_start").alias("year"))
        .agg(count_distinct("e_student").alias("students"))
    )


def _build_course_history(demand: DataFrame, year: int) -> DataFrame:
    """Return historical student counts and the actual count for ``year``, for courses that ran the year before."""
    return (
        demand.groupBy("m_reference")
        .agg(
            expr(f"sum(if(year = {year - 1}, students, 0)) AS last_year_students"),
            expr(f"sum(if(year < {year}, students, 0)) AS students_so_far"),
            expr(f"sum(if(year = {year}, students, 0)) AS actual_students"),
        )
        .filter("last_year_students > 0")
    )


def _forecast(train_df: DataFrame, current_df: DataFrame) -> DataFrame:
    train_stats = _compute_averages(train_df)
    current_stats = _compute_averages(current_df)
    weights, growth = PRIOR_WEIGHTS, 1.0
    if train_stats.actual:
        weights = _fit_ridge(
            train_df,
            _features(train_stats),
            col("actual_students") / train_stats.actual,
        )
        growth = (train_stats.actual / train_stats.latest) ** (
            train_stats.students / (train_stats.students + HALF_CREDIBLE_STUDENTS)
        )
    relative_size = sum(
        feature * float(weight)
        for feature, weight in zip(_features(current_stats), weights)
    )
    forecast = greatest(relative_size * lit(current_stats.latest) * growth, lit(0.0))
    return current_df.select(
        "m_reference",
        "last_year_students",
        "actual_students",
        forecast.alias("forecast"),
    )


def _compute_averages(courses: DataFrame) -> Row:
    return courses.selectExpr(
        "avg(last_year_students) AS latest",
        "avg(students_so_far) AS so_far",
        "avg(actual_students) AS actual",
        "sum(last_year_students) AS students",
    ).first()


def _features(averages: Row) -> list[Column]:
    """Return the feature columns: latest relative size, cumulative relative size and an intercept."""
    latest = col("last_year_students")
    cumulative = col("students_so_far")
    return [latest / lit(averages.latest), cumulative / lit(averages.so_far), lit(1.0)]


def _fit_ridge(
    train_df: DataFrame, features: list[Column], label: Column
) -> np.ndarray:
    """Solve the ridge normal equations, computing their sums in a single Spark aggregation."""
    sums = train_df.agg(
        *(F.sum(left * right) for left in features for right in [*features, label])
    ).first()
    products = np.array(tuple(sums)).reshape(len(features), -1)
    return np.linalg.solve(
        products[:, :-1] + RIDGE * np.eye(len(features)),
        products[:, -1] + RIDGE * PRIOR_WEIGHTS,
    )
