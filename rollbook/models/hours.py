"""Estimate planned hours for each module."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, percentile_approx

from rollbook.functions import ColumnLike
from rollbook.functions.enrolments import COURSE, PROGRAMME, has_type
from rollbook.functions.text import normalise_upper
from rollbook.models.results import publish_predictions
from rollbook.operators.skew import hot_keys, salted_join
from rollbook.scratch import scratch_folder, scratch_scope, stage
from rollbook.sources.records import Records, Source, open_records

# Grouping keys for finding comparable historical modules, from most to least specific.
FALLBACK_GROUP_KEYS = (["m_reference"], ["is_programme", "level"], ["is_programme"])


def planned_hours_estimate(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Estimate first-year hours for this year's programmes and courses, for imputation and outlier detection.

    The estimate is the median of the most specific matching group of modules from earlier years: same reference,
    then same type and level, then same type, then all modules. The metric is the median relative error against
    this year's recorded hours.
    """
    records = open_records(spark, source)
    target = target or scratch_folder(spark, "hours-estimate")
    with scratch_scope(spark):
        modules = stage(_enrolled_modules(records))
        history = modules.filter(
            (col("session_year") < records.year.start_year)
            & (col("recorded_hours") > 0)
        )
        estimates = stage(
            _estimate_hours(
                modules.filter(col("session_year") == records.year.start_year), history
            )
        )
        relative_error = F.abs(col("estimated_hours") / col("recorded_hours") - 1)
        metrics = estimates.filter("recorded_hours > 0").agg(
            _median(relative_error).alias("median_relative_error")
        )
        return publish_predictions(estimates, target, metrics.first().asDict())


def _enrolled_modules(records: Records) -> DataFrame:
    module_types = (
        records["enrolments"]
        .filter(has_type(PROGRAMME, COURSE))
        .groupBy(col("e_module").alias("m_id"))
        .agg(
            (count_if(has_type(PROGRAMME)) > count_if(has_type(COURSE))).alias(
                "is_programme"
            )
        )
    )
    return (
        records["modules"]
        .join(module_types, "m_id")
        .select(
            "m_id",
            "m_reference",
            "is_programme",
            normalise_upper("m_level").alias("level"),
            records.calendar.year_of_session("m_modulesession").alias("session_year"),
            col("mi_planlearnhoursyear1").alias("recorded_hours"),
        )
    )


def _estimate_hours(modules: DataFrame, history: DataFrame) -> DataFrame:
    median_hours = _median(col("recorded_hours").cast("double"))
    enriched, median_columns = modules, []
    for group_keys in FALLBACK_GROUP_KEYS:
        median_columns.append(f"by_{'_'.join(group_keys)}")
        medians = history.groupBy(*group_keys).agg(
            median_hours.alias(median_columns[-1])
        )
        enriched = salted_join(
            enriched, medians, group_keys, "left", hot_keys(modules, *group_keys)
        )
    global_median = lit(history.agg(median_hours).first()[0])
    return enriched.select(
        "m_id",
        "recorded_hours",
        coalesce(*median_columns, global_median).alias("estimated_hours"),
    )


def _median(column: ColumnLike) -> Column:
    return percentile_approx(column, 0.5)
