"""Diagnostics for lessons missing from the published teacher timetable."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, when

from rollbook.clock import dated
from rollbook.functions.dates import minute_of_day, moment
from rollbook.functions.nulls import is_true
from rollbook.functions.periods import Span, fills_slot
from rollbook.functions.weeks import TICKS_PER_DAY, TICKS_PER_MINUTE
from rollbook.operators.intervals import join_on_overlap
from rollbook.operators.recurrence import explode_lessons
from rollbook.operators.skew import repartition_for_fanout
from rollbook.plans.links import all_staff_links
from rollbook.plans.timetable.lessons import (
    grid_slots,
    lesson_series,
    lesson_span,
    slot_span,
)
from rollbook.sources.calendar import PlanningWindow
from rollbook.sources.records import Source, open_records


@dated
def timetable_omissions(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Count the slots, from this week onwards, in which an activity runs but is missing from the published timetable.

    The result has one row per activity and ``reason``. The first matching reason is used: 'no_staff'; the series is
    outside the planning horizon ('began_before_year', 'ends_this_week', 'starts_on_last_day'); or the lesson fails the
    ``fills_slot`` predicate ('overnight', 'ends_with_slot').
    """
    records = open_records(spark, source)
    window = PlanningWindow.read(records["timeslots"], as_of)
    staffing = (
        all_staff_links(records)
        .join(records["staff"], "staff_id", "left_semi")
        .groupBy("activity_id")
        .count()
    )
    series_reason = (
        when(isnull("count"), "no_staff")
        .when(col("a_start") <= moment(records.year.start), "began_before_year")
        .when(~is_true(col("a_end") > moment(window.horizon_start)), "ends_this_week")
        .when(col("a_start") > moment(window.horizon_end), "starts_on_last_day")
    )
    series = (
        repartition_for_fanout(
            lesson_series(records, "a_start", "a_end", "offset"), "activity_id"
        )
        .join(staffing, "activity_id", "left")
        .withColumns(
            {
                "reason": series_reason,
                "overnight": minute_of_day("a_end") < minute_of_day("a_start"),
            }
        )
    )
    # The published timetable does not truncate start times to the minute, and ends every lesson on its start date.
    published_span = Span(
        col("starts") + col("offset") % TICKS_PER_MINUTE,
        col("ends") - when(col("overnight"), TICKS_PER_DAY).otherwise(0),
    )
    slot_reason = when(
        ~fills_slot(published_span, slot_span()),
        expr("if(overnight, 'overnight', 'ends_with_slot')"),
    )
    slots = grid_slots(records).filter(col("start_of_week") >= window.week_start)
    return (
        join_on_overlap(
            explode_lessons(series, records.year.first_monday),
            lesson_span(),
            slots,
            slot_span(),
        )
        .withColumn("reason", coalesce("reason", slot_reason))
        .filter("reason IS NOT NULL")
        .groupBy("activity_id", "reason")
        .agg(
            count("*").alias("missing_slots"),
            F.min("calendar_date").alias("first_date"),
        )
    )
