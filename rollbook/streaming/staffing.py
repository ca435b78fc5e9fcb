"""Streaming jobs that consume new staff-activity links."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rollbook.clock import dated
from rollbook.operators.recurrence import explode_lessons
from rollbook.operators.skew import hot_keys, salted_join
from rollbook.plans.timetable.lessons import upcoming_lesson_series
from rollbook.scratch import scratch_folder
from rollbook.sources.records import Source, open_records
from rollbook.sources.stored import StoredTable
from rollbook.streaming.sinks import append_stream
from rollbook.streaming.skew import pre_deduplicate_hot_keys


@dated
def stream_staff_lessons(
    spark: SparkSession,
    source: Source,
    as_of: datetime | None = None,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append an activity's upcoming lessons to a staff member's calendar when they are first linked to it."""
    records = open_records(spark, source)
    target = target or scratch_folder(spark, "staff-calendars")
    key = ["staff_id", "activity_id"]
    links_df = records.stream("staff_activities", files_per_batch).selectExpr(
        "sa_id", "sa_activitystaff AS staff_id", "sa_activity AS activity_id"
    )
    hot_pairs = records.hot_keys("staff_activities", "sa_activitystaff", "sa_activity")
    new_links_df = (
        pre_deduplicate_hot_keys(links_df.dropna(subset=key), key, hot_pairs)
        .select(*key)
        .dropDuplicates()
    )
    staff_df = records["staff"].select("staff_id")
    series_df = upcoming_lesson_series(records, as_of, "a_name")

    def expand_to_lessons(batch_df: DataFrame) -> DataFrame:
        valid_links_df = salted_join(batch_df, staff_df, ["staff_id"])
        staff_series_df = salted_join(
            valid_links_df,
            series_df,
            ["activity_id"],
            hot=hot_keys(batch_df, "activity_id"),
        )
        return explode_lessons(staff_series_df, records.year.first_monday).selectExpr(
            "staff_id",
            "activity_id",
            "lesson_start",
            "lesson_end",
            "a_name AS activity_name",
        )

    return append_stream(new_links_df, StoredTable(spark, target), expand_to_lessons)
