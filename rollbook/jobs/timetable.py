"""Full refresh and incremental merge jobs for the stored teacher timetable."""

import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from rollbook.clock import dated
from rollbook.errors import CalendarError, KeyConstraintError
from rollbook.functions.dates import moment, week_start
from rollbook.functions.nulls import row_hash
from rollbook.operators.merges import KEEP, UPDATE, diff_snapshots
from rollbook.plans.timetable.grid import (
    corrected_timetable,
    mapped_timetable,
    published_timetable,
)
from rollbook.scratch import scratch_folder, scratch_scope, stage
from rollbook.sources.records import (
    Records,
    Source,
    select_declared_columns,
    open_records,
)
from rollbook.sources.schemas import DATE, ID, TEXT, TIME, struct_of
from rollbook.sources.stored import Partitioning, StoredTable

log = logging.getLogger(__name__)

ROW_KEY = ("calendar_date", "lesson_num", "activity_id", "staff_id", "module_id")
DATE_MAP_SCHEMA = struct_of(
    actual_date=TIME, actual_end=TIME, week_pattern=TEXT, mapped_date=TIME
)


@dated
def refresh_teacher_timetable(
    spark: SparkSession,
    source: Source,
    as_of: datetime | None = None,
    target: str | None = None,
    view: str | None = None,
) -> DataFrame:
    """Overwrite the stored teacher timetable with the published one from the current week onwards, and return it.

    The run fails and leaves the table unchanged unless the calendar has one current year and one week for ``as_of``,
    and the staged occurrences and headcounts satisfy their key constraints. If a catalog ``view`` is given, it is
    pointed at the new data once the write completes.
    """
    return _reload_timetable(
        published_timetable, open_records(spark, source), as_of, target, view
    )


@dated
def refresh_teacher_timetable_corrected(
    spark: SparkSession,
    source: Source,
    as_of: datetime | None = None,
    target: str | None = None,
    view: str | None = None,
) -> DataFrame:
    """Overwrite the stored teacher timetable with one that has correct overlaps, all series and complete headcounts.

    The table is partitioned by week so that ``merge_teacher_timetable`` can update it incrementally.
    """
    return _reload_timetable(
        corrected_timetable,
        open_records(spark, source),
        as_of,
        target,
        view,
        _weekly_partitioning(),
    )


@dated
def refresh_timetable_from_map(
    spark: SparkSession,
    source: Source,
    date_map: str | DataFrame,
    as_of: datetime | None = None,
    target: str | None = None,
    view: str | None = None,
) -> DataFrame:
    """Overwrite the stored teacher timetable with the corrected one, using the college's pattern-to-date mapping.

    ``date_map`` is a DataFrame or Parquet path with the schema of ``week_pattern_dates``. It may omit closures and
    reschedule days. Week patterns are not parsed here, so a series missing from the mapping has no lessons.
    """
    date_map_df = (
        spark.read.parquet(date_map) if isinstance(date_map, str) else date_map
    )
    build_timetable = partial(
        mapped_timetable,
        date_map=select_declared_columns(date_map_df, "date_map", DATE_MAP_SCHEMA),
    )
    return _reload_timetable(
        build_timetable, open_records(spark, source), as_of, target, view
    )


def timetable_refresh_sequence(
    spark: SparkSession,
    source: Source,
    timestamps: Sequence[datetime],
    target: str | None = None,
) -> DataFrame:
    """Refresh the same timetable for each timestamp in order, and summarise the table after each run.

    A run that fails validation logs the error and leaves the last valid table in place; later runs still proceed.
    """
    records = open_records(spark, source)
    target = target or scratch_folder(spark, "timetable")
    summaries = []
    for run_no, as_of in enumerate(timestamps, start=1):
        try:
            refresh_teacher_timetable(spark, records, as_of, target)
            outcome = "loaded"
        except (CalendarError, KeyConstraintError) as error:
            log.warning("the timetable reload for %s was refused: %s", as_of, error)
            outcome = "refused"
        stored_df = StoredTable(spark, target).read_or_empty(
            struct_of(calendar_date=DATE, activity_id=ID)
        )
        summaries.append(
            stored_df.agg(
                lit(run_no).alias("run_no"),
                moment(as_of).alias("as_of"),
                lit(outcome).alias("outcome"),
                count("*").alias("target_rows"),
                count("activity_id").alias("filled_rows"),
                F.min("calendar_date").alias("first_date"),
                F.max("calendar_date").alias("last_date"),
            )
        )
    return reduce(DataFrame.unionByName, summaries)


@dated
def merge_teacher_timetable(
    spark: SparkSession,
    source: Source,
    as_of: datetime | None = None,
    target: str | None = None,
) -> DataFrame:
    """Incrementally update the stored corrected timetable, rewriting only the weekly partitions that changed.

    Returns a change log of inserts, deletes and headcount updates. Other updates, such as a renamed activity, are
    applied but not logged. The log is also saved in ``<target>/changes`` under the resulting table version. It is
    written before the table, so an interruption between the two writes repeats the changes rather than losing them.
    """
    target = target or scratch_folder(spark, "timetable")
    table = StoredTable(spark, target, _weekly_partitioning())
    new_df = corrected_timetable(open_records(spark, source), as_of)
    # Shuffle only the key, headcount and row hash. Changed weeks are then written directly from the query plan.
    diff_cols = [*ROW_KEY, "no_of_students", row_hash(*new_df.columns).alias("details")]
    comparison_df = diff_snapshots(
        table.read_or_empty(new_df.schema).select(*diff_cols),
        new_df.select(*diff_cols),
        ROW_KEY,
    )
    diff_df = stage(comparison_df.filter(col("change") != KEEP))
    change_log_df = diff_df.selectExpr(
        *ROW_KEY,
        "change",
        "old.no_of_students AS old_students",
        "new.no_of_students AS new_students",
    ).filter((col("change") != UPDATE) | (col("old_students") != col("new_students")))

    if not table.exists or not diff_df.isEmpty():
        StoredTable(spark, f"{target}/changes/{table.version + 1}").replace(
            change_log_df, as_of=as_of.isoformat()
        )
        table.replace_near(diff_df, new_df, as_of=as_of.isoformat())
    return change_log_df


def _reload_timetable(
    build_timetable: Callable[[Records, datetime], DataFrame],
    records: Records,
    as_of: datetime,
    target: str | None,
    view: str | None,
    partitioning: Partitioning | None = None,
) -> DataFrame:
    table = StoredTable(
        records.spark,
        target or scratch_folder(records.spark, "timetable"),
        partitioning,
    )
    with scratch_scope(records.spark):
        table.replace(build_timetable(records, as_of), as_of=as_of.isoformat())
    if view:
        table.expose_as(view)
    return table.read()


def _weekly_partitioning() -> Partitioning:
    """Partition by week. A year has few weeks, so each task writes to all of them, avoiding a shuffle of wide rows."""
    return Partitioning("week", week_start("calendar_date"), few_per_task=True)
