"""Streaming jobs that consume the audit trail."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, isnull, lit, trunc, year

from rollbook.clock import dated
from rollbook.functions.dates import (
    add_minutes,
    to_date,
    days_between,
    hour_start,
    minute_of_day,
    moment,
)
from rollbook.functions.nulls import is_true, fill_null
from rollbook.functions.text import normalise_lower
from rollbook.operators.skew import salted_join
from rollbook.plans.audit.changes import get_first_inserts
from rollbook.plans.learners.history import has_current_address
from rollbook.scratch import scratch_folder, stage
from rollbook.sources.records import Source, open_records
from rollbook.sources.stored import Partitioning, StoredTable
from rollbook.streaming.sinks import is_batch_pending, for_each_batch, upsert_stream

SESSION_GAP_MINUTES = 30


@dated
def stream_time_at_address(
    spark: SparkSession,
    source: Source,
    as_of: datetime | None = None,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Derive time at address from the audit trail for students whose current address has no start date.

    A late-arriving insert with an earlier event time updates the students at that address. The table stores the
    address's first insert time; days up to ``as_of`` are computed on read, so rows need no rewriting as time passes.
    """
    records = open_records(spark, source)
    target = target or scratch_folder(spark, "stays")
    residents_df = (
        records["students"]
        .filter(has_current_address(as_of) & isnull("address.a_start"))
        .selectExpr("student_id", "p_personaddress AS address_id")
    )
    hot_addresses = records.hot_keys("students", "p_personaddress")
    addresses_df = residents_df.selectExpr("address_id AS sat_id").distinct()
    hot_record_ids = records.hot_keys("audit_trail", "sat_id")
    audit_df = salted_join(
        records.stream("audit_trail", files_per_batch),
        addresses_df,
        ["sat_id"],
        "left_semi",
        hot_record_ids,
    )
    residency_df = upsert_stream(
        get_first_inserts(audit_df).withColumnRenamed("sat_id", "address_id"),
        StoredTable(spark, target),
        key=["student_id"],
        prepare=lambda updates_df: salted_join(
            residents_df, updates_df, ["address_id"], hot=hot_addresses
        ),
    )
    days_at_address = days_between("first_inserted", moment(as_of))
    return residency_df.select(
        "student_id",
        "address_id",
        "first_inserted",
        days_at_address.alias("days_at_address"),
    )


def stream_audit_hourly(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count delivered audit rows and distinct change events per clock hour and action."""
    events = (
        open_records(spark, source)
        .stream("audit_trail", files_per_batch)
        .filter("sat_id IS NOT NULL AND sat_start IS NOT NULL")
        .select(
            "sat_id",
            "sat_start",
            fill_null(normalise_lower("sat_action"), "unknown").alias("action"),
        )
    )
    year_partitioning = Partitioning(
        "year", year(to_date("hour_start")), few_per_task=True
    )
    table = StoredTable(
        spark, target or scratch_folder(spark, "audit-hours"), year_partitioning
    )
    return _merge_events(events, table, _add_hourly_counts)


def stream_audit_edit_sessions(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sessionise each record's distinct updates, allowing gaps of up to 30 minutes within a session.

    Spark's session windows would have to drop late data. Instead, new edits are merged with the record's stored
    sessions, so a late edit can merge two sessions. Edits are pre-aggregated into half-hour buckets, which limits
    even a hot record to 48 rows per day.
    """
    edits = (
        open_records(spark, source)
        .stream("audit_trail", files_per_batch)
        .filter(normalise_lower("sat_action") == "update")
        .select("sat_id", "sat_start")
        .dropna()
    )
    table = StoredTable(spark, target or scratch_folder(spark, "edit-sessions"))
    return _merge_events(edits, table, _update_sessions)


def _merge_events(
    df: DataFrame, table: StoredTable, merge_fn: Callable[..., None]
) -> DataFrame:
    """Deduplicate each batch, add ``deliveries`` and ``is_new``, and aggregate it into ``table`` with ``merge_fn``.

    Processed events are appended to ``<table>/seen``, partitioned by event quarter, so each batch reads only its own
    quarters. They are appended after the aggregate is committed, so a replayed batch flags the same events as new.
    """
    quarter_partitioning = Partitioning(
        "quarter", trunc(to_date("sat_start"), "quarter")
    )
    seen_table = StoredTable(table.spark, f"{table.folder}/seen", quarter_partitioning)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        events = _flag_new_events(
            stage(batch_df.groupBy(*df.columns).agg(count("*").alias("deliveries"))),
            seen_table,
        )
        if is_batch_pending(table, batch_id):
            merge_fn(table, events, last_batch=batch_id)
        if is_batch_pending(seen_table, batch_id):
            seen_table.append(
                events.filter("is_new").select(*df.columns), last_batch=batch_id
            )

    for_each_batch(df, table, process_batch)
    return table.read()


def _flag_new_events(events: DataFrame, seen_table: StoredTable) -> DataFrame:
    if not seen_table.exists:
        return events.withColumn("is_new", lit(True))
    seen_df = seen_table.read_near(events)
    # Semi-join first so that a small batch can be broadcast, avoiding a shuffle of the stored table.
    duplicates_df = seen_df.join(events, seen_df.columns, "left_semi").withColumn(
        "is_new", lit(False)
    )
    return stage(
        events.join(duplicates_df, seen_df.columns, "left").fillna(True, "is_new")
    )


def _add_hourly_counts(table: StoredTable, events: DataFrame, **notes) -> None:
    by_hour = events.groupBy(hour_start("sat_start").alias("hour_start"), "action")
    counts = by_hour.agg(
        F.sum("deliveries").alias("deliveries"), count_if("is_new").alias("changes")
    )
    table.merge(stage(counts), _add_counts, **notes)


def _add_counts(stored: DataFrame, counts: DataFrame) -> DataFrame:
    by_hour = stored.unionByName(counts).groupBy("hour_start", "action")
    return by_hour.agg(
        F.sum("deliveries").alias("deliveries"), F.sum("changes").alias("changes")
    )


def _aggregate_edits_by_half_hour(edits: DataFrame) -> DataFrame:
    """Aggregate new edits per record and half-hour bucket. Edits in the same bucket always share a session."""
    return (
        edits.filter("is_new")
        .groupBy(
            "sat_id",
            to_date("sat_start"),
            floor(minute_of_day("sat_start") / SESSION_GAP_MINUTES),
        )
        .agg(
            F.min("sat_start").alias("first_edit"),
            F.max("sat_start").alias("last_edit"),
            count("*").alias("edits"),
        )
        .select("sat_id", "first_edit", "last_edit", "edits")
    )


def _update_sessions(table: StoredTable, edits: DataFrame, **notes) -> None:
    """Recompute and upsert sessions only for records with new edits."""
    edit_buckets_df = stage(_aggregate_edits_by_half_hour(edits))
    record_window = Window.partitionBy("sat_id").orderBy("first_edit")
    latest_prior_edit = F.max("last_edit").over(
        record_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_session = is_true(
        col("first_edit") <= add_minutes(latest_prior_edit, SESSION_GAP_MINUTES)
    )
    sessions_df = (
        table.read_keys(edit_buckets_df, ["sat_id"])
        .unionByName(edit_buckets_df)
        .withColumn("opens", ~continues_session)
        .withColumn("session", count_if("opens").over(record_window))
        .groupBy("sat_id", "session")
        .agg(
            F.min("first_edit").alias("first_edit"),
            F.max("last_edit").alias("last_edit"),
            F.sum("edits").alias("edits"),
        )
    )
    table.upsert(sessions_df.drop("session"), ["sat_id"], **notes)
