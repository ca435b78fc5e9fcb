"""Audit delivery ingestion. Rows can arrive late or be duplicated, so all merges are order-independent and idempotent."""

from datetime import MAXYEAR

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    when,
    year,
)

from rollbook.functions.dates import (
    MINUTES_PER_DAY,
    add_minutes,
    to_date,
    moment,
    month_start,
)
from rollbook.jobs.deliveries import (
    prepare_delivery_metadata,
    fingerprint,
    compute_fingerprint,
    compute_partition_fingerprints,
    is_applied,
)
from rollbook.operators.lookups import collect_bounded
from rollbook.plans.audit.changes import ACTIONS, get_valid_changes
from rollbook.scratch import scratch_folder, scratch_scope, stage
from rollbook.sources.records import Source, open_records
from rollbook.sources.schemas import FLAG, ID, TEXT, TIME, struct_of
from rollbook.sources.stored import Partitioning, StoredTable

EVENT_KEY = ["sat_id", "sat_action", "sat_start"]
STATE_SCHEMA = struct_of(
    sat_id=ID, first_change=TIME, last_change=TIME, last_action=TEXT, is_deleted=FLAG
)


class AuditArchive:
    """Deduplicated audit events, partitioned by event month, each with its earliest received timestamp."""

    def __init__(self, spark: SparkSession, target: str):
        self.events = StoredTable(
            spark, f"{target}/events", Partitioning("month", month_start("sat_start"))
        )
        self.quarantine = StoredTable(spark, f"{target}/quarantine")

    def load(self, delivery: DataFrame) -> None:
        """Merge a delivery, rewriting only the affected month partitions. Previously loaded deliveries are skipped.

        Rows with a null id, action or event time are quarantined.
        """
        has_null_key = isnull("sat_id") | isnull("sat_action") | isnull("sat_start")
        # A single scan yields the delivery id, the affected months, and a None entry if any rows have null keys.
        month_fingerprints = compute_partition_fingerprints(
            delivery, when(~has_null_key, self.events.partitioning.value)
        )
        delivery_id = compute_fingerprint(delivery, month_fingerprints.values())
        months = month_fingerprints.keys() - {None}
        if not is_applied(self.quarantine, delivery_id):
            invalid_df = (
                delivery.filter(has_null_key)
                if None in month_fingerprints
                else delivery.limit(0)
            )
            self.quarantine.append(
                invalid_df.withColumn("delivery", lit(delivery_id)),
                **prepare_delivery_metadata(self.quarantine, delivery_id),
            )
        if not is_applied(self.events, delivery_id):
            self.events.merge(
                delivery.filter(~has_null_key),
                _deduplicate_events,
                months,
                **prepare_delivery_metadata(self.events, delivery_id),
            )

    def monthly_summary(self) -> DataFrame:
        """Count events, distinct records and late events (received over a day after the event time) per month."""
        return (
            self.events.read()
            .groupBy(month_start("sat_start").alias("month_start"))
            .agg(
                count("*").alias("event_count"),
                count_distinct("sat_id").alias("record_count"),
                count_if(
                    col("sat_received") > add_minutes("sat_start", MINUTES_PER_DAY)
                ).alias("late_events"),
            )
        )


class LatestStateTable:
    """A table of each record's first and last change timestamps and its latest action."""

    def __init__(self, spark: SparkSession, target: str):
        self.table = StoredTable(spark, target)

    def load(self, delivery_id: str, delivery: DataFrame) -> None:
        """Upsert a delivery unless its id was already applied. Late-arriving rows never overwrite newer state."""
        if not is_applied(self.table, delivery_id):
            changes = get_valid_changes(delivery).selectExpr(
                "sat_id",
                "sat_start AS first_change",
                "sat_start AS last_change",
                "action AS last_action",
                "action = 'delete' AS is_deleted",
            )
            with scratch_scope(self.table.spark):
                states = _merge_states(changes)
                if self.table.exists:
                    incoming_states = stage(states)
                    # A record's latest state already incorporates its superseded states, so re-merging them is a no-op.
                    existing_states = self.table.read_keys(
                        incoming_states, ["sat_id"], hidden_too=True
                    )
                    states = _merge_states(existing_states.unionByName(incoming_states))
                self.table.upsert(
                    states,
                    ["sat_id"],
                    **prepare_delivery_metadata(self.table, delivery_id),
                )


def archive_audit_delivery(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the source's audit rows into the archive at ``target`` as one delivery, and return its monthly summary."""
    archive = AuditArchive(spark, target or scratch_folder(spark, "audit-archive"))
    archive.load(open_records(spark, source)["audit_trail"])
    return archive.monthly_summary()


def audit_latest_state_merge(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Build the latest-state table from the audit trail, in batches by year received.

    A rerun skips years that are already applied, and merges the current year again if it has new rows.
    """
    audit_trail = open_records(spark, source)["audit_trail"]
    state_table = LatestStateTable(
        spark, target or scratch_folder(spark, "latest-states")
    )
    received_at = col("sat_received")
    yearly_batches = audit_trail.groupBy(year(to_date(received_at))).agg(
        F.min(received_at), F.max(received_at), fingerprint(*audit_trail.columns)
    )
    for _, min_received, max_received, delivery_id in sorted(
        collect_bounded(yearly_batches, MAXYEAR, "years of deliveries")
    ):
        state_table.load(
            delivery_id,
            audit_trail.filter(
                received_at.between(moment(min_received), moment(max_received))
            ),
        )
    return state_table.table.read_or_empty(STATE_SCHEMA)


def _deduplicate_events(archived: DataFrame, delivered: DataFrame) -> DataFrame:
    return (
        archived.unionByName(delivered)
        .groupBy(*EVENT_KEY)
        .agg(F.min("sat_received").alias("sat_received"))
    )


def _merge_states(states: DataFrame) -> DataFrame:
    def is_latest_action(action: str) -> Column:
        return F.max(when(col("last_action") == action, col("last_change"))).eqNullSafe(
            F.max("last_change")
        )

    # max() on plain timestamps uses hash aggregation; max() on a (time, action) struct would require a sort.
    return states.groupBy("sat_id").agg(
        F.min("first_change").alias("first_change"),
        F.max("last_change").alias("last_change"),
        coalesce(
            *(when(is_latest_action(action), action) for action in reversed(ACTIONS))
        ).alias("last_action"),
        is_latest_action("delete").alias("is_deleted"),
    )
