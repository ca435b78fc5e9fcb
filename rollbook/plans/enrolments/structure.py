"""Duplicate and stale enrolment detection, and parent-child hierarchy resolution."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, trim, upper, when

from rollbook.clock import dated
from rollbook.functions.dates import to_date, days_between, moment
from rollbook.functions.enrolments import COMPLETED, CURRENT, WITHDRAWN, has_status
from rollbook.operators.graphs import resolve_roots
from rollbook.operators.skew import salted_join, with_group_aggregates
from rollbook.sources.records import Source, open_records


def duplicate_enrolments(spark: SparkSession, source: Source) -> DataFrame:
    """Return duplicate enrolments by student, module, type and start date, each with the id of the one to keep.

    The current enrolment with the lowest id is kept, falling back to the lowest id overall. Rows are compared with
    their group's minimum ids instead of pairwise, and very large groups are salted.
    """
    dedup_keys = ["e_student", "e_module", "type", "day"]
    enrolments = (
        open_records(spark, source)["enrolments"]
        .withColumns({"type": upper(trim("e_type")), "day": to_date("e_start")})
        .select("e_id", *dedup_keys, has_status(CURRENT).alias("is_current"))
        .dropna(subset=dedup_keys)
    )
    min_current_id = F.min(when(col("is_current"), col("e_id")))
    return (
        with_group_aggregates(
            enrolments,
            dedup_keys,
            first_current=min_current_id,
            first_id=F.min("e_id"),
            copies=count("*"),
        )
        .select(
            "e_id", coalesce("first_current", "first_id").alias("keep_id"), "copies"
        )
        .filter("e_id != keep_id")
    )


@dated
def stale_enrolments(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Return enrolments marked current that appear finished, which inflate headcounts, registers and the form.

    ``reason`` is the first matching rule: the funding record's end date ('actual_end') or the enrolment's end date
    ('past_end') is before ``as_of``, or the parent is completed or withdrawn ('parent_closed'). ``days_overdue`` is
    measured from the matching end date, and is null if there is none.
    """
    enrolments = open_records(spark, source)["enrolments"]
    closed_parents = enrolments.filter(has_status(COMPLETED, WITHDRAWN)).selectExpr(
        "e_id AS e_parent", "true AS parent_closed"
    )
    actual_end, past_end = (
        when(col(end_col) < moment(as_of), col(end_col))
        for end_col in ("ei_q18m06", "e_end")
    )
    reason = (
        when(actual_end.isNotNull(), "actual_end")
        .when(past_end.isNotNull(), "past_end")
        .when(col("parent_closed"), "parent_closed")
    )
    days_overdue = days_between(coalesce(actual_end, past_end), moment(as_of))
    return (
        enrolments.filter(has_status(CURRENT))
        .join(closed_parents, "e_parent", "left")
        .select(
            "e_id",
            "e_student",
            "e_module",
            "e_type",
            reason.alias("reason"),
            days_overdue.alias("days_overdue"),
        )
        .filter("reason IS NOT NULL")
    )


def enrolment_roots(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each enrolment's root programme by following parent links through courses and class transfers.

    ``outcome`` is 'rooted', 'orphan' if an ancestor is missing, or 'loop' if the parent chain contains a cycle.
    """
    enrolments = open_records(spark, source)["enrolments"]
    roots = enrolments.filter("e_parent IS NULL").selectExpr(
        "e_id AS root", "e_type", "e_module"
    )
    resolved_nodes = resolve_roots(
        enrolments.selectExpr("e_id AS node", "e_parent AS parent")
    )
    return salted_join(resolved_nodes, roots, ["root"], "left").selectExpr(
        "node AS e_id",
        "outcome",
        "root AS root_id",
        "e_type AS root_type",
        "e_module AS root_module",
        "int(depth) AS depth",
    )
