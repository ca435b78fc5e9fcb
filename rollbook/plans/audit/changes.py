"""Reports on record change history and the most frequently changed records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    element_at,
    expr,
    inline,
    lit,
)

from rollbook.functions.dates import month_start
from rollbook.functions.text import normalise_lower
from rollbook.operators.columns import compute_once
from rollbook.operators.ordered import next_value, with_window_columns, row_number
from rollbook.sources.records import Source, open_records

# In ascending precedence: when actions share a timestamp, the one listed later is kept.
ACTIONS = ("insert", "update", "delete")

# Counters in the frequent-items sketch. It never undercounts, and overcounts by at most 0.03% of the row count.
SKETCH_COUNTERS = 10_000


def audit_record_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return the numbered versions of each record, each valid from its change until the next (SCD Type 2).

    Records with very many changes, such as the address of a hall of residence, are processed in chunks.
    """
    records = open_records(spark, source)
    actions = lit(list(ACTIONS))
    versions = (
        get_valid_changes(records["audit_trail"])
        .groupBy("sat_id", col("sat_start").alias("valid_from"))
        .agg(F.max(array_position(actions, col("action"))).cast("int").alias("rank"))
    )
    history = with_window_columns(
        versions,
        key=["sat_id"],
        order=["valid_from"],
        hot=records.hot_keys("audit_trail", "sat_id"),
        version=row_number(),
        valid_to=next_value("valid_from"),
    )
    action = element_at(actions, col("rank"))
    return history.select(
        "sat_id", "version", action.alias("action"), "valid_from", "valid_to"
    )


def audit_heavy_hitters(spark: SparkSession, source: Source) -> DataFrame:
    """Return the records that account for at least 1% of each month's audit rows.

    Builds a frequent-items sketch per month in a single pass, avoiding a shuffle by record id. There are no false
    negatives, but records just below the threshold may be included.
    """
    return (
        open_records(spark, source)["audit_trail"]
        .filter("sat_id IS NOT NULL AND sat_start IS NOT NULL")
        .groupBy(month_start("sat_start").alias("month_start"))
        .agg(
            count("*").alias("month_rows"),
            expr(f"approx_top_k(sat_id, 200, {SKETCH_COUNTERS})").alias("top"),
        )
        .select(
            "month_start", inline("top").alias("sat_id", "estimated_rows"), "month_rows"
        )
        .filter("estimated_rows * 100 >= month_rows")
    )


def get_valid_changes(audit_trail: DataFrame) -> DataFrame:
    """Select ``sat_id``, ``sat_start`` and the normalised ``action``, dropping nulls and actions not in ``ACTIONS``."""
    normalised = compute_once(
        audit_trail.filter("sat_id IS NOT NULL AND sat_start IS NOT NULL"),
        action=normalise_lower("sat_action"),
    )
    return normalised.filter(col("action").isin(*ACTIONS)).select(
        "sat_id", "sat_start", "action"
    )


def get_first_inserts(audit_trail: DataFrame) -> DataFrame:
    """Return each record's earliest insert time as ``first_inserted``. Also supports streaming DataFrames."""
    inserts = audit_trail.filter("sat_action = 'insert' AND sat_start IS NOT NULL")
    return inserts.groupBy("sat_id").agg(F.min("sat_start").alias("first_inserted"))
