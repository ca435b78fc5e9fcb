"""Jobs that compute and persist student counts."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    when,
)

from rollbook.clock import dated
from rollbook.functions.enrolments import TYPES, has_type
from rollbook.functions.nulls import fill_null
from rollbook.operators.merges import KEEP, diff_snapshots
from rollbook.plans.enrolments.rolls import module_rolls
from rollbook.scratch import scratch_folder, stage
from rollbook.sources.records import Source, open_records
from rollbook.sources.stored import Partitioning, StoredTable

# Log2 of the number of registers in a HyperLogLog sketch. Gives about 16 KB per sketch and a standard error of 0.6%.
SKETCH_PRECISION = 15


@dated
def module_roll_upsert(
    spark: SparkSession,
    source: Source,
    as_of: datetime | None = None,
    target: str | None = None,
    opening_day: date | None = None,
) -> DataFrame:
    """Merge the day's student count per module into a stored table, and return the action taken for each module.

    A new table starts empty, or is seeded with the counts for ``opening_day``. Only modules whose count changed are
    inserted, updated or deleted; the others keep their ``changed_on``, and unchanged buckets are not rewritten.
    """
    enrolments = open_records(spark, source)["enrolments"]
    target = target or scratch_folder(spark, "module-rolls")
    table = StoredTable(spark, target, Partitioning.by_hash(spark, "module_id"))
    if opening_day and not table.exists:
        table.replace(
            module_rolls(enrolments, opening_day).withColumn(
                "changed_on", lit(opening_day)
            )
        )

    snapshot_df = module_rolls(enrolments, as_of.date()).withColumn(
        "changed_on", lit(as_of.date())
    )
    diff_df = stage(
        diff_snapshots(
            table.read_or_empty(snapshot_df.schema),
            snapshot_df,
            ["module_id"],
            compared=["students"],
        )
    )
    is_unchanged = col("change") == KEEP
    table.apply(diff_df.filter(~is_unchanged), ["module_id"], snapshot_df.schema)
    return diff_df.select(
        "module_id",
        fill_null("old.students", 0).alias("old_students"),
        fill_null("new.students", 0).alias("students"),
        col("change").alias("action"),
        when(is_unchanged, col("old.changed_on"))
        .otherwise(as_of.date())
        .alias("changed_on"),
    )


def approx_learner_counts(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Estimate distinct learners by start year and enrolment type, with totals (null means 'all').

    One HyperLogLog sketch is stored per year and type. All estimates come from merging these sketches, so a learner
    who appears in several groups is counted once in a total.
    """
    records = open_records(spark, source)
    sketch_table = StoredTable(
        spark, target or scratch_folder(spark, "learner-summaries")
    )
    sketch_table.replace(
        records["enrolments"]
        .withColumn("ay_startyear", records.calendar.year_of("e_start"))
        .filter(has_type(*TYPES) & isnotnull("e_student") & isnotnull("ay_startyear"))
        .groupBy("ay_startyear", "e_type")
        .agg(
            count("*").alias("enrolment_count"),
            hll_sketch_agg("e_student", SKETCH_PRECISION).alias("summary"),
        )
    )
    return merge_learner_sketches(sketch_table.read(), ["ay_startyear", "e_type"])


def merge_learner_sketches(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute counts for every subset of ``group_cols``, using only the stored sketch rows."""
    return sketches.cube(*group_cols).agg(
        F.sum("enrolment_count").alias("enrolment_count"),
        hll_sketch_estimate(hll_union_agg("summary")).alias("learners"),
    )
