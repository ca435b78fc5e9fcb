"""Enrolment ingestion and cleaning. Invalid rows are quarantined, never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from rollbook.functions.enrolments import (
    PROGRAMME,
    STATUSES,
    TYPES,
    has_status,
    has_type,
)
from rollbook.functions.nulls import is_true, row_hash
from rollbook.functions.text import normalise_upper
from rollbook.jobs.deliveries import (
    prepare_delivery_metadata,
    compute_fingerprint,
    is_applied,
)
from rollbook.operators.lookups import decode
from rollbook.operators.merges import conform_to_schema, update_from
from rollbook.scratch import scratch_folder, scratch_scope, stage
from rollbook.sources.delimited import CORRUPT_RECORD_COLUMN, read_extract
from rollbook.sources.records import Records, Source, open_records
from rollbook.sources.schemas import project_schema
from rollbook.sources.stored import Partitioning, StoredTable, TableSet

EXTRACT_SCHEMA = project_schema(
    "enrolments",
    *(
        "e_id",
        "e_parent",
        "e_student",
        "e_module",
        "e_type",
        "e_status",
        "e_level",
        "e_reason",
        "e_start",
        "e_end",
    ),
)
LEVELS_SCHEMA = project_schema("enrolments", "e_id", "e_module", "e_level")


def land_enrolment_extract(
    spark: SparkSession, extract: str, target: str | None = None
) -> DataFrame:
    """Upsert a CSV extract into ``<target>/enrolments``, routing corrupt records to ``<target>/quarantine``.

    A record replaces any earlier one with the same id, and corrected records are removed from quarantine. Records
    with a null id are keyed by their content. Reloading an extract is a no-op.

    Returns every stored record with its latest ``outcome``. Quarantined records show only their id, although any
    earlier valid version remains in the table.
    """
    target = target or scratch_folder(spark, "enrolment-extracts")
    enrolments_table = StoredTable(spark, f"{target}/enrolments")
    quarantine_table = StoredTable(spark, f"{target}/quarantine")
    with scratch_scope(spark):
        parsed_df = stage(read_extract(spark, extract, EXTRACT_SCHEMA))
        is_valid = isnull(CORRUPT_RECORD_COLUMN)
        delivery_id = compute_fingerprint(parsed_df)
        if not is_applied(quarantine_table, delivery_id):
            corrupt_df = parsed_df.filter(~is_valid).select(
                "e_id", CORRUPT_RECORD_COLUMN, lit(extract).alias("extract")
            )
            existing_df = quarantine_table.read_or_empty(corrupt_df.schema)
            retained_df = existing_df.join(parsed_df, "e_id", "left_anti").join(
                corrupt_df, CORRUPT_RECORD_COLUMN, "left_anti"
            )
            quarantine_table.replace(
                corrupt_df.unionByName(retained_df),
                **prepare_delivery_metadata(quarantine_table, delivery_id),
            )
        if not is_applied(enrolments_table, delivery_id):
            surrogate_key = when(isnull("e_id"), row_hash(*EXTRACT_SCHEMA.names)).alias(
                "content_id"
            )
            valid_df = parsed_df.filter(is_valid).select(
                *EXTRACT_SCHEMA.names, surrogate_key
            )
            enrolments_table.upsert(
                valid_df,
                ["e_id", "content_id"],
                **prepare_delivery_metadata(enrolments_table, delivery_id),
            )
    quarantined_df = quarantine_table.read().select(
        "e_id", lit("quarantined").alias("outcome")
    )
    loaded_df = (
        enrolments_table.read()
        .drop("content_id")
        .join(quarantined_df, "e_id", "left_anti")
    )
    return loaded_df.withColumn("outcome", lit("loaded")).unionByName(
        quarantined_df, allowMissingColumns=True
    )


def clean_enrolment_codes(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Normalise manually entered codes, store valid rows partitioned by academic year and quarantine the rest.

    Overwrites the :class:`TableSet` of ``enrolments`` and ``quarantine`` in ``target``, and returns the codes from
    both. Quarantined rows record the failed check in ``problem``.
    """
    year_partitioning = Partitioning(
        "academic_year", col("ay_startyear"), few_per_task=True
    )
    tables = TableSet(
        spark,
        target or scratch_folder(spark, "clean-enrolments"),
        enrolments=year_partitioning,
    )
    cleaned_df = with_clean_codes(open_records(spark, source))
    is_valid = isnull("problem")
    tables.replace(
        {
            "quarantine": cleaned_df.filter(~is_valid),
            "enrolments": cleaned_df.filter(is_valid).drop("problem"),
        }
    )
    stored_df = tables["enrolments"].unionByName(
        tables["quarantine"], allowMissingColumns=True
    )
    return stored_df.select(
        "e_id", "e_type", "e_status", "e_level", "ay_startyear", "problem"
    )


def with_clean_codes(records: Records) -> DataFrame:
    """Return enrolments with normalised codes, ``ay_startyear``, and the first failed check, if any, in ``problem``."""
    cleaned_df = records["enrolments"].withColumns(
        {
            column: normalise_upper(column)
            for column in ("e_type", "e_status", "e_level")
        }
    )
    failed_check = (
        when(~is_true(has_type(*TYPES)), "type")
        .when(~is_true(has_status(*STATUSES)), "status")
        .when(has_type(PROGRAMME) & isnull("known_level"), "level")
        .when(isnull("e_student"), "student")
        .when(isnull("e_module"), "module")
        .when(isnull("ay_startyear"), "start")
    )
    return (
        decode(
            cleaned_df,
            records["valid_codes"],
            "level",
            "e_level",
            {"known_level": "vc_code"},
        )
        .withColumn("ay_startyear", records.calendar.year_of("e_start"))
        .withColumn("problem", failed_check)
        .drop("known_level")
    )


def sync_enrolment_levels(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Update each stored enrolment to its module's level, even if that is null; unmatched rows keep their level.

    A new table is seeded with all enrolments. Each row also records its ``old_level`` and whether it ``matched`` a
    module and ``changed`` in this run. Duplicate module ids fail validation.
    """
    records = open_records(spark, source)
    table = StoredTable(spark, target or scratch_folder(spark, "enrolment-levels"))
    if not table.exists:
        table.replace(conform_to_schema(records["enrolments"], LEVELS_SCHEMA))
    module_levels = records["modules"].selectExpr("m_id AS e_module", "m_level")
    existing_df = conform_to_schema(table.read(), LEVELS_SCHEMA).withColumn(
        "old_level", col("e_level")
    )
    updated_df = update_from(
        existing_df, module_levels, ["e_module"], {"e_level": "m_level"}
    )
    table.replace(
        updated_df.selectExpr(
            *existing_df.columns,
            "matched",
            "e_level IS DISTINCT FROM old_level AS changed",
        )
    )
    return table.read()
