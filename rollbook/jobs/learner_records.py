"""Student record maintenance: merge duplicate records and purge those past the retention cutoff.

Both jobs write new copies of the tables. The source is unchanged until its owner replaces it with the copies.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    isnotnull,
    max_by,
    size,
    sort_array,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StructField

from rollbook.errors import KeyConstraintError
from rollbook.functions.dates import moment
from rollbook.functions.nulls import is_true
from rollbook.functions.text import is_blank
from rollbook.operators.skew import salted_join
from rollbook.plans.learners.identity import duplicate_learner_groups, learner_number
from rollbook.scratch import scratch_folder, scratch_scope, stage
from rollbook.sources.records import Records, Source, open_records
from rollbook.sources.schemas import SCHEMAS, TEXT
from rollbook.sources.stored import TableSet

LEAVER_STATUSES = ("2", "3")


def merge_learner_records(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Merge each person's student records into one and reassign their enrolments to the surviving record.

    Each group from ``duplicate_learner_groups`` is one person. Arrays are concatenated, and every other column comes
    from the latest record that has a value for it. Writes ``students``, ``enrolments`` and ``person_ids`` (each
    original id's person and enrolment count) to the :class:`TableSet` in ``target``. Returns one row per person.
    """
    records = open_records(spark, source)
    tables = TableSet(spark, target or scratch_folder(spark, "merged-learners"))
    with scratch_scope(spark):
        groups_df = stage(duplicate_learner_groups(spark, records))
        id_map_df = groups_df.drop("group_size")
        duplicates_df = stage(_find_duplicates(groups_df))
        remapped_ids_df = duplicates_df.filter(
            "student_id != person_id"
        ).withColumnRenamed("student_id", "e_student")
        hot_keys = records.hot_keys("enrolments", "e_student")
        enrolments_df = salted_join(
            records["enrolments"], remapped_ids_df, ["e_student"], "left", hot_keys
        )
        enrolments_df = enrolments_df.withColumn(
            "e_student", coalesce("person_id", "e_student")
        )
        tables.replace(
            {
                "students": _merge_students(records["students"], duplicates_df),
                "enrolments": enrolments_df.select(*SCHEMAS["enrolments"].names),
                "person_ids": id_map_df.join(
                    _count_enrolments(records["enrolments"]), "student_id", "left"
                ).fillna(0),
            }
        )

    moved = when(
        col("student_id") != col("person_id"), col("enrolment_count")
    ).otherwise(0)
    stats_df = (
        tables["person_ids"]
        .groupBy("person_id")
        .agg(count("*").alias("records"), F.sum(moved).alias("moved"))
    )
    return (
        tables["students"]
        .join(stats_df.withColumnRenamed("person_id", "student_id"), "student_id")
        .join(_count_enrolments(tables["enrolments"]), "student_id", "left")
        .select(
            *(
                "student_id",
                "records",
                "student_reference",
                "surname",
                "first_name",
                "dob",
            ),
            *("pd_uniquelearnerno", "student_status", "p_personaddress"),
            size("applications").cast("long").alias("application_count"),
            zeroifnull("enrolment_count").alias("enrolment_count"),
            col("moved").alias("moved_enrolments"),
        )
    )


def purge_expired_learners(
    spark: SparkSession, source: Source, cutoff: datetime, target: str | None = None
) -> DataFrame:
    """Purge the students who have left and whose enrolments all ended before ``cutoff``.

    The delete cascades to their enrolments, their address unless a retained student shares it, and all related audit
    rows. Writes the retained ``students``, ``enrolments`` and ``audit_trail`` rows to the :class:`TableSet` in
    ``target``, along with the ``erasure_log``, which is returned. The write is committed only if the retained and
    logged row counts reconcile with each source table.
    """
    records = open_records(spark, source)
    tables = TableSet(spark, target or scratch_folder(spark, "purged"))

    def validate_row_counts(written_dfs: dict[str, DataFrame]) -> None:
        erased_counts_df = written_dfs["erasure_log"].selectExpr(
            "count_if(record_type = 'student') AS students",
            "count_if(record_type = 'enrolment') AS enrolments",
            "coalesce(sum(audit_rows), 0) AS audit_trail",
        )
        for name, erased_count in erased_counts_df.first().asDict().items():
            if written_dfs[name].count() + erased_count != records[name].count():
                raise KeyConstraintError(
                    f"the kept and erased rows of {name} do not add up; are record ids repeated?"
                )

    with scratch_scope(spark):
        expired_df = stage(_find_expired_records(records, cutoff))
        audit_df = records["audit_trail"]
        audit_counts_df = audit_df.groupBy(col("sat_id").alias("record_id")).agg(
            count("*").alias("audit_rows")
        )

        def exclude_records(
            name: str, join_key: str, erased_df: DataFrame
        ) -> DataFrame:
            ids_df = erased_df.select(col("record_id").alias(join_key))
            retained_df = salted_join(
                records[name],
                ids_df,
                [join_key],
                "left_anti",
                records.hot_keys(name, join_key),
            )
            return retained_df.select(*SCHEMAS[name].names)

        erasure_log_df = expired_df.join(audit_counts_df, "record_id", "left").fillna(
            0, "audit_rows"
        )
        output_dfs = {
            "students": exclude_records(
                "students", "student_id", expired_df.filter("record_type = 'student'")
            ),
            "enrolments": exclude_records(
                "enrolments", "e_id", expired_df.filter("record_type = 'enrolment'")
            ),
            "audit_trail": exclude_records("audit_trail", "sat_id", expired_df),
            "erasure_log": erasure_log_df.select(
                "record_type", "record_id", "audit_rows"
            ),
        }
        tables.replace(output_dfs, validate_row_counts)
    return tables["erasure_log"]


def _find_duplicates(groups_df: DataFrame) -> DataFrame:
    """Return the ``student_id`` and ``person_id`` of records that share either id with another record."""
    id_count = count("*").over(Window.partitionBy("student_id"))
    counted_df = groups_df.filter("student_id IS NOT NULL").withColumn(
        "copies", id_count
    )
    return counted_df.filter("group_size > 1 OR copies > 1").select(
        "student_id", "person_id"
    )


def _merge_students(students_df: DataFrame, duplicates_df: DataFrame) -> DataFrame:
    """Return one row per person. Student rows are wide, so only duplicates are shuffled by ``person_id``."""
    fields = [field for field in SCHEMAS["students"] if field.name != "student_id"]
    # Applying the same filter before both joins lets them reuse one shuffle of the students table.
    students_df = students_df.filter("student_id IS NOT NULL")
    unique_df = students_df.join(duplicates_df, "student_id", "left_anti")
    duplicates_by_person = students_df.join(duplicates_df, "student_id").groupBy(
        "person_id"
    )
    merged_df = duplicates_by_person.agg(
        *(_merge_field(field).alias(field.name) for field in fields)
    )
    normalised_df = unique_df.select(
        "student_id",
        *(_single_record_value(field).alias(field.name) for field in fields),
    )
    return normalised_df.unionByName(
        merged_df.withColumnRenamed("person_id", "student_id")
    )


def _merge_field(field: StructField) -> Column:
    """Aggregate a column over a person's records. The address and its id come from one record to stay consistent."""

    def latest_value(has_value: Column) -> Column:
        return max_by(field.name, when(has_value, col("student_id")))

    if isinstance(field.dataType, ArrayType):
        return sort_array(flatten(collect_list(field.name)))
    if field.name == "address":
        address_with_id = when(
            count("p_personaddress") > 0, latest_value(isnotnull("p_personaddress"))
        )
        return address_with_id.otherwise(latest_value(isnotnull("address")))
    return latest_value(_has_value(field))


def _single_record_value(field: StructField) -> Column:
    """Return the equivalent of :func:`_merge_field` for a person with only one record."""
    if isinstance(field.dataType, ArrayType):
        return sort_array(coalesce(field.name, array()))
    return when(_has_value(field), col(field.name))


def _has_value(field: StructField) -> Column:
    if field.name == "pd_uniquelearnerno":
        return learner_number().isNotNull()
    return ~is_blank(field.name) if field.dataType == TEXT else isnotnull(field.name)


def _count_enrolments(enrolments_df: DataFrame) -> DataFrame:
    return enrolments_df.groupBy(col("e_student").alias("student_id")).agg(
        count("*").alias("enrolment_count")
    )


def _find_expired_records(records: Records, cutoff: datetime) -> DataFrame:
    """Return the ``record_type`` and ``record_id`` of every student, enrolment and address to purge."""
    enrolments_df = records["enrolments"].withColumnRenamed("e_student", "student_id")
    ended_df = enrolments_df.groupBy("student_id").agg(
        bool_and(is_true(col("e_end") < moment(cutoff))).alias("ended")
    )
    is_expired = is_true(
        col("student_status").isin(*LEAVER_STATUSES) & col("ended")
    ).alias("expires")
    students_df = records["students"].join(ended_df, "student_id", "left")
    students_df = stage(students_df.select("student_id", "p_personaddress", is_expired))
    expired_students_df = students_df.filter("expires")
    expired_addresses_df = (
        students_df.dropna()
        .groupBy("p_personaddress")
        .agg(bool_and("expires").alias("vacated"))
        .filter("vacated")
    )
    return (
        expired_students_df.selectExpr(
            "'student' AS record_type", "student_id AS record_id"
        )
        .union(
            enrolments_df.join(
                expired_students_df, "student_id", "left_semi"
            ).selectExpr("'enrolment'", "e_id")
        )
        .union(expired_addresses_df.selectExpr("'address'", "p_personaddress"))
    )
