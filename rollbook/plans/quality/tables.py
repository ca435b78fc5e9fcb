"""Schema, completeness, referential integrity and code validity checks for the source tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, expr, inline, isnotnull, isnull

from rollbook.functions.nulls import is_true
from rollbook.operators.keys import find_key_violations
from rollbook.operators.lookups import broadcast_if_small
from rollbook.plans.learners.cohort import CUSTOM_CODE_NUMBERS
from rollbook.sources.records import Records, Source, open_records
from rollbook.sources.schemas import PRIMARY_KEYS, SCHEMAS, TEXT

# Maps each foreign key that the reports join on to the key it references.
FOREIGN_KEYS = {
    "enrolments.e_parent": "enrolments.e_id",
    "enrolments.e_student": "students.student_id",
    "enrolments.e_module": "modules.m_id",
    "module_activities.ma_activity": "activities.a_id",
    "module_activities.ma_activitymodule": "modules.m_id",
    "staff_activities.sa_activity": "activities.a_id",
    "staff_activities.sa_activitystaff": "staff.staff_id",
    "class_teachers.class_id": "modules.m_id",
    "class_teachers.staff_id": "staff.staff_id",
}


def source_table_check(spark: SparkSession, source: Source) -> DataFrame:
    """Validate the source schemas, raising on a mismatch, and count null, empty and padded values per column.

    ``empty_count`` (empty or only spaces) and ``padded_count`` (leading or trailing spaces) apply to text columns only.
    """
    records = open_records(spark, source)
    records.check_schemas()
    return reduce(
        DataFrame.unionByName, (_profile_table(records, table) for table in SCHEMAS)
    )


def source_key_check(spark: SparkSession, source: Source) -> DataFrame:
    """Count duplicate primary keys and rows with a missing key per table. Either would distort every report."""
    records = open_records(spark, source)
    summaries = (
        find_key_violations(records[table], key).selectExpr(
            f"'{table}' AS table_name",
            "count_if(incomplete = 0) AS repeated_keys",
            "coalesce(sum(incomplete), 0) AS keyless_rows",
        )
        for table, key in PRIMARY_KEYS.items()
    )
    return reduce(DataFrame.unionByName, summaries)


def orphan_references(spark: SparkSession, source: Source) -> DataFrame:
    """Count null and orphaned values for each foreign key that the reports join on."""
    records = open_records(spark, source)
    return reduce(
        DataFrame.unionByName,
        (_check_foreign_key(records, fk, pk) for fk, pk in FOREIGN_KEYS.items()),
    )


def code_usage_check(spark: SparkSession, source: Source) -> DataFrame:
    """Count the occurrences of each code and flag whether it has an exact match in the ``valid_codes`` lookup table."""
    records = open_records(spark, source)
    custom_fields = records["students"].select(inline("customs"))
    coded_columns = [
        (
            records["students"],
            {"gender": "gender", "genderexpression": "gender_expression"},
        ),
        (
            custom_fields,
            {f"studentcode{n}": f"sc_code{n}" for n in CUSTOM_CODE_NUMBERS},
        ),
        (records["modules"], {"level": "m_level"}),
        (records["enrolments"], {"learningaim": "ei_q02m02"}),
    ]
    unpivoted_codes = (
        df.unpivot(
            [],
            [col(column).alias(domain) for domain, column in columns.items()],
            "vc_domain",
            "code",
        )
        for df, columns in coded_columns
    )
    code_lookup = records["valid_codes"].selectExpr(
        "vc_domain", "vc_code AS code", "true AS known", "vc_name AS label"
    )
    return (
        reduce(DataFrame.unionByName, unpivoted_codes)
        .filter("code IS NOT NULL")
        .groupBy("vc_domain", "code")
        .agg(count("*").alias("uses"))
        .join(broadcast_if_small(code_lookup), ["vc_domain", "code"], "left")
        .withColumn("known", is_true(col("known")))
    )


def _profile_table(records: Records, table: str) -> DataFrame:
    """Profile all columns of a table in a single scan."""
    profile_exprs = []
    for field in SCHEMAS[table]:
        name = field.name
        empty_expr = padded_expr = "bigint(NULL)"
        if field.dataType == TEXT:
            empty_expr = f"count_if(trim({name}) = '')"
            padded_expr = f"count_if(trim({name}) NOT IN ('', {name}))"
        profile_exprs.append(
            f"""struct('{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
                count_if({name} IS NULL) AS null_count, {empty_expr} AS empty_count, {padded_expr} AS padded_count)"""
        )
    return (
        records[table]
        .agg(array(*map(expr, profile_exprs)).alias("columns"))
        .select(inline("columns"))
    )


def _check_foreign_key(
    records: Records, foreign_key: str, primary_key: str
) -> DataFrame:
    """Count a foreign key's null and orphaned values, aggregating first so each distinct value is joined only once."""
    table, column = foreign_key.split(".")
    pk_table, pk_column = primary_key.split(".")
    fk_counts = (
        records[table].groupBy(col(column).alias("value")).agg(count("*").alias("uses"))
    )
    return (
        fk_counts.join(
            records[pk_table].select(col(pk_column).alias("key")),
            col("value") == col("key"),
            "left",
        )
        .withColumn("dangles", isnotnull("value") & isnull("key"))
        .selectExpr(
            f"'{foreign_key}' AS link",
            "coalesce(sum(uses), 0) AS total_rows",
            "coalesce(sum(uses) FILTER (WHERE value IS NULL), 0) AS null_rows",
            "coalesce(sum(uses) FILTER (WHERE dangles), 0) AS orphan_rows",
            "count_if(dangles) AS orphan_ids",
        )
    )
