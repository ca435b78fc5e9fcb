"""Academic year rollover job."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnull,
    lit,
    when,
    zeroifnull,
)

from rollbook.clock import dated
from rollbook.plans.learners.form import learner_enrolment_form
from rollbook.scratch import scratch_folder
from rollbook.sources.records import Source, open_records
from rollbook.sources.stored import StoredTable


@dated
def academic_year_rollover(
    spark: SparkSession,
    source: Source,
    as_of: datetime | None = None,
    old_as_of: datetime | None = None,
    target: str | None = None,
) -> DataFrame:
    """Roll the calendar over to the academic year containing ``as_of`` and rebuild the enrolment form.

    Writes ``<target>/academic_years`` and the ``<target>/form`` derived from it, with the new year's applications. The
    old form uses the source calendar at ``old_as_of``, which defaults to ``as_of``. Nothing is written unless exactly
    one academic year contains ``as_of``.

    Returns one row per student on either form, classified as joining, continuing or dropped.
    """
    records = open_records(spark, source)
    year = records.calendar.year_at(as_of)
    old_form_df = learner_enrolment_form(spark, records, old_as_of or as_of)

    target = target or scratch_folder(spark, "rollover")
    calendar_table = StoredTable(spark, f"{target}/academic_years")
    form_table = StoredTable(spark, f"{target}/form")
    calendar_table.replace(
        records["academic_years"].withColumn(
            "cy_offset", col("ay_startyear") - year.start_year
        )
    )
    new_year_records = records.replacing(academic_years=calendar_table.read())
    form_table.replace(
        learner_enrolment_form(spark, new_year_records, as_of), as_of=as_of.isoformat()
    )

    old_summary_df = old_form_df.groupBy("StudentID").agg(count("*").alias("old_rows"))
    new_summary_df = (
        form_table.read()
        .groupBy("StudentID")
        .agg(
            count("*").alias("new_rows"),
            count_distinct("ApplicationId").alias("applications"),
            F.max("Age").alias("Age"),
            F.max("TimeAtAddress").alias("TimeAtAddress"),
        )
    )
    movement = (
        when(isnull("old_rows"), "joining")
        .when(isnull("new_rows"), "dropped")
        .otherwise("continuing")
    )
    return old_summary_df.join(new_summary_df, "StudentID", "full").select(
        "StudentID",
        movement.alias("movement"),
        *(
            zeroifnull(column).alias(column)
            for column in ("old_rows", "new_rows", "applications")
        ),
        "Age",
        "TimeAtAddress",
        lit(year.start_year).alias("ay_startyear"),
        lit(year.application_pattern).alias("app_pattern"),
    )
