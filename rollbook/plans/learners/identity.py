"""Entity resolution: identify student records that belong to the same person."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, length, lit, nullif, posexplode

from rollbook.functions.nulls import fill_null
from rollbook.functions.text import concat_ws_strict, normalise_lower
from rollbook.operators.graphs import group_by_shared_values
from rollbook.sources.records import Source, open_records

# Entered for students whose learner number is not known yet.
PLACEHOLDER_LEARNER_NUMBER = "9999999999"


def duplicate_learner_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group student records into connected components by learner number, home email, or full name and birth date.

    One row per record. ``person_id`` is the smallest student id in its group.
    """
    students = open_records(spark, source)["students"]
    first_name = normalise_lower("first_name")
    # Length-prefix the first name so the key is unambiguous even if a name contains the delimiter.
    name_dob_key = concat_ws_strict(
        "|", "dob", length(first_name), first_name, normalise_lower("surname")
    )
    match_keys = array(
        learner_number(), normalise_lower("contact.home_email_address"), name_dob_key
    )
    student_keys = students.select(
        "student_id", posexplode(match_keys).alias("kind", "clue")
    ).filter("clue IS NOT NULL")
    return students.join(
        group_by_shared_values(student_keys, "student_id", ["kind", "clue"]),
        "student_id",
        "left",
    ).select(
        "student_id",
        coalesce("component", "student_id").alias("person_id"),
        fill_null("size", 1).alias("group_size"),
    )


def learner_number() -> Column:
    """Return the normalised learner number, or null if it is blank or the placeholder."""
    return nullif(
        normalise_lower("pd_uniquelearnerno"), lit(PLACEHOLDER_LEARNER_NUMBER)
    )
