"""Links between staff, activities, modules and students.

The source link tables contain duplicates and nulls; this module provides their distinct, non-null key pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.enrolments import CURRENT, has_status, has_type
from rollbook.operators.skew import left_join_skewed_right, salted_join
from rollbook.sources.records import Records


def staff_links(records: Records) -> DataFrame:
    """Return distinct, non-null (``activity_id``, ``staff_id``) pairs, each with its lowest ``link_id``."""
    non_null_links = all_staff_links(records).filter(
        "activity_id IS NOT NULL AND staff_id IS NOT NULL"
    )
    return non_null_links.groupBy("activity_id", "staff_id").agg(
        F.min("link_id").alias("link_id")
    )


def all_staff_links(records: Records) -> DataFrame:
    """Return raw (``link_id``, ``activity_id``, ``staff_id``) rows, including duplicates and nulls."""
    return records["staff_activities"].selectExpr(
        "sa_id AS link_id", "sa_activity AS activity_id", "sa_activitystaff AS staff_id"
    )


def module_links(records: Records) -> DataFrame:
    """Return distinct, non-null (``activity_id``, ``module_id``) pairs, without checking referential integrity."""
    return (
        all_module_links(records)
        .filter("activity_id IS NOT NULL AND module_id IS NOT NULL")
        .distinct()
    )


def all_module_links(records: Records) -> DataFrame:
    """Return raw (``activity_id``, ``module_id``) rows, including duplicates and nulls."""
    return records["module_activities"].selectExpr(
        "ma_activity AS activity_id", "ma_activitymodule AS module_id"
    )


def filter_known_modules(df: DataFrame, records: Records) -> DataFrame:
    """Keep rows whose ``module_id`` exists in the modules table."""
    return df.join(
        records["modules"].selectExpr("m_id AS module_id"), "module_id", "left_semi"
    )


def current_enrolments(records: Records, *types: str) -> DataFrame:
    """Return ``e_id``, ``module_id`` and ``student_id`` for current enrolments, optionally filtered by ``types``."""
    current = (
        records["enrolments"]
        .filter(has_status(CURRENT))
        .filter("e_module IS NOT NULL AND e_student IS NOT NULL")
    )
    if types:
        current = current.filter(has_type(*types))
    return current.selectExpr(
        "e_id", "e_module AS module_id", "e_student AS student_id"
    )


def rosters(records: Records, *types: str) -> DataFrame:
    """Return distinct (``module_id``, ``student_id``) pairs of current enrolments, optionally filtered by ``types``."""
    return current_enrolments(records, *types).drop("e_id").distinct()


def join_enrolled_students(module_rows: DataFrame, records: Records) -> DataFrame:
    """Join to the rosters on ``module_id``, producing one row per input row and enrolled ``student_id``.

    Some modules, such as a tutorial, include every student; these hot keys are salted across all tasks.
    """
    return salted_join(
        rosters(records),
        module_rows,
        ["module_id"],
        hot=records.hot_keys("enrolments", "e_module"),
    )


def with_classes(
    activity_rows: DataFrame, class_links: DataFrame, records: Records
) -> DataFrame:
    """Left join to ``class_links`` on ``activity_id``, one row per link; unmatched rows get a null ``module_id``."""
    hot_keys = records.hot_keys("module_activities", "ma_activity")
    return left_join_skewed_right(activity_rows, class_links, ["activity_id"], hot_keys)
