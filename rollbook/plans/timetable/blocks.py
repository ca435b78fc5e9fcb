"""Scheduling dependencies between classes that share students or teachers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from rollbook.functions.enrolments import CLASS
from rollbook.functions.nulls import fill_null
from rollbook.operators.graphs import group_by_shared_values
from rollbook.operators.sets import find_similar_groups
from rollbook.plans.links import rosters
from rollbook.scratch import stage
from rollbook.sources.records import Source, open_records


def timetabling_blocks(spark: SparkSession, source: Source) -> DataFrame:
    """Group this year's classes into blocks (connected components) by shared students and teachers.

    Each block can be timetabled independently. ``block_id`` is the smallest class id in the block.
    """
    records = open_records(spark, source)
    current_modules = records["modules"].filter(
        col("m_modulesession") == records.year.session_id
    )
    students = stage(
        rosters(records, CLASS)
        .join(current_modules, col("module_id") == col("m_id"), "left_semi")
        .selectExpr(
            "module_id AS class_id", "'student' AS role", "student_id AS person"
        )
    )
    classes = stage(students.select("class_id").distinct())
    teachers = (
        records["class_teachers"]
        .filter("staff_id IS NOT NULL")
        .join(classes, "class_id", "left_semi")
        .selectExpr("class_id", "'teacher' AS role", "staff_id AS person")
    )
    components = group_by_shared_values(
        students.unionByName(teachers), "class_id", ["role", "person"]
    )
    return classes.join(components, "class_id", "left").select(
        "class_id",
        coalesce("component", "class_id").alias("block_id"),
        fill_null("size", 1).alias("block_classes"),
    )


def similar_class_rosters(
    spark: SparkSession,
    source: Source,
    min_similarity: float = 0.5,
    min_students: int = 5,
) -> DataFrame:
    """Return all pairs of classes with similar rosters, as candidates for merging or joint timetabling.

    ``similarity`` is the Jaccard similarity of the two sets of students.
    """
    class_rosters = rosters(open_records(spark, source), CLASS)
    pairs = find_similar_groups(
        class_rosters, "module_id", "student_id", min_similarity, min_students
    )
    return pairs.toDF("class_a", "class_b", "shared_students", "similarity")
