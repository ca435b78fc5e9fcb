"""Exam scheduling."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.enrolments import COURSE
from rollbook.operators.cliques import greedy_colouring
from rollbook.operators.sets import deduplicate_groups
from rollbook.plans.links import rosters
from rollbook.sources.records import Source, open_records


def exam_sittings(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each current course the earliest exam sitting with no student clash, using greedy graph colouring.

    ``conflicts`` is the number of other courses that share a student with the course. Students with identical course
    sets are deduplicated, and course pairs are never materialised, so a placeholder student enrolled on many courses
    does not cause a quadratic fan-out.
    """
    enrolments = rosters(open_records(spark, source), COURSE).selectExpr(
        "student_id AS clique", "module_id AS node"
    )
    sittings = greedy_colouring(
        deduplicate_groups(enrolments, "clique", "node").drop("equals")
    )
    return sittings.selectExpr(
        "node AS course_id", "degree AS conflicts", "int(colour + 1) AS sitting"
    )
