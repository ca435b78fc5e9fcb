"""Recommend additional courses to students."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    desc_nulls_last,
    explode,
    expr,
    lit,
    max_by,
    sequence,
    struct,
)

from rollbook.functions.enrolments import COURSE
from rollbook.models.results import publish_predictions
from rollbook.operators.ordered import with_window_columns, row_number, top_n_per_group
from rollbook.operators.skew import hot_keys, salted_join
from rollbook.plans.links import current_enrolments
from rollbook.scratch import scratch_folder, scratch_scope, stage
from rollbook.sources.records import Source, open_records

# A peer group (``circle``) is keyed by a course that all its members take, except for the global group of all students.
PEER_GROUP_KEY = ["is_everybody", "circle"]


def course_suggestions(
    spark: SparkSession, source: Source, target: str | None = None, count: int = 3
) -> DataFrame:
    """Recommend the top ``count`` courses for each student, based on students with similar enrolments.

    Each student is assigned to the peer groups of their least and most popular courses. Candidates are each group's
    most popular courses that the student does not take, weighted by the fraction of the group enrolled in them. The
    global group backfills any remaining slots. No pairwise comparison of students or courses is needed.

    For students with at least three courses, the latest is held out from training. The metric is the hit rate on
    those held-out courses.
    """
    records = open_records(spark, source)
    target = target or scratch_folder(spark, "course-suggestions")
    with scratch_scope(spark):
        train_df, test_df = _hold_out_latest(current_enrolments(records, COURSE))
        members = stage(_assign_peer_groups(train_df))
        ranked_courses = stage(_rank_courses_by_popularity(members, train_df))
        candidates = (
            _generate_candidates(members, train_df, ranked_courses, count)
            .groupBy("student_id", "course_id")
            .agg(
                expr("sum(share) FILTER (WHERE NOT is_everybody) AS among_peers"),
                expr("sum(share) FILTER (WHERE is_everybody) AS overall"),
            )
            .join(train_df, ["student_id", "course_id"], "left_anti")
        )
        order_by = [
            desc_nulls_last("among_peers"),
            desc_nulls_last("overall"),
            "course_id",
        ]
        suggestions = stage(
            top_n_per_group(candidates, ["student_id"], order_by, count, "position")
        )
        return publish_predictions(
            suggestions.select("student_id", "position", "course_id"),
            target,
            _compute_hit_rate(test_df, suggestions),
        )


def _hold_out_latest(enrolments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split enrolments into training and test sets of (``student_id``, ``course_id``)."""
    course_enrolments = enrolments.withColumnRenamed("module_id", "course_id")
    test_df = stage(
        course_enrolments.groupBy("student_id")
        .agg(
            max_by("course_id", "e_id").alias("course_id"),
            count_distinct("course_id").alias("choices"),
        )
        .filter("choices >= 3")
        .drop("choices")
    )
    return (
        stage(
            course_enrolments.select(*test_df.columns)
            .distinct()
            .join(test_df, test_df.columns, "left_anti")
        ),
        test_df,
    )


def _assign_peer_groups(train_df: DataFrame) -> DataFrame:
    """Return one row per student and peer group, with the student's course count as ``choices``."""
    popularity = struct("count", "course_id")
    students = (
        salted_join(train_df, train_df.groupBy("course_id").count(), ["course_id"])
        .groupBy("student_id")
        .agg(
            array(F.min(popularity), F.max(popularity)).course_id.alias("circles"),
            F.count("*").alias("choices"),
        )
    )
    course_groups = students.selectExpr(
        "*", "false AS is_everybody", "explode(array_distinct(circles)) AS circle"
    )
    return course_groups.unionByName(
        students.selectExpr("*", "true AS is_everybody", "0L AS circle")
    ).drop("circles")


def _rank_courses_by_popularity(members: DataFrame, train_df: DataFrame) -> DataFrame:
    """Rank courses within each peer group. ``share`` is in integer parts per million, so sums are order-independent."""
    enrolment_counts = stage(
        members.join(train_df, "student_id")
        .groupBy(*PEER_GROUP_KEY, "course_id")
        .agg(F.count("*").alias("takers"))
    )
    hot_groups = hot_keys(enrolment_counts, *PEER_GROUP_KEY)
    shares = salted_join(
        enrolment_counts,
        members.groupBy(*PEER_GROUP_KEY).count(),
        PEER_GROUP_KEY,
        hot=hot_groups,
    ).selectExpr(
        *PEER_GROUP_KEY,
        "course_id",
        "1000000 * takers div count AS share",
        "-takers AS rarity"
    )
    return with_window_columns(
        shares, PEER_GROUP_KEY, ["rarity", "course_id"], hot_groups, rank=row_number()
    ).drop("rarity")


def _generate_candidates(
    members: DataFrame, train_df: DataFrame, ranked_courses: DataFrame, count: int
) -> DataFrame:
    """For each student and peer group, return a superset of the top ``count`` courses the student does not take.

    These rank either at the top of the group's list or just below one of the student's own highly ranked courses.
    """
    rank_columns = ["student_id", *PEER_GROUP_KEY, "rank"]
    enrolled_courses = members.join(train_df, "student_id").join(
        ranked_courses, [*PEER_GROUP_KEY, "course_id"]
    )
    start_ranks = enrolled_courses.filter(col("rank") < col("choices") + count).select(
        *rank_columns
    )
    candidate_ranks = stage(
        start_ranks.unionByName(
            members.withColumn("rank", lit(0)).select(*rank_columns)
        )
        .withColumn("rank", explode(sequence(col("rank") + 1, col("rank") + count)))
        .distinct()
    )
    return salted_join(candidate_ranks, ranked_courses, [*PEER_GROUP_KEY, "rank"])


def _compute_hit_rate(test_df: DataFrame, suggestions: DataFrame) -> dict:
    joined = test_df.join(suggestions, ["student_id", "course_id"], "left")
    metrics = joined.selectExpr(
        "count(*) AS held_out", "try_divide(count(position), count(*)) AS share_found"
    )
    return metrics.first().asDict()
