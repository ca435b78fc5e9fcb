"""Tests that hot keys produce correct results and that their work is distributed across tasks."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from rollbook import open_records
from rollbook.operators import cliques, sets, skew
from rollbook.plans.staffing import cover
from rollbook.plans.staffing.teachers import teacher_class_activities
from rollbook.plans.staffing.workload import teacher_clashes
from rollbook.plans.timetable import students
from rollbook.plans.timetable.blocks import similar_class_rosters
from rollbook.plans.timetable.exams import exam_sittings
from rollbook.statements import load_statement
from rollbook.streaming import enrolments
from tests.college import activity, at, append_file, enrolment
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.sample_run import AS_OF

TEACHING_APPOINTMENTS = [{"a_grade": "TE"}]
SEPTEMBER = at("2024-09-01")


def assert_spread_across_partitions(df, total: int) -> None:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    assert sum(sizes) == total and len(sizes) >= 3 and max(sizes) < total / 2


def make_single_lesson_activities(count: int) -> list[dict]:
    return [activity(n, "2025-01-13 09:00", "2025-01-13 10:00") for n in range(count)]


@pytest.fixture
def results_of(monkeypatch):
    """Return a helper that patches a function in the calling module and records its return values."""

    def spy(module, name: str) -> list:
        results, original = [], getattr(module, name)

        def wrapper(*args, **kwargs):
            results.append(original(*args, **kwargs))
            return results[-1]

        monkeypatch.setattr(module, name, wrapper)
        return results

    return spy


def test_hot_key_is_detected_in_highly_compressed_data(spark, tmp_path):
    df = spark.range(0, 3_000_000, numPartitions=1).selectExpr(
        "1L AS ma_activity", "2L AS ma_activitymodule"
    )
    df.write.parquet(str(tmp_path / "module_activities.parquet"))
    assert open_records(spark, tmp_path).hot_keys("module_activities", "ma_activity")


def test_salting_is_independent_of_row_order(frame):
    rows = [(1, None, 5), (1, 5, None)] * 3 + [(1, n, 0) for n in range(9)]
    forward_df, reversed_df = (
        frame("key int, a int, b int", data).coalesce(1) for data in (rows, rows[::-1])
    )
    assert_rows_equal(
        skew._salted(forward_df, lit(4)), skew._salted(reversed_df, lit(4))
    )


def test_heavily_duplicated_link_is_spread_across_partitions(spark, college):
    source = college(
        activities=[activity(1, "2024-09-04 09:00", "2025-06-25 10:00")],
        staff_activities=[(7, 1, 5)],
        module_activities=[(1, 10)] * 500_000,
        class_teachers=[(10, 5, 2024, SEPTEMBER, AS_OF)],
    )
    pairs_df = teacher_class_activities(spark, source)
    assert_spread_across_partitions(pairs_df, 500_000)
    assert pairs_df.select(
        "class_id", "staff_id", "activity_id"
    ).distinct().collect() == [(10, 5, 1)]


def test_single_teacher_join_fanout_is_spread_across_partitions(spark, college):
    source = college(
        activities=[
            activity(n, "2024-09-04 09:00", "2025-06-25 10:00") for n in range(600)
        ],
        staff_activities=[(n, n, 5) for n in range(600)],
        module_activities=[(1, 1)],
        class_teachers=[(n, 5, 2024, SEPTEMBER, AS_OF) for n in range(500)],
    )
    assert_spread_across_partitions(teacher_class_activities(spark, source), 300_000)


def test_placeholder_teacher_clashes_are_spread_across_partitions(spark, college):
    source = college(
        activities=make_single_lesson_activities(600),
        staff_activities=[(n, n, 5) for n in range(600)],
    )
    assert_spread_across_partitions(teacher_clashes(spark, source), 600 * 599 // 2)


def test_clashes_are_computed_once_for_students_with_identical_classes(
    spark, college, results_of
):
    source = college(
        activities=make_single_lesson_activities(500),
        module_activities=[(n, 10) for n in range(500)],
        enrolments=[enrolment(n, "CL", n, 10) for n in range(30)],
    )
    clash_dfs = results_of(students, "clashing_series")
    assert students.student_clashes(spark, source).groupBy(
        "students"
    ).count().collect() == [(30, 500 * 499 // 2)]
    assert_spread_across_partitions(clash_dfs[0], 500 * 499 // 2)


def test_cover_candidates_for_hot_module_reference_are_spread_across_partitions(
    spark, college, results_of
):
    starts = [at("2025-01-13 09:00") + timedelta(minutes=n) for n in range(200)]
    source = college(
        activities=[
            activity(n, str(start), str(start + timedelta(hours=1)))
            for n, start in enumerate(starts)
        ],
        module_activities=[(n, 10) for n in range(200)],
        modules=[{"m_id": 10, "m_reference": "ALL"}],
        staff=[
            {"staff_id": n, "appointments": TEACHING_APPOINTMENTS} for n in range(400)
        ],
        staff_activities=[(1, 0, 999)],
        class_teachers=[{"class_id": 10, "staff_id": n} for n in range(400)],
    )
    candidate_dfs = results_of(cover, "_without_busy")
    assert_rows_equal(
        cover.cover_candidates(spark, source).groupBy("staff_id").count(),
        [(0, 200), (1, 200), (2, 200)],
    )
    assert_spread_across_partitions(candidate_dfs[0], 200 * 400)


def test_identical_rosters_are_compared_once_and_expanded_across_partitions(
    spark, college, results_of
):
    rosters = {n: range(5) for n in range(600)} | {
        600: range(6),
        601: range(6),
        602: [9],
        603: [9],
    }
    source = college(
        enrolments=[
            enrolment(10 * n + student, "CL", student, n)
            for n in rosters
            for student in rosters[n]
        ]
    )
    similar_set_dfs = results_of(sets, "_similar_sets")
    pairs_df = similar_class_rosters(spark, source)
    assert_rows_equal(similar_set_dfs[0], [(0, 600, 5, 5 / 6)])
    assert_spread_across_partitions(pairs_df, 602 * 601 // 2)
    counts_df = (
        pairs_df.filter("class_a < class_b")
        .distinct()
        .groupBy("shared_students", "similarity")
        .count()
    )
    assert_rows_equal(
        counts_df, [(5, 1.0, 600 * 599 // 2), (5, 5 / 6, 1200), (6, 1.0, 1)]
    )


def test_exam_sittings_does_not_materialise_course_pairs(spark, college, results_of):
    enrolled = {
        student: range(1000 * student, 1000 * student + 2000) for student in range(3)
    }
    source = college(
        enrolments=[
            enrolment(10_000 * student + n, "CS", student, n)
            for student in enrolled
            for n in enrolled[student]
        ]
    )
    staged_dfs = results_of(cliques, "stage")
    rows = exam_sittings(spark, source).collect()
    assert max(df.count() for df in staged_dfs[:6]) <= 6000

    course_sitting = {row.course_id: row.sitting for row in rows}
    student_sittings = {
        student: {course_sitting[course] for course in courses}
        for student, courses in enrolled.items()
    }
    assert (
        len(rows) == 4000
        and [len(sittings) for sittings in student_sittings.values()] == [2000] * 3
    )
    for row in rows:
        course_students = [
            student for student in enrolled if row.course_id in enrolled[student]
        ]
        assert row.conflicts == 999 + 1000 * len(course_students)
        assert not set(range(1, row.sitting)).difference(
            *(student_sittings[student] for student in course_students)
        )


@pytest.mark.usefixtures("hot_keys_everywhere")
@pytest.mark.parametrize(
    "job",
    [enrolments.stream_activity_headcount, enrolments.stream_course_programme_match],
)
def test_stream_salts_key_that_becomes_hot_after_first_run(
    spark, college, tmp_path, results_of, job
):
    source = college(
        enrolments=[enrolment(1, "PR", 1, 10)],
        modules=[{"m_id": 10}],
        module_activities=[(7, 10)],
    )
    salted_dfs = results_of(skew, "_salted")
    job(spark, source, str(tmp_path))
    assert not salted_dfs
    append_file(
        source,
        "enrolments",
        [enrolment(n, "CS", max(n, 60), 10, e_parent=1) for n in range(2, 100)],
    )
    assert_matches_sql(
        job(spark, source, str(tmp_path)), source, load_statement(job.__name__)
    )
    assert salted_dfs
