"""Exam scheduling and clash repair have many valid solutions, so their invariants are checked by brute force."""

import itertools
from collections import defaultdict
from datetime import timedelta

import pytest

from rollbook.plans.timetable.exams import exam_sittings
from rollbook.plans.timetable.repair import WEEKDAYS, timetable_clash_repair
from rollbook.statements import prepend_ctes
from tests.college import activity, enrolment
from tests.comparing import assert_rows_equal, fetch_sql_rows

EXAM_ENTRIES_SQL = """SELECT list(DISTINCT e_module) FROM enrolments
    WHERE e_type = 'CS' AND e_status = '1' AND e_student IS NOT NULL AND e_module IS NOT NULL GROUP BY e_student"""
LESSONS_SQL = """-- uses: lesson_occurrences
    SELECT activity_id, list((lesson_start, lesson_end)) FROM lesson_occurrences GROUP BY activity_id"""
PERSON_ACTIVITIES_SQL = """-- uses: attendance
    SELECT list(activity_id) FROM attendance GROUP BY student_id
    UNION SELECT list(sa_activity) FROM staff_activities WHERE sa_activitystaff IS NOT NULL GROUP BY sa_activitystaff"""


def assert_valid_sittings(spark, source):
    conflicts = defaultdict(set)
    for (courses,) in fetch_sql_rows(source, EXAM_ENTRIES_SQL):
        for course in courses:
            conflicts[course] |= set(courses) - {course}
    rows = exam_sittings(spark, source).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (course, len(others)) for course, others in conflicts.items()
    )
    sittings = {row.course_id: row.sitting for row in rows}
    for course, sitting in sittings.items():
        conflicting_sittings = {sittings[other] for other in conflicts[course]}
        assert (
            sitting >= 1
            and sitting not in conflicting_sittings
            and conflicting_sittings >= set(range(1, sitting))
        )


@pytest.mark.parametrize("source", ["sample", "messy"])
def test_exams_are_assigned_earliest_conflict_free_sitting(spark, request, source):
    assert_valid_sittings(spark, request.getfixturevalue(source))


@pytest.mark.usefixtures("hot_keys_everywhere")
def test_exam_scheduling_scales_to_hundreds_of_courses_per_student(spark, college):
    courses_by_student = {
        0: range(500),
        1: range(450, 650),
        **{n: (n, 600 + n) for n in range(2, 90)},
    }
    entries = [
        (student_id, course)
        for student_id in courses_by_student
        for course in courses_by_student[student_id]
    ]
    assert_valid_sittings(
        spark,
        college(
            enrolments=[enrolment(n, "CS", *entry) for n, entry in enumerate(entries)]
        ),
    )


def offset_in_week(day: str, time_of_day: str) -> timedelta:
    return timedelta(
        days=WEEKDAYS.index(day),
        hours=int(time_of_day[:2]),
        minutes=int(time_of_day[3:]),
    )


def has_overlap(left_intervals: list, right_intervals: list) -> bool:
    return any(
        a[0] < b[1] and b[0] < a[1] for a in left_intervals for b in right_intervals
    )


@pytest.mark.parametrize("source", ["sample", "messy"])
def test_repair_resolves_all_clashes_without_unnecessary_moves(spark, request, source):
    source = request.getfixturevalue(source)
    lessons_before = dict(fetch_sql_rows(source, prepend_ctes(LESSONS_SQL)))
    shared_person_pairs = {
        pair
        for (activity_ids,) in fetch_sql_rows(
            source, prepend_ctes(PERSON_ACTIVITIES_SQL)
        )
        for pair in itertools.permutations(set(activity_ids) & lessons_before.keys(), 2)
    }
    moves = {
        row.activity_id: row for row in timetable_clash_repair(spark, source).collect()
    }
    slot_starts = set(
        fetch_sql_rows(
            source, "SELECT day_of_week, strftime(start_time, '%H:%M') FROM timeslots"
        )
    )

    lessons_after = lessons_before | {a_id: [] for a_id in moves}
    for a_id, move in moves.items():
        assert (
            f"{lessons_before[a_id][0][0]:%a %H:%M}"
            == f"{move.old_day} {move.old_start}"
        )
        assert any(
            has_overlap(lessons_before[a], lessons_before[b])
            for a, b in shared_person_pairs
            if a == a_id and b not in moves
        )
        if move.outcome == "moved":
            assert (move.new_day, move.new_start) in slot_starts
            shift = offset_in_week(move.new_day, move.new_start) - offset_in_week(
                move.old_day, move.old_start
            )
            lessons_after[a_id] = [
                (start + shift, end + shift) for start, end in lessons_before[a_id]
            ]
    assert any(move.outcome == "moved" for move in moves.values())
    assert not [
        (a, b)
        for a, b in shared_person_pairs
        if a < b and has_overlap(lessons_after[a], lessons_after[b])
    ]


def test_repair_moves_one_long_activity_instead_of_two_short_ones(spark, college):
    source = college(
        activities=[
            activity(1, "2024-09-02 09:00", "2025-06-23 11:00"),
            activity(2, "2024-09-02 09:00", "2025-06-23 10:00"),
            activity(3, "2024-09-02 10:00", "2025-06-23 11:00"),
            activity(4, "2024-09-02 06:00", "2025-06-23 20:00"),
        ],
        staff_activities=[(n, n, 5) for n in range(1, 5)],
    )
    moves_df = timetable_clash_repair(spark, source).select(
        "activity_id", "outcome", "new_day", "new_start"
    )
    assert sorted(moves_df.collect()) == [
        (1, "moved", "Tue", "09:00"),
        (4, "unplaced", None, None),
    ]


def test_repair_fills_free_slots_and_leaves_excess_activities_unplaced(spark, college):
    activities = [
        activity(n, "2024-09-02 09:00", "2025-06-23 10:00") for n in range(300)
    ]
    source = college(
        activities=activities, staff_activities=[(n, n, 5) for n in range(300)]
    )
    moves = timetable_clash_repair(spark, source).collect()
    free_slots = list(itertools.product(WEEKDAYS, ["09:00", "10:00", "11:00"]))[1:]
    assert_rows_equal(
        [(move.new_day, move.new_start) for move in moves],
        free_slots + [(None, None)] * 279,
    )


def test_repair_resolves_clashes_across_week_boundary(spark, college):
    source = college(
        activities=[
            activity(1, "2025-01-12 23:00", "2025-01-13 02:00"),
            activity(2, "2025-01-13 00:00", "2025-01-13 01:00"),
            activity(3, "2025-01-13 01:00", "2025-01-13 02:00"),
        ],
        staff_activities=[(n, n, 5) for n in (1, 2, 3)],
    )
    moves_df = timetable_clash_repair(spark, source).select(
        "activity_id", "new_day", "new_start"
    )
    assert moves_df.collect() == [(1, "Fri", "09:00")]


def test_activity_retained_in_clash_group_depends_on_its_other_clashes(spark, college):
    group_links = [
        (10 * group + member, group) for group in range(6) for member in range(9)
    ]
    second_teacher_links = [
        (10 * group + member, 100 + group) for group in range(6) for member in (0, 9)
    ]
    source = college(
        activities=[
            activity(n, "2024-09-02 09:00", "2025-06-23 10:00") for n in range(60)
        ],
        staff_activities=[
            (n, *link) for n, link in enumerate(group_links + second_teacher_links)
        ],
    )
    assert timetable_clash_repair(spark, source).groupBy(
        "outcome"
    ).count().collect() == [("moved", 48)]
