"""Hand-computed tests for boundary and null cases where a job and its reference SQL could share the same bug."""

from datetime import date

from tests.college import TICK, YEAR_START, activity, at, enrolment, student
from tests.comparing import assert_rows_equal
from tests.sample_run import AS_OF, job


def teacher(staff_id: int, grade: str = "TE", end=None) -> dict:
    return {
        "staff_id": staff_id,
        "appointments": [{"a_grade": grade, "a_end": end}] * 2,
    }


def make_monday_activity(
    a_id: int, start: str, end: str, end_date: str = "2025-01-13"
) -> dict:
    return activity(a_id, f"2025-01-13 {start}", f"{end_date} {end}")


def make_staff_links(*pairs: tuple) -> list[tuple]:
    """Build staff-activity link rows from (activity ID, staff ID) pairs."""
    return [(link_id, *pair) for link_id, pair in enumerate(pairs)]


def make_class_enrolments(*pairs: tuple) -> list[dict]:
    """Build class enrolment rows from (student ID, module ID) pairs."""
    return [enrolment(e_id, "CL", *pair) for e_id, pair in enumerate(pairs)]


def test_teacher_activities(spark, college):
    periods = [
        (YEAR_START, AS_OF),
        (at("2025-07-01"), None),
        (YEAR_START - TICK, None),
        (YEAR_START, AS_OF - TICK),
    ]
    source = college(
        activities=[
            {"a_id": a_id, "a_start": start, "a_end": end}
            for a_id, (start, end) in enumerate(periods, 1)
        ],
        staff=[teacher(5, end=AS_OF), teacher(6, end=AS_OF - TICK), teacher(7, "te")],
        staff_activities=make_staff_links(
            (1, 5), (2, 5), (2, 5), (3, 5), (4, 5), (1, 6), (1, 7), (1, None)
        ),
        module_activities=[(1, 10), (1, 11), (1, 99)],
        modules=[
            {"m_id": 10, "m_level": "L3", "year_of_program": [1, 2]},
            {"m_id": 11, "m_level": "l3"},
        ],
        valid_codes=[
            ("level", "L3", "Advanced", None),
            ("gender", "l3", "Other", None),
        ],
    )
    result_df = job("teacher_activities")(spark, source)
    assert_rows_equal(
        result_df.select(
            "activity_id", "year_of_program", "class_level", "level_group"
        ),
        [
            (1, 1, "L3", "Advanced"),
            (1, 2, "L3", "Advanced"),
            (1, None, "l3", None),
            (1, None, None, None),
        ]
        + [(2, None, None, None)] * 2,
    )


def test_course_learning_aims_and_fee_details(spark, college):
    programmes = [
        enrolment(1, "PR", 9, 20, ei_q02m02="P"),
        enrolment(2, "PR", 9, 21, ei_q02m02="unknown"),
    ]
    aims = {3: (1, "C"), 4: (2, "C"), 5: (2, "N"), 6: (2, None)}
    courses = [
        enrolment(e_id, "CS", 9, 30, e_parent=parent, ei_q02m02=aim)
        for e_id, (parent, aim) in aims.items()
    ]
    courses[0] |= {
        "e_end": at("2024-09-12 00:01"),
        "ei_q17": YEAR_START,
        "e_reason": "Waived",
    }
    programmes[0] |= {"ei_q17": AS_OF}
    source = college(
        enrolments=programmes + courses,
        modules=[
            {"m_id": 20, "m_name": "Care"},
            {"m_id": 21},
            {"m_id": 30, "m_name": "Art", "m_modulesession": 20231},
        ],
        valid_codes=[
            ("learningaim", *aim)
            for aim in [("P", "Diploma", "A"), ("C", "Award", "B"), ("N", None, "B")]
        ],
    )
    assert_rows_equal(
        job("course_learning_aims")(spark, source),
        [
            (3, 9, "A", "Art", "P", "Care"),
            (4, 9, None, "Award", "C", "Art"),
            (5, 9, None, "Art", "N", "Art"),
            (6, 9, None, "Art", None, "Art"),
        ],
    )
    fees_df = job("course_fee_details")(spark, source).filter("enrolment_id < 5")
    assert_rows_equal(
        fees_df,
        [(3, 9, 30, 2023, 10, AS_OF, "Waived"), (4, 9, 30, 2023, None, None, None)],
    )


def test_cover_candidates(spark, college):
    overnight = activity(3, "2025-01-12 23:00", "2025-01-13 09:01")
    source = college(
        activities=[
            make_monday_activity(1, "09:00", "10:00"),
            make_monday_activity(2, "10:00", "10:30"),
            overnight,
        ],
        module_activities=[(1, 10), (1, 10), (2, 12)],
        modules=[
            {"m_id": 10, "m_reference": "M"},
            {"m_id": 11, "m_reference": "M"},
            {"m_id": 12},
        ],
        staff=[*map(teacher, (4, 5, 6, 7, 9)), teacher(8, "SU")],
        staff_activities=make_staff_links((1, 4), (2, 5), (2, 5), (3, 6)),
        class_teachers=[
            {"class_id": 12 if staff_id == 9 else 11, "staff_id": staff_id}
            for staff_id in (4, 5, 6, 7, 7, 8, 9)
        ],
    )
    assert_rows_equal(
        job("cover_candidates")(spark, source).drop("lesson_start"),
        [(1, 1, 7, 0), (1, 2, 5, 30)],
    )


def test_slot_utilisation_and_combined_headcounts(spark, college):
    source = college(
        activities=[
            make_monday_activity(1, "09:00", "10:00"),
            make_monday_activity(2, "09:59", "10:01"),
            make_monday_activity(3, "11:00", "11:00"),
        ],
        staff=[teacher(5), teacher(6)],
        staff_activities=make_staff_links((1, 5), (2, 5), (1, 99), (2, None), (3, 6)),
        modules=[{"m_id": 10}, {"m_id": 11}],
        module_activities=[(1, 10), (1, 11), (2, 11)],
        enrolments=[
            *make_class_enrolments((1, 10), (2, 10), (2, 11), (None, 11)),
            enrolment(9, "CL", 3, 11, e_status="3"),
        ],
    )
    slots_df = (
        job("slot_utilisation")(spark, source)
        .filter("calendar_date = '2025-01-13'")
        .drop("calendar_date")
    )
    assert_rows_equal(slots_df, [(1, 2, 2, 2, 1), (2, 1, 1, 1, 1), (3, 0, 0, 0, 2)])
    assert_rows_equal(
        job("activity_headcount_combined")(spark, source), [(1, 2), (2, 1), (3, 0)]
    )


def test_student_clashes(spark, college):
    source = college(
        activities=[
            make_monday_activity(1, "09:00", "10:00", "2025-01-27"),
            make_monday_activity(2, "09:30", "11:00", "2025-01-20"),
            make_monday_activity(3, "11:00", "12:00"),
            make_monday_activity(4, "09:00", "10:00"),
        ],
        module_activities=[(1, 10), (1, 11), (2, 11), (2, 11), (3, 11), (4, 12)],
        enrolments=make_class_enrolments(
            (1, 10),
            (1, 11),
            (2, 11),
            (2, 11),
            (3, 11),
            (4, 10),
            (5, 12),
            (None, 11),
            (None, 12),
        ),
    )
    assert_rows_equal(
        job("student_clashes")(spark, source), [(1, 2, 3, 2, at("2025-01-13 09:30"))]
    )


def test_teacher_weekly_hours(spark, college):
    sunday_night = activity(3, "2025-01-19 23:30", "2025-01-20 00:30")
    source = college(
        activities=[
            make_monday_activity(1, "09:00", "10:00", "2025-01-20"),
            make_monday_activity(2, "09:30", "10:15"),
            sunday_night,
        ],
        staff_activities=make_staff_links((1, 5), (1, 5), (2, 5), (3, 5), (2, None)),
    )
    expected = [
        (5, date(2025, 1, 13), 3, 165, 135, 135),
        (5, date(2025, 1, 20), 1, 60, 60, 195),
    ]
    assert_rows_equal(job("teacher_weekly_hours")(spark, source), expected)


def test_daily_on_roll(spark, college):
    periods = [
        (1, "2021-07-01", "2021-07-31"),
        (2, "2021-08-01 15:00", "2021-08-02 08:00"),
        (2, "2021-08-02", "2021-08-03"),
        (3, "2021-08-03", None),
        (4, "2021-08-04", "2021-08-02"),
        (5, None, None),
        (None, "2021-08-01", None),
    ]
    rows = [
        enrolment(
            e_id,
            "PR",
            student_id,
            1,
            e_start=start and at(start),
            e_end=end and at(end),
        )
        for e_id, (student_id, start, end) in enumerate(periods)
    ]
    daily_counts = (
        job("daily_on_roll")(spark, college(enrolments=rows))
        .orderBy("roll_date")
        .collect()
    )
    assert [row[1:] for row in daily_counts[:5]] == [
        (1, 1, 1),
        (1, 0, 0),
        (2, 1, 0),
        (1, 0, 1),
        (1, 0, 0),
    ]
    assert (daily_counts[0].roll_date, daily_counts[-1]) == (
        date(2021, 8, 1),
        (date(2026, 7, 31), 1, 0, 0),
    )


def test_class_teacher_gaps(spark, college):
    def make_timestamp(day: int | None):
        return day and at(f"2025-01-{day:02} 12:00")

    assignments = [
        (5, 3, 5),
        (6, 6, 8),
        (6, 4, 7),
        (None, 9, 12),
        (5, 12, 10),
        (5, None, 14),
        (7, 15, None),
    ]
    source = college(
        modules=[
            {"m_id": m_id, "m_start": make_timestamp(1), "m_end": make_timestamp(20)}
            for m_id in (10, 11, 12)
        ]
        + [{"m_id": 13}],
        class_teachers=[
            (10, staff_id, 1999, make_timestamp(start), make_timestamp(end))
            for staff_id, start, end in assignments
        ],
        enrolments=[
            *make_class_enrolments((1, 11), (1, 13)),
            enrolment(9, "CS", 1, 12),
        ],
    )
    gaps_df = job("class_teacher_gaps")(spark, source).selectExpr(
        "class_id", "day(gap_start)", "day(gap_end)", "gap_days"
    )
    assert_rows_equal(gaps_df, [(10, 1, 2, 2), (10, 9, 14, 6), (11, 1, 20, 20)])


def test_stale_enrolments(spark, college):
    rows = [
        enrolment(1, "PR", 9, 1, e_status="3", e_end=YEAR_START),
        enrolment(
            2,
            "CS",
            9,
            1,
            e_parent=1,
            ei_q18m06=at("2025-01-12 23:00"),
            e_end=YEAR_START,
        ),
        enrolment(3, "CS", 9, 1, e_end=AS_OF - TICK),
        enrolment(4, "CS", 9, 1, e_parent=1, e_end=AS_OF),
        enrolment(5, "CS", 9, 1, e_parent=3, ei_q17=YEAR_START),
    ]
    stale_df = job("stale_enrolments")(spark, college(enrolments=rows)).select(
        "e_id", "reason", "days_overdue"
    )
    assert_rows_equal(
        stale_df, [(2, "actual_end", 3), (3, "past_end", 0), (4, "parent_closed", None)]
    )


def test_assignment_mismatches_and_off_grid_lessons(spark, college):
    times = [("09:00", "11:00"), ("11:30", "12:45"), ("08:00", "09:00")]
    source = college(
        activities=[
            make_monday_activity(a_id, start, end, "2025-01-20")
            for a_id, (start, end) in enumerate(times, 1)
        ],
        staff_activities=make_staff_links((1, 5), (1, 6), (2, 6), (2, 6), (3, None)),
        module_activities=[(1, 10), (2, 10), (3, 10)],
        class_teachers=[
            (10, 5, 2024, YEAR_START, AS_OF),
            (11, 5, 2024, YEAR_START, AS_OF),
            (10, 6, 2024, AS_OF, None),
        ],
    )
    mismatches_df = job("class_assignment_mismatches")(spark, source)
    assert_rows_equal(
        mismatches_df, [(5, 11, "not_timetabled", 0), (6, 10, "not_assigned", 2)]
    )
    assert_rows_equal(
        job("off_grid_lessons")(spark, source), [(2, 2, 0, 90), (3, 2, 2, 120)]
    )


def test_application_flags_returns_one_row_per_form_and_periodic_record(spark, college):
    forms = [
        {"sc_id": 7, "sc_type": "AddApp", "sc_reference1": "Y"},
        {"sc_id": 8, "sc_type": "addapp"},
        None,
    ]
    duplicate_periodics = student(1)["periodics"] * 2
    students = [
        student(1, customs=forms, periodics=duplicate_periodics),
        student(2),
        student(3, customs=forms, category="TEST"),
    ]
    flags = job("application_flags")(spark, college(students=students)).collect()
    assert [(*row[:2], row.count("Yes")) for row in flags] == [(1, 7, 1)] * 2
