"""Tests for the enrolment form's business rules against hand-calculated cases."""

from decimal import Decimal

from rollbook.plans.learners.courses import course_planned_hours, study_year_hours
from rollbook.plans.learners.form import (
    learner_enrolment_form,
    learner_enrolment_form_corrected,
)
from rollbook.plans.learners.form_checks import form_exclusions
from rollbook.plans.learners.history import time_at_address
from rollbook.statements import prepend_ctes
from tests.college import at, enrolment, student
from tests.comparing import assert_rows_equal, to_multiset, fetch_sql_rows


def test_t_level_hours_depend_on_programme_start_year(spark, college):
    entry = {
        "epi_type": "PH",
        "epi_start": at("2024-09-01"),
        "epi_offthejobtraininghrs": Decimal("900.75"),
    }
    programmes = [
        enrolment(1, "PR", 1, 1, e_level="TL", periodics=[entry]),
        enrolment(
            2, "PR", 2, 1, e_level="TL", periodics=[entry], e_start=at("2023-09-01")
        ),
        enrolment(
            3, "PR", 3, 1, e_level="TL", periodics=[entry], e_start=at("2025-09-01")
        ),
        enrolment(4, "PR", 4, 1, e_level="TL"),
        enrolment(5, "PR", 5, 1, periodics=[entry, entry]),
        enrolment(6, "PR", 6, 1, e_level=None),
    ]
    courses = [
        enrolment(10 + n, "CS", n, 2, e_parent=n, ei_ilraimtype="5")
        for n in range(1, 7)
    ]
    modules = [
        {"m_id": 1, "mi_planlearnhoursyear1": 540, "mi_planlearnhoursyear2": 0},
        {
            "m_id": 2,
            "mi_ilrplanlearnhours": 300,
            "mi_planlearnhoursyear1": 150,
            "mi_planlearnhoursyear2": 160,
        },
    ]
    non_main_aim = enrolment(20, "CS", 1, 2, e_parent=1, ei_ilraimtype="3")
    hours_df = course_planned_hours(
        spark,
        college(modules=modules, enrolments=[*programmes, *courses, non_main_aim]),
    )
    assert_rows_equal(
        hours_df.select("StudentID", "ILRPlannedLearningHours", "PLHYear1", "PLHYear2"),
        [
            (1, 900, 900, 0),
            (2, 900, 0, 900),
            (3, 900, 0, 0),
            (4, 0, 0, 0),
            (5, 300, 540, 160),
        ],
    )


def test_hours_are_aligned_to_student_study_years(frame):
    cases = [
        (0, 0, 100, 0, 0),
        (-1, -1, 100, 200, 0),
        (-1, 0, 0, 100, 0),
        (-2, -2, 100, 200, 200),
        (-2, -1, 0, 200, 200),
        (-2, 0, 0, 100, 100),
        (-1, None, 0, 200, 0),
    ]
    df = frame("student_offset int, prog_offset int", cases).selectExpr(
        "*",
        "100 AS PLHYear1",
        "200 AS PLHYear2",
        "100 AS EEPHoursYear1",
        "200 AS EEPHoursYear2",
    )
    assert_rows_equal(
        df.select("student_offset", "prog_offset", *study_year_hours()),
        [case + case[2:] for case in cases],
    )


def test_time_at_address_falls_back_to_first_insert_when_start_is_null(spark, college):
    audit_events = [
        (7, "update", "2024-10-17"),
        (7, "insert", "2025-01-05"),
        (7, "insert", "2024-12-16 23:00"),
    ]
    source = college(
        students=[
            student(1, p_personaddress=7, address={}),
            student(2, p_personaddress=7, address={"a_start": at("2025-01-20")}),
            student(3, p_personaddress=8, address={}),
            student(4, p_personaddress=7, address={"a_end": at("2025-01-15 11:59")}),
        ],
        audit_trail=[
            (record_id, action, at(ts), at(ts))
            for record_id, action, ts in audit_events
        ],
    )
    assert_rows_equal(
        time_at_address(spark, source).select("StudentID", "TimeAtAddress"),
        [(1, 30), (2, -5), (3, None)],
    )


def test_form_eligibility_and_rows_per_student(spark, college):
    source = college(
        students=[
            student(
                1,
                periodics=student(1)["periodics"] * 2,
                customs=[{"sc_type": "AddApp"}],
            ),
            student(2),
            student(3),
            student(4, category=None),
        ],
        modules=[{"m_id": 1}],
        enrolments=[
            enrolment(1, "PR", 1, 1),
            enrolment(11, "CS", 1, 1, e_parent=1),
            enrolment(2, "PR", 2, 1, e_start=at("2023-09-01")),
            enrolment(3, "PR", 3, 1, e_status="2"),
            enrolment(4, "PR", 4, 1),
        ],
    )
    form_df = learner_enrolment_form(spark, source)
    assert len(form_df.columns) == 83
    assert_rows_equal(
        form_df.select(
            "StudentID", "EHCP", "CourseId", "adj_PLH1", "adj_PLH2", "adj_PLH3"
        ),
        [(1, "N", 1, 0, 0, 0)] * 4 + [(2, None, None, 0, None, 0)],
    )
    assert_rows_equal(
        form_exclusions(spark, source),
        [(3, "no_current_programme"), (4, "no_category")],
    )


def test_corrected_form_deduplicates_by_student_and_course(spark, messy):
    corrected = learner_enrolment_form_corrected(spark, messy).collect()
    assert (
        to_multiset(corrected).keys()
        <= to_multiset(learner_enrolment_form(spark, messy)).keys()
    )
    courses_sql = """-- uses: first_year_started, programme_courses
        SELECT StudentID, CourseId FROM first_year_started LEFT JOIN programme_courses USING (StudentID)"""
    assert_rows_equal(
        [(row.StudentID, row.CourseId) for row in corrected],
        fetch_sql_rows(messy, prepend_ctes(courses_sql)),
    )
