"""Tests that jobs default to the current time and academic year."""

import pytest

from rollbook import clock
from rollbook.plans.learners.cohort import applications_for_year
from rollbook.plans.learners.form import learner_enrolment_form
from tests.college import academic_years, at, enrolment, student


def test_reads_clock_once_and_derives_pattern_from_academic_year(
    spark, college, monkeypatch
):
    timestamps = [at("2024-02-29 23:59:59"), at("2024-03-01")]
    monkeypatch.setattr(clock, "now", lambda: timestamps.pop(0))
    student_fields = {
        "dob": at("2006-03-01").date(),
        "periodics": [{"spi_academicyear": 2023, "spi_session": 20231}],
        "applications": [{"sa_reference": "23/7"}, {"sa_reference": "24/8"}],
    }
    source = college(
        academic_years=[
            year | {"cy_offset": year["cy_offset"] + 1} for year in academic_years()
        ],
        students=[student(1, **student_fields)],
        enrolments=[enrolment(2, "PR", 1, 3, e_start=at("2023-09-04"))],
    )
    assert learner_enrolment_form(spark, source).select(
        "Age", "ApplicationReference"
    ).collect() == [(17, "23/7")]
    assert len(timestamps) == 1


def test_applications_for_year_requires_pattern(spark, college):
    with pytest.raises(TypeError, match="pattern"):
        applications_for_year(spark, college())
