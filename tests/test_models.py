"""Tests for model accuracy on held-out data and for the absence of data leakage."""

import statistics
from collections import defaultdict

import pytest
from pyspark.sql.functions import expr, lit

from rollbook import StoredTable, open_records
from rollbook.models.demand import course_demand_forecast
from rollbook.models.hours import planned_hours_estimate
from rollbook.models.suggestions import course_suggestions
from rollbook.models.withdrawal import withdrawal_risk
from tests.college import enrolment
from tests.comparing import assert_rows_equal, fetch_sql_rows

THIS_YEAR_OR_LATER = "e_start >= TIMESTAMP_NTZ '2024-08-01 00:00:00'"
LABELS_SQL = """SELECT e_id, e_status IS NOT DISTINCT FROM '3' FROM enrolments
    WHERE e_type = 'PR' AND e_start BETWEEN '2024-08-01' AND '2025-07-31 23:59:59'"""
CHOICES_SQL = """SELECT e_student, list(e_module ORDER BY latest) FROM (
        SELECT e_student, e_module, max(e_id) AS latest FROM enrolments
        WHERE e_type = 'CS' AND e_status = '1' AND e_student IS NOT NULL AND e_module IS NOT NULL GROUP BY ALL
    ) GROUP BY e_student"""


def read_stored_scores(spark, target) -> dict:
    return StoredTable(spark, target).notes["scores"]


def test_withdrawal_risk_meets_auc_threshold_without_leakage(spark, sample, tmp_path):
    risks = dict(withdrawal_risk(spark, sample, str(tmp_path)).collect())
    labels = dict(fetch_sql_rows(sample, LABELS_SQL))
    assert risks.keys() == labels.keys()
    positives, negatives = (
        [risks[e_id] for e_id in labels if labels[e_id] == label]
        for label in (True, False)
    )
    auc = statistics.fmean((a > b) + (a == b) / 2 for a in positives for b in negatives)
    assert auc >= 0.64 and read_stored_scores(spark, tmp_path)[
        "area_under_roc"
    ] == pytest.approx(auc, abs=0.005)

    records = open_records(spark, sample)
    relabelled_records = records.replacing(
        enrolments=records["enrolments"].withColumn(
            "e_status", expr(f"if({THIS_YEAR_OR_LATER}, '3', e_status)")
        ),
        students=records["students"].withColumn("student_status", lit("3")),
    )
    assert dict(withdrawal_risk(spark, relabelled_records).collect()) == pytest.approx(
        risks
    )


def test_withdrawal_risk_scores_every_enrolment_in_messy_data(spark, messy):
    risks = withdrawal_risk(spark, messy).collect()
    assert sorted(row.e_id for row in risks) == sorted(
        dict(fetch_sql_rows(messy, LABELS_SQL))
    )
    assert all(0 <= row.risk <= 1 for row in risks)


def test_demand_forecast_beats_naive_baseline_without_leakage(spark, sample, tmp_path):
    rows = course_demand_forecast(spark, sample, str(tmp_path)).collect()
    mae = statistics.fmean(abs(row.forecast - row.actual_students) for row in rows)
    baseline_mae = statistics.fmean(
        abs(row.last_year_students - row.actual_students) for row in rows
    )
    assert mae <= 0.8 * baseline_mae
    assert read_stored_scores(spark, tmp_path) == pytest.approx(
        {"forecast_error": mae, "last_year_error": baseline_mae}
    )

    records = open_records(spark, sample)
    historical_records = records.replacing(
        enrolments=records["enrolments"].filter(f"NOT {THIS_YEAR_OR_LATER}")
    )
    forecasts_df = course_demand_forecast(spark, historical_records).select(
        "m_reference", "forecast"
    )
    assert dict(forecasts_df.collect()) == pytest.approx(
        {row.m_reference: row.forecast for row in rows}
    )


def test_demand_counts_match_sql_on_messy_data(spark, messy):
    demand_sql = """SELECT m_reference,
            count(DISTINCT e_student) FILTER (e_start BETWEEN '2023-08-01' AND '2024-07-31 23:59:59') AS last_year,
            count(DISTINCT e_student) FILTER (e_start BETWEEN '2024-08-01' AND '2025-07-31 23:59:59')
        FROM enrolments JOIN modules ON m_id = e_module
        WHERE e_type = 'CS' AND m_reference IS NOT NULL GROUP BY ALL HAVING last_year > 0"""
    assert_rows_equal(
        course_demand_forecast(spark, messy).filter("forecast >= 0").drop("forecast"),
        fetch_sql_rows(messy, demand_sql),
    )


def test_hours_estimate_meets_error_threshold_without_leakage(spark, sample, tmp_path):
    estimates_df = planned_hours_estimate(spark, sample, str(tmp_path))
    labelled_rows = estimates_df.filter("recorded_hours > 0").collect()
    error = statistics.median(
        abs(row.estimated_hours / float(row.recorded_hours) - 1)
        for row in labelled_rows
    )
    assert error <= 0.12 and read_stored_scores(spark, tmp_path)[
        "median_relative_error"
    ] == pytest.approx(error, abs=0.005)

    records = open_records(spark, sample)
    historical_hours = expr("if(m_modulesession < 20241, mi_planlearnhoursyear1, NULL)")
    masked = records.replacing(
        modules=records["modules"].withColumn(
            "mi_planlearnhoursyear1", historical_hours
        )
    )
    assert_rows_equal(
        planned_hours_estimate(spark, masked).drop("recorded_hours"),
        estimates_df.drop("recorded_hours"),
    )


@pytest.mark.usefixtures("hot_keys_everywhere")
def test_hours_estimate_covers_every_module_in_messy_data(spark, messy):
    modules_sql = """SELECT m_id, mi_planlearnhoursyear1 FROM modules
        WHERE m_modulesession = 20241 AND m_id IN (SELECT e_module FROM enrolments WHERE e_type IN ('PR', 'CS'))"""
    estimates_df = planned_hours_estimate(spark, messy).filter("estimated_hours > 0")
    assert_rows_equal(
        estimates_df.drop("estimated_hours"), fetch_sql_rows(messy, modules_sql)
    )


def held_out_hit_rate(suggestions_df, source) -> float:
    """Return the fraction of held-out course choices that were suggested.

    Also asserts that each student is suggested three training-set courses that are new to them,
    or all such courses if fewer than three exist.
    """
    choices = dict(fetch_sql_rows(source, CHOICES_SQL))
    training = {
        student: set(courses[:-1] if len(courses) >= 3 else courses)
        for student, courses in choices.items()
    }
    all_courses = set().union(*training.values())
    suggested = defaultdict(list)
    for student, rank, course in sorted(suggestions_df.collect()):
        suggested[student].append(course)
        assert rank == len(suggested[student])
    assert suggested.keys() <= choices.keys()
    for student, seen in training.items():
        assert (
            len(set(suggested[student]) & (all_courses - seen))
            == len(suggested[student])
            == min(3, len(all_courses - seen))
        )
    return statistics.fmean(
        courses[-1] in suggested[student]
        for student, courses in choices.items()
        if len(courses) >= 3
    )


def test_suggestions_meet_held_out_hit_rate_threshold(spark, sample, tmp_path):
    hit_rate = held_out_hit_rate(
        course_suggestions(spark, sample, str(tmp_path)), sample
    )
    assert hit_rate >= 0.6 and read_stored_scores(spark, tmp_path)[
        "share_found"
    ] == pytest.approx(hit_rate)


def test_suggestions_are_valid_for_every_student_in_messy_data(spark, messy):
    held_out_hit_rate(course_suggestions(spark, messy), messy)


@pytest.mark.usefixtures("hot_keys_everywhere")
def test_suggests_remaining_courses_to_students_with_one_or_nearly_all_courses(
    spark, college
):
    single_course = [(course, course) for course in range(1, 101)]
    pairs = [
        *single_course,
        *((0, course) for course in range(3, 101)),
        (0, 999),
        *((200, course) for course in range(1, 60)),
    ]
    source = college(
        enrolments=[enrolment(n, "CS", *pair) for n, pair in enumerate(pairs)]
    )
    suggestions_df = course_suggestions(spark, source)
    held_out_hit_rate(suggestions_df, source)
    assert_rows_equal(
        suggestions_df.filter("student_id = 0").select("course_id"), [(1,), (2,)]
    )


def test_models_handle_empty_training_data(spark, college):
    source = college(
        modules=[{"m_id": 1, "m_modulesession": 20241}],
        enrolments=[enrolment(1, "PR", None, 1)],
    )
    assert_rows_equal(withdrawal_risk(spark, source), [(1, 0.0)])
    assert_rows_equal(planned_hours_estimate(spark, source), [(1, None, None)])
