"""Check physical plans for scalability issues that small datasets would hide, and run jobs on empty tables."""

import re
from datetime import date

import pytest

from rollbook.catalog import catalog
from rollbook.plans.learners.history import time_at_address
from rollbook.plans.staffing.cover import cover_candidates
from rollbook.plans.staffing.teachers import teacher_activities
from rollbook.statements import load_statement, statement_files
from tests.college import timeslots, write_tables
from tests.comparing import assert_matches_sql, get_query_plan
from tests.sample_run import job

UNSCALABLE_PLAN_PATTERNS = {
    "a join of all rows with all": r"CartesianProduct|BroadcastNestedLoopJoin",
    "Python in the tasks": r"EvalPython|InPandas|InArrow",
    "rows that live only on executors": r"InMemoryTableScan",
    "a window without partitions": r"windowspecdefinition\((\w+#\d+L? (ASC|DESC)|specifiedwindowframe)",
}


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), timeslots=timeslots(first=date(2024, 10, 14))
    )


@pytest.mark.parametrize("name", catalog())
def test_job_has_scalable_plans_and_handles_empty_tables(
    spark, empty, written_plans, name
):
    result_df = job(name)(spark, empty)
    plans = "\n".join([*written_plans, get_query_plan(result_df)])
    assert [
        issue
        for issue, pattern in UNSCALABLE_PLAN_PATTERNS.items()
        if re.search(pattern, plans)
    ] == []
    if name in statement_files():
        assert_matches_sql(result_df, empty, load_statement(name), may_be_empty=True)
    else:
        result_df.collect()


def test_plan_patterns_detect_unscalable_operators(spark):
    cached_df = spark.range(7, 9).toDF("other").cache()
    cross_joined_df = (
        spark.range(2).crossJoin(cached_df).selectExpr("sum(id) OVER (ORDER BY other)")
    )
    plan = get_query_plan(
        cross_joined_df.mapInArrow(lambda batches: batches, "total long")
    )
    assert all(
        re.search(pattern, plan) for pattern in UNSCALABLE_PLAN_PATTERNS.values()
    )


@pytest.mark.parametrize(
    "name",
    [
        "student_cohort",
        "student_contact_sheet",
        "lesson_occurrences",
        "enrolment_academic_year",
    ],
)
def test_row_level_reports_do_not_shuffle(spark, sample, name):
    assert not re.search(r"\bExchange\b", get_query_plan(job(name)(spark, sample)))


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample):
    assert (
        "Or(IsNull(a_end),GreaterThanOrEqual(a_end,2025-01-15T12:00))"
        in get_query_plan(teacher_activities(spark, sample))
    )
    plan = get_query_plan(time_at_address(spark, sample))
    assert (
        "EqualTo(sat_action,insert)" in plan
        and "sat_received" not in plan
        and "contact" not in plan
    )


def test_top_n_limit_is_applied_before_shuffle(spark, sample):
    assert re.search(
        r"row_number\(\), 3, Partial", get_query_plan(cover_candidates(spark, sample))
    )
