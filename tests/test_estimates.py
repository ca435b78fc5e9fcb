"""Tests comparing sketch-based estimates with exact results."""

import math

import pytest

from rollbook import StoredTable
from rollbook.jobs.enrolment_counts import approx_learner_counts
from rollbook.plans.audit.changes import audit_heavy_hitters
from rollbook.plans.enrolments.rolls import approx_enrolment_length_quantiles
from rollbook.statements import prepend_ctes
from tests.comparing import fetch_sql_rows


@pytest.fixture(params=["sample", "messy"])
def source(request):
    return request.getfixturevalue(request.param)


def test_learner_counts_are_within_tolerance_and_sketches_are_persisted(
    spark, source, tmp_path
):
    sql = """-- uses: years
        SELECT ay_startyear, e_type, count(*), count(DISTINCT e_student)
        FROM enrolments JOIN years ON e_start BETWEEN ay_start AND ay_end
        WHERE e_student IS NOT NULL AND e_type IN ('PR', 'CS', 'CL') GROUP BY CUBE (ay_startyear, e_type)"""
    exact = {row[:2]: row[2:] for row in fetch_sql_rows(source, prepend_ctes(sql))}
    estimates = approx_learner_counts(spark, source, str(tmp_path)).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        n_enrolments, n_learners = exact[row[:2]]
        assert row.enrolment_count == n_enrolments and abs(
            row.learners - n_learners
        ) <= max(2, 0.05 * n_learners)
    assert StoredTable(spark, tmp_path).read().count() == sum(
        None not in group for group in exact
    )


def test_length_quantiles_are_within_rank_error(spark, source):
    sql = """SELECT e_type, e_status, list_sort(list(e_end::DATE - e_start::DATE)) FROM enrolments
        WHERE e_type IN ('PR', 'CS', 'CL') AND e_status IN ('1', '2', '3', '4') AND e_end::DATE >= e_start::DATE
        GROUP BY ALL"""
    exact = {row[:2]: row[2] for row in fetch_sql_rows(source, sql)}
    estimates = approx_enrolment_length_quantiles(spark, source).collect()
    assert {row[:2]: row.n for row in estimates} == {
        group: len(lengths) for group, lengths in exact.items()
    }
    for row in estimates:
        for percentile in (10, 50, 90, 99):
            min_rank = math.floor((percentile - 0.5) * row.n / 100)
            max_rank = math.ceil((percentile + 0.5) * row.n / 100)
            assert (
                row[f"p{percentile}"] in exact[row[:2]][max(min_rank - 1, 0) : max_rank]
            )


def assert_heavy_hitters(estimates, exact):
    """Check heavy hitter estimates against ``exact`` rows of ``(month, record_id, row_count, month_total)``."""
    estimates = {row[:2]: row for row in estimates}
    assert estimates
    for month, record_id, row_count, month_total in exact:
        if estimate := estimates.pop((month, record_id), None):
            assert (
                estimate.month_rows == month_total and row_count >= 0.005 * month_total
            )
            assert abs(estimate.estimated_rows - row_count) <= 0.002 * month_total
        else:
            assert row_count * 100 < month_total
    assert not estimates


def test_finds_all_heavy_hitters(spark, source):
    sql = """SELECT date_trunc('month', sat_start)::DATE AS month, sat_id,
            count(*), sum(count(*)) OVER (PARTITION BY month)
        FROM audit_trail WHERE sat_id IS NOT NULL AND sat_start IS NOT NULL GROUP BY month, sat_id"""
    assert_heavy_hitters(
        audit_heavy_hitters(spark, source).collect(), fetch_sql_rows(source, sql)
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    audit_df = spark.range(1_000_000).selectExpr(
        "CASE WHEN id % 100 < 30 THEN -1 - id % 100 WHEN id % 250 = 99 THEN -99 ELSE id END AS sat_id",
        "'update' AS sat_action",
        "TIMESTAMP_NTZ '2025-01-02 09:00:00' AS sat_start",
        "TIMESTAMP_NTZ '2025-01-02 09:00:00' AS sat_received",
    )
    estimates = audit_heavy_hitters(spark, {"audit_trail": audit_df}).collect()
    month = estimates[0].month_start
    exactly_one_percent = [(month, -n, 10_000, 1_000_000) for n in range(1, 31)]
    assert_heavy_hitters(
        estimates, [*exactly_one_percent, (month, -99, 4_000, 1_000_000)]
    )
