"""Every report and job with a reference SQL statement must return exactly the same rows as that statement."""

import pytest

from rollbook.catalog import catalog
from rollbook.sources.schemas import SCHEMAS
from rollbook.statements import load_statement, statement_files
from tests.college import at, generate_messy_tables, write_tables
from tests.comparing import assert_matches_sql
from tests.sample_run import AS_OF, job

PLANS_WITH_SQL = [name for name in catalog() if name in statement_files()]
PLANS_REQUIRING_KEYS = {
    "refresh_teacher_timetable",
    "teacher_day_grid",
    "nightly_reporting_run",
}
FIXTURE_OVERRIDES = {"purge_expired_learners": "messy_with_leavers"} | dict.fromkeys(
    PLANS_REQUIRING_KEYS, "messy_with_keys"
)


@pytest.fixture(scope="module")
def messy_with_keys(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("keyed"),
        **generate_messy_tables(keep_timetable_keys=True)
    )


@pytest.fixture(scope="module")
def messy_with_leavers(tmp_path_factory):
    """Write messy tables in which half the students have left and most enrolments ended in 2022."""
    tables = generate_messy_tables()
    for leaver in tables["students"][::2]:
        leaver["student_status"] = "2"
    for index, row in enumerate(tables["enrolments"]):
        if index % 20:
            columns = (
                row if isinstance(row, dict) else zip(SCHEMAS["enrolments"].names, row)
            )
            tables["enrolments"][index] = dict(columns, e_end=at("2022-06-30"))
    return write_tables(tmp_path_factory.mktemp("leavers"), **tables)


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_matches_sql_on_sample_data(spark, sample, name):
    assert_matches_sql(job(name)(spark, sample), sample, load_statement(name))


@pytest.mark.usefixtures("hot_keys_everywhere")
@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_matches_sql_on_messy_and_skewed_data(spark, request, name):
    source = request.getfixturevalue(FIXTURE_OVERRIDES.get(name, "messy"))
    assert_matches_sql(job(name)(spark, source), source, load_statement(name))


@pytest.mark.parametrize("as_of", ["2024-10-13 23:59:59.999999", "2025-03-31 00:00:00"])
@pytest.mark.parametrize(
    "name",
    [
        "activity_date_tests",
        "learner_enrolment_form",
        "timetable_omissions",
        "unstaffed_lessons",
    ],
)
def test_matches_sql_in_first_and_last_week_of_grid(spark, messy, name, as_of):
    sql = load_statement(name).replace(str(AS_OF), as_of)
    assert_matches_sql(job(name)(spark, messy, as_of=at(as_of)), messy, sql)
