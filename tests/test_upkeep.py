"""Tests for nesting flat exports, custom date maps, academic year rollover, and merging and purging students.

All personal data in these tests is synthetic.
"""

import re
from datetime import date

import pytest

from rollbook import StoredTable, TableSet, open_records
from rollbook.errors import CalendarError, KeyConstraintError, SchemaMismatchError
from rollbook.jobs.flat_tables import (
    CHILD_TABLES,
    FLAT_PARENT_SCHEMAS,
    nest_flat_tables,
)
from rollbook.jobs.learner_records import merge_learner_records, purge_expired_learners
from rollbook.jobs.rollover import academic_year_rollover
from rollbook.jobs.timetable import refresh_timetable_from_map
from rollbook.sources.calendar import Calendar
from tests.college import EVERY_WEEK, TICK, activity, at, enrolment, student
from tests.comparing import assert_rows_equal
from tests.sample_run import AS_OF, RETENTION_CUTOFF


@pytest.fixture
def large_table_plans(spark):
    """Disable auto-broadcast joins to simulate large tables, and AQE so plans show exchange reuse before execution."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def test_nests_child_rows_and_quarantines_orphans(spark, college, tmp_path):
    years_by_module = {1: [2, None, 2], 2: None, 3: [1]}
    records = open_records(
        spark,
        college(
            modules=[
                {"m_id": n, "year_of_program": years_by_module[n]}
                for n in years_by_module
            ]
        ),
    )
    flat_tables = {
        child.name: child.flatten(records[child.parent]) for child in CHILD_TABLES
    }
    flat_tables |= {
        name: records[name].select(*schema.names)
        for name, schema in FLAT_PARENT_SCHEMAS.items()
    }
    for name, df in (
        flat_tables | {"modules": flat_tables["modules"].filter("m_id < 3")}
    ).items():
        df.write.parquet(f"{tmp_path}/export/{name}.parquet")

    for _ in range(2):
        summary_df = nest_flat_tables(
            spark, f"{tmp_path}/export", f"{tmp_path}/nested"
        ).drop("child_table")
        assert_rows_equal(
            summary_df, [(1, "nested", 3, 2, 2), (3, "quarantined", 1, 1, 1)]
        )
    tables = TableSet(spark, tmp_path / "nested")
    assert dict(tables["modules"].select("m_id", "year_of_program").collect()) == {
        1: [None, 2, 2],
        2: [],
    }
    open_records(
        spark, {name: tables[name] for name in FLAT_PARENT_SCHEMAS}
    ).check_schemas(FLAT_PARENT_SCHEMAS)


def test_refresh_schedules_lessons_from_custom_date_map(
    spark, college, frame, tmp_path
):
    activities = [
        activity(1, "2024-09-04 09:00", "2024-12-18 10:00"),
        activity(2, "2024-09-04 09:00", "2025-06-25 10:00"),
    ]
    source = college(
        activities=activities,
        staff=[{"staff_id": 5}],
        staff_activities=[(7, 1, 5), (8, 2, 5)],
    )
    dates = [at("2025-01-18 10:30:45")] * 2 + [at("2025-01-08 09:00"), None]
    date_map_df = frame(
        "actual_date timestamp_ntz, actual_end timestamp_ntz, week_pattern string, mapped_date timestamp_ntz",
        [
            (activities[0]["a_start"], activities[0]["a_end"], EVERY_WEEK, mapped_date)
            for mapped_date in dates
        ],
    )
    lessons_df = refresh_timetable_from_map(
        spark, source, date_map_df, target=str(tmp_path)
    ).dropna(subset="activity_id")
    assert_rows_equal(
        lessons_df.select(
            "activity_id", "calendar_date", "lesson_num", "from_time", "to_time"
        ),
        [
            (1, date(2025, 1, 18), lesson, "10:30:00.000", "11:30:00.000")
            for lesson in (2, 3)
        ],
    )
    with pytest.raises(SchemaMismatchError, match="week_pattern is missing"):
        refresh_timetable_from_map(
            spark, source, date_map_df.drop("week_pattern"), target=str(tmp_path)
        )
    assert StoredTable(spark, tmp_path).version == 1


def test_rollover_advances_academic_year_and_reports_student_movements(
    spark, college, tmp_path
):
    def make_registered_student(student_id: int, *years: int) -> dict:
        periodics = [
            {"spi_academicyear": year, "spi_session": year * 10 + 1} for year in years
        ]
        applications = [
            {"sa_id": n, "sa_reference": f"{year % 100}/{n}"}
            for n, year in enumerate([2024, 2025, 2025])
        ]
        return student(
            student_id,
            periodics=periodics,
            applications=applications,
            dob=date(2008, 8, 1),
        )

    source = college(
        students=[
            make_registered_student(1, 2024),
            make_registered_student(2, 2024, 2025),
            make_registered_student(3, 2025),
        ],
        enrolments=[enrolment(10 + n, "PR", n, 20) for n in (1, 2, 3)],
    )
    with pytest.raises(CalendarError):
        academic_year_rollover(
            spark, source, at("2025-07-31 23:59:59.5"), target=str(tmp_path)
        )
    assert not list(tmp_path.iterdir())

    movements_df = academic_year_rollover(
        spark, source, at("2025-08-01"), AS_OF, str(tmp_path)
    )
    expected = [
        (1, "dropped", 1, 0, 0, None),
        (2, "continuing", 1, 2, 2, 17),
        (3, "joining", 0, 2, 2, 17),
    ]
    assert_rows_equal(movements_df, [(*row, None, 2025, "25/%") for row in expected])
    assert (
        Calendar.read(
            StoredTable(spark, tmp_path / "academic_years").read()
        ).current.start_year
        == 2025
    )


def test_merge_keeps_latest_valid_values_and_commits_atomically(
    spark, college, tmp_path, stop_before_commit
):
    shared_fields = {
        "contact": {"home_email_address": "sam@mail.example"},
        "applications": [{"sa_id": 7}],
    }
    first = student(
        1, surname="Old", pd_uniquelearnerno="123", p_personaddress=50, **shared_fields
    )
    second = student(
        2,
        surname=" New",
        first_name="Sam",
        address={"a_name": "Without id"},
        **shared_fields,
    )
    third = student(3, surname="  ", pd_uniquelearnerno=" 9999999999", **shared_fields)
    enrolments = [
        enrolment(10 + n, "CS", student_id, 20)
        for n, student_id in enumerate([1, 3, 3, 99, None])
    ]
    source = college(students=[first, second, third], enrolments=enrolments)
    target = str(tmp_path)

    merge_learner_records(spark, college(students=[student(8)]), target)
    stop_before_commit("enrolments/_versions")
    with pytest.raises(InterruptedError):
        merge_learner_records(spark, source, target)
    assert_rows_equal(TableSet(spark, target)["students"].select("student_id"), [(8,)])

    merged_df = merge_learner_records(spark, source, target)
    assert_rows_equal(
        merged_df, [(1, 3, None, " New", "Sam", None, "123", "1", 50, 3, 3, 2)]
    )
    assert TableSet(spark, target)["students"].first().address is None
    assert_rows_equal(
        TableSet(spark, target)["enrolments"].select("e_student"),
        [(1,), (1,), (1,), (99,), (None,)],
    )


@pytest.mark.usefixtures("large_table_plans")
def test_students_without_duplicates_are_shuffled_only_once(
    spark, messy, written_plans
):
    merge_learner_records(spark, messy)
    (plan,) = [plan for plan in written_plans if "nok#" in plan]
    assert "LeftAnti" in plan
    assert (
        len(re.findall(r"nok#.*\nArguments: hashpartitioning\(student_id", plan)) == 1
    )


def test_merge_normalises_unique_records_and_deduplicates_ids(spark, college, tmp_path):
    blank_fields = {
        "surname": " ",
        "title": "",
        "pd_uniquelearnerno": "9999999999 ",
        "periodics": None,
    }
    with_blanks = student(
        1, first_name=" Sam", applications=[{"sa_id": 9}, {"sa_id": 7}], **blank_fields
    )
    with_address = student(
        2, pd_uniquelearnerno=" 12", address={"a_name": "Without id"}
    )
    duplicate = student(3, surname="Twice", applications=[{"sa_id": 8}])
    without_id = student(None, surname="No id")
    enrolments = [
        enrolment(10 + n, "CS", student_id, 20)
        for n, student_id in enumerate([1, 3, None])
    ]
    source = college(
        students=[with_blanks, with_address, duplicate, duplicate, without_id],
        enrolments=enrolments,
    )

    assert_rows_equal(
        merge_learner_records(spark, source, str(tmp_path)),
        [
            (1, 1, None, None, " Sam", None, None, "1", None, 2, 1, 0),
            (2, 1, None, None, None, None, " 12", "1", None, 0, 0, 0),
            (3, 2, None, "Twice", None, None, None, "1", None, 4, 1, 0),
        ],
    )
    stored_df = TableSet(spark, tmp_path)["students"]
    assert stored_df.dtypes == open_records(spark, source)["students"].dtypes
    first, second, _ = stored_df.orderBy("student_id").collect()
    assert (
        first.title,
        first.periodics,
        [entry.sa_id for entry in first.applications],
    ) == (None, [], [7, 9])
    assert (second.address.a_name, second.customs) == ("Without id", [])


def test_purge_deletes_only_expired_learners_and_is_idempotent(
    spark, college, tmp_path
):
    address_ids = [50, 50, 51, 51, 52]
    end_dates = [RETENTION_CUTOFF - TICK] * 3 + [RETENTION_CUTOFF]
    source = college(
        students=[
            student(n, student_status="2", p_personaddress=address_id)
            for n, address_id in enumerate(address_ids)
        ],
        enrolments=[
            enrolment(10 + n, "PR", n, 20, e_end=end_date)
            for n, end_date in enumerate(end_dates)
        ],
        audit_trail=[{"sat_id": record_id} for record_id in (0, 50, 50, 51, None)],
    )
    purge_log_df = purge_expired_learners(
        spark, source, RETENTION_CUTOFF, str(tmp_path)
    )
    assert_rows_equal(
        purge_log_df.drop("record_type"),
        [(0, 1), (1, 0), (2, 0), (10, 0), (11, 0), (12, 0), (50, 2)],
    )
    retained_tables = {
        name: TableSet(spark, tmp_path)[name]
        for name in ("students", "enrolments", "audit_trail")
    }
    assert_rows_equal(retained_tables["audit_trail"].select("sat_id"), [(51,), (None,)])
    assert purge_expired_learners(spark, retained_tables, RETENTION_CUTOFF).isEmpty()


def test_purge_rejects_duplicate_keys_that_would_cause_unlogged_deletes(spark, college):
    duplicate_id_rows = [
        enrolment(10, "PR", 1, 20, e_end=at("2022-01-01")),
        enrolment(10, "PR", 2, 20),
    ]
    with pytest.raises(KeyConstraintError, match="enrolments"):
        source = college(
            students=[student(1, student_status="3")], enrolments=duplicate_id_rows
        )
        purge_expired_learners(spark, source, RETENTION_CUTOFF)
