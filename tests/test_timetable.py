"""Test the timetable's business rules and refresh jobs against hand-computed results."""

import logging
from datetime import date

import pyarrow.parquet as pq
import pytest

from rollbook import StoredTable, open_records
from rollbook.errors import CalendarError, KeyConstraintError, SchemaMismatchError
from rollbook.jobs.timetable import (
    merge_teacher_timetable,
    refresh_teacher_timetable,
    refresh_teacher_timetable_corrected,
    timetable_refresh_sequence,
)
from rollbook.plans.staffing.teachers import (
    teacher_class_activities,
    teacher_class_linked_activities,
)
from rollbook.plans.staffing.workload import teacher_clashes
from rollbook.plans.timetable.grid import corrected_timetable, published_timetable
from rollbook.plans.timetable.lessons import week_pattern_dates
from rollbook.statements import load_statement
from tests.college import activity, at, enrolment
from tests.comparing import assert_rows_equal, fetch_sql_rows
from tests.sample_run import AS_OF, AS_OF_SEQUENCE

NEXT_WEEK = at("2025-01-22 12:00")

# One teacher teaches one class of two students on Wednesdays at 09:00.
SINGLE_CLASS_TABLES = {
    "activities": [activity(1, "2024-09-04 09:00", "2025-06-25 10:00")],
    "staff": [{"staff_id": 5, "staff_reference": "T5"}],
    "staff_activities": [(7, 1, 5)],
    "modules": [{"m_id": 10}, {"m_id": 11}],
    "module_activities": [(1, 10)],
    "enrolments": [
        enrolment(n, "CL", *entry)
        for n, entry in enumerate([(1, 10), (2, 10), (2, 11), (3, 11)])
    ],
}


def test_week_pattern_is_indexed_from_start_of_academic_year(spark, college):
    year = (2024, 1, at("2024-01-01"), at("2024-12-31"), 0, "AU1")
    activities = [
        activity(a_id, "2024-01-03 09:00", "2024-01-24 10:00", "10111")
        for a_id in (1, 2)
    ]
    dates_df = week_pattern_dates(
        spark, college(academic_years=[year], activities=activities)
    )
    assert_rows_equal(
        dates_df.select("mapped_date"),
        [(at(f"2024-01-{day} 09:00"),) for day in ("03", "17", "24")],
    )


def test_corrected_timetable_includes_lessons_missing_from_published(spark, college):
    activities = [
        activity(1, "2024-09-04 09:00", "2025-01-22 11:00:45"),
        activity(2, "2024-09-06 09:00", "2025-01-17 10:00"),
        activity(3, "2025-02-02 09:00", "2025-03-02 10:00"),
        activity(4, "2025-01-30 11:30", "2025-01-31 01:30"),
    ]
    links = [(6 + n, n, 5) for n in range(1, 5)]
    records = open_records(
        spark,
        college(
            **SINGLE_CLASS_TABLES
            | {"activities": activities, "staff_activities": links}
        ),
    )
    columns = ("date_key", "to_time", "detls")
    first_hour_rows = [
        (f"7_{day}_1", "11:00:00.000", "A1,T5,2") for day in (45670, 45677)
    ]

    published_df = published_timetable(records, AS_OF).select(*columns)
    null_headcount_row = ("10_45685_3", "01:30:00.000", None)
    assert_rows_equal(
        published_df, [*first_hour_rows, null_headcount_row] + [(None, None, None)] * 60
    )

    second_hour_rows = [
        (f"7_{day}_2", "11:00:00.000", "A1,T5,2") for day in (45670, 45677)
    ]
    ends_this_week_row = ("8_45672_1", "10:00:00.000", "A2,T5,0")
    starts_on_last_day_row = ("9_45688_1", "10:00:00.000", "A3,T5,0")
    zero_headcount_row = ("10_45685_3", "01:30:00.000", "A4,T5,0")
    assert_rows_equal(
        corrected_timetable(records, AS_OF).select(*columns).dropna(),
        [
            *first_hour_rows,
            *second_hour_rows,
            ends_this_week_row,
            starts_on_last_day_row,
            zero_headcount_row,
        ],
    )


def test_rejected_refresh_leaves_target_unchanged(spark, college, tmp_path):
    target = str(tmp_path)
    loaded_rows = refresh_teacher_timetable(
        spark, college(**SINGLE_CLASS_TABLES), target=target
    ).collect()
    files_before = sorted(tmp_path.rglob("*"))
    duplicate_link_source = college(
        **SINGLE_CLASS_TABLES | {"staff_activities": [(7, 1, 5), (8, 1, 5)]}
    )
    two_class_source = college(
        **SINGLE_CLASS_TABLES | {"module_activities": [(1, 10), (1, 11)]}
    )
    with pytest.raises(KeyConstraintError, match="staged occurrences"):
        refresh_teacher_timetable(spark, duplicate_link_source, AS_OF, target)
    with pytest.raises(KeyConstraintError, match="staged headcounts"):
        refresh_teacher_timetable(spark, two_class_source, AS_OF, target)
    with pytest.raises(CalendarError):
        refresh_teacher_timetable(
            spark, college(**SINGLE_CLASS_TABLES), at("2025-08-06"), target
        )
    assert sorted(tmp_path.rglob("*")) == files_before
    assert_rows_equal(StoredTable(spark, target).read(), loaded_rows)


def test_each_refresh_updates_dashboard_view(spark, college, tmp_path):
    source = college(**SINGLE_CLASS_TABLES)
    for as_of in (AS_OF, NEXT_WEEK):
        loaded_df = refresh_teacher_timetable(
            spark, source, as_of, str(tmp_path), view="default.teacher_timetable"
        )
        assert_rows_equal(spark.table("default.teacher_timetable"), loaded_df)


def test_refresh_drops_past_weeks_and_rejected_runs_are_noops(spark, college, caplog):
    out_of_range = at("2025-08-06")
    final_week = at("2025-01-29")
    with caplog.at_level(logging.WARNING):
        runs_df = timetable_refresh_sequence(
            spark,
            college(**SINGLE_CLASS_TABLES),
            [out_of_range, AS_OF, out_of_range, NEXT_WEEK, NEXT_WEEK, final_week],
        )
    assert runs_df.orderBy("run_no").select(
        "outcome", "target_rows", "filled_rows", "first_date"
    ).collect() == [
        ("refused", 0, 0, None),
        ("loaded", 63, 3, date(2025, 1, 13)),
        ("refused", 63, 3, date(2025, 1, 13)),
        ("loaded", 42, 2, date(2025, 1, 20)),
        ("loaded", 42, 2, date(2025, 1, 20)),
        ("loaded", 21, 0, date(2025, 1, 27)),
    ]
    assert "2025-08-06 is in 0 weeks" in caplog.text


def test_refresh_sequence_matches_sql_on_sample_data(spark, sample):
    expected, target_stats = [], None
    for as_of, outcome in zip(
        AS_OF_SEQUENCE,
        ["loaded", "refused", "loaded", "loaded", "refused"],
        strict=True,
    ):
        if outcome == "loaded":
            timetable_sql = load_statement("refresh_teacher_timetable").replace(
                str(AS_OF), str(as_of)
            )
            aggregates = (
                "count(*), count(activity_id), min(calendar_date), max(calendar_date)"
            )
            [target_stats] = fetch_sql_rows(
                sample, f"SELECT {aggregates} FROM ({timetable_sql})"
            )
        expected.append((len(expected) + 1, as_of, outcome, *target_stats))
    assert_rows_equal(
        timetable_refresh_sequence(spark, sample, AS_OF_SEQUENCE), expected
    )


def test_merge_publishes_changes_exactly_once_after_interruption(
    spark, college, tmp_path, stop_before_commit
):
    target = str(tmp_path / "timetable")
    merge_teacher_timetable(spark, college(**SINGLE_CLASS_TABLES), AS_OF, target)
    updated_source = college(
        **SINGLE_CLASS_TABLES
        | {
            "enrolments": [
                *SINGLE_CLASS_TABLES["enrolments"],
                enrolment(9, "CL", 9, 10),
            ]
        }
    )
    stop_before_commit("timetable/_versions")
    with pytest.raises(InterruptedError):
        merge_teacher_timetable(spark, updated_source, NEXT_WEEK, target)

    changes_df = merge_teacher_timetable(spark, updated_source, NEXT_WEEK, target)
    assert_rows_equal(
        changes_df.select("change", "old_students", "new_students"),
        [("update", 2, 3)] * 2 + [("delete", 2, None)] + [("delete", None, None)] * 20,
    )
    assert merge_teacher_timetable(spark, updated_source, NEXT_WEEK, target).isEmpty()
    assert_rows_equal(StoredTable(spark, f"{target}/changes/2").read(), changes_df)
    assert StoredTable(spark, target).version == 2
    assert_rows_equal(
        StoredTable(spark, target).read(),
        corrected_timetable(open_records(spark, updated_source), NEXT_WEEK),
    )


def test_class_reports_join_all_teacher_activities_or_only_linked_ones(spark, college):
    current_year_activities = [
        activity(a_id, "2024-09-04 09:00", "2025-06-25 10:00") for a_id in (1, 2)
    ]
    source = college(
        activities=[
            *current_year_activities,
            activity(3, "2024-07-03 09:00", "2025-08-06 10:00"),
        ],
        staff_activities=[(n, n, 5) for n in (1, 2, 3)],
        module_activities=[(1, 10), (2, 11), (3, 11)],
        class_teachers=[
            (class_id, 5, 2024, at("2024-09-01"), AS_OF) for class_id in (10, 11)
        ],
    )
    columns = ("class_id", "activity_id")
    assert_rows_equal(
        teacher_class_activities(spark, source).select(*columns),
        [(10, 1), (10, 2), (11, 1), (11, 2)],
    )
    assert_rows_equal(
        teacher_class_linked_activities(spark, source).select(*columns),
        [(10, 1), (11, 2)],
    )


def test_detects_clashes_across_week_boundary(spark, college):
    source = college(
        activities=[
            activity(1, "2025-01-13 00:30", "2025-01-20 02:00"),
            activity(2, "2025-01-19 23:00", "2025-01-27 01:00"),
            activity(3, "2025-01-13 02:00", "2025-01-27 03:00"),
        ],
        staff_activities=[(n, n, 5) for n in (1, 2, 3)],
    )
    assert_rows_equal(
        teacher_clashes(spark, source),
        [(5, 1, 2, at("2025-01-20 00:30"), at("2025-01-19 23:00"), 30)],
    )


@pytest.mark.parametrize(
    "reload", [refresh_teacher_timetable, refresh_teacher_timetable_corrected]
)
def test_missing_column_fails_refresh_without_overwriting_target(
    spark, college, tmp_path, reload
):
    source = college(**SINGLE_CLASS_TABLES)
    reload(spark, source, target=str(tmp_path))
    file = f"{source}/activities.parquet/part-000.parquet"
    pq.write_table(pq.read_table(file).drop_columns("a_weekpattern"), file)
    with pytest.raises(SchemaMismatchError, match="a_weekpattern is missing"):
        reload(spark, source, target=str(tmp_path))
    assert StoredTable(spark, tmp_path).version == 1


def test_merge_after_refresh_rewrites_only_changed_week_partition(
    spark, college, tmp_path
):
    files_before = refresh_teacher_timetable_corrected(
        spark, college(**SINGLE_CLASS_TABLES), target=str(tmp_path)
    ).inputFiles()
    updated_source = college(
        **SINGLE_CLASS_TABLES
        | {"activities": [activity(1, "2024-09-04 09:00", "2025-01-22 10:00")]}
    )
    merge_teacher_timetable(spark, updated_source, target=str(tmp_path))
    merged_df = StoredTable(spark, tmp_path).read()
    assert {
        file.split("/")[-2] for file in set(files_before) ^ set(merged_df.inputFiles())
    } == {"week=2025-01-27"}
    assert_rows_equal(
        merged_df, corrected_timetable(open_records(spark, updated_source), AS_OF)
    )
