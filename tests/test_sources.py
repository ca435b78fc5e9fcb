"""Tests for source table reads, CSV extracts and scratch directories."""

import itertools
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from rollbook import Records, open_records, scratch
from rollbook.errors import CalendarError, SchemaMismatchError
from rollbook.plans.quality.tables import source_table_check
from rollbook.plans.staffing.teachers import appointed_teachers, teacher_activities
from rollbook.sources.calendar import PlanningWindow
from rollbook.sources.delimited import read_extract, write_extract
from rollbook.sources.schemas import ID, TEXT, TIME, struct_of
from tests.college import FIRST_ID, academic_years, at, timeslots
from tests.comparing import assert_rows_equal


def test_schema_error_lists_missing_columns_and_type_mismatches(
    spark, college, tmp_path
):
    source_dir = Path(college())
    students_df = open_records(spark, source_dir)["students"]
    invalid_df = students_df.drop("surname").withColumns(
        {
            "dob": col("dob").cast("string"),
            "address": col("address").dropFields("a_end"),
        }
    )
    invalid_df.write.parquet(str(tmp_path / "students.parquet"))
    for table_path in source_dir.iterdir():
        if table_path.name != "students.parquet":
            (tmp_path / table_path.name).symlink_to(table_path)
    message = "students.surname is missing; students.dob is string, not date; students.address.a_end is missing"
    with pytest.raises(SchemaMismatchError, match=message):
        source_table_check(spark, tmp_path)


def test_reads_tables_from_dataframes_or_catalog(spark, messy):
    staff_df = open_records(spark, messy)["staff"]
    expected = appointed_teachers(spark, messy).collect()
    uppercase_df = staff_df.toDF(
        *(name.upper() for name in staff_df.columns)
    ).withColumn("extra", lit(1))
    assert_rows_equal(appointed_teachers(spark, {"staff": uppercase_df}), expected)
    staff_df.createOrReplaceGlobalTempView("staff")
    assert_rows_equal(
        appointed_teachers(spark, Records.from_catalog(spark, "global_temp")), expected
    )
    with pytest.raises(SchemaMismatchError, match="staff is missing"):
        appointed_teachers(spark, {})


@pytest.mark.parametrize("offset", [0, 7])
def test_requires_exactly_one_current_year(spark, college, offset):
    source = college(
        academic_years=[year | {"cy_offset": offset} for year in academic_years()]
    )
    with pytest.raises(CalendarError, match="current years instead of one"):
        teacher_activities(spark, source)


def test_planning_horizon_starts_next_week(spark, college):
    slots_df = open_records(spark, college())["timeslots"]
    assert PlanningWindow.read(slots_df, at("2025-01-19 23:59")) == PlanningWindow(
        date(2025, 1, 13), at("2025-01-20"), at("2025-02-02")
    )
    assert PlanningWindow.read(slots_df, at("2025-01-27")) == PlanningWindow(
        date(2025, 1, 27), None, None
    )
    assert PlanningWindow.read(
        slots_df, at("2025-08-06"), required=False
    ) == PlanningWindow(None, None, None)


def test_date_must_belong_to_exactly_one_week(spark, college):
    conflicting_slot = timeslots()[0] | {
        "lesson_num": 9,
        "start_of_week": date(2024, 12, 30),
    }
    slots_df = open_records(spark, college(timeslots=[*timeslots(), conflicting_slot]))[
        "timeslots"
    ]
    for day in ("2025-01-06", "2025-08-06"):
        with pytest.raises(CalendarError):
            PlanningWindow.read(slots_df, at(day))


def test_csv_round_trip_preserves_arbitrary_text(spark, frame, tmp_path):
    tokens = [
        "",
        " ",
        '"',
        ",",
        "\n",
        "\r",
        "\\",
        "#",
        "\t",
        "é😀",
        "\0",
        "\u2028",
        "null",
    ]
    combinations = [
        *itertools.product(tokens, repeat=3),
        *itertools.product('",\nx', repeat=5),
    ]
    texts = [None, "x" * 100_000, *("".join(parts) for parts in combinations)]
    timestamps = itertools.cycle(
        [
            None,
            at("2025-03-30 01:30:00.000001"),
            at("0001-01-01"),
            at("9999-12-31 23:59:59"),
        ]
    )
    rows = [
        (text, FIRST_ID + n, next(timestamps), text) for n, text in enumerate(texts)
    ]
    df = frame("first string, id long, time timestamp_ntz, last string", rows)
    write_extract(df, str(tmp_path / "extract"))
    assert_rows_equal(
        read_extract(spark, str(tmp_path / "extract"), df.schema),
        [(*row, None) for row in rows],
    )


def test_malformed_records_preserve_raw_text(spark, tmp_path):
    # Synthetic records, deliberately malformed for this test.
    malformed = [
        '2,unknown,"two\nlines"',
        "1.5,,x",
        "99999999999999999999,,x",
        "3,2025-02-30 09:00:00,x",
        "4",
        "5,,x,y",
    ]
    (tmp_path / "extract.csv").write_text(
        "\n".join(["id,time,note", "1,2025-01-15 09:00:00,fine", *malformed, ""])
    )
    rows = read_extract(
        spark, str(tmp_path / "extract.csv"), struct_of(id=ID, time=TIME, note=TEXT)
    ).collect()
    assert [row.id for row in rows] == [1, 2, None, None, 3, 4, 5]
    assert [row.unreadable_text for row in rows] == [None, *malformed]


def test_scratch_scope_cleans_up_only_its_own_directories(spark):
    def get_data_dir(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    existing_dir = get_data_dir(scratch.stage(spark.range(1)))
    with scratch.scratch_scope(spark):
        scoped_dir = get_data_dir(scratch.stage(spark.range(1)))
        assert scoped_dir.exists() and scoped_dir.parent == existing_dir.parent
    assert existing_dir.exists() and not scoped_dir.exists()


def test_scratch_folder_uses_and_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf: dict):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    configured_session = make_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch.scratch_folder(configured_session, "test").startswith(
        "hdfs:///shared/rollbook/test-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_folder(make_cluster_session({}), "test")


def test_extract_line_endings_are_detected_per_file(spark, tmp_path):
    (tmp_path / "unix.csv").write_bytes(b'id,note\n1,"a\r\nb"\n2,c\n')
    (tmp_path / "from windows.csv").write_bytes(b'id,note\r\n3,"a\nb"\r\n4,c\r\n')
    df = read_extract(spark, str(tmp_path), struct_of(id=ID, note=TEXT))
    assert_rows_equal(
        df, [(1, "a\r\nb", None), (2, "c", None), (3, "a\nb", None), (4, "c", None)]
    )
