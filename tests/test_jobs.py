"""Tests that loads, merges and the nightly run are idempotent and resume after interruption."""

from pathlib import Path

import pytest
from pyspark.sql.functions import udf

from rollbook import StoredTable, open_records
from rollbook.errors import KeyConstraintError
from rollbook.jobs.audit_loads import (
    AuditArchive,
    LatestStateTable,
    audit_latest_state_merge,
)
from rollbook.jobs.deliveries import compute_fingerprint, is_applied
from rollbook.jobs.enrolment_counts import module_roll_upsert
from rollbook.jobs.enrolment_loads import (
    EXTRACT_SCHEMA,
    clean_enrolment_codes,
    land_enrolment_extract,
    sync_enrolment_levels,
    with_clean_codes,
)
from rollbook.jobs.nightly import REPORTS, nightly_reporting_run
from rollbook.sources.schemas import SCHEMAS
from rollbook.statements import load_statement
from tests.college import at, append_file, enrolment, generate_messy_tables
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.sample_run import AS_OF, OPENING_DAY

AUDIT_SCHEMA = "sat_id long, sat_action string, sat_start timestamp_ntz, sat_received timestamp_ntz"
MARCH = at("2024-03-01")
APRIL = at("2024-04-01")
MAY = at("2024-05-01")


def test_interrupted_nightly_run_resumes_with_recorded_parameters(
    spark, college, tmp_path, stop_before_commit
):
    source = college(**generate_messy_tables(keep_timetable_keys=True))
    target = str(tmp_path)
    stop_before_commit("teacher_class_activities/_versions")
    with pytest.raises(InterruptedError):
        nightly_reporting_run(spark, source, target=target, reports_per_attempt=4)
    assert list(tmp_path.glob("teacher_class_activities/data-*/*.parquet"))

    summary_df = nightly_reporting_run(
        spark, source, at("2025-03-01"), "23/%", target, reports_per_attempt=4
    )
    assert_rows_equal(
        summary_df.select("job", "attempt"),
        zip((report.name for report in REPORTS), [1, 2, 2, 2]),
    )
    for report in REPORTS:
        table = StoredTable(spark, f"{target}/{report.name}")
        assert table.version == 1
        assert_matches_sql(table.read(), source, load_statement(report.name))


def test_land_enrolment_extract_is_idempotent(spark, tmp_path, stop_before_commit):
    # Both records are synthetic; the second is deliberately malformed.
    malformed = "2,,5,6,CS,1,L3,,unknown,"
    extract = tmp_path / "extract.csv"
    target = str(tmp_path / "target")
    extract.write_text(
        f'{",".join(EXTRACT_SCHEMA.names)}\n1,,5,6, CS,1,,"",2024-03-01 00:00:00,\n{malformed}\n'
    )
    stop_before_commit("enrolments/_versions")
    with pytest.raises(InterruptedError):
        land_enrolment_extract(spark, str(extract), target)
    for _ in range(2):
        assert_rows_equal(
            land_enrolment_extract(spark, str(extract), target),
            [
                (1, None, 5, 6, " CS", "1", None, "", MARCH, None, "loaded"),
                (2, *[None] * 9, "quarantined"),
            ],
        )
    assert_rows_equal(
        StoredTable(spark, f"{target}/quarantine").read(),
        [(2, malformed, str(extract))],
    )

    duplicate_extract = tmp_path / "sent-again.csv"
    duplicate_extract.write_text(extract.read_text())
    assert land_enrolment_extract(spark, str(duplicate_extract), target).count() == 2
    extract.write_text(
        f'{",".join(EXTRACT_SCHEMA.names)}\r\n3,,5,6,CS,1,L3,,,2024-03-01 00:00:00\r\n'
    )
    landed_df = land_enrolment_extract(spark, str(extract), target)
    assert_rows_equal(
        landed_df.select("e_id", "e_end"), [(1, None), (2, None), (3, MARCH)]
    )


def test_clean_enrolment_codes_is_idempotent(spark, messy, tmp_path):
    records = open_records(spark, messy)
    first_run_rows = clean_enrolment_codes(spark, records, str(tmp_path)).collect()
    cleaned_records = records.replacing(enrolments=with_clean_codes(records))
    assert_rows_equal(
        clean_enrolment_codes(spark, cleaned_records, str(tmp_path)), first_run_rows
    )
    valid_df = StoredTable(spark, tmp_path / "enrolments").read()
    assert valid_df.columns == [*SCHEMAS["enrolments"].names, "ay_startyear"]
    assert {Path(file).parent.name for file in valid_df.inputFiles()} == {
        f"academic_year={y}" for y in range(2021, 2026)
    }


def test_sync_enrolment_levels_is_idempotent_and_rejects_duplicate_modules(
    spark, messy, tmp_path
):
    records = open_records(spark, messy)
    target = str(tmp_path)
    first_run_df = sync_enrolment_levels(spark, records, target)
    second_run_df = sync_enrolment_levels(spark, records, target)
    assert (
        not first_run_df.filter("changed").isEmpty()
        and second_run_df.filter("changed").isEmpty()
    )
    with pytest.raises(KeyConstraintError):
        sync_enrolment_levels(
            spark,
            records.replacing(modules=records["modules"].union(records["modules"])),
            target,
        )
    assert_rows_equal(StoredTable(spark, target).read(), second_run_df)


def test_module_roll_upsert_is_idempotent_for_same_day(spark, college, tmp_path):
    joined = {"e_start": at("2024-11-01")}
    left = {"e_end": at("2024-11-01")}
    cases = [(1, 10, {}), (1, 11, {}), (2, 11, joined), (1, 12, joined), (1, 13, left)]
    source = college(
        enrolments=[
            enrolment(n, "CL", *ids, **dates) for n, (*ids, dates) in enumerate(cases)
        ]
    )
    actions_df = module_roll_upsert(
        spark, source, AS_OF, str(tmp_path), OPENING_DAY
    ).select("module_id", "action")
    assert_rows_equal(
        actions_df, [(10, "keep"), (11, "update"), (12, "insert"), (13, "delete")]
    )
    stored_df = StoredTable(spark, tmp_path).read()
    assert_rows_equal(
        stored_df, [(10, 1, OPENING_DAY), (11, 2, AS_OF.date()), (12, 1, AS_OF.date())]
    )

    assert_rows_equal(
        module_roll_upsert(spark, source, target=str(tmp_path)).select("action"),
        [("keep",)] * 3,
    )
    assert sorted(StoredTable(spark, tmp_path).read().inputFiles()) == sorted(
        stored_df.inputFiles()
    )


def test_late_and_replayed_audit_rows_are_loaded_exactly_once(
    spark, frame, tmp_path, stop_before_commit
):
    first_df = frame(
        AUDIT_SCHEMA, [(1, "insert", MARCH, APRIL), (2, "insert", APRIL, APRIL)]
    )
    second_df = frame(
        AUDIT_SCHEMA,
        [
            (1, "insert", MARCH, MARCH),
            (3, "update", MARCH, MAY),
            (None, "update", MAY, MAY),
        ],
    )
    AuditArchive(spark, tmp_path).load(first_df)
    stop_before_commit("events/_versions")
    with pytest.raises(InterruptedError):
        AuditArchive(spark, tmp_path).load(second_df)
    for delivery_df in (second_df, second_df.orderBy("sat_id")):
        archive = AuditArchive(spark, tmp_path)
        archive.load(delivery_df)
        assert_rows_equal(
            archive.monthly_summary(),
            [(MARCH.date(), 2, 2, 1), (APRIL.date(), 1, 1, 0)],
        )
        assert_rows_equal(
            archive.quarantine.read().drop("delivery"), [(None, "update", MAY, MAY)]
        )
    assert len(list(tmp_path.glob("events/*/month=2024-04-01"))) == 1


@pytest.mark.parametrize(("last_action", "passes"), [("update", 2), (None, 3)])
def test_archive_load_avoids_redundant_scans(
    spark, frame, tmp_path, last_action, passes
):
    archive = AuditArchive(spark, tmp_path)
    rows_read = spark.sparkContext.accumulator(0)
    archive.load(frame(AUDIT_SCHEMA, [(1, "insert", MARCH, MARCH)]))

    @udf("boolean")
    def count_row() -> bool:
        rows_read.add(1)
        return True

    rows = [(2, "insert", MARCH, MAY), (2, last_action, APRIL, MAY)]
    delivery_df = frame(AUDIT_SCHEMA, rows).filter(count_row.asNondeterministic()())
    archive.load(delivery_df)
    assert rows_read.value == passes * len(rows)
    archive.load(delivery_df)
    assert rows_read.value == (passes + 1) * len(rows)


def test_empty_and_fully_quarantined_deliveries_are_recorded_without_rewriting_partitions(
    spark, frame, tmp_path
):
    incomplete = [(None, "insert", MARCH, MAY)] * 2 + [
        (1, None, APRIL, MAY),
        (1, "update", None, MAY),
    ]
    mixed = [(1, "insert", MARCH, MARCH)] * 2 + [
        (2, "insert", APRIL, APRIL),
        (None, None, None, MAY),
    ]
    archive = AuditArchive(spark, tmp_path)
    for rows in ([], mixed, incomplete):
        delivery_df = frame(AUDIT_SCHEMA, rows)
        archive.load(delivery_df)
        assert (
            archive.events.notes
            == archive.quarantine.notes
            == {"delivery": compute_fingerprint(delivery_df)}
        )
    assert_rows_equal(
        archive.events.read(),
        [(1, "insert", MARCH, MARCH), (2, "insert", APRIL, APRIL)],
    )
    assert_rows_equal(
        archive.quarantine.read().drop("delivery"),
        [*incomplete, (None, None, None, MAY)],
    )
    assert len(list(tmp_path.glob("events/*/month=*"))) == 2


def test_late_row_does_not_overwrite_newer_state(spark, frame, tmp_path):
    states = LatestStateTable(spark, tmp_path)
    states.load(
        "first",
        frame(
            AUDIT_SCHEMA, [(1, " Delete", APRIL, APRIL), (2, "insert", APRIL, APRIL)]
        ),
    )
    late_rows = [
        (1, "update", APRIL, MAY),
        (1, "insert", MARCH, MAY),
        (2, "update", APRIL, MAY),
    ]
    states.load("late", frame(AUDIT_SCHEMA, late_rows))
    assert_rows_equal(
        states.table.read(),
        [(1, MARCH, APRIL, "delete", True), (2, APRIL, APRIL, "update", False)],
    )
    assert [is_applied(states.table, name) for name in ("first", "late", "next")] == [
        True,
        True,
        False,
    ]
    assert states.table.notes == {"delivery": "late"}


def test_initial_load_writes_once_and_incremental_loads_avoid_windows(
    spark, frame, tmp_path, written_plans
):
    states = LatestStateTable(spark, tmp_path)
    states.load("first", frame(AUDIT_SCHEMA, [(1, "insert", MARCH, MARCH)]))
    assert len(written_plans) == 1
    for name in ("second", "third"):
        states.load(name, frame(AUDIT_SCHEMA, [(1, "update", APRIL, APRIL)]))
    assert not any("Window" in plan for plan in written_plans)


@pytest.mark.parametrize("order", [1, -1])
def test_latest_state_excludes_superseded_and_invalid_rows(
    spark, frame, tmp_path, order
):
    deliveries = [
        [],
        [
            (1, "delete", APRIL, MAY),
            (2, "insert", APRIL, MAY),
            (None, "insert", MARCH, MAY),
        ],
        [(1, "insert", MAY, MAY), (1, "insert", MAY, MAY), (2, "UPDATE ", APRIL, MAY)],
        [
            (1, "update", MARCH, MAY),
            (1, "delete", None, MAY),
            (2, "insert", APRIL, MAY),
            (3, None, MAY, MAY),
        ],
        [(1, "merge", AS_OF, AS_OF)],
    ]
    states = LatestStateTable(spark, tmp_path)
    for delivery_id, rows in enumerate(deliveries[::order]):
        states.load(str(delivery_id), frame(AUDIT_SCHEMA, rows))
    assert_rows_equal(
        states.table.read(),
        [(1, MARCH, MAY, "insert", False), (2, APRIL, APRIL, "update", False)],
    )
    assert states.table.version == len(deliveries)


def test_latest_state_merge_resumes_and_loads_new_rows(
    spark, college, tmp_path, stop_before_commit
):
    source = college(
        audit_trail=[(1, "insert", MARCH, MARCH), (1, "update", APRIL, AS_OF)]
    )
    target = str(tmp_path)
    stop_before_commit("00000002.json")
    with pytest.raises(InterruptedError):
        audit_latest_state_merge(spark, source, target)
    assert_rows_equal(
        audit_latest_state_merge(spark, source, target),
        [(1, MARCH, APRIL, "update", False)],
    )
    append_file(source, "audit_trail", [(1, "delete", MAY, AS_OF)])
    assert_rows_equal(
        audit_latest_state_merge(spark, source, target),
        [(1, MARCH, MAY, "delete", True)],
    )
    assert StoredTable(spark, target).version == 3


def test_redelivered_record_replaces_previous_version(spark, tmp_path):
    def land_records(*records: str):
        (tmp_path / "extract.csv").write_text(
            "\n".join([",".join(EXTRACT_SCHEMA.names), *records, ""])
        )
        landed_df = land_enrolment_extract(
            spark, str(tmp_path / "extract.csv"), str(tmp_path / "target")
        )
        return landed_df.select("e_id", "e_parent", "e_student", "outcome")

    # The records are synthetic; 'unknown' is deliberately malformed. The first two differ only in null position.
    land_records("1,5,,6,CS,1,L3,,,")
    assert_rows_equal(land_records("1,,5,6,CS,1,L3,,,"), [(1, None, 5, "loaded")])
    land_records("1,,5,6,CS,1,L3,,,", "2,,7,6,CS,1,L3,,unknown,", ",,8,6,CS,1,L3,,,")
    corrected_df = land_records(
        "1,,5,6,CS,1,L3,,,", "2,,7,6,CS,1,L3,,,", ",,8,6,CS,1,L3,,,"
    )
    assert_rows_equal(
        corrected_df,
        [(1, None, 5, "loaded"), (2, None, 7, "loaded"), (None, None, 8, "loaded")],
    )
    corrupted_df = land_records("1,,5,6,CS,1,L3,,unknown,", ",,9,6,CS,1,L3,,,").select(
        "e_id", "outcome"
    )
    assert_rows_equal(
        corrupted_df,
        [(1, "quarantined"), (2, "loaded"), (None, "loaded"), (None, "loaded")],
    )
