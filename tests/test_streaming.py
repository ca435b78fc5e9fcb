"""Streaming output must not depend on arrival order, micro-batch size, or where the query was interrupted."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from rollbook import Records, open_records
from rollbook.catalog import catalog
from rollbook.errors import NotStreamableError
from rollbook.statements import load_statement
from rollbook.streaming.audit import stream_audit_edit_sessions, stream_audit_hourly
from tests.college import at, append_file, generate_messy_tables
from tests.comparing import assert_matches_sql, assert_rows_equal

STREAMED_TABLES = {
    "stream_time_at_address": "audit_trail",
    "stream_audit_hourly": "audit_trail",
    "stream_audit_edit_sessions": "audit_trail",
    "stream_activity_headcount": "enrolments",
    "stream_course_programme_match": "enrolments",
    "stream_staff_lessons": "staff_activities",
}


def make_hot_key_rows(table: str, rows: list) -> list[tuple]:
    """Return enough copies of one row to make up a third of the table, with new IDs if the table has row IDs."""
    template = next(row for row in rows if None not in row[:4])
    count = len(rows) // 2
    return (
        [template] * count
        if table == "audit_trail"
        else [(new_id, *template[1:]) for new_id in range(count)]
    )


def edits(*event_times: str) -> list[tuple]:
    return [
        (1, "update", at(f"2025-01-10 {event_time}"), at("2025-01-15"))
        for event_time in event_times
    ]


@pytest.mark.usefixtures("hot_keys_everywhere")
@pytest.mark.parametrize(("name", "table"), STREAMED_TABLES.items())
def test_stream_matches_sql_with_out_of_order_batches_and_restart(
    spark, college, tmp_path, name, table
):
    tables = generate_messy_tables(seed=2)
    rows = tables.pop(table)
    rows += make_hot_key_rows(table, rows)
    random.Random(1).shuffle(rows)
    source = college(**tables, **{table: rows[0::3]})
    job = catalog()[name]
    job(spark, source, target=str(tmp_path))

    # Delete the commit marker to simulate a crash just after the write, so the batch is replayed on restart.
    for marker in (tmp_path / "_checkpoint" / "commits").iterdir():
        marker.unlink()
    append_file(source, table, rows[1::3])
    append_file(source, table, rows[2::3])
    assert_matches_sql(
        job(spark, source, target=str(tmp_path), files_per_batch=1),
        source,
        load_statement(name),
    )
    assert (tmp_path / "_checkpoint" / "commits" / "2").exists()


def test_late_arriving_edit_merges_two_sessions(spark, college, tmp_path):
    source = college(audit_trail=edits("09:00", "10:00", "10:30:00.000001"))
    assert stream_audit_edit_sessions(spark, source, str(tmp_path)).count() == 3
    append_file(source, "audit_trail", edits("09:30", "09:00"))
    sessions_df = stream_audit_edit_sessions(spark, source, str(tmp_path))
    assert_rows_equal(
        sessions_df.select("last_edit", "edits"),
        [(at("2025-01-10 10:00"), 3), (at("2025-01-10 10:30:00.000001"), 1)],
    )


def test_failure_before_dedup_state_commit_does_not_double_count(
    spark, college, tmp_path, stop_before_commit
):
    source = college(audit_trail=edits("09:00", "09:10"))
    stop_before_commit("seen/_versions")
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        stream_audit_hourly(spark, source, str(tmp_path))
    append_file(source, "audit_trail", edits("09:10", "09:20"))
    assert_rows_equal(
        stream_audit_hourly(spark, source, str(tmp_path)),
        [(at("2025-01-10 09:00"), "update", 4, 3)],
    )


def test_small_batch_rewrites_sessions_only_for_affected_records(
    spark, college, tmp_path
):
    source = college(
        audit_trail=[(record_id, *edits("09:00")[0][1:]) for record_id in range(1000)]
    )
    files_before = set(
        stream_audit_edit_sessions(spark, source, str(tmp_path)).inputFiles()
    )
    append_file(
        source,
        "audit_trail",
        [(record_id, *edits("09:10")[0][1:]) for record_id in range(40)],
    )
    sessions_df = stream_audit_edit_sessions(spark, source, str(tmp_path))
    assert_rows_equal(sessions_df.groupBy("edits").count(), [(1, 960), (2, 40)])
    assert (
        spark.read.parquet(*set(sessions_df.inputFiles()) - files_before).count() == 40
    )


def test_stream_reads_supplied_source_and_rejects_batch_dataframe(spark, college):
    records = open_records(spark, college(audit_trail=edits("09:00")))
    overrides = open_records(spark, college(audit_trail=edits("14:00", "14:10")))
    expected = [(at("2025-01-10 14:00"), "update", 2, 2)]
    assert_rows_equal(
        stream_audit_hourly(
            spark, records.replacing(audit_trail=overrides.stream("audit_trail"))
        ),
        expected,
    )

    spark.sql("CREATE DATABASE streamed")
    overrides["audit_trail"].write.saveAsTable("streamed.audit_trail")
    assert_rows_equal(
        stream_audit_hourly(
            spark, Records.from_catalog(spark, "streamed"), files_per_batch=1
        ),
        expected,
    )
    with pytest.raises(NotStreamableError, match="audit_trail"):
        stream_audit_hourly(
            spark, records.replacing(audit_trail=overrides["audit_trail"])
        )
