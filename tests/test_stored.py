"""Check that StoredTable writes are atomic and that upserts rewrite only the affected data."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, floor

from rollbook import StoredTable
from rollbook.errors import WriteConflictError
from rollbook.sources.stored import Partitioning
from tests.comparing import assert_rows_equal

SCHEMA = "key int, value string"


@pytest.fixture
def by_tens(spark):
    return Partitioning("tens", floor(col("key") / 10))


def test_interrupted_write_preserves_previous_version(
    spark, frame, tmp_path, stop_before_commit
):
    StoredTable(spark, tmp_path).replace(frame(SCHEMA, [(1, "old")]), note="first")
    stop_before_commit("_versions")
    with pytest.raises(InterruptedError):
        StoredTable(spark, tmp_path).replace(
            frame(SCHEMA, [(2, "lost")]), note="second"
        )
    table = StoredTable(spark, tmp_path)
    assert (table.read().collect(), table.notes) == ([(1, "old")], {"note": "first"})
    assert table.superseded_folders() == []

    table.replace(frame(SCHEMA, [(3, "new")]))
    assert table.read().collect() == [(3, "new")]
    assert len(table.superseded_folders()) == 2 and all(
        Path(folder).exists() for folder in table.superseded_folders()
    )


def test_second_concurrent_writer_raises_write_conflict(spark, frame, tmp_path):
    first_writer = StoredTable(spark, tmp_path)
    second_writer = StoredTable(spark, tmp_path)
    first_writer.append(frame(SCHEMA, [(1, "first")]))
    with pytest.raises(WriteConflictError):
        second_writer.append(frame(SCHEMA, [(2, "second")]))
    assert StoredTable(spark, tmp_path).read().collect() == [(1, "first")]


def test_upsert_does_not_rewrite_unaffected_partitions(spark, frame, tmp_path, by_tens):
    table = StoredTable(spark, tmp_path, by_tens)
    table.replace(frame(SCHEMA, [(1, "a"), (2, "b"), (11, "c"), (None, "d")]))
    files_before = set(table.read().inputFiles())
    table.upsert(frame(SCHEMA, [(2, "B"), (21, "E"), (None, "D")]), ["key"])
    assert_rows_equal(
        table.read(), [(1, "a"), (2, "B"), (11, "c"), (21, "E"), (None, "D")]
    )
    assert [
        Path(file).parent.name for file in files_before & set(table.read().inputFiles())
    ] == ["tens=1"]


def test_table_supports_changing_partition_scheme(spark, frame, tmp_path, by_tens):
    StoredTable(spark, tmp_path, Partitioning.by_hash(spark, "key")).replace(
        frame(SCHEMA, [(1, "a"), (11, "b")])
    )
    table = StoredTable(spark, tmp_path, by_tens)
    table.append(frame(SCHEMA, [(2, "c")]))
    table.upsert(frame(SCHEMA, [(1, "A")]), ["key"])
    assert_rows_equal(table.read(), [(1, "A"), (11, "b"), (2, "c")])


def test_read_distinguishes_empty_table_from_missing_table(
    spark, frame, tmp_path, by_tens
):
    table = StoredTable(spark, tmp_path, by_tens)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(frame(SCHEMA, []))
    assert table.read().isEmpty() and table.read().columns == ["key", "value"]


def test_upsert_layers_are_merged_on_read_until_compaction(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr("rollbook.sources.stored.MAX_LAYERS", 3)
    table = StoredTable(spark, tmp_path)
    table.upsert(frame(SCHEMA, [(1, "a"), (2, "b"), (2, "b"), (None, "c")]), ["key"])
    base_files = set(table.read().inputFiles())
    table.upsert(frame(SCHEMA, [(2, "B"), (None, "C")]), ["key"])
    table.upsert(frame(SCHEMA, [(2, "x"), (2, "y")]), ["key"])
    assert_rows_equal(
        StoredTable(spark, tmp_path).read(), [(1, "a"), (2, "x"), (2, "y"), (None, "C")]
    )
    assert_rows_equal(
        table.read_keys(frame(SCHEMA, [(None, "?"), (9, "?")]), ["key"]), [(None, "C")]
    )
    assert base_files < set(table.read().inputFiles())

    table.upsert(frame(SCHEMA, [(1, "A")]), ["key"])
    assert_rows_equal(table.read(), [(1, "A"), (2, "x"), (2, "y"), (None, "C")])
    assert base_files.isdisjoint(table.read().inputFiles())
