"""Streaming sinks that write to stored tables with exactly-once semantics."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from rollbook.scratch import scratch_scope, stage
from rollbook.sources.stored import StoredTable, create_empty_df


def append_stream(
    df: DataFrame, table: StoredTable, prepare: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Transform each staged micro-batch with ``prepare``, append the result, and return the table's contents."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        staged_df = stage(batch_df)
        if is_batch_pending(table, batch_id):
            table.append(prepare(staged_df), last_batch=batch_id)

    for_each_batch(df, table, append_batch)
    return table.read()


def upsert_stream(
    updates_df: DataFrame,
    table: StoredTable,
    key: Sequence[str],
    prepare: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> DataFrame:
    """Transform a streaming aggregate's updated rows with ``prepare``, upsert them, and return the table's contents."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating the batch updates the aggregation state, so it must be fully materialised exactly once.
        staged_df = stage(batch_df)
        if is_batch_pending(table, batch_id):
            table.upsert(prepare(staged_df), key, last_batch=batch_id)

    for_each_batch(updates_df, table, upsert_batch)
    return table.read()


def for_each_batch(
    df: DataFrame, table: StoredTable, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Call ``process_batch`` on each new micro-batch, then once on an empty batch if ``table`` still does not exist."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(table.spark):
            process_batch(batch_df, batch_id)

    _run_available_now(
        df.writeStream.outputMode("update").foreachBatch(process_with_cleanup),
        table.folder,
    )
    if not table.exists:
        process_with_cleanup(create_empty_df(table.spark, df.schema), -1)


def is_batch_pending(table: StoredTable, batch_id: int) -> bool:
    """Return True if the batch has not yet been committed to the table.

    Each write commits its batch ID as the ``last_batch`` note, atomically with the data. A batch that Spark replays
    after a restart can therefore be skipped, keeping writes idempotent even for tables that accumulate counts.
    """
    return "last_batch" not in table.notes or batch_id > table.notes["last_batch"]


def _run_available_now(writer: DataStreamWriter, target: str) -> None:
    query = (
        writer.option("checkpointLocation", f"{target}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
