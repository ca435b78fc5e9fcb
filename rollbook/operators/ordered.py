"""Window functions that handle skewed groups.

Spark evaluates each window partition in a single task. Here, only non-hot keys use a regular window. Hot groups
are split into consecutive chunks that are processed in parallel, and cross-chunk state (such as the preceding
row count or the next value) is carried over from one summary row per chunk.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    lead,
    lit,
    min_by,
    spark_partition_id,
    struct,
    zeroifnull,
)

from rollbook.functions import ColumnLike
from rollbook.operators.merges import null_safe_join
from rollbook.operators.skew import HotKeys, hot_keys, task_count
from rollbook.scratch import stage


@dataclass(frozen=True)
class ChunkedWindowFunction:
    """A window function decomposed so that it can be computed in chunks."""

    within: Callable[[WindowSpec, Column], Column]
    """Computes a row's value from its chunk's window and carry-over value (null if there is none)."""
    summary: Callable[[Column], Column]
    """Builds the aggregate that summarises a chunk, given the sort key."""
    carry: Callable[[str, WindowSpec], Column]
    """Computes a chunk's carry-over value from the chunk summaries of its group."""


def row_number() -> ChunkedWindowFunction:
    """Compute the 1-based row number within the group, as a ``bigint``."""
    return ChunkedWindowFunction(
        within=lambda window, offset: F.row_number().over(window)
        + coalesce(offset, lit(0)).cast("long"),
        summary=lambda _: count("*"),
        carry=lambda count_col, window: F.sum(count_col).over(
            _preceding_rows_frame(window)
        ),
    )


def sum_before(column: ColumnLike) -> ChunkedWindowFunction:
    """Sum ``column`` over the preceding rows of the group, returning 0 for the first row."""
    return ChunkedWindowFunction(
        within=lambda window, offset: zeroifnull(
            F.sum(column).over(_preceding_rows_frame(window))
        )
        + zeroifnull(offset),
        summary=lambda _: F.sum(column),
        carry=lambda sum_col, window: F.sum(sum_col).over(
            _preceding_rows_frame(window)
        ),
    )


def next_value(column: ColumnLike) -> ChunkedWindowFunction:
    """Get ``column`` from the next row of the group, like ``lead``, returning null for the last row."""
    # Wrap the value in an array to distinguish a null in the next row from there being no next row.
    wrapped = array(column)
    return ChunkedWindowFunction(
        within=lambda window, next_chunk_value: coalesce(
            lead(wrapped).over(window), next_chunk_value
        )[0],
        summary=lambda sort_key: min_by(wrapped, sort_key),
        carry=lambda first_value_col, window: lead(first_value_col).over(window),
    )


def max_before(column: ColumnLike) -> ChunkedWindowFunction:
    """Compute the maximum of ``column`` over the preceding rows of the group, returning null for the first row."""
    return ChunkedWindowFunction(
        within=lambda window, previous_max: greatest(
            F.max(column).over(_preceding_rows_frame(window)), previous_max
        ),
        summary=lambda _: F.max(column),
        carry=lambda max_col, window: F.max(max_col).over(
            _preceding_rows_frame(window)
        ),
    )


def with_window_columns(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    hot: HotKeys | None = None,
    **window_funcs: ChunkedWindowFunction
) -> DataFrame:
    """Add ``window_funcs`` as columns, partitioned by ``key`` in ascending ``order``, which must have no ties.

    Pass ``hot`` when group sizes can be estimated more cheaply than by evaluating ``df``.
    """
    hot = hot_keys(df, *key) if hot is None else hot
    window = Window.partitionBy(*key).orderBy(*order)
    window_cols = {
        name: func.within(window, lit(None)) for name, func in window_funcs.items()
    }
    if not hot:
        return df.withColumns(window_cols)
    non_hot_df = df.filter(~hot.include(*key)).withColumns(window_cols)
    return non_hot_df.unionByName(
        with_chunked_window_columns(
            df.filter(hot.include(*key)), key, order, **window_funcs
        )
    )


def with_chunked_window_columns(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    **window_funcs: ChunkedWindowFunction
) -> DataFrame:
    """Like :func:`with_window_columns`, but chunk every group. Use when all groups are expected to be large."""
    # Range partition boundaries vary between evaluations, so stage the result to keep the chunks stable.
    partitioned = df.repartitionByRange(task_count(df.sparkSession), *key, *order)
    chunks = stage(partitioned.withColumn("_piece", spark_partition_id()))

    summaries = chunks.groupBy(*key, "_piece").agg(
        *(
            func.summary(struct(*order)).alias(name)
            for name, func in window_funcs.items()
        )
    )
    summary_window = Window.partitionBy(*key).orderBy("_piece")
    carry_values = summaries.withColumns(
        {name: func.carry(name, summary_window) for name, func in window_funcs.items()}
    )

    chunk_window = Window.partitionBy(*key, "_piece").orderBy(*order)
    return (
        null_safe_join(chunks, carry_values, [*key, "_piece"], "inner")
        .withColumns(
            {
                name: func.within(chunk_window, col(name))
                for name, func in window_funcs.items()
            }
        )
        .drop("_piece")
    )


def top_n_per_group(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[ColumnLike],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based row number in ``rank_col``.

    Spark limits each group to ``n`` rows per task before the shuffle, so hot groups do not need chunking.
    """
    row_num = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn(rank_col, row_num).filter(col(rank_col) <= n)


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
