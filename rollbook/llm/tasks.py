"""Helpers for running NumPy and Arrow code in Spark tasks, on text chunks of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cache
from pathlib import Path
from typing import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook import files
from rollbook.operators.skew import task_count
from rollbook.scratch import scratch_root

# Intermediate arrays use about 20 times as much memory as the input text.
CHUNK_BYTES = 1024 * 1024

Columns = Mapping[str, pa.Array | np.ndarray | Sequence]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It yields any number of batches as name-to-column mappings."""
    build_batch = _make_batch_builder(df, schema)
    return df.mapInArrow(lambda batches: map(build_batch, func(batches)), schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to successive chunks of whole texts."""
    return map_batches(
        df, lambda batches: map(func, text_chunks(batches, chunk_bytes)), schema
    )


def map_groups(
    df: DataFrame,
    group_keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    number: Column | None = None,
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that groups are bounded in size.

    Groups cost far more to process than their size suggests, so Spark is prevented from coalescing the partitions.
    Groups with a consecutive ``number`` are distributed round-robin, which balances better than hash partitioning.
    """
    num_partitions = task_count(df.sparkSession)
    partition_id = pmod(
        xxhash64(*group_keys) if number is None else number, lit(num_partitions)
    ).cast("int")
    partitioned_df = df.withColumn("task", partition_id).repartitionById(
        num_partitions, "task"
    )
    return stream_groups(
        partitioned_df,
        ["task", *group_keys],
        lambda batches: [func(pa.concat_batches(list(batches)))],
        schema,
    )


def stream_groups(
    df: DataFrame,
    group_keys: Sequence[str],
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like :func:`map_batches`, but apply ``func`` to the batches of each group."""
    build_batch = _make_batch_builder(df, schema)

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(build_batch, func(batches))

    return df.groupBy(*group_keys).applyInArrow(process_group, schema)


def text_chunks(
    batches: Iterable[pa.RecordBatch],
    chunk_bytes: int = CHUNK_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Slice batches into chunks of about ``chunk_bytes`` bytes of text. A text is never split across chunks."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).to_numpy() + 1, dtype=np.int64
        )
        bounds = [
            *np.flatnonzero(np.diff(end_offsets // chunk_bytes, prepend=-1)),
            len(batch),
        ]
        yield from (
            batch.slice(start, end - start) for start, end in zip(bounds, bounds[1:])
        )


def list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def group_by_bucket(bucket: np.ndarray, **columns: np.ndarray) -> Columns:
    """Collect entries into one row of lists per ``bucket``, which shuffles much faster than one row per entry."""
    order = np.argsort(
        bucket.astype(np.min_scalar_type(bucket.max(initial=0))), kind="stable"
    )
    bucket_starts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    offsets = np.append(bucket_starts, len(order))
    list_cols = {
        name: list_array(values[order], offsets) for name, values in columns.items()
    }
    return {"bucket": bucket[order[bucket_starts]], **list_cols}


def entries(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """Flatten a list column into a NumPy array."""
    return batch[column].flatten().to_numpy()


def _make_batch_builder(
    df: DataFrame, schema: str
) -> Callable[[Columns], pa.RecordBatch]:
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.RecordBatch.from_pydict(columns, arrow_schema)


@cache
def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors, so they can import it even if it is not installed."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{scratch_root(spark)}/library-{uuid4().hex}.zip"
    files.create_file_atomically(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(files.qualify_path(spark, path))
