"""Find document boundaries and lengths in flat, unindexed token files by scanning for separators.

Files are read in fixed-size blocks, so even one huge file is processed in parallel across the cluster. A task finds a
block's separators with one vectorised comparison and returns only their positions. A prefix scan then gives each block
the number of preceding documents and the start of its first document, which may lie in any earlier block.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    explode,
    get,
    inline,
    lit,
    sequence,
    size,
    struct,
    transform,
)

from rollbook.errors import JobValidationError
from rollbook.llm.storage import read_range
from rollbook.llm.tasks import Columns, map_batches
from rollbook.operators.ordered import (
    max_before,
    with_chunked_window_columns,
    sum_before,
)
from rollbook.operators.skew import task_count
from rollbook.scratch import stage


def count_tokens(
    spark: SparkSession,
    path: str,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = 2**21,
) -> DataFrame:
    """Return one row per document in the files at ``path``, which contain only token ids of NumPy type ``dtype``.

    The columns are the file ``path``, the zero-based ``document`` index and ``start`` token offset within the file,
    ``n_tokens`` excluding the separator, and whether the document is ``terminated`` by a separator. Consecutive
    separators delimit an empty document. Tokens after a file's last separator form an unterminated document, and an
    empty file has no documents. A file truncated in the middle of an id raises ``JobValidationError``.
    """
    if block_tokens < 1 or not 0 <= separator <= np.iinfo(dtype).max:
        raise ValueError(
            "block_tokens must be positive, and the separator must fit the type of the ids"
        )
    bytes_per_id = np.dtype(dtype).itemsize
    files_df = (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "length")
        .filter("length > 0")
    )
    if truncated_file := files_df.filter(col("length") % bytes_per_id != 0).first():
        raise JobValidationError(
            f"{truncated_file.path} does not hold a whole number of {bytes_per_id}-byte ids"
        )

    blocks_df = (
        files_df.selectExpr("path", f"length DIV {bytes_per_id} AS file_tokens")
        .withColumn(
            "first",
            explode(sequence(lit(0), col("file_tokens") - 1, lit(block_tokens))),
        )
        .repartition(task_count(spark), "path", "first")
    )
    scan = partial(
        _scan, separator=separator, dtype=np.dtype(dtype), block_tokens=block_tokens
    )
    scanned_df = stage(
        map_batches(
            blocks_df,
            scan,
            "path string, file_tokens long, first long, ends array<long>",
        )
    )
    cumulative_df = with_chunked_window_columns(
        scanned_df,
        ["path"],
        ["first"],
        before=sum_before(size("ends")),
        last_end=max_before(array_max("ends")),
    )

    def build_document(end: Column, index: Column) -> Column:
        start = coalesce(get("ends", index - 1), col("last_end"), lit(-1)) + 1
        return struct(
            (col("before") + index).alias("document"),
            start.alias("start"),
            (end - start).alias("n_tokens"),
            (end < col("file_tokens")).alias("terminated"),
        )

    return cumulative_df.select("path", inline(transform("ends", build_document)))


def _scan(
    batches: Iterator[pa.RecordBatch],
    separator: int,
    dtype: np.dtype,
    block_tokens: int,
) -> Iterator[Columns]:
    """Yield each block with the document end positions it contains. End of file also ends a document."""
    for block in (block for batch in batches for block in batch.to_pylist()):
        start = block["first"]
        end = min(block["first"] + block_tokens, block["file_tokens"])
        ids = np.frombuffer(
            read_range(
                block["path"], start * dtype.itemsize, (end - start) * dtype.itemsize
            ),
            dtype,
        )
        doc_ends = start + np.flatnonzero(ids == separator)
        if end == block["file_tokens"] and ids[-1] != separator:
            doc_ends = np.append(doc_ends, end)
        yield {name: [value] for name, value in {**block, "ends": doc_ends}.items()}
