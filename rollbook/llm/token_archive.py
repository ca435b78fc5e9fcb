"""Entropy-coded storage for a corpus's token ids, which can be decoded in parallel starting from any block.

An archive is a folder containing:

- ``blocks/part-N.rans``: blocks of whole documents (see :mod:`rollbook.llm.rans`). Read in filename order, the files
  contain all token ids in ascending ``doc_id`` order.
- ``checkpoints/``: a Parquet table with each block's ``file``, ``offset`` and ``size``, its ``start`` in the global
  token stream, and its documents' ``doc_ids`` and ``lengths``.
- ``archive.json``: the corpus-wide frequency table shared by all blocks. It is written last, so an archive without it
  is incomplete.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, xxhash64

from rollbook import files
from rollbook.errors import WriteConflictError
from rollbook.llm import ragged
from rollbook.llm.rans import FrequencyTable
from rollbook.llm.storage import new_file, read_range
from rollbook.llm.tables import document_id, normalised_text
from rollbook.llm.tasks import Columns, list_array, map_batches, map_texts, text_chunks
from rollbook.llm.tokenizer import ENCODING_CHUNK_BYTES, Tokenizer, serialise_ids
from rollbook.operators.ordered import with_chunked_window_columns, sum_before
from rollbook.operators.skew import task_count
from rollbook.scratch import scratch_scope, stage

# With fewer than a few blocks per task, adding files would only make the blocks smaller.
MIN_BLOCKS_PER_FILE, MAX_BLOCKS_PER_FILE = 2, 256


def write_token_archive(
    docs_df: DataFrame, folder: str, tokenizer: Tokenizer, block_tokens: int = 2**20
) -> None:
    """Tokenise each row of ``docs_df`` once and write the archive to ``folder``, which must not exist.

    A null or empty text is stored as just the end-of-document token. Rows with a null ``doc_id`` sort first. Rows with
    a duplicate ``doc_id`` are all stored, ordered deterministically by their tokens. Blocks end on document boundaries,
    so their sizes vary. Empty input produces an archive with no blocks.
    """
    spark = docs_df.sparkSession
    folder = files.qualify_path(docs_df.sparkSession, folder)
    if files.exists(spark, folder):
        raise WriteConflictError(f"{folder} exists already")
    dtype = np.dtype("<u2" if tokenizer.id_count <= 2**16 else "<u4")

    def tokenise(chunk: pa.RecordBatch) -> Columns:
        return {
            "doc_id": chunk["doc_id"],
            "ids": serialise_ids(*tokenizer.encode(chunk["text"]), dtype),
        }

    with scratch_scope(spark):
        texts_df = docs_df.select(document_id(), normalised_text())
        tokens_df = map_texts(
            texts_df, tokenise, "doc_id long, ids binary", ENCODING_CHUNK_BYTES
        )
        # The serial number lets range partitioning split a large run of identical rows.
        tokens_df = stage(
            tokens_df.withColumn("serial", monotonically_increasing_id()),
            compression="zstd",
        )
        counts = _count_ids(tokens_df, dtype, tokenizer.id_count)
        table = FrequencyTable.from_counts(counts)

        num_blocks = int(counts.sum()) // block_tokens
        sort_cols = ["doc_id", xxhash64("ids"), "serial"]
        num_files = max(
            1,
            num_blocks // MAX_BLOCKS_PER_FILE,
            min(num_blocks // MIN_BLOCKS_PER_FILE, task_count(spark)),
        )
        blocks_df = map_batches(
            tokens_df.repartitionByRange(num_files, *sort_cols).sortWithinPartitions(
                *sort_cols
            ),
            partial(
                _write_file,
                folder=folder,
                table=table,
                dtype=dtype,
                block_tokens=block_tokens,
            ),
            "file string, offset long, size long, n_tokens long, doc_ids array<long>, lengths array<long>",
        )
        checkpoints_df = with_chunked_window_columns(
            stage(blocks_df), [], ["file", "offset"], start=sum_before("n_tokens")
        )
        checkpoints_df.write.parquet(f"{folder}/checkpoints")
    metadata = {
        "end_id": tokenizer.end_id,
        "n_tokens": int(counts.sum()),
        "slots": table.slots.tolist(),
    }
    files.create_json(spark, f"{folder}/archive.json", metadata)


def read_token_archive(
    spark: SparkSession, folder: str, from_token: int = 0
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` in the stream, ``n_tokens``, and ``ids`` (little-endian ``uint32``).

    With ``from_token``, reading resumes at the document containing that token, and earlier blocks are skipped. A
    corrupt block fails the job.
    """
    folder = files.qualify_path(spark, folder)
    table = FrequencyTable(files.read_json(spark, f"{folder}/archive.json")["slots"])
    in_read_range = col("start") + col("n_tokens") > from_token
    checkpoints_df = spark.read.parquet(f"{folder}/checkpoints").filter(in_read_range)
    return map_batches(
        checkpoints_df.repartition(task_count(spark), "start"),
        partial(_read_blocks, folder=folder, table=table),
        "doc_id long, start long, n_tokens long, ids binary",
    ).filter(in_read_range)


def _count_ids(tokens_df: DataFrame, dtype: np.dtype, vocab_size: int) -> np.ndarray:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(vocab_size, np.int64)
        for chunk in text_chunks(batches, column="ids"):
            counts += np.bincount(_ids_in(chunk, dtype), minlength=vocab_size)
        yield {"id": np.flatnonzero(counts), "uses": counts[counts > 0]}

    totals = (
        map_batches(tokens_df.select("ids"), count, "id long, uses long")
        .groupBy("id")
        .sum("uses")
        .toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _write_file(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    table: FrequencyTable,
    dtype: np.dtype,
    block_tokens: int,
) -> Iterator[Columns]:
    """Write this partition's file and yield its checkpoints. A retried task writes the same bytes to the same path."""
    filename = f"part-{TaskContext.get().partitionId():07}.rans"
    offset = 0
    with new_file(f"{folder}/blocks/{filename}") as file:
        for chunk in text_chunks(batches, block_tokens * dtype.itemsize, column="ids"):
            ids = _ids_in(chunk, dtype)
            size = file.write(table.encode(ids))
            yield {
                "file": [filename],
                "offset": [offset],
                "size": [size],
                "n_tokens": [len(ids)],
                "doc_ids": list_array(chunk["doc_id"], np.array([0, len(chunk)])),
                "lengths": [
                    pc.binary_length(chunk["ids"]).to_numpy().astype(np.int64)
                    // dtype.itemsize
                ],
            }
            offset += size


def _read_blocks(
    batches: Iterator[pa.RecordBatch], folder: str, table: FrequencyTable
) -> Iterator[Columns]:
    for block in (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    ):
        ids = table.decode(
            read_range(
                f"{folder}/blocks/{block['file']}", block["offset"], block["size"]
            )
        )
        offsets = ragged.lengths_to_offsets(np.array(block["lengths"]))
        yield {
            "doc_id": block["doc_ids"],
            "start": block["start"] + offsets[:-1],
            "n_tokens": block["lengths"],
            "ids": serialise_ids(ids, offsets),
        }


def _ids_in(chunk: pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(chunk["ids"].to_pylist()), dtype)
